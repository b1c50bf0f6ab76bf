import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_prose
from wryscope.llm import queries, tokens
from wryscope.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wryscope.llm.packing_plan import (
    pack_best_fit_decreasing,
    count_sequences,
    solve_fractional_cover,
    solve_unbounded_knapsack,
    plan_layouts,
)
from wryscope.llm.tokens import Encoder, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = Encoder(reference_tokenizer.to_str())
    fragments = [
        *map(chr, range(256)),
        *"   .,'aesΣİ\u0301\u2028末🙂",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(1),
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    texts += [f"a{fragment} {fragment}b Z{fragment}." for fragment in fragments]
    for text in texts:
        assert array("I", encoder.encode(text.encode())).tolist() == encode_token_ids(
            reference_tokenizer, text
        ), text


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 300), st.sampled_from([1, 2, 7, 10**12]), max_size=12
    )
)
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for lengths, count in plan_layouts(histogram, 300, classes=32):
        assert count > 0 and 0 < sum(lengths) <= 300
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_rounded_plan_is_near_optimal_for_lognormal_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1.1)) % 4096 + 1 for _ in range(60_000)]
    assert (
        count_sequences(plan_layouts(Counter(lengths), 4096))
        <= math.ceil(sum(lengths) / 4096) + 1
    )


def test_knapsack_and_fractional_cover_solve_small_problem_optimally():
    assert solve_unbounded_knapsack(
        np.array([0, 0, 0, 4.0, 5.5, 0, 0, 9.0, 0, 0, 0])
    ) == (4, 3, 3)
    demand = np.zeros(11)
    demand[[3, 4, 7]] = 300, 100, 100
    assert sum(solve_fractional_cover(demand).values()) == pytest.approx(200, rel=0.02)


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = {65: 600, 34: 600, 33: 600, 30: 1200}
    assert (
        sum(count for _, count in pack_best_fit_decreasing(histogram, 128, [])) >= 1100
    )
    assert sum(count for _, count in plan_layouts(histogram, 128)) <= 950


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                generate_prose(1, 5000),
                *(generate_prose(n, n) for n in range(1, 40)),
            ]
        )
    ]
    rows += [(None, "no id"), *[(500, "the same row")] * 30]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_df(spark, rows, TEXTS_SCHEMA),
            resolve_tokenizer_path(queries.TOKENIZER),
            1,
            64,
        ),
        64,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: array("I", row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_rows
    )
    assert Counter(actual) == expected
    assert (
        validate_and_count_sequences(packed_rows, 64)
        <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1
    )


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    rows = [(None, "a", "x"), (0, "b", "x"), (11, "c", "x"), (10, "d", "x")]
    chunks_df = make_df(spark, rows, "length int, position string, offset string")
    packed_rows = collect_sorted_tuples(
        pack_chunks(chunks_df, 10), "position", "sequence_id", "offset"
    )
    assert packed_rows == [
        ("a", None, None),
        ("b", None, None),
        ("c", None, None),
        ("d", 0, 0),
    ]
    assert pack_chunks(chunks_df.limit(0), 10).collect() == []


def test_packing_query_is_near_optimal(spark, small_tables, tokenizer):
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    for row in packed_rows:
        ids = [*encode_token_ids(tokenizer, texts[row.doc_id]), 1][
            row.start : row.start + 4096
        ]
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(array("I", ids)))
    assert {row.doc_id for row in packed_rows} == texts.keys()
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    replace_random_words,
    make_texts_df,
    generate_prose,
    query_sample_table,
)
from wryscope.llm import near_duplicates, queries, queries_sql
from wryscope.llm.components import find_connected_components
from wryscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wryscope.llm.odd_sketch import OddSketcher


def shingles(text, shingle_size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def compute_reference_groups(texts, shingle_size, threshold_pct):
    shingle_sets, component_ids = [
        shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            merged_roots = component_ids[i], component_ids[j]
            component_ids = [
                min(merged_roots) if root in merged_roots else root
                for root in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(component_ids)
    ]


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    base = generate_prose(1, 150)
    edit_chain = [generate_prose(2, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    base_variants = [
        replace_random_words(base, 1 + seed % 6, seed) for seed in range(120)
    ]
    with_shared_passage = [
        generate_prose(3, 60) + " " + generate_prose(seed, 4 + seed % 9)
        for seed in range(100, 150)
    ]
    long_texts = [
        generate_prose(4, 30_000),
        replace_random_words(generate_prose(4, 30_000), 200, 0),
    ]
    case_variants = ["TWO  WORDS", "É b c", "é b c", base.upper()]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *case_variants,
        *[base] * 40,
        *edit_chain,
        *base_variants,
        *with_shared_passage,
        *long_texts,
    ]
    random.Random(0).shuffle(texts)

    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, texts), OddSketcher(3, 0.85), block_size=16
    )
    assert collect_sorted_tuples(groups_df) == compute_reference_groups(texts, 3, 85)


def test_documents_sharing_only_a_passage_are_pruned_from_oversized_buckets(
    spark, monkeypatch
):
    texts = [
        f"{generate_prose(1, 150)} {generate_prose(seed, 50)}" for seed in range(2, 200)
    ]
    bucket_sizes = []
    original_tiles = near_duplicates._tiles

    def spy_on_tiles(bucketed_df, *args):
        bucket_sizes.extend(
            row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_tiles(bucketed_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    assert find_near_duplicate_groups(make_texts_df(spark, texts), block_size=8).filter(
        "kept"
    ).count() == len(texts)
    assert max(bucket_sizes, default=0) <= 8


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (-5, " ".join(words), "a", 1),
        (-5, " ".join(words), "a", 1),
        (2**62, at_threshold, "b", 2),
        (3, below_threshold, None, None),
        (4, None, "d", 4),
        (5, None, "e", 5),
        (None, at_threshold, "f", 6),
    ]
    docs_df = make_df(spark, rows, f"{TEXTS_SCHEMA}, kept string, place int")
    assert_same_rows(drop_near_duplicates(docs_df).collect(), [rows[0], *rows[3:]])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).collect() == []


def test_near_duplicate_query_matches_reference_sql(spark, small_tables):
    expected = query_sample_table(
        small_tables, "documents", queries_sql.NEAR_DUPLICATE_COMPONENTS
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(
        queries.near_duplicate_components(spark, small_tables).collect(), expected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(64), 64)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 64)),
        *((node, 100) for node in (*range(101, 200), 500)),
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


@pytest.mark.parametrize("edits", [0, 2, 6, 10])
def test_odd_sketches_estimate_high_jaccard_similarity(edits):
    sketcher, errors = OddSketcher(3, 0.85), []
    for seed in range(60):
        texts = generate_prose(seed, 400), replace_random_words(
            generate_prose(seed, 400), edits, seed
        )
        shingles_a, shingles_b = (shingles(text, 3) for text in texts)
        (_, sketch_a, _), (_, sketch_b, _) = sketcher.sketches(
            [text.encode() for text in texts]
        )
        hamming_distance = int(
            np.bitwise_count((sketch_a ^ sketch_b).view(np.uint64)).sum()
        )
        assert hamming_distance <= sketcher.max_differing_bits
        errors.append(
            sketcher.estimate(hamming_distance)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_sketch_filter_rejects_dissimilar_pairs():
    sketcher = OddSketcher(3, 0.85)
    assert 0.7 < sketcher.estimate(sketcher.max_differing_bits) < 0.8
    with pytest.raises(ValueError, match="too few"):
        OddSketcher(samples=2)

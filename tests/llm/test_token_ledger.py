import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_prose
from wryscope.llm.token_ledger import TokenLedger, count_tokens
from wryscope.llm.tokens import resolve_tokenizer_path, tokenizer_version
from wryscope.sources.store import StoredTable

COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizer(spark, name):
    path = resolve_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
    rows = [(doc_id, text, None, "en", "clash") for doc_id, text in enumerate(texts)]
    counts_df = count_tokens(
        make_df(
            spark, rows, f"{TEXTS_SCHEMA}, source string, lang string, n_tokens string"
        ),
        path,
    )
    expected_counts = map(
        len,
        Tokenizer.from_file(path).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        ),
    )
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, None, "en", tokenizer_version(path), n_tokens)
        for doc_id, n_tokens in enumerate(expected_counts)
    ]


def test_totals_match_full_recount_after_each_batch(spark, ledger):
    rng, active_counts = random.Random(0), {}
    for batch in range(3):
        deleted_ids = rng.sample(range(60), 12)
        keys = {(rng.randrange(50), rng.choice(["v1", None])) for _ in range(60)}
        upserts = {
            key: (rng.choice(["a", None]), rng.choice(["en", "de"]), rng.randrange(99))
            for key in keys
        }
        active_counts = {
            key: value
            for key, value in active_counts.items()
            if key[0] not in deleted_ids
        } | upserts

        rows = [
            (doc_id, source, lang, version, n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        deleted_df = make_df(
            spark, [(doc_id,) for doc_id in deleted_ids * 2], "doc_id bigint"
        )
        assert ledger.commit(
            f"day{batch}", make_df(spark, rows * 2, COUNTS_SCHEMA), deleted_df
        )

        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, n) in active_counts.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += n
        assert_same_rows(
            ledger.totals().collect(),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )

    grand_total_df = ledger.subtotals().filter(
        "all_sources AND all_languages AND tokenizer_version = 'v1'"
    )
    assert collect_sorted_tuples(grand_total_df, "n_tokens") == [
        (sum(n for group, n in token_counts.items() if group[2] == "v1"),)
    ]


def test_commit_recovers_interrupted_batch_and_is_idempotent(
    spark, ledger, monkeypatch
):
    first_batch_df = make_df(
        spark, [(1, "a", "en", "v", 10), (2, "b", "en", "v", 5)], COUNTS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TokenLedger, "_sum_up", lambda *_: 1 / 0)
        ledger.commit("first", first_batch_df)
    assert ledger.commit("second", deleted=first_batch_df.filter("doc_id = 2"))
    assert not ledger.commit("first", first_batch_df)
    assert collect_sorted_tuples(ledger.totals()) == [("a", "en", "v", 1, 10)]


def test_compaction_drops_cancelled_entries_and_preserves_totals_and_batch_ids(
    spark, ledger
):
    first_batch_df = make_df(
        spark,
        [(1, "a", "en", "v", 10), (2, "b", "en", "v", 5), (None, "a", "en", "v", 1)],
        COUNTS_SCHEMA,
    )
    ledger.commit("first", first_batch_df)
    ledger.commit(
        "second",
        make_df(spark, [(1, "a", "en", "v", 20)], COUNTS_SCHEMA),
        first_batch_df.filter("doc_id = 2"),
    )
    ledger.compact()
    assert StoredTable(spark, f"{ledger.location}/entries").read().count() == 2
    assert not ledger.commit("first", first_batch_df)
    assert collect_sorted_tuples(ledger.totals()) == [("a", "en", "v", 2, 21)]
    ledger.commit("third", deleted=first_batch_df)
    assert collect_sorted_tuples(ledger.totals()) == [("a", "en", "v", 1, 1)]


def test_handles_empty_batches_nulls_and_duplicate_keys(spark, ledger):
    ledger.compact()
    assert ledger.totals().collect() == []
    assert ledger.commit("nothing")
    rows = [
        (None, "a", "en", "v", 3),
        (None, "a", "en", "v", 3),
        (1, "a", "en", "v", None),
        (2, "b", "en", "v", 1),
    ]
    ledger.commit("odd", make_df(spark, [*rows, (2, "a", "en", "v", 4)], COUNTS_SCHEMA))
    assert collect_sorted_tuples(ledger.totals()) == [("a", "en", "v", 4, 10)]

"""Test exact statistics against NumPy and approximate statistics against their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, run_sql, collect_sorted_tuples
from wryscope.operators import evaluation, ngrams, statistics
from wryscope.operators.ranking import running_totals
from wryscope.queries import exploration, exploration_sql, run_log, run_log_sql

RNG = np.random.default_rng(1)
GROUPS = {
    "wide": np.concatenate([RNG.normal(size=3_000), np.zeros(2_000), [1e6, -1e6]]),
    "narrow": 1e9 + RNG.integers(4, size=101),
    "pair": np.array([1.0, 2.0]),
    "single": np.array([5.0]),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(name, float(value)) for name, group in GROUPS.items() for value in group]
    return make_df(spark, [*rows, ("wide", None)], "name string, x double")


def test_describe(values):
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1) if len(x) > 1 else None,
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in GROUPS.items()
    ]
    assert_same_rows(statistics.describe(values, ["name"], "x").collect(), expected)


def test_histogram(values):
    bins = collect_sorted_tuples(
        statistics.histogram(values, ["name"], "x", 7), "name", "bin", "n", "lower_edge"
    )
    for name, x in GROUPS.items():
        counts, edges = np.histogram(x, 7)
        assert [row[2] for row in bins if row[0] == name] == list(counts)
        assert [row[3] for row in bins if row[0] == name] == pytest.approx(edges[:-1])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    lengths_df = make_df(
        spark, [(0, x) for x in (0, 1, 4, 4, 5, 6, 6, 9, 10)], "g int, x bigint"
    )
    assert collect_sorted_tuples(statistics.box_plot(lengths_df, ["g"], "x")) == [
        (0, 9, 4.0, 5.0, 6.0, 1, 9, 1, 1)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_correlation_with_a_constant_is_null(spark, n_rows):
    df = make_df(
        spark,
        [(float(x), -2.0 * x, 0.1) for x in range(n_rows)],
        "a double, b double, flat double",
    )
    matrix = {
        row[:2]: row[2]
        for row in statistics.correlations(df, ["a", "b", "flat"]).collect()
    }
    assert len(matrix) == 9 and all(
        value is None for pair, value in matrix.items() if "flat" in pair
    )
    assert matrix["b", "a"] == (pytest.approx(-1) if n_rows > 1 else None)


@pytest.mark.parametrize("by_bucket", [False, True])
def test_running_totals_with_skewed_groups(spark, by_bucket):
    df = spark.range(3_000).select(
        (F.col("id") % 100 == 0).alias("rare"), "id", (F.col("id") % 7).alias("amount")
    )
    totals_df = running_totals(
        df,
        ["rare"],
        ["id"],
        ["amount"],
        F.floor(F.col("id") / 64) if by_bucket else None,
    )
    totals_pdf = totals_df.toPandas().sort_values("id")
    assert totals_pdf["running_amount"].equals(
        totals_pdf.groupby("rare")["amount"].cumsum()
    )
    assert totals_pdf["total_amount"].equals(
        totals_pdf.groupby("rare")["amount"].transform("sum")
    )


def scored_runs(spark):
    """Return predictions for three runs: signed margins, heavily tied scores, and scores in a very narrow range."""
    label = (F.xxhash64("id") % 3 == 0).cast("int")
    margin = F.randn(1) + label
    scores = F.array(margin * 1e6, F.floor(margin).cast("double"), 0.5 + margin * 1e-12)
    return spark.range(30_000).select(
        label.alias("is_sarcastic"), F.posexplode(scores).alias("run_id", "score")
    )


def test_exact_auc_matches_pairwise_reference(spark):
    predictions_df = scored_runs(spark)
    predictions_pdf = predictions_df.toPandas()
    for run_id, _, _, auc in evaluation.area_under_roc(
        predictions_df, ["run_id"]
    ).collect():
        run_pdf = predictions_pdf[predictions_pdf["run_id"] == run_id]
        negatives, positives = (
            np.sort(run_pdf["score"][run_pdf["is_sarcastic"] == label])
            for label in (0, 1)
        )
        u_statistic = (
            sum(
                np.searchsorted(negatives, positives, side).sum()
                for side in ("left", "right")
            )
            / 2
        )
        assert auc == pytest.approx(
            u_statistic / len(positives) / len(negatives), abs=1e-12
        )


def assert_auc_close(approx, exact):
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], abs=0.003
    )


def test_approx_auc_is_within_error_bound_across_score_distributions(spark):
    predictions_df = scored_runs(spark)
    auc_fns = (evaluation.sketch_area_under_roc, evaluation.area_under_roc)
    assert_auc_close(
        *(
            collect_sorted_tuples(auc_fn(predictions_df, ["run_id"]))
            for auc_fn in auc_fns
        )
    )


def test_approx_auc_of_logged_runs(spark, medium_tables):
    exact = sorted(run_sql(medium_tables, run_log_sql.ROC_AUC).fetchall())
    assert_auc_close(
        collect_sorted_tuples(run_log.approx_auc(spark, medium_tables)), exact
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_tables):
    exact = (
        run_sql(medium_tables, exploration_sql.STYLE_VALUES)
        .df()
        .groupby(["source", "is_sarcastic", "measure"])
    )
    approx = exploration.approx_style_quartiles(spark, medium_tables).collect()
    assert len(approx) == exact.ngroups
    for row in approx:
        x = exact.get_group(row[:3])["amount"]
        assert (row.n, row.lowest, row.highest) == (len(x), x.min(), x.max())
        for name, probability in statistics.QUARTILES.items():
            assert (x < row[name]).sum() <= (probability + 0.001) * row.n + 1
            assert (x <= row[name]).sum() >= (probability - 0.001) * row.n - 1


def test_approx_distinct_terms(spark, medium_tables):
    exact = sorted(run_sql(medium_tables, exploration_sql.DISTINCT_TERMS).fetchall())
    approx = collect_sorted_tuples(
        exploration.approx_distinct_terms(spark, medium_tables)
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_frequent_bigrams(spark, medium_tables):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(
            medium_tables, exploration_sql.CONTENT_BIGRAM_COUNTS
        ).fetchall()
    }
    approx = {
        row[:3]: row[3:]
        for row in exploration.approx_frequent_bigrams(spark, medium_tables).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= total / 1_000
    } <= set(approx)
    for key, (estimate, total) in approx.items():
        count, exact_total = exact[key]
        assert (
            total == exact_total
            and count >= total / 2_000
            and abs(estimate - count) <= total / 2_000
        )


def test_finds_frequent_bigrams_when_sketch_capacity_is_exceeded(spark):
    unique_text = F.concat(F.lit("once word"), F.col("id"))
    text = (
        F.when(F.col("id") % 100 == 0, "just enough")
        .when(F.col("id") % 250 == 1, "too rare")
        .otherwise(unique_text)
    )
    corpus_df = spark.range(50_000).select(
        F.col("id").alias("row_id"), text.alias("cleaned_headline")
    )
    frequent_df = ngrams.sketch_frequent_bigrams(
        corpus_df, make_df(spark, [], "stop_words"), [], one_in=100
    )
    ((bigram, estimate, total),) = collect_sorted_tuples(frequent_df)
    assert (bigram, total) == ("just enough", 50_000) and abs(estimate - 500) <= 125


def test_top_bigrams_are_unchanged_when_stop_words_exceed_inline_limit(spark):
    rows = [(1, 0, "zz the yy of xx"), (2, 0, "aa bb the aa bb"), (2, 1, "the of")]
    corpus_df = make_df(
        spark, rows, "row_id bigint, is_sarcastic int, cleaned_headline string"
    )
    unused_words = [(f"unused{i}",) for i in range(ngrams.MAX_INLINE_STOP_WORDS)]
    for stop_words in ([("the",), ("of",)], [*unused_words, ("the",), ("of",)]):
        top_df = ngrams.top_bigrams(
            corpus_df, make_df(spark, stop_words, "stop_words"), ["is_sarcastic"], 3
        )
        assert collect_sorted_tuples(top_df) == [
            (0, 1, "aa bb", 2),
            (0, 2, "zz yy", 1),
            (0, 3, "yy xx", 1),
        ]

"""Test physical plan properties that matter at scale: pruning, shuffle counts and partition skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, settings
from wryscope import execution
from wryscope.operators import evaluation
from wryscope.operators.ngrams import count_terms, top_bigrams
from wryscope.operators.preparation import process_comments, process_headlines
from wryscope.operators.sentiment import score_sentiment
from wryscope.operators.tfidf import Vocabulary, vocabulary_table
from wryscope.queries import exploration, run_log, splits
from wryscope.sources.tables import read_table


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single|RoundRobin)", plan))


@pytest.fixture(scope="module")
def comments(spark, small_tables):
    return process_comments(read_table(spark, small_tables, "forum_comments"))


def test_comment_processing_runs_in_jvm_without_shuffle(comments):
    plan = get_physical_plan(comments)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_headline_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_tables
):
    plan = get_physical_plan(
        process_headlines(read_table(spark, small_tables, "news_headlines"))
    )
    assert count_shuffles(plan) == 1 and "partial_min" in plan
    assert (
        "Window" not in plan
        and "article_link" not in plan
        and "PushedFilters: [IsNotNull(headline)]" in plan
    )


def test_text_is_cleaned_once_and_only_when_needed(comments):
    def count_trim_calls(df):
        return get_physical_plan(df).count("trim(")

    assert count_trim_calls(comments.select("word_count")) == 0
    assert (
        count_trim_calls(comments)
        == count_trim_calls(count_terms(comments, "unigram_bigram"))
        == 1
    )


def test_sentiment_scoring_shuffles_once(spark, small_tables, comments):
    plan = get_physical_plan(
        score_sentiment(
            comments, read_table(spark, small_tables, "sentiment_lexicon"), ["row_id"]
        )
    )
    assert count_shuffles(plan) == 1 and "Window" not in plan and "Python" not in plan


def test_term_weighting_does_not_shuffle(comments):
    plan = get_physical_plan(
        Vocabulary.fit(comments, "unigram_bigram").term_weights(comments, "row_id")
    )
    assert (
        count_shuffles(plan) == 0 and "Python" not in plan and plan.count("trim(") == 1
    )


def test_term_counting_does_not_coalesce_partitions(comments):
    assert "Coalesce" not in get_physical_plan(
        vocabulary_table(comments, ["unigram_bigram"])
    )


def test_top_bigrams_applies_partial_group_limit_before_shuffle(
    spark, small_tables, comments
):
    bigrams_df = top_bigrams(
        comments, read_table(spark, small_tables, "stop_words"), ["is_sarcastic"]
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(bigrams_df))


def test_metrics_push_down_filters_and_prune_columns(spark, small_tables):
    plan = get_physical_plan(run_log.eval_metrics(spark, small_tables))
    assert (
        "In(is_sarcastic, [0,1])" in plan
        and "score" not in plan
        and count_shuffles(plan) == 2
    )


def test_roc_points_of_skewed_run_are_spread_across_partitions(spark):
    predictions = spark.range(40_000).select(
        (F.col("id") % 10 == 0).cast("long").alias("run_id"),
        (F.col("id") % 3 == 0).cast("int").alias("is_sarcastic"),
        (0.5 + F.col("id") * 1e-13).alias("score"),
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        by_partition = evaluation.roc_points(predictions, ["run_id"]).groupBy(
            F.spark_partition_id()
        )
        sizes = [
            row["n"]
            for row in by_partition.agg(F.count("*").alias("n"), F.max("tp")).collect()
        ]
    assert sum(sizes) == 40_000 and max(sizes) < 40_000 / 5


@pytest.mark.parametrize(
    "analysis",
    [run_log.eval_roc_points, exploration.char_count_boxplot, splits.seeded_shuffle],
)
def test_join_with_totals_does_not_broadcast_detail_rows(spark, small_tables, analysis):
    assert "BuildLeft" not in get_physical_plan(analysis(spark, small_tables))


def make_mock_cluster_session(conf):
    """Return a mock cluster session that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, folders=checkpoint_dirs)


def test_checkpoint_dir_is_read_from_session_config():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert [execution.get_shared_dir(session)] == session.folders == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(make_mock_cluster_session({}))

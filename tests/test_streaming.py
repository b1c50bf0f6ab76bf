"""Test that streaming results match their batch equivalents despite out-of-order data and restarts."""

from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import write_edge_case_tables
from tests.brute_force import make_synthetic_corpus
from tests.helpers import assert_matches_sql, settings, collect_sorted_tuples
from wryscope.plans.labelling import label_comments, store_headline_classifier
from wryscope.queries import corpora_sql, streams_sql
from wryscope.sources import store
from wryscope.sources.store import StoredTable
from wryscope.sources.tables import read_table, stream_parquet
from wryscope.streaming import corpora, monitors

NUM_BATCHES = 3


class MicroBatchFeeder:
    """Writes input tables as micro-batches in descending ID order to simulate late-arriving data."""

    def __init__(self, spark, tables, input_dir, names):
        self.spark = spark
        self.tables = tables
        self.inbox = input_dir
        self.names = names
        for name in names:
            (input_dir / name).mkdir()

    def deliver(self, batch_index):
        for name in self.names:
            table = pq.read_table(f"{self.tables}/{name}.parquet")
            desc_indices = np.argsort(table.column(0).to_numpy(), kind="stable")[::-1]
            row_indices = (
                desc_indices[batch_index::NUM_BATCHES]
                if name == "run_predictions"
                else np.array_split(desc_indices, NUM_BATCHES)[batch_index]
            )
            # Files must appear atomically, so write to a name the stream ignores and then rename.
            temp_path = self.inbox / name / f"_{batch_index}.parquet"
            pq.write_table(table.take(row_indices), temp_path)
            temp_path.rename(temp_path.with_name(f"{batch_index}.parquet"))

    def streams(self):
        return [
            stream_parquet(self.spark, str(self.inbox / name), name)
            for name in self.names
        ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def crash_after(write_fn):
    def write_then_raise(*args):
        write_fn(*args)
        raise RuntimeError(
            "stopped by the test after the write and before the batch was recorded as done"
        )

    return write_then_raise


def run_with_restarts(feeder, build_job, monkeypatch=None):
    """Restart the job for each batch. With ``monkeypatch``, the middle batch fails once and is replayed."""
    assert build_job(*feeder.streams()).catch_up().count() == 0
    for batch_index in range(NUM_BATCHES):
        feeder.deliver(batch_index)
        if batch_index == 1 and monkeypatch:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(StoredTable, "replace", crash_after(StoredTable.replace))
                patch.setattr(StoredTable, "append", crash_after(StoredTable.append))
                build_job(*feeder.streams()).catch_up()
        result_df = build_job(*feeder.streams()).catch_up()
    return result_df


def test_comment_preparation_matches_batch(spark, tables, tmp_path, workspace):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["forum_comments"])
    result_df = run_with_restarts(
        feeder,
        lambda comments_df: corpora.prepare_comment_stream(comments_df, workspace),
    )
    assert_matches_sql(result_df, tables, corpora_sql.FORUM_CORPUS)


def test_headline_upserts_match_batch(spark, tables, tmp_path, workspace, monkeypatch):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["headline_lines"])
    result_df = run_with_restarts(
        feeder,
        lambda lines_df: corpora.prepare_headline_stream(lines_df, workspace),
        monkeypatch,
    )
    assert_matches_sql(result_df, tables, corpora_sql.DELIVERED_NEWS)
    assert workspace.table(corpora.LIVE_NEWS).read().filter("is_correction").count() > 0
    assert (
        spark.read.parquet(workspace.table(corpora.LIVE_QUARANTINE).location).count()
        == 4
    )


def test_headline_stream_handles_clock_skew_and_compaction_without_relisting(
    spark, tables, tmp_path, workspace, monkeypatch
):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["headline_lines"])
    listing_calls = []
    original_matching_paths = store.matching_paths
    clock = count(10**9, -300)
    monkeypatch.setattr(
        F, "current_timestamp", lambda: F.timestamp_seconds(F.lit(next(clock)))
    )
    monkeypatch.setattr(
        store,
        "matching_paths",
        lambda *args: listing_calls.append(args) or original_matching_paths(*args),
    )
    feeder.deliver(0)
    corpora.prepare_headline_stream(*feeder.streams(), workspace).catch_up()

    job = corpora.prepare_headline_stream(*feeder.streams(), workspace, max_parts=1)
    queries = job.follow("100 milliseconds")
    listing_counts = []
    try:
        for batch_index in range(1, NUM_BATCHES):
            feeder.deliver(batch_index)
            queries[0].processAllAvailable()
            listing_counts.append(len(listing_calls))
    finally:
        for query in queries:
            query.stop()
    assert listing_counts[0] == listing_counts[-1]
    assert_matches_sql(job.result(), tables, corpora_sql.DELIVERED_NEWS)
    assert workspace.table(corpora.LIVE_NEWS).read().count() == job.result().count()


def test_comment_classification_matches_batch(spark, tables, tmp_path, workspace):
    store_headline_classifier(make_synthetic_corpus(spark, "news", 100), workspace)
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["forum_comments"])
    result_df = run_with_restarts(
        feeder,
        lambda comments_df: corpora.classify_comment_stream(comments_df, workspace),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        label_comments(read_table(spark, tables, "forum_comments"), workspace)
    )


def test_daily_class_balance_groups_by_utc_date(
    spark, tables, tmp_path, workspace, monkeypatch
):
    feeder = MicroBatchFeeder(
        spark, tables, tmp_path, ["news_headlines", "forum_comments"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result_df = run_with_restarts(
            feeder,
            lambda *streams: monitors.watch_class_balance(*streams, workspace),
            monkeypatch,
        )
    assert_matches_sql(result_df, tables, streams_sql.DAILY_CLASS_BALANCE)


def test_daily_misleading_rates_match_batch(
    spark, tables, tmp_path, workspace, monkeypatch
):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["forum_comments"])
    lexicon_df = read_table(spark, tables, "sentiment_lexicon")
    result_df = run_with_restarts(
        feeder,
        lambda comments_df: monitors.watch_misleading_rate(
            comments_df, lexicon_df, workspace
        ),
        monkeypatch,
    )
    assert_matches_sql(result_df, tables, streams_sql.DAILY_MISLEADING_RATES)


def test_run_metrics_deduplicate_retries_across_batches(
    spark, tables, tmp_path, workspace, monkeypatch
):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["run_predictions"])
    result_df = run_with_restarts(
        feeder,
        lambda predictions_df: monitors.watch_run_metrics(predictions_df, workspace),
        monkeypatch,
    )
    assert_matches_sql(result_df, tables, streams_sql.RUN_CONFUSION_COUNTS)


def test_running_query_processes_new_files(spark, tables, tmp_path, workspace):
    feeder = MicroBatchFeeder(spark, tables, tmp_path, ["forum_comments"])
    job = corpora.prepare_comment_stream(*feeder.streams(), workspace)
    (query,) = job.follow("100 milliseconds")
    try:
        for batch_index in range(NUM_BATCHES):
            feeder.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), tables, corpora_sql.FORUM_CORPUS)

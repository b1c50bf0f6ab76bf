"""Streaming jobs that maintain small monitoring tables.

None of them sets a watermark, because late-arriving rows must always be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import FORUM, LABEL, NEWS, ROW_ID, SOURCE
from wryscope.functions import metrics
from wryscope.functions.dates import to_utc_date
from wryscope.functions.numbers import percent
from wryscope.operators import evaluation, misreading
from wryscope.operators.preparation import (
    align_comment_schema,
    union_with_tag,
    process_comments,
)
from wryscope.operators.sentiment import score_sentiment
from wryscope.sources.store import TableWriter, Workspace
from wryscope.streaming.runner import (
    StreamJob,
    read_or_empty,
    build_overwrite_job,
    make_idempotent_batch_writer,
    build_checkpointed_writer,
)

DAILY_RATES = "daily_misleading_rates"
_RATES_SCHEMA = "day date, scorer string, n_sarcastic bigint, n_positive bigint, misleading_pct double"


def watch_class_balance(
    raw_headlines: DataFrame, raw_comments: DataFrame, workspace: Workspace
) -> StreamJob:
    """Track volume and class balance of both raw feeds per UTC day. The state is one row per source and day."""
    combined = union_with_tag(
        {
            NEWS: raw_headlines.select(
                to_utc_date(F.col("published_at")).alias("day"), LABEL
            ),
            FORUM: align_comment_schema(raw_comments).select(
                to_utc_date(F.col("posted_at")).alias("day"), LABEL
            ),
        }
    )
    n_normal, n_sarcastic = (F.count_if(F.col(LABEL) == label) for label in (0, 1))
    daily_counts = (
        combined.filter(F.col("day").isNotNull())
        .groupBy(SOURCE, "day")
        .agg(
            F.count("*").alias("n"),
            n_normal.alias("n_normal"),
            n_sarcastic.alias("n_sarcastic"),
            percent(n_sarcastic, n_sarcastic + n_normal).alias("sarcastic_pct"),
        )
    )
    return build_overwrite_job(daily_counts, workspace, "daily_class_balance")


def watch_run_metrics(predictions: DataFrame, workspace: Workspace) -> StreamJob:
    """Track confusion counts and F1 per run as predictions are logged, deduplicating retried writes.

    The state holds every prediction id, so run it on the RocksDB state store, as ``build_session`` does.
    """
    deduplicated = evaluation.filter_valid_predictions(predictions).dropDuplicates(
        ["prediction_id"]
    )
    run_metrics = evaluation.confusion_counts(deduplicated, ["run_id"]).withColumn(
        "f1", metrics.f1()
    )
    return build_overwrite_job(run_metrics, workspace, "live_run_metrics")


def watch_misleading_rate(
    raw_comments: DataFrame, lexicon: DataFrame, workspace: Workspace
) -> StreamJob:
    """Track the percentage of sarcastic comments that each scorer classifies as positive, per UTC day.

    Scoring groups tokens by text, which as a streaming aggregation would keep state for every comment.
    Instead, each micro-batch is scored independently and its daily counts are merged into the stored totals.
    """
    table = workspace.table(DAILY_RATES)
    group_keys = ["day", "scorer"]

    def merge_batch(batch_df: DataFrame, table_writer: TableWriter, tag: str) -> None:
        dated_comments = batch_df.withColumn(
            "day", to_utc_date(F.col("posted_at"))
        ).filter(F.col("day").isNotNull())
        scores = score_sentiment(
            misreading.sarcastic(process_comments(dated_comments, "day")),
            lexicon,
            [ROW_ID, "day", LABEL],
        )
        rates = misreading.misleading_rates(scores, group_keys).unionByName(
            read_or_empty(table_writer, _RATES_SCHEMA)
        )
        table_writer.replace(misreading.merge_misleading_rates(rates, group_keys), tag)

    writer = build_checkpointed_writer(
        raw_comments, workspace, DAILY_RATES
    ).foreachBatch(make_idempotent_batch_writer(table, merge_batch))
    return StreamJob([writer], lambda: read_or_empty(table, _RATES_SCHEMA))

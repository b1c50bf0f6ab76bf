"""Streaming jobs that preprocess and classify incoming texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import CORPUS_COLUMNS, LABEL, ROW_ID, TEXT
from wryscope.operators.preparation import (
    is_long_enough,
    keep_first,
    process_comments,
    process_texts,
)
from wryscope.plans.labelling import label_comments
from wryscope.sources.json_lines import (
    select_valid_headlines,
    select_malformed_lines,
    parse_headline_lines,
)
from wryscope.sources.store import TableWriter, Workspace
from wryscope.streaming.runner import (
    StreamJob,
    build_append_job,
    read_or_empty,
    make_idempotent_batch_writer,
    build_checkpointed_writer,
)

LIVE_NEWS = "live_news_corpus"
LIVE_QUARANTINE = "live_quarantined_lines"


def prepare_comment_stream(raw_comments: DataFrame, workspace: Workspace) -> StreamJob:
    """Preprocess incoming comments and append them to the forum corpus."""
    return build_append_job(
        process_comments(raw_comments), workspace, "live_forum_corpus"
    )


def classify_comment_stream(raw_comments: DataFrame, workspace: Workspace) -> StreamJob:
    """Append a prediction for each incoming comment, using the classifier stored in the workspace."""
    return build_append_job(
        label_comments(raw_comments, workspace), workspace, "live_comment_predictions"
    )


def prepare_headline_stream(
    lines: DataFrame, workspace: Workspace, max_parts: int = 500
) -> StreamJob:
    """Upsert incoming JSON lines into a processed news corpus by headline, and quarantine malformed ones.

    Deduplication keeps the lowest line id even if it arrives late, so the state holds one row per headline. Each
    micro-batch appends the retained row for each of its headlines, flagging those seen more than once as corrections,
    which ``get_latest_headlines`` resolves by id. The table is compacted once it exceeds ``max_parts`` active commits.
    """
    parsed = parse_headline_lines(lines)
    table = workspace.table(LIVE_NEWS)
    valid_headlines = (
        select_valid_headlines(parsed)
        .filter(is_long_enough())
        .select(ROW_ID, TEXT, LABEL)
    )
    deduplicated = keep_first(
        valid_headlines, TEXT, ROW_ID, (F.count("*") > 1).alias("is_correction")
    )
    processed = process_texts(deduplicated, "is_correction")

    def upsert_batch(batch_df: DataFrame, table_writer: TableWriter, tag: str) -> None:
        table_writer.append(batch_df, tag)
        if table_writer.n_writes() > max_parts:
            table_writer.replace(
                get_latest_headlines(table_writer.read()).withColumn(
                    "is_correction", F.lit(False)
                ),
                tag,
            )

    writer = build_checkpointed_writer(processed, workspace, LIVE_NEWS).outputMode(
        "update"
    )
    quarantine_job = build_append_job(
        select_malformed_lines(parsed), workspace, LIVE_QUARANTINE
    )
    writers = [
        writer.foreachBatch(make_idempotent_batch_writer(table, upsert_batch)),
        *quarantine_job.writers,
    ]
    return StreamJob(
        writers, lambda: get_latest_headlines(read_or_empty(table, processed.schema))
    )


def get_latest_headlines(versions: DataFrame) -> DataFrame:
    """Resolve the row versions in ``LIVE_NEWS`` into the current corpus. Only corrected headlines are aggregated."""
    corrected = keep_first(versions.filter("is_correction"), TEXT, ROW_ID)
    uncorrected = versions.filter(~F.col("is_correction")).join(
        corrected, TEXT, "left_anti"
    )
    return uncorrected.unionByName(corrected).select(*CORPUS_COLUMNS)

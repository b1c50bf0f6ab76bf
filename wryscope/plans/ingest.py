"""Jobs that ingest raw input into typed tables and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import ROW_ID
from wryscope.execution import join_group_columns, run_concurrently, materialize
from wryscope.operators.ranking import running_totals
from wryscope.sources.delimited import COMMENT_FIELDS, parse_comment_files
from wryscope.sources.json_lines import (
    HEADLINE_FIELDS,
    select_valid_headlines,
    select_malformed_lines,
    parse_headline_lines,
)
from wryscope.sources.store import Workspace

RAW_HEADLINES = "raw_headlines"
RAW_COMMENTS = "raw_comments"
QUARANTINED_LINES = "quarantined_headline_lines"
QUARANTINED_COMMENTS = "quarantined_comments"


def ingest_headline_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write valid JSON lines as raw headlines and quarantine the rest. Return each line's parse status and fields."""
    parsed = materialize(parse_headline_lines(lines))
    run_concurrently(
        [
            lambda: workspace.table(RAW_HEADLINES).replace(
                select_valid_headlines(parsed)
            ),
            lambda: workspace.table(QUARANTINED_LINES).replace(
                select_malformed_lines(parsed)
            ),
        ]
    )
    return parsed.select("line_id", "status", *HEADLINE_FIELDS)


def ingest_comment_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write valid CSV records as raw comments and quarantine the rest. Return the raw comments.

    Row ids are assigned in order of file id, then record position within the file.
    """
    parsed = materialize(parse_comment_files(files))
    accepted = parsed.filter(F.col("status") == "ok")
    rejected = parsed.filter(F.col("status") != "ok").drop(*COMMENT_FIELDS)

    id_range_sizes = accepted.groupBy("file_id").agg(
        (F.max("record_no") + 1).alias("places")
    )
    row_id = F.col("running_places") - F.col("places") + F.col("record_no") + 1
    with_offsets = join_group_columns(
        accepted,
        running_totals(id_range_sizes, [], ["file_id"], ["places"]),
        ["file_id"],
    )
    raw_comments, _ = run_concurrently(
        [
            lambda: workspace.table(RAW_COMMENTS).replace(
                with_offsets.select(row_id.alias(ROW_ID), "file_id", *COMMENT_FIELDS)
            ),
            lambda: workspace.table(QUARANTINED_COMMENTS).replace(rejected),
        ]
    )
    return raw_comments

"""File lookups through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.execution import join_group_columns, resolve_hadoop_path, materialize
from wryscope.operators.ranking import running_totals


class MissingInputError(FileNotFoundError):
    """Raised when no data is found at a required input location."""


def matching_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a Hadoop glob pattern in descending order, fetching each one lazily."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path)
    return (status.getPath().toString() for status in reversed(statuses or ()))


def require_input(spark: SparkSession, location: str, description: str) -> str:
    """Return ``location`` if it exists; otherwise raise ``MissingInputError``."""
    if not any(matching_paths(spark, location)):
        raise MissingInputError(f"Cannot find {description} at {location}.")
    return location


def add_row_ids_in_file_order(scan: DataFrame, id_column: str) -> DataFrame:
    """Add ``file_name`` and sequential 1-based row ids to a file scan, ordered by file path and position in the file.

    The rows are not shuffled. ``monotonically_increasing_id`` is consecutive within a file split, so one
    offset per split is enough to derive the global ids, regardless of split size.
    """
    split_keys = ("_path", "_split_start")
    rows = materialize(
        scan.select(
            "*",
            F.col("_metadata.file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_scan_id"),
        )
    )
    split_stats = rows.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("_scan_id").alias("last_id")
    )
    id_offset = F.col("running_n") - F.col("last_id")
    split_offsets = running_totals(split_stats, [], split_keys, ["n"]).select(
        *split_keys, id_offset.alias("_shift")
    )
    return join_group_columns(rows, split_offsets, split_keys).select(
        (F.col("_scan_id") + F.col("_shift")).alias(id_column),
        "file_name",
        *scan.columns,
    )

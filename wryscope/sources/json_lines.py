"""Ingestion of raw headlines from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import LABEL, ROW_ID, TEXT
from wryscope.execution import with_pushdown_barrier
from wryscope.sources.files import add_row_ids_in_file_order, require_input

HEADLINE_FIELDS = {TEXT: "string", LABEL: "int", "article_link": "string"}

_RECORD_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in HEADLINE_FIELDS.items()
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_headline_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON Lines files unparsed: one row per line, numbered in file order."""
    scan = spark.read.text(
        require_input(spark, location, "the raw headline files"), lineSep="\n"
    )
    return add_row_ids_in_file_order(scan, "line_id").select(
        "line_id", "file_name", F.col("value").alias("raw_line")
    )


def read_headline_json(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON Lines files as raw headlines, numbered in file order. A malformed line fails the job.

    Use ``read_headline_lines`` and ``parse_headline_lines`` to quarantine malformed input instead.
    """
    scan = spark.read.json(
        require_input(spark, location, "the raw headline files"),
        _RECORD_FIELDS,
        mode="FAILFAST",
    )
    return add_row_ids_in_file_order(scan, ROW_ID).select(ROW_ID, *HEADLINE_FIELDS)


def parse_headline_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``status`` and the typed headline fields to the rest.

    A line is 'ok' if it is exactly one JSON object whose label, if any, is a 32-bit integer. Every other
    line is 'malformed' and gets null fields.
    """
    non_blank_lines = lines.filter(F.col("raw_line").rlike(r"[^ \t\r\n]"))
    parsed = non_blank_lines.select(
        "*",
        with_pushdown_barrier(_parse_with_sentinel(F.col("raw_line"))).alias("parsed"),
    )
    values = F.col("parsed.values")
    is_single_record = (
        F.col("parsed.error").isNull()
        & F.get(values, 0).isNotNull()
        & (F.get(values, 1)[TEXT] == _build_sentinel(F.col("raw_line")))
    )
    return parsed.select(
        *lines.columns,
        F.when(is_single_record, "ok").otherwise("malformed").alias("status"),
        *(
            F.when(is_single_record, F.get(values, 0)[name]).alias(name)
            for name in HEADLINE_FIELDS
        ),
    )


def select_valid_headlines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as raw headlines, using the line number as the row id."""
    return parsed_lines.filter(F.col("status") == "ok").select(
        F.col("line_id").alias(ROW_ID), *HEADLINE_FIELDS
    )


def select_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and source file name."""
    return parsed_lines.filter(F.col("status") == "malformed").select(
        "line_id", "file_name", "raw_line"
    )


def _parse_with_sentinel(line: Column) -> Column:
    """Parse a line as the first element of a JSON array, followed by a sentinel derived from its hash.

    ``from_json`` ignores trailing content after the first value. The sentinel is parsed as the second
    element only if the line contains exactly one complete value.
    """
    document = F.concat(
        F.lit('{"values": ['),
        line,
        F.lit(f', {{"{TEXT}": "'),
        _build_sentinel(line),
        F.lit('"}]}'),
    )
    return F.from_json(
        document,
        f"values array<struct<{_RECORD_FIELDS}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _build_sentinel(line: Column) -> Column:
    return F.xxhash64(line).cast("string")

"""The CSV dialect used for all reads and writes, and ingestion of raw comment files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.execution import join_group_columns, with_pushdown_barrier, materialize
from wryscope.operators.ranking import running_maximum, running_totals
from wryscope.sources.files import add_row_ids_in_file_order, require_input

# Quotes are escaped by doubling, and backslash and NUL are ordinary characters. The explicit line separator
# stops the reader from normalizing line breaks inside quoted fields.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

COMMENT_FIELDS = ("class", "id", "text")

# Possessive quantifiers keep matching linear and free of recursion, regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_ENDS_WITHIN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

LINES_PER_CHUNK = 1024
_LINES_PER_BUCKET = 65_536


def read_comment_files(
    spark: SparkSession, location: str, lines_per_part: int = LINES_PER_CHUNK
) -> DataFrame:
    """Read CSV files of any size as unparsed chunks for ``parse_comment_files``.

    Files are read in splits, line by line, and chunked at record boundaries about every ``lines_per_part`` lines.
    Each chunk is one row that starts with its file's header, and ``file_id`` increases in file and chunk order.
    Line endings are preserved, so LF and CRLF may be mixed.
    """
    scan = spark.read.text(
        require_input(spark, location, "the raw comment files"), lineSep="\n"
    )
    lines = add_row_ids_in_file_order(
        scan.withColumn("file", F.xxhash64("_metadata.file_path")), "line_id"
    )
    non_empty_by_file = lines.filter(~F.col("value").isin("", "\r")).groupBy("file")
    headers = non_empty_by_file.agg(
        F.min("line_id").alias("header_line"),
        F.min_by("value", "line_id").alias("header"),
    )
    annotated_lines = join_group_columns(
        join_group_columns(lines, headers.drop("header"), ["file"]),
        _find_record_starts(lines),
        ["file", "line_id"],
    )
    record_offset = F.greatest(F.col("record_start") - F.col("header_line"), F.lit(0))
    chunks = annotated_lines.groupBy(
        "file", "file_name", F.floor(record_offset / lines_per_part).alias("part")
    ).agg(
        F.min("line_id").alias("file_id"),
        F.sort_array(F.collect_list(F.struct("line_id", "value"))).alias("lines"),
    )
    csv_text = F.concat_ws(
        "\n", F.when(F.col("part") > 0, F.col("header")), "lines.value", F.lit("")
    )
    return materialize(
        join_group_columns(chunks, headers, ["file"]).select(
            "file_id", "file_name", csv_text.alias("csv_text")
        )
    )


def _find_record_starts(lines: DataFrame) -> DataFrame:
    """Map each line after a file's first record to its record's first line, without loading a whole file in one task.

    The quote state is whether a line ends inside a quoted field. Each line preserves it, toggles it, or resets it
    to a fixed value, so the state after any line follows from the last reset and the number of toggles since.
    """
    line_id = F.col("line_id")
    bucket = F.floor(F.col("line_id") / _LINES_PER_BUCKET)
    opens_quote, stays_quoted = (
        F.concat(F.lit(prefix), "value").rlike(_ENDS_WITHIN_QUOTES).cast("int")
        for prefix in ("", '"')
    )
    transitions = lines.select(
        "file", line_id, opens_quote.alias("opens"), stays_quoted.alias("stays")
    )
    transitions = materialize(
        transitions.withColumn("flips", (F.col("opens") > F.col("stays")).cast("int"))
    )
    toggle_count = F.col("running_flips")

    # The low bit is the reset state minus earlier toggles, mod 2. The line id above it makes the latest reset the maximum.
    encoded_reset = F.when(
        F.col("opens") == F.col("stays"),
        2 * line_id + (F.col("opens") + toggle_count) % 2,
    ).otherwise(0)
    resets = running_totals(
        transitions, ["file"], [line_id], ["flips"], bucket
    ).withColumn("setting", encoded_reset)
    quote_states = running_maximum(
        materialize(resets), ["file"], "line_id", "setting", bucket
    )

    next_record_start = F.when((F.col("setting") + toggle_count) % 2 == 0, line_id + 1)
    record_starts = materialize(
        quote_states.select(
            "file",
            (line_id + 1).alias("line_id"),
            next_record_start.alias("record_start"),
        )
    )
    return running_maximum(record_starts, ["file"], "line_id", "record_start", bucket)


def parse_comment_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files into records and validate them.

    ``status`` is 'ok' for a record with up to three fields and 'too_many_fields' for a longer one.
    A file that is empty or has an unexpected header produces a single 'bad_header' row.
    Only rejected rows keep their ``raw_text``. Empty and missing fields are null.
    """
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD), 0)
    expected_header = F.array(*map(F.lit, COMMENT_FIELDS))
    checked_files = files.select(
        "*", with_pushdown_barrier(records).alias("records")
    ).select(
        "*",
        with_pushdown_barrier(
            _split_fields(F.get("records", 0)).eqNullSafe(expected_header)
        ).alias("has_header"),
    )
    body = F.when(
        F.col("has_header"), F.slice("records", 2, F.size("records"))
    ).otherwise(F.array("csv_text"))
    raw_records = checked_files.select(
        "file_id",
        "file_name",
        "has_header",
        F.posexplode(body).alias("record_no", "raw_text"),
    )
    parsed = raw_records.select(
        "*",
        with_pushdown_barrier(
            F.when(F.col("has_header"), _split_fields(F.col("raw_text")))
        ).alias("fields"),
    )
    is_valid = F.col("has_header") & (F.size("fields") <= len(COMMENT_FIELDS))
    return parsed.select(
        "file_id",
        "file_name",
        "record_no",
        F.when(is_valid, "ok")
        .when(F.col("has_header"), "too_many_fields")
        .otherwise("bad_header")
        .alias("status"),
        *(
            F.when(is_valid, F.get("fields", index)).alias(name)
            for index, name in enumerate(COMMENT_FIELDS)
        ),
        F.when(~is_valid, F.col("raw_text")).alias("raw_text"),
    )


def _split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(
        fields, lambda value: F.when(~value.isin("", '""'), _unquote(value))
    )


def _unquote(value: Column) -> Column:
    inner = value.substr(F.lit(2), F.length(value) - 2)
    return F.when(
        value.startswith('"') & value.endswith('"'),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(value)

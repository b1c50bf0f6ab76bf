"""Readers and explicit schemas for the input tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from wryscope.functions.literals import array_literal
from wryscope.sources.files import require_input

SCHEMAS = {
    "news_headlines": "row_id bigint, headline string, is_sarcastic int, article_link string, published_at timestamp",
    "forum_comments": "row_id bigint, class string, id string, text string, posted_at timestamp",
    "headline_lines": "line_id bigint, file_name string, raw_line string",
    "comment_files": "file_id bigint, file_name string, csv_text string",
    "sentiment_lexicon": "term string, valence double, polarity double, modifier string",
    "stop_words": "term string",
    "forum_replies": "row_id bigint, text string",
    "sentiment_phrases": "term string, valence double, polarity double",
    "modifier_intensities": "term string, intensity double",
    "experiment_runs": "run_id bigint, study_id bigint, stage string, feature_set string, model string",
    "run_predictions": (
        "prediction_id bigint, run_id bigint, source string, fold int, is_sarcastic int, predicted int, "
        "score double, scored_at timestamp"
    ),
}


def get_table_location(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in the input directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the table ``name``. Missing columns are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        require_input(spark, location, f"the table {name}")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from the input directory."""
    return read_parquet(spark, get_table_location(folder, name), name)


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark ML's default English stop words as a ``stop_words`` table."""
    return spark.tvf.explode(
        array_literal(StopWordsRemover.loadDefaultStopWords("english"), "string")
    ).toDF("term")


def stream_parquet(
    spark: SparkSession, location: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet file or directory as a stream with the schema of the table ``name``."""
    parent, separator, basename = (
        require_input(spark, location, f"the table {name}").rstrip("/").rpartition("/")
    )
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    pattern = f"{parent}{separator}{{{basename}}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )

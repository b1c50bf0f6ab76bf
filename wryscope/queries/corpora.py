"""Queries that ingest, profile, clean and combine the corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import CLEANED, ROW_ID, STYLE_MEASURES
from wryscope.functions import text
from wryscope.operators import preparation, profiling
from wryscope.plans import corpora, ingest, workflows
from wryscope.queries.inputs import Inputs, new_workspace
from wryscope.sources.json_lines import HEADLINE_FIELDS


def ingest_headline_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw JSON lines into typed headlines, quarantining malformed lines."""
    lines = Inputs(spark, folder).texts("headline_lines")
    return ingest.ingest_headline_lines(lines, new_workspace(spark, "headline-ingest"))


def ingest_comment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV files into typed comments, quarantining invalid files and records."""
    files = Inputs(spark, folder).texts("comment_files")
    return ingest.ingest_comment_files(
        files, new_workspace(spark, "comment-ingest")
    ).drop(ROW_ID)


def inspect_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, null and duplicate counts, and class balance of the raw headlines."""
    return corpora.inspect_headlines(
        Inputs(spark, folder).table("news_headlines"),
        new_workspace(spark, "inspection"),
    )


def headline_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five raw headlines without truncation."""
    return profiling.preview_rows(Inputs(spark, folder).table("news_headlines")).select(
        ROW_ID, *HEADLINE_FIELDS
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, non-null count and null count of each column in both raw corpora."""
    inputs = Inputs(spark, folder)
    profiles = {
        name: profiling.profile_columns(inputs.table(name))
        for name in ("news_headlines", "forum_comments")
    }
    return preparation.union_with_tag(profiles, "table_name")


def _load_comments(spark: SparkSession, folder: str) -> DataFrame:
    return preparation.align_comment_schema(
        Inputs(spark, folder).texts("forum_comments")
    )


def expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the contractions in each comment."""
    comments = Inputs(spark, folder).texts("forum_comments")
    return comments.select(
        ROW_ID, text.expand_contractions(F.col("text")).alias("expanded")
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned text and its word count for each comment."""
    cleaned = preparation.with_cleaned_text(_load_comments(spark, folder))
    return cleaned.select(
        ROW_ID,
        F.col(CLEANED).alias("cleaned"),
        text.count_words(F.col(CLEANED)).alias("n_words"),
    )


def style_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six style measures for each comment."""
    return preparation.with_style(_load_comments(spark, folder)).select(
        ROW_ID, *STYLE_MEASURES
    )


def comment_style_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean style measures of sarcastic and normal comments before the length filter."""
    return profiling.style_by_class(
        preparation.with_style(
            preparation.filter_labelled(_load_comments(spark, folder))
        )
    )


def dedup_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate headlines, keeping the first row of each with its occurrence count and a label conflict flag."""
    return preparation.deduplicate_headlines_with_stats(
        Inputs(spark, folder).table("news_headlines").select(ROW_ID, *HEADLINE_FIELDS)
    )


def prepare_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the processed news corpus."""
    return corpora.prepare_headlines(
        Inputs(spark, folder).table("news_headlines"), new_workspace(spark, "news")
    )


def prepare_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the processed forum corpus."""
    return corpora.prepare_comments(
        Inputs(spark, folder).texts("forum_comments"), new_workspace(spark, "forum")
    )


def row_drop_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows dropped by each preparation rule, per corpus."""
    inputs = Inputs(spark, folder)
    return preparation.count_drops_by_reason(
        inputs.table("news_headlines"), inputs.texts("forum_comments")
    )


def combine_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Write both processed corpora, then union them into one randomly ordered corpus tagged by source."""
    inputs = Inputs(spark, folder)
    workspace = inputs.workspace_with(inputs.both_corpora(), "combined")
    return corpora.combine_corpora(corpora.both_corpora(workspace), workspace)


def corpus_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class and source balance of the combined corpus, with subtotals."""
    return profiling.class_and_source_balance(Inputs(spark, folder).combined())


def export_corpus_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined corpus as CSV files and read it back."""
    return corpora.export_csv(
        Inputs(spark, folder).combined(), new_workspace(spark, "export")
    )


def run_corpus_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six stages before modelling and return the input and output row counts of each."""
    inputs = Inputs(spark, folder)
    return workflows.run_corpus_stages(
        inputs.table("news_headlines"),
        inputs.texts("forum_comments"),
        inputs.table("sentiment_lexicon"),
        inputs.table("stop_words"),
        new_workspace(spark, "stages"),
    )


def merge_new_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new headlines from a raw batch into the stored news corpus and return the result."""
    return Inputs(spark, folder).archive_with_delivery().corpus.read()

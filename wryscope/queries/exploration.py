"""Exploratory queries on the corpora: style measures, text length, n-grams and outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import LABEL, SOURCE, STYLE_MEASURES
from wryscope.functions.terms import ngram_size
from wryscope.operators import ngrams, profiling, statistics
from wryscope.operators.preparation import filter_labelled
from wryscope.operators.rounding import round_float_columns
from wryscope.operators.scaling import style_shift_between_sources
from wryscope.plans import reports
from wryscope.queries.inputs import Inputs, materialize_labelled, new_workspace


def explore_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploratory report for the news corpus. Return the row count and mean style measures per class."""
    inputs = Inputs(spark, folder)
    headlines = materialize_labelled(inputs.news())
    return reports.explore_headlines(
        headlines, inputs.table("stop_words"), new_workspace(spark, "exploration")
    )


def word_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of headline word counts with 30 equal-width bins per class."""
    return reports.word_count_histogram(filter_labelled(Inputs(spark, folder).news()))


def char_count_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of headline length in characters per class."""
    return reports.char_count_box_plot(filter_labelled(Inputs(spark, folder).news()))


def style_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations among the label and the headline style measures."""
    return reports.style_correlations(filter_labelled(Inputs(spark, folder).news()))


def style_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each style measure's shift from news to forum, and its difference in class means per source."""
    return round_float_columns(
        style_shift_between_sources(filter_labelled(Inputs(spark, folder).combined()))
    )


def outlet_label_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure label leakage as the label purity of each publishing outlet."""
    return profiling.label_purity_by_outlet(
        filter_labelled(Inputs(spark, folder).news("article_link"))
    )


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occurrence count and document frequency of each unigram and bigram in the combined corpus."""
    counts = ngrams.count_terms(Inputs(spark, folder).combined(), "unigram_bigram")
    terms = counts.filter(F.col("term") != ngrams.DOC_COUNT_SENTINEL)
    return terms.select(
        "term", ngram_size(F.col("term")).alias("n_tokens"), "occurrences", "n_texts"
    )


def top_bigrams_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent headline bigrams per class, ignoring stop words."""
    inputs = Inputs(spark, folder)
    return ngrams.top_bigrams(
        filter_labelled(inputs.news()), inputs.table("stop_words"), [LABEL]
    )


def approx_style_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each style measure per source and class."""
    return statistics.sketch_quartiles(
        filter_labelled(Inputs(spark, folder).combined()),
        [SOURCE, LABEL],
        STYLE_MEASURES,
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts per source and overall."""
    return ngrams.sketch_distinct_terms(Inputs(spark, folder).combined())


def approx_frequent_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate counts for bigrams with a relative frequency of at least 0.1% within a source and class."""
    inputs = Inputs(spark, folder)
    return ngrams.sketch_frequent_bigrams(
        filter_labelled(inputs.combined()), inputs.table("stop_words"), [SOURCE, LABEL]
    )

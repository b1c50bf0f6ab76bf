"""Queries for vocabularies, TF-IDF weights, scaled style measures and feature vectors, all fitted on the headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import CLEANED, KEY, NEWS, ROW_ID, SOURCE
from wryscope.functions.terms import NGRAM_SIZES
from wryscope.models.features import vectorize_corpus, fit_feature_sets
from wryscope.operators.preparation import filter_labelled
from wryscope.operators.scaling import StyleScaler
from wryscope.operators.tfidf import Vocabulary, coverage, vocabulary_table
from wryscope.plans.archive import INITIAL_ORIGIN
from wryscope.queries.inputs import DELIVERY, Inputs, materialize_labelled


def _corpus_and_headlines(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = materialize_labelled(corpus)
    return labelled, labelled.filter(F.col(SOURCE) == NEWS)


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10,000 most frequent terms and their IDF for the unigram, bigram and combined vocabularies."""
    return vocabulary_table(filter_labelled(Inputs(spark, folder).news()), NGRAM_SIZES)


def refresh_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Add a new batch's term counts to the stored counts and return the updated unigram vocabulary."""
    archive = Inputs(spark, folder).archive_with_delivery()
    archive.refresh_vocabulary(INITIAL_ORIGIN)
    return archive.refresh_vocabulary(DELIVERY)


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L2-normalised, sublinear TF-IDF unigram weights for each headline."""
    headlines = materialize_labelled(Inputs(spark, folder).news())
    return (
        Vocabulary.fit(headlines, "unigram")
        .term_weights(headlines, ROW_ID)
        .drop("term_index")
    )


def tfidf_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights for the comments using the unigram and bigram vocabulary fitted on the headlines."""
    inputs = Inputs(spark, folder)
    return (
        Vocabulary.fit(filter_labelled(inputs.news()), "unigram_bigram")
        .term_weights(inputs.forum(), ROW_ID)
        .drop("tf")
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each source's text is covered by the headline vocabularies."""
    corpus, headlines = _corpus_and_headlines(Inputs(spark, folder).combined())
    return coverage(
        corpus,
        Vocabulary.from_table(vocabulary_table(headlines, NGRAM_SIZES), NGRAM_SIZES),
    )


def scale_style_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the style measures of both sources with a scaler fitted on the headlines."""
    corpus, headlines = _corpus_and_headlines(
        Inputs(spark, folder).combined().drop(CLEANED)
    )
    return corpus.select(*KEY, *StyleScaler.fit(headlines).columns())


def assemble_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the five sparse feature vectors for each text in both sources."""
    corpus, headlines = _corpus_and_headlines(Inputs(spark, folder).combined())
    return vectorize_corpus(corpus, fit_feature_sets(headlines).values(), *KEY)

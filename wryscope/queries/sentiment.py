"""Scoring sentiment and measuring how often sarcastic texts are misclassified as positive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import CLEANED, KEY, LABEL, ROW_ID, SOURCE, TEXT
from wryscope.execution import run_concurrently, materialize, stored
from wryscope.functions.style import length_bucket
from wryscope.operators import misreading
from wryscope.operators.idioms import score_with_idioms
from wryscope.operators.preparation import filter_labelled
from wryscope.operators.rounding import round_float_columns
from wryscope.operators.sentiment import score_polarity, score_sentiment
from wryscope.plans import reports
from wryscope.queries.inputs import Inputs, new_workspace


def _scores(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return score_sentiment(
        inputs.combined(), inputs.table("sentiment_lexicon"), [*KEY, *keep]
    )


def _extended_scores(
    inputs: Inputs, texts: DataFrame, *keep: str, text_column: str = TEXT
) -> DataFrame:
    optional_lexicons = map(
        inputs.optional_table, ("sentiment_phrases", "modifier_intensities")
    )
    return score_with_idioms(
        texts,
        inputs.table("sentiment_lexicon"),
        keep,
        *optional_lexicons,
        text_column=text_column,
    )


def compound_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's valence in [-1, 1], adjusting for capitals, boosters, negation, contrast and punctuation."""
    return _scores(spark, folder).select(
        *KEY, F.col("compound").alias("score"), F.col("compound_tone").alias("tone")
    )


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean word polarity of each text."""
    inputs = Inputs(spark, folder)
    scores = score_polarity(inputs.combined(), inputs.table("sentiment_lexicon"), KEY)
    return scores.select(
        *KEY,
        "n_matches",
        F.col("polarity").alias("score"),
        F.col("polarity_tone").alias("tone"),
    )


def idiom_aware_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both sentiment scores per text using the extended rules for idioms, emoji and negation phrases."""
    inputs = Inputs(spark, folder)
    return _extended_scores(inputs, inputs.combined(), *KEY)


def reply_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both sentiment scores per unlabelled forum reply using the extended rules. Null replies are neutral."""
    inputs = Inputs(spark, folder)
    return _extended_scores(
        inputs, inputs.texts("forum_replies"), ROW_ID, text_column="text"
    )


def idiom_aware_misleading_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of sarcastic texts scored positive under the extended rules, per source and scorer."""
    inputs = Inputs(spark, folder)
    scores = _extended_scores(inputs, inputs.combined(), *KEY, LABEL)
    return misreading.misleading_rates(scores, [SOURCE, "scorer"])


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sentiment report and return the share of sarcastic texts scored positive per source and scorer."""
    inputs = Inputs(spark, folder)
    texts = {
        source: corpus.select(ROW_ID, TEXT, LABEL)
        for source, corpus in inputs.available_corpora().items()
    }
    corpora = dict(
        zip(
            texts,
            run_concurrently(partial(stored, df) for df in texts.values()),
            strict=True,
        )
    )
    return reports.sentiment_report(
        corpora, inputs.table("sentiment_lexicon"), new_workspace(spark, "sentiment")
    )


def sentiment_control_rates(
    spark: SparkSession,
    folder: str,
    text_columns: Sequence[str] = (TEXT, CLEANED),
    targets: Sequence[int] = (0, 1),
) -> DataFrame:
    """Compute the positive sentiment rate per class on raw and cleaned text."""
    inputs = Inputs(spark, folder)
    keep = [*KEY, LABEL]
    texts = inputs.combined().unpivot(keep, list(text_columns), "text_column", "text")
    scores = score_sentiment(
        texts,
        inputs.table("sentiment_lexicon"),
        [*keep, "text_column"],
        text_column="text",
    )
    return misreading.positive_rates(scores, [SOURCE, "text_column", "scorer"], targets)


def sentiment_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute score count, mean, standard deviation, min, max and exact quartiles per source, scorer and class."""
    return round_float_columns(
        reports.score_summaries(filter_labelled(_scores(spark, folder, LABEL)))
    )


def sentiment_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a score histogram with 40 equal-width bins per source, scorer and class."""
    return reports.score_histograms(filter_labelled(_scores(spark, folder, LABEL)))


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the two scorers' sentiment labels per source and class."""
    return misreading.tone_agreement(filter_labelled(_scores(spark, folder, LABEL)))


def misleading_rate_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of sarcastic texts scored positive per power-of-two word count bucket."""
    bucket = length_bucket(F.col("word_count")).alias("min_words")
    return misreading.misleading_rates(
        _scores(spark, folder, LABEL, "word_count"), [SOURCE, "scorer", bucket]
    )


def positive_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the frequency of ten positive words in sarcastic and normal headlines."""
    return misreading.word_use_by_class(filter_labelled(Inputs(spark, folder).news()))


def most_deceiving_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten sarcastic texts with the highest compound score per source."""
    inputs = Inputs(spark, folder)
    texts = materialize(
        misreading.sarcastic(inputs.combined()).select(*KEY, TEXT, LABEL)
    )
    return misreading.most_deceiving(
        texts, score_sentiment(texts, inputs.table("sentiment_lexicon"), [*KEY, LABEL])
    )


def misleading_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each positive lexicon word, return text counts by class and the share of sarcastic ones scored positive."""
    inputs = Inputs(spark, folder)
    return misreading.misread_words(
        filter_labelled(inputs.combined()), inputs.table("sentiment_lexicon")
    )

"""Analysis of how often sentiment scorers misclassify sarcasm as positive, and which words are involved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import KEY, LABEL, ROW_ID, SOURCE, TEXT
from wryscope.execution import with_pushdown_barrier
from wryscope.functions.numbers import percent
from wryscope.functions.text import find_whole_words
from wryscope.operators.ranking import top_n_per_group
from wryscope.operators.sentiment import unpivot_scores, score_sentiment

# Positive words whose frequency is compared between the classes.
POSITIVE_WORDS = (
    "great",
    "amazing",
    "wonderful",
    "fantastic",
    "brilliant",
    "excellent",
    "perfect",
    "best",
    "incredible",
    "outstanding",
)


def sarcastic(df: DataFrame) -> DataFrame:
    """Return rows labelled as sarcastic."""
    return df.filter(F.col(LABEL) == 1)


def misleading_rates(scores: DataFrame, groups: Sequence[Column | str]) -> DataFrame:
    """Compute the percentage of sarcastic texts classified as positive. ``groups`` may include ``scorer``."""
    counts = (
        unpivot_scores(sarcastic(scores))
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n_sarcastic"),
            F.count_if(F.col("tone") == "positive").alias("n_positive"),
        )
    )
    return _with_misleading_rate(counts)


def positive_rates(
    scores: DataFrame, groups: Sequence[Column | str], targets: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute the percentage of each ``target`` class classified as positive. Normal texts serve as the baseline."""
    n_positive = F.count_if(F.col("tone") == "positive")
    return (
        unpivot_scores(scores.filter(F.col(LABEL).isin(*targets)))
        .groupBy(*groups, F.col(LABEL).alias("target"))
        .agg(F.count("*").alias("n"), n_positive.alias("n_positive"))
        .withColumn("positive_pct", percent(F.col("n_positive"), F.col("n")))
    )


def sarcasm_filter_impact(scores: DataFrame) -> DataFrame:
    """Measure the effect of suppressing positive tones on texts ``predicted`` as sarcastic, per source and scorer."""
    is_sarcastic = F.col(LABEL) == 1
    is_positive = F.col("tone") == "positive"
    is_flagged = F.col("predicted") == 1
    filters = {
        "n": F.lit(True),
        "n_sarcastic": is_sarcastic,
        "n_misread": is_positive & is_sarcastic,
        "n_caught": is_positive & is_sarcastic & is_flagged,
        "n_sincere": is_positive & ~is_sarcastic,
        "n_lost": is_positive & ~is_sarcastic & is_flagged,
    }
    counts = (
        unpivot_scores(scores)
        .groupBy(SOURCE, "scorer")
        .agg(*(F.count_if(filters[c]).alias(c) for c in filters))
    )
    error_counts = {
        "misleading_pct": F.col("n_misread"),
        "screened_pct": F.col("n_misread") - F.col("n_caught"),
    }
    return counts.withColumns(
        {
            name: percent(count, F.col("n_sarcastic"))
            for name, count in error_counts.items()
        }
    )


def merge_misleading_rates(rates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge the rates of disjoint sets of texts."""
    sums = (F.sum(name).alias(name) for name in ("n_sarcastic", "n_positive"))
    return _with_misleading_rate(rates.groupBy(*groups).agg(*sums))


def _with_misleading_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "misleading_pct", percent(F.col("n_positive"), F.col("n_sarcastic"))
    )


def tone_agreement(scores: DataFrame) -> DataFrame:
    """Cross-tabulate the two scorers' tones, with percentages within each source and class."""
    counts = scores.groupBy(SOURCE, LABEL, "compound_tone", "polarity_tone").agg(
        F.count("*").alias("n")
    )
    return counts.withColumn(
        "pct", percent(F.col("n"), F.sum("n").over(Window.partitionBy(SOURCE, LABEL)))
    )


def most_deceiving(corpus: DataFrame, scores: DataFrame, count: int = 10) -> DataFrame:
    """Return the sarcastic texts with the highest compound scores per source, breaking ties by lowest row id."""
    top_scores = top_n_per_group(
        sarcastic(scores), [SOURCE], [F.desc("compound"), ROW_ID], count
    )
    # Broadcast at most ``count`` rows per source to avoid shuffling the texts.
    with_text = (
        sarcastic(corpus).select(*KEY, TEXT).join(F.broadcast(top_scores), list(KEY))
    )
    return with_text.select(SOURCE, "rank", ROW_ID, TEXT, "compound", "polarity")


def word_use_by_class(
    corpus: DataFrame, words: tuple[str, ...] = POSITIVE_WORDS
) -> DataFrame:
    """Compute the percentage of raw texts in each class that contain each word, in a single pass."""
    matches = corpus.select(
        LABEL,
        with_pushdown_barrier(find_whole_words(F.col(TEXT), words)).alias("found"),
    )

    def doc_pct(word: str, label: int) -> Column:
        in_class = F.col(LABEL) == label
        return percent(
            F.count_if(in_class & F.array_contains("found", word)), F.count_if(in_class)
        )

    word_stats = (
        F.struct(
            F.lit(word).alias("word"),
            doc_pct(word, 1).alias("sarcastic_pct"),
            doc_pct(word, 0).alias("normal_pct"),
        )
        for word in words
    )
    return matches.agg(F.array(*word_stats).alias("shares")).select(F.inline("shares"))


def misread_words(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each source and positive lexicon word, count texts per class and sarcastic texts classified as positive."""
    positive_term = F.when(
        (F.col("valence") > 0) & F.col("modifier").isNull(), F.col("term")
    )
    is_sarcastic = F.col(LABEL) == 1
    counts = (
        score_sentiment(
            corpus, lexicon, [*KEY, LABEL], F.collect_set(positive_term).alias("praise")
        )
        .withColumn("term", F.explode("praise"))
        .groupBy(SOURCE, "term")
        .agg(
            F.count_if(F.col(LABEL) == 0).alias("n_normal"),
            F.count_if(is_sarcastic).alias("n_sarcastic"),
            F.count_if(is_sarcastic & (F.col("compound_tone") == "positive")).alias(
                "n_misread"
            ),
        )
    )
    return counts.withColumn(
        "misread_pct", percent(F.col("n_misread"), F.col("n_sarcastic"))
    )

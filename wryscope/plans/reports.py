"""Jobs that build the exploratory and sentiment reports from processed corpora.

They write chart data but do not render charts. Each job scans its corpus several times, so pass a
stored or materialised DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import KEY, LABEL, NEWS, SOURCE, STYLE_MEASURES
from wryscope.execution import run_concurrently, stored
from wryscope.functions.numbers import format_percent
from wryscope.operators import misreading, ngrams, profiling, statistics
from wryscope.operators.preparation import union_with_tag, filter_labelled
from wryscope.operators.rounding import round_float_columns
from wryscope.operators.sentiment import unpivot_scores, score_sentiment
from wryscope.sources.store import Workspace

WORD_COUNT_BINS = 30
SCORE_BINS = 40
SCORE_GROUPS = (SOURCE, "scorer", LABEL)


def word_count_histogram(headlines: DataFrame) -> DataFrame:
    """Compute a word count histogram for each class."""
    bins = statistics.histogram(headlines, [LABEL], "word_count", WORD_COUNT_BINS)
    return bins.select(LABEL, "bin", "lower_edge", "upper_edge", "n")


def char_count_box_plot(headlines: DataFrame) -> DataFrame:
    """Compute box plot statistics of the character count for each class."""
    return statistics.box_plot(headlines, [LABEL], "char_count")


def style_correlations(headlines: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the style measures and the label."""
    return round_float_columns(
        statistics.correlations(headlines, [LABEL, *STYLE_MEASURES])
    )


def explore_headlines(
    news: DataFrame, stop_words: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the exploratory tables for the news corpus. Return the row count and mean style measures per class."""
    headlines = filter_labelled(news)

    def summarize_style() -> DataFrame:
        class_stats = workspace.table("headline_style").replace(
            profiling.style_by_class(headlines)
        )
        balance = class_stats.select(
            "class_name", "n", format_percent(F.col("pct")).alias("pct")
        )
        workspace.report(
            "headline_style_by_class",
            class_stats.drop("n", "pct"),
            ["class_name"],
            decimals=2,
        )
        workspace.report("headline_class_balance", balance, ["class_name"])
        return class_stats

    style_stats, *_ = run_concurrently(
        [
            summarize_style,
            lambda: workspace.report(
                "word_count_histogram", word_count_histogram(headlines), [LABEL, "bin"]
            ),
            lambda: workspace.report(
                "char_count_boxplot", char_count_box_plot(headlines), [LABEL]
            ),
            lambda: workspace.report(
                "style_correlations",
                style_correlations(headlines),
                ["column_a", "column_b"],
            ),
            lambda: workspace.report(
                "top_bigrams_by_class",
                ngrams.top_bigrams(headlines, stop_words, [LABEL]),
                [LABEL, "rank"],
            ),
        ]
    )
    return style_stats


def score_summaries(scores: DataFrame) -> DataFrame:
    """Compute descriptive statistics of the scores for each source, scorer and class."""
    return statistics.describe(unpivot_scores(scores), SCORE_GROUPS, "score")


def score_histograms(scores: DataFrame) -> DataFrame:
    """Compute a score histogram for each source, scorer and class."""
    return statistics.histogram(
        unpivot_scores(scores), SCORE_GROUPS, "score", SCORE_BINS
    ).drop("lower_edge", "upper_edge")


def sentiment_report(
    corpora: Mapping[str, DataFrame], lexicon: DataFrame, workspace: Workspace
) -> DataFrame:
    """Score the corpora once and write the sentiment tables. Return the rates of sarcastic texts scored as positive."""
    corpus = filter_labelled(union_with_tag(corpora))
    scores = stored(score_sentiment(corpus, lexicon, [*KEY, LABEL]))

    def report_misleading_rates() -> DataFrame:
        rates = workspace.table("misleading_rates").replace(
            misreading.misleading_rates(scores, [SOURCE, "scorer"])
        )
        workspace.report("misleading_rates", rates, [SOURCE, "scorer"])
        return rates

    def report_top_misleading_texts(source: str) -> None:
        source_filter = F.col(SOURCE) == source
        texts = misreading.most_deceiving(
            corpus.filter(source_filter), scores.filter(source_filter)
        )
        workspace.report(f"most_deceiving_{source}", texts, ["rank"], decimals=3)

    news_scores = scores.filter(F.col(SOURCE) == NEWS)
    positive_word_freq = misreading.word_use_by_class(filter_labelled(corpora[NEWS]))
    misleading_rates, *_ = run_concurrently(
        [
            report_misleading_rates,
            *(partial(report_top_misleading_texts, source) for source in corpora),
            lambda: workspace.report(
                "sentiment_summaries", score_summaries(scores), SCORE_GROUPS, decimals=3
            ),
            lambda: workspace.report(
                "news_score_histograms",
                score_histograms(news_scores),
                [*SCORE_GROUPS, "bin"],
            ),
            lambda: workspace.report(
                "positive_word_frequency", positive_word_freq, ["word"], decimals=2
            ),
        ]
    )
    return misleading_rates

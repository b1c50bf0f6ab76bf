"""From raw headlines and comments to processed corpora with one common set of columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.columns import (
    CLEANED,
    CORPUS_COLUMNS,
    FORUM,
    LABEL,
    NEWS,
    ROW_ID,
    SOURCE,
    TEXT,
)
from wryscope.functions.labels import is_binary, annotation_to_label
from wryscope.functions.style import style_measures
from wryscope.functions.text import clean_text, has_min_clean_words, split_on_whitespace

# A text needs this many words after cleaning to stay in a corpus.
MIN_WORDS = 3

_FILTER_OUTCOMES = ("unlabelled", "blank", "short", "kept")


def keep_first(rows: DataFrame, key: str, order: str, *summaries: Column) -> DataFrame:
    """Of rows with equal ``key``, the one with the smallest ``order``, plus ``summaries`` of its group.

    This is an aggregation and not a window, so each task folds its own copies before the shuffle and a
    key that fills much of the table costs no more than any other.
    """
    others = [column for column in rows.columns if column not in (key, order)]
    firsts = [F.min_by(column, order).alias(column) for column in others]
    kept = rows.groupBy(key).agg(F.min(order).alias(order), *firsts, *summaries)
    return kept.select(*rows.columns, *kept.columns[len(rows.columns) :])


def deduplicate_headlines_with_stats(raw_headlines: DataFrame) -> DataFrame:
    """The first row of each headline, with its number of copies and whether their labels disagree."""
    label = F.col(LABEL)
    return keep_first(
        raw_headlines,
        TEXT,
        ROW_ID,
        F.count("*").alias("copies"),
        (F.bool_or(label.eqNullSafe(0)) & F.bool_or(label.eqNullSafe(1))).alias(
            "label_conflict"
        ),
    )


def align_comment_schema(raw_comments: DataFrame) -> DataFrame:
    """Raw comments under the column names of headlines; an unusable annotation gives a null label."""
    return raw_comments.withColumn(
        LABEL, annotation_to_label(F.col("class"))
    ).withColumnRenamed("text", TEXT)


def filter_labelled(corpus: DataFrame) -> DataFrame:
    """The rows that belong to one of the two classes."""
    return corpus.filter(is_binary(F.col(LABEL)))


# Building these expressions takes hundreds of calls into the JVM, so each is built only once.
@cache
def _cleaned_text() -> Column:
    return clean_text(F.col(TEXT))


@cache
def _style_measures() -> list[Column]:
    return style_measures(F.col(TEXT), F.col("_pieces"))


@cache
def is_long_enough() -> Column:
    """Whether the raw text cleans to enough words to be worth analysing; null for a null text."""
    return has_min_clean_words(F.col(TEXT), MIN_WORDS)


def with_cleaned_text(texts: DataFrame) -> DataFrame:
    """Add the cleaned form of the raw text."""
    return texts.withColumn(CLEANED, _cleaned_text())


def with_style(texts: DataFrame) -> DataFrame:
    """Add the six style measures of the raw text."""
    split = texts.withColumn("_pieces", split_on_whitespace(F.col(TEXT)))
    return split.select("*", *_style_measures()).drop("_pieces")


def process_texts(texts: DataFrame, *carried: str) -> DataFrame:
    """Drop what is too short, measure style and clean. ``carried`` names further columns to keep.

    The filter does not use the cleaned text, so an analysis that never reads that does not pay for it.
    """
    return with_cleaned_text(with_style(texts.filter(is_long_enough()))).select(
        *CORPUS_COLUMNS, *carried
    )


def deduplicate_headlines(raw_headlines: DataFrame, *carried: str) -> DataFrame:
    """The first row of each non-null headline, compared exactly."""
    present = raw_headlines.filter(F.col(TEXT).isNotNull()).select(
        ROW_ID, TEXT, LABEL, *carried
    )
    return keep_first(present, TEXT, ROW_ID)


def process_headlines(raw_headlines: DataFrame, *carried: str) -> DataFrame:
    """The processed news corpus. Copies go first, so each distinct headline is cleaned only once."""
    return process_texts(deduplicate_headlines(raw_headlines, *carried), *carried)


def process_comments(raw_comments: DataFrame, *carried: str) -> DataFrame:
    """The processed forum corpus. Unlabelled comments go; repeated ones all stay."""
    return process_texts(filter_labelled(align_comment_schema(raw_comments)), *carried)


def union_with_tag(corpora: Mapping[str, DataFrame], tag: str = SOURCE) -> DataFrame:
    """Stack named tables with equal columns, recording each row's table name in the column ``tag``."""
    layouts = {name: sorted(corpus.dtypes) for name, corpus in corpora.items()}
    if len({tuple(layout) for layout in layouts.values()}) > 1:
        listing = "; ".join(
            f"{name} has {', '.join(f'{column} {kind}' for column, kind in layout)}"
            for name, layout in layouts.items()
        )
        raise ValueError(f"Cannot combine tables whose columns differ: {listing}")
    tagged = (
        corpus.select(F.lit(name).alias(tag), "*") for name, corpus in corpora.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def count_drops_by_reason(
    raw_headlines: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Per corpus, how many raw rows each preparation rule drops; a row counts under the first that applies."""
    headlines = keep_first(
        raw_headlines.select(ROW_ID, TEXT), TEXT, ROW_ID, F.count("*").alias("copies")
    )
    candidates = union_with_tag(
        {
            NEWS: headlines.select(TEXT, "copies", F.lit(True).alias("annotated")),
            FORUM: align_comment_schema(raw_comments).select(
                TEXT,
                F.lit(1).cast("long").alias("copies"),
                F.col(LABEL).isNotNull().alias("annotated"),
            ),
        }
    )
    fate = (
        F.when(~F.col("annotated"), "unlabelled")
        .when(is_long_enough(), "kept")
        .when(has_min_clean_words(F.col(TEXT), 1), "short")
        .otherwise("blank")
    )
    counts = (
        candidates.withColumn("fate", fate)
        .groupBy(SOURCE)
        .agg(
            F.sum("copies").alias("n_raw"),
            F.sum(F.col("copies") - 1).alias("n_duplicate"),
            *(
                F.count_if(F.col("fate") == name).alias(f"n_{name}")
                for name in _FILTER_OUTCOMES
            ),
        )
    )
    sources = raw_headlines.sparkSession.tvf.explode(
        F.array(F.lit(NEWS), F.lit(FORUM))
    ).toDF(SOURCE)
    return sources.join(counts, SOURCE, "left").fillna(0)

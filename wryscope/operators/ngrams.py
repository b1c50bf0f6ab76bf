"""Exact and approximate unigram and bigram counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import ALL, CLEANED, ROW_ID, SOURCE
from wryscope.functions.terms import (
    extract_bigrams,
    ngram_size,
    extract_ngrams,
    tokenize,
)
from wryscope.operators.ranking import top_n_per_group

# Sentinel term, counted once per text, that cannot collide with a real term. It stores the corpus size
# in the term counts table and stays correct when the counts of two corpora are summed.
DOC_COUNT_SENTINEL = ""

# Stop word lists up to this size are inlined in the query plan as a hash set; longer ones use an anti join.
MAX_INLINE_STOP_WORDS = 2_000


def with_tokens(corpus: DataFrame) -> DataFrame:
    """Add the ``tokens`` of the cleaned text."""
    return corpus.withColumn("tokens", tokenize(F.col(CLEANED)))


def count_terms(
    corpus: DataFrame, ngram_type: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Count each term's ``occurrences`` and document frequency (``n_texts``), including ``DOC_COUNT_SENTINEL``.

    Sorting each text's terms makes duplicates adjacent, so both counts come from one partial aggregation
    without a per-text shuffle.
    """
    terms = F.sort_array(
        F.array_append(extract_ngrams(F.col("tokens"), ngram_type), DOC_COUNT_SENTINEL)
    )
    term_arrays = with_tokens(corpus).select(*groups, terms.alias("terms"))
    # The arrays are never empty. An outer explode stops Catalyst from recomputing each one to check that.
    exploded = term_arrays.select(
        "*", F.posexplode_outer("terms").alias("place", "term")
    )
    is_repeat = F.get("terms", F.col("place") - 1).eqNullSafe(F.col("term"))
    return (
        exploded.select(*groups, "term", is_repeat.alias("is_repeat"))
        .groupBy(*groups, "term")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.col("is_repeat")).alias("n_texts"),
        )
    )


def merge_term_counts(counts: DataFrame) -> DataFrame:
    """Merge the term counts of disjoint sets of texts into one row per term."""
    return counts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("n_texts").alias("n_texts")
    )


def content_bigrams(
    corpus: DataFrame, stop_words: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Remove stop words, then return one row per ``bigram`` with its position (``place``) in the text.

    ``groups`` and the row id together must uniquely identify a text.
    """
    texts = with_tokens(corpus).select(*groups, ROW_ID, "tokens")
    stop_terms = [
        row["term"]
        for row in stop_words.select("term").dropna().head(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(stop_terms) <= MAX_INLINE_STOP_WORDS:
        filtered = texts.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(stop_terms))
        )
        return filtered.select(
            *groups,
            ROW_ID,
            F.posexplode(extract_bigrams(F.col("tokens"))).alias("place", "bigram"),
        )

    words = texts.select(*groups, ROW_ID, F.posexplode("tokens").alias("place", "term"))
    next_term = F.lead("term").over(
        Window.partitionBy(*groups, ROW_ID).orderBy("place")
    )
    bigrams = words.join(stop_words, "term", "left_anti").withColumn(
        "bigram", F.concat("term", F.lit(" "), next_term)
    )
    return bigrams.filter(F.col("bigram").isNotNull()).select(
        *groups, ROW_ID, "place", "bigram"
    )


def top_bigrams(
    corpus: DataFrame, stop_words: DataFrame, groups: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the most frequent content bigrams per group, breaking ties by first occurrence in the input."""
    # Encode row id and position as one fixed-width number, since a struct would prevent hash aggregation.
    order_key = F.col(ROW_ID).cast("decimal(20, 0)") * (1 << 31) + F.col("place")
    counts = (
        content_bigrams(corpus, stop_words, groups)
        .groupBy(*groups, "bigram")
        .agg(F.count("*").alias("occurrences"), F.min(order_key).alias("first_seen"))
    )
    ranked = top_n_per_group(
        counts, groups, [F.desc("occurrences"), "first_seen"], count
    )
    return ranked.select(*groups, "rank", "bigram", "occurrences")


def sketch_frequent_bigrams(
    corpus: DataFrame, stop_words: DataFrame, groups: Sequence[str], one_in: int = 1_000
) -> DataFrame:
    """Estimate which content bigrams make up at least ``1 / one_in`` of a group's ``total``.

    The frequent-items sketch has an error below 25% of that threshold. Filtering at 75% of the threshold
    therefore includes every qualifying bigram and excludes all those below half the threshold.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("bigram"), F.lit(2 * one_in), F.lit(12 * one_in)
    )
    sketches = (
        content_bigrams(corpus, stop_words, groups)
        .groupBy(*groups)
        .agg(top_k.alias("frequent"), F.count("*").alias("total"))
    )
    estimates = sketches.select(
        *groups, F.inline("frequent").alias("bigram", "estimate"), "total"
    )
    return estimates.filter(F.col("estimate") >= 0.75 * F.col("total") / one_in)


def sketch_distinct_terms(corpus: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Compute exact totals and HyperLogLog distinct counts of unigrams and bigrams, per source and overall."""
    terms = with_tokens(corpus).select(
        SOURCE,
        F.explode(extract_ngrams(F.col("tokens"), "unigram_bigram")).alias("term"),
    )
    sketches = terms.groupBy(SOURCE, ngram_size(F.col("term")).alias("n_tokens")).agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_agg("term", log2_registers).alias("sketch"),
    )
    return (
        sketches.withColumn("slice", F.explode(F.array(SOURCE, F.lit(ALL))))
        .groupBy("slice", "n_tokens")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )

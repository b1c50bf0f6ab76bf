"""Lexicon-based sentiment scoring, implemented as a join between tokens and a lexicon table.

Both scores are computed in one pass. Each token row includes its neighbours, so all rules are column
expressions and each task pre-aggregates its texts before the only shuffle, which moves one narrow row per
text. Spark broadcasts the lexicon if it is below ``spark.sql.autoBroadcastJoinThreshold``; a larger one
uses a shuffle join, where adaptive query execution handles the skew from frequent words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.columns import TEXT
from wryscope.functions import sentiment as rules
from wryscope.functions.numbers import is_finite
from wryscope.functions.text import extract_raw_words
from wryscope.operators.rounding import STABLE_DECIMALS

SCORERS = ("compound", "polarity")

# Columns holding the terms one, two and three positions before a token.
PRECEDING = ("back1", "back2", "back3")


def score_sentiment(
    texts: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str],
    *also: Column,
    text_column: str = TEXT,
) -> DataFrame:
    """Score ``text_column`` with both scorers. The ``keep`` columns are retained and must uniquely identify a text.

    ``compound`` accounts for capitalisation, boosters, negation, contrast and punctuation; ``polarity`` is the
    unweighted mean over the ``n_matches`` tokens with a polarity. Each score gets a ``<scorer>_tone`` label.
    ``also`` adds extra aggregations over a text's matched tokens, which include the lexicon columns.
    """
    clean_lexicon = nullify_invalid_values(lexicon)
    tokens = tokenize_with_context(texts, keep, text_column).join(
        clean_lexicon, "term", "left"
    )
    matched = with_preceding_modifiers(
        filter_scoring_tokens(tokens, F.coalesce("valence", "polarity").isNotNull()),
        clean_lexicon,
    )
    return aggregate_token_scores(matched, keep, _valence(), F.col("polarity"), *also)


def score_polarity(
    texts: DataFrame, lexicon: DataFrame, keep: Sequence[str], text_column: str = TEXT
) -> DataFrame:
    """Compute only ``n_matches``, ``polarity`` and ``polarity_tone``, which do not depend on token context."""
    tokens = tokenize_with_context(texts, keep, text_column).join(
        nullify_invalid_values(lexicon), "term", "left"
    )
    scores = aggregate_token_scores(
        filter_scoring_tokens(tokens, F.col("polarity").isNotNull()),
        keep,
        F.lit(0.0),
        F.col("polarity"),
    )
    return scores.select(*keep, "n_matches", "polarity", "polarity_tone")


@cache
def _valence() -> Column:
    base_valence = F.when(F.col("modifier").isNull(), F.col("valence"))
    return rules.valence_in_context(
        base_valence,
        has_caps_emphasis(),
        [F.col(f"{lag_col}_modifier") for lag_col in PRECEDING],
    )


def nullify_invalid_values(lexicon: DataFrame) -> DataFrame:
    """Replace non-finite values and zero valences in the lexicon with null so the scorers ignore them."""
    valence = F.col("valence")
    polarity = F.col("polarity")
    return lexicon.select(
        "term",
        F.when(is_finite(valence) & (valence != 0), valence).alias("valence"),
        F.when(is_finite(polarity), polarity).alias("polarity"),
        "modifier",
    )


def tokenize_with_context(
    texts: DataFrame, keep: Sequence[str], text_column: str = TEXT
) -> DataFrame:
    """Return one row per token with its neighbours and text-level features. An empty text still yields one row."""
    text = F.coalesce(text_column, F.lit(""))
    position = F.col("place")
    tokenized = texts.select(
        *keep,
        rules.punctuation_emphasis(text).alias("emphasis"),
        extract_raw_words(text).alias("words"),
    )
    with_features = tokenized.withColumn(
        "terms", F.transform("words", rules.lexicon_term)
    ).withColumns(
        {
            "has_calm_word": F.exists("words", lambda word: ~rules.is_all_caps(word)),
            "but_place": F.nullif(F.array_position("terms", "but"), F.lit(0)) - 1,
        }
    )
    return (
        with_features.select("*", F.posexplode_outer("terms").alias("place", "term"))
        .withColumns(
            {
                "word": F.get("words", position),
                "ahead": F.get("terms", position + 1),
                **{
                    lag_col: F.get("terms", position - lag)
                    for lag, lag_col in enumerate(PRECEDING, start=1)
                },
            }
        )
        .withColumn(
            "preceding_words",
            F.array(*(F.get("words", position - lag) for lag in (1, 2, 3))),
        )
        .drop("words", "terms")
    )


def has_caps_emphasis() -> Column:
    """Check whether a token is in all caps while at least one other word in its text is not."""
    return F.col("has_calm_word") & rules.is_all_caps(F.col("word"))


def filter_scoring_tokens(tokens: DataFrame, has_value: Column) -> DataFrame:
    """Keep the tokens that affect a score, plus the first token of each text so that no text is dropped."""
    return tokens.filter(has_value | (F.coalesce("place", F.lit(0)) == 0))


def with_preceding_modifiers(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``back<n>_modifier`` columns with the modifier type of each preceding term, if any."""
    modifiers = lexicon.filter(F.col("modifier").isNotNull()).select("term", "modifier")
    for lag_col in PRECEDING:
        tokens = tokens.join(
            modifiers.toDF(lag_col, f"{lag_col}_modifier"), lag_col, "left"
        )
    return tokens


def aggregate_token_scores(
    tokens: DataFrame,
    keep: Sequence[str],
    valence: Column,
    polarity: Column,
    *also: Column,
) -> DataFrame:
    """Aggregate final token valences and polarities into scores and sentiment labels for each text."""
    weighted_valence = valence * rules.contrast_factor(
        F.col("place"), F.col("but_place")
    )
    # Rounding removes summation error, so that valences which cancel out give exactly zero.
    totals = tokens.groupBy(*keep).agg(
        F.coalesce(F.round(F.sum(weighted_valence), STABLE_DECIMALS), F.lit(0.0)).alias(
            "compound"
        ),
        F.coalesce(F.round(F.avg(polarity), STABLE_DECIMALS), F.lit(0.0)).alias(
            "polarity"
        ),
        F.count(polarity).alias("n_matches"),
        F.max("emphasis").alias("emphasis"),
        *also,
    )
    scores = totals.withColumn(
        "compound", rules.compound_score(F.col("compound"), F.col("emphasis"))
    ).drop("emphasis")
    return scores.withColumns(
        {
            "compound_tone": rules.classify_sentiment(
                F.col("compound"), inclusive=True
            ),
            "polarity_tone": rules.classify_sentiment(
                F.col("polarity"), inclusive=False
            ),
        }
    )


def unpivot_scores(scores: DataFrame) -> DataFrame:
    """Unpivot to one row per text and scorer, adding ``scorer``, ``score`` and ``tone``."""
    score_structs = (
        F.struct(
            F.lit(name).alias("scorer"),
            F.col(name).alias("score"),
            F.col(f"{name}_tone").alias("tone"),
        )
        for name in SCORERS
    )
    return scores.select("*", F.inline(F.array(*score_structs)))

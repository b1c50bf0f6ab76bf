"""Sentiment scoring with support for idioms, emoji and fixed negation phrases.

Extends ``score_sentiment`` with these rules:

* an idiom of any length, such as "not half bad", overrides the scores and modifiers of its individual words;
  overlaps resolve to the leftmost-longest match;
* an emoji is scored even when attached to a word, with or without a variation selector, and an unlisted sequence
  with a skin tone or a zero-width joiner is scored by its components;
* every word ending in "n't" negates, and so does "least", except in "at least" and "very least";
* "never so" and "never this" intensify, and "without doubt" does not negate;
* "kind of" and "sort of" dampen, and an all-caps booster or dampener adds emphasis;
* a negator with its own valence, such as "no", is scored unless the next word has a valence;
* polarity is scaled by a booster or dampener, reversed and halved by a negator, and amplified by '!'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.columns import TEXT
from wryscope.execution import stored
from wryscope.functions.numbers import is_finite
from wryscope.functions.sentiment import (
    DECAY_BY_DISTANCE,
    ALL_CAPS_BOOST,
    is_all_caps,
    lexicon_term,
    valence_in_context,
)
from wryscope.functions.text import extract_raw_words
from wryscope.operators import sentiment
from wryscope.operators.sentiment import PRECEDING

NEVER_SO_FACTOR = 1.25
POLARITY_INTENSITY = 1.3
POLARITY_NEGATION = -0.5
POLARITY_EXCLAMATION = 1.25

HEDGES = ("kind", "sort")
EMPHATIC_AFTER_NEVER = ("so", "this")
NON_NEGATING_BEFORE_LEAST = ("at", "very")

# Matches a pictograph, skin tone or zero-width joiner. Each becomes a token, so emoji sequences match as idioms.
_EMOJI_PART = r"([\p{So}\x{1F3FB}-\x{1F3FF}\x{200D}])"
_SCORE_COLUMNS = ("valence", "polarity")


def score_with_idioms(
    texts: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str],
    phrases: DataFrame | None = None,
    intensities: DataFrame | None = None,
    text_column: str = TEXT,
) -> DataFrame:
    """Score texts using the extended rules. Shared arguments and output columns match ``score_sentiment``.

    ``phrases`` provides additional idioms and emoji. ``intensities`` assigns individual scaling factors to degree
    words, and adds those missing from the lexicon as boosters or dampeners.
    """
    entries = _merge_lexicons(lexicon, phrases, intensities)
    annotated = _with_idioms(
        texts.select(*keep, _normalize_text(F.col(text_column)).alias("_text")),
        entries,
        keep,
    )
    extra_cols = [*keep, "contrast", *(f"{name}_idioms" for name in _SCORE_COLUMNS)]
    tokens = sentiment.tokenize_with_context(annotated, extra_cols, "_text").join(
        entries.drop("intensity"), "term", "left"
    )
    scoring_tokens = sentiment.filter_scoring_tokens(
        _apply_idioms(tokens), F.coalesce(*_SCORE_COLUMNS).isNotNull()
    )
    next_word_lookup = entries.select("term", *_SCORE_COLUMNS).toDF(
        "ahead", "ahead_valence", "ahead_polarity"
    )
    intensity_lookup = entries.filter(F.col("intensity").isNotNull()).select(
        F.col("term").alias("back1"), "intensity"
    )
    enriched = scoring_tokens.join(next_word_lookup, "ahead", "left").join(
        intensity_lookup, "back1", "left"
    )
    enriched = _adjust_modifiers_for_context(
        sentiment.with_preceding_modifiers(enriched, entries)
    )
    return sentiment.aggregate_token_scores(enriched, keep, _valence(), _polarity())


def _normalize_text(text: Column) -> Column:
    """Normalise apostrophes, drop variation selectors and pad emoji with spaces. Used for texts and lexicon terms."""
    return F.regexp_replace(
        F.translate(text, "’\ufe0f\ufe0e", "'"), _EMOJI_PART, " $1 "
    )


def _merge_lexicons(
    lexicon: DataFrame, phrases: DataFrame | None, intensities: DataFrame | None
) -> DataFrame:
    """Merge all lexicons into one row per normalised term, resolving duplicates with each column's maximum."""
    combined = (
        lexicon
        if phrases is None
        else lexicon.unionByName(phrases, allowMissingColumns=True)
    )
    entries = sentiment.nullify_invalid_values(combined).withColumn(
        "intensity", F.lit(None).cast("double")
    )
    intensity = F.col("intensity")
    if intensities is not None:
        valid_intensities = intensities.filter(
            is_finite(intensity) & (intensity > 0)
        ).select("term", "intensity")
        entries = entries.unionByName(valid_intensities, allowMissingColumns=True)
    term = F.array_join(extract_raw_words(_normalize_text(F.col("term"))), " ").alias(
        "term"
    )
    merged = entries.groupBy(term).agg(
        *(F.max(name).alias(name) for name in entries.columns[1:])
    )
    inferred_modifier = F.when(intensity > 1, "booster").when(intensity < 1, "dampener")
    return stored(
        merged.withColumn("modifier", F.coalesce("modifier", inferred_modifier))
    )


def _with_idioms(
    texts: DataFrame, entries: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Add each scorer's idiom matches and ``contrast``, the position of the first "but" outside a valence idiom."""
    words, pos = F.split("term", " "), F.col("place")
    idioms = entries.filter(F.size(words) > 1).select(
        F.get(words, 0).alias("term"), words.alias("words"), *_SCORE_COLUMNS
    )
    terms = F.transform(extract_raw_words(F.coalesce("_text", F.lit(""))), lexicon_term)
    tokens = texts.withColumn("terms", terms).select(
        "*", F.posexplode_outer("terms").alias("place", "term")
    )
    is_match = F.slice("terms", pos + 1, F.size("words")) == F.col("words")
    is_first = F.coalesce(pos, F.lit(0)) == 0
    is_but = F.col("term") == "but"
    match = F.struct(
        pos.alias("start"), (pos + F.size("words")).alias("end"), *_SCORE_COLUMNS
    )
    annotated = (
        tokens.join(idioms, "term", "left")
        .filter(is_first | is_but | (F.col("words").isNotNull() & is_match))
        .groupBy(*keep)
        .agg(
            F.first(F.when(is_first, F.col("_text")), ignorenulls=True).alias("_text"),
            F.sort_array(
                F.collect_list(F.when(F.col("words").isNotNull() & is_match, match))
            ).alias("matches"),
            F.collect_set(F.when(is_but, pos)).alias("buts"),
        )
        .withColumns(
            {
                f"{name}_idioms": _leftmost_longest_matches(name)
                for name in _SCORE_COLUMNS
            }
        )
    )
    return annotated.withColumn(
        "contrast",
        F.array_min(F.filter("buts", lambda idx: ~_in_idiom(idx, "valence"))),
    )


def _leftmost_longest_matches(score_col: str) -> Column:
    """Select the non-overlapping, leftmost-longest spans from the sorted ``matches`` with a non-null ``score_col``."""
    candidates = F.filter("matches", lambda match: match[score_col].isNotNull())

    def merge_match(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        last_replaced = F.array_append(F.slice(acc, 1, F.size(acc) - 1), match)
        on_overlap = F.when(match["start"] == last["start"], last_replaced).when(
            match["start"] < last["end"], acc
        )
        return on_overlap.otherwise(F.array_append(acc, match))

    return F.aggregate(
        candidates, F.slice(F.array_append(candidates, None), 1, 0), merge_match
    )


def _in_idiom(pos: Column, score_col: str) -> Column:
    return F.exists(
        f"{score_col}_idioms",
        lambda idiom: (idiom["start"] <= pos) & (pos < idiom["end"]),
    )


def _apply_idioms(tokens: DataFrame) -> DataFrame:
    """For each scorer, assign an idiom's score to its first token and null out the scores of its other tokens."""
    pos = F.col("place")
    is_hedge = F.col("term").isin(*HEDGES) & F.col("ahead").eqNullSafe("of")
    updates = {"but_place": F.col("contrast")}
    for name in _SCORE_COLUMNS:
        idiom_score = F.get(
            F.filter(f"{name}_idioms", lambda idiom: idiom["start"] == pos), 0
        )[name]
        updates[name] = F.when(_in_idiom(pos, name), idiom_score).when(
            ~is_hedge, F.col(name)
        )
        updates[f"{name}_modifier"] = F.when(~_in_idiom(pos, name), F.col("modifier"))
    return tokens.withColumns(updates)


def _preceding_modifiers(score_col: str) -> list[Column]:
    """Return the modifier types of the three preceding words, or null for a word inside an idiom."""
    return [
        F.when(
            ~_in_idiom(F.col("place") - distance, score_col),
            F.col(f"{lag_col}_modifier"),
        )
        for distance, lag_col in enumerate(PRECEDING, start=1)
    ]


def _adjust_modifiers_for_context(tokens: DataFrame) -> DataFrame:
    """Adjust each preceding word's modifier type based on its adjacent words."""
    null_string = F.lit(None).cast("string")
    words = [null_string, *map(F.col, PRECEDING), null_string]
    modifiers = {}
    for distance, lag_col in enumerate(PRECEDING, start=1):
        next_word, word, prev_word = words[distance - 1 : distance + 2]
        modifiers[f"{lag_col}_modifier"] = (
            F.when(
                (word == "never") & next_word.isin(*EMPHATIC_AFTER_NEVER), "emphatic"
            )
            .when(
                (word == "without")
                & F.array_contains(F.array(*words[:distance]), "doubt"),
                null_string,
            )
            .when((word == "of") & prev_word.isin(*HEDGES), "dampener")
            .when(word.endswith("n't"), "negator")
            .otherwise(F.col(f"{lag_col}_modifier"))
        )
    is_negating_least = (F.col("back1") == "least") & ~F.coalesce(
        "back2", F.lit("")
    ).isin(*NON_NEGATING_BEFORE_LEAST)
    modifiers["back1_modifier"] = F.when(is_negating_least, "negator").otherwise(
        modifiers["back1_modifier"]
    )
    return tokens.withColumns(modifiers)


def _valence() -> Column:
    modifiers = _preceding_modifiers("valence")
    is_standalone_negator = (F.col("valence_modifier") == "negator") & F.col(
        "ahead_valence"
    ).isNull()
    base = F.when(
        F.col("valence_modifier").isNull() | is_standalone_negator, F.col("valence")
    )
    emphasis_factor = F.when(
        F.array_contains(F.array(*modifiers), "emphatic"), NEVER_SO_FACTOR
    ).otherwise(1.0)
    caps_weight = sum(
        F.when(
            modifier.isin("booster", "dampener")
            & is_all_caps(F.col("preceding_words")[i]),
            decay,
        ).otherwise(0.0)
        for i, (modifier, decay) in enumerate(
            zip(modifiers, DECAY_BY_DISTANCE, strict=True)
        )
    )
    boosted = base + F.signum(base) * F.when(
        F.col("has_calm_word"), ALL_CAPS_BOOST * caps_weight
    ).otherwise(0.0)
    return (
        valence_in_context(boosted, sentiment.has_caps_emphasis(), modifiers)
        * emphasis_factor
    )


def _polarity() -> Column:
    back1_modifier, back2_modifier, _ = _preceding_modifiers("polarity")
    base = F.when(
        F.col("polarity_modifier").isNull() | F.col("ahead_polarity").isNull(),
        F.col("polarity"),
    )
    intensity = (
        F.when(
            back1_modifier == "booster",
            F.coalesce("intensity", F.lit(POLARITY_INTENSITY)),
        )
        .when(
            back1_modifier == "dampener",
            F.coalesce("intensity", F.lit(1 / POLARITY_INTENSITY)),
        )
        .otherwise(1.0)
    )
    # Negation scope extends across a degree word or a one-letter word: "not very good", "not a good plan".
    extends_negation = (intensity != 1.0) | (F.char_length("back1") == 1)
    is_negated = (back1_modifier == "negator") | (
        extends_negation & (back2_modifier == "negator")
    )
    modifier_factor = F.when(is_negated, POLARITY_NEGATION / intensity).otherwise(
        intensity
    )
    exclamation_factor = F.when(
        F.col("word").endswith("!"), POLARITY_EXCLAMATION
    ).otherwise(1.0)
    scaled = base * modifier_factor * exclamation_factor
    return F.when(F.abs(scaled) > 1, F.signum(scaled)).otherwise(scaled)

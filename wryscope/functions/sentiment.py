"""Token-level and text-level rules for the two lexicon-based sentiment scorers."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wryscope.functions.style import count_char

# Constants of the compound scorer, from Hutto and Gilbert, "A Parsimonious Rule-based Model for
# Sentiment Analysis of Social Media Text" (ICWSM 2014).
ALL_CAPS_BOOST = 0.733
MODIFIER_BOOST = 0.293
DECAY_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALIZATION_ALPHA = 15

SENTIMENT_THRESHOLD = 0.05


def lexicon_term(word: Column) -> Column:
    """Lowercase a word and strip surrounding punctuation. Short tokens are not stripped, to preserve emoticons."""
    stripped = F.btrim(word, F.lit(string.punctuation))
    is_plain = word.between("a", "z") & F.substring(word, -1, 1).between("a", "z")
    return F.lower(
        F.when(is_plain | (F.char_length(stripped) < 3), word).otherwise(stripped)
    )


def is_all_caps(word: Column) -> Column:
    """Check whether a word has at least one uppercase letter and no lowercase letters."""
    return word.rlike(r"\A(?=\P{IsUppercase}*+.)[^\p{IsLowercase}\p{Lt}]*+\z")


def valence_in_context(
    valence: Column, has_caps_emphasis: Column, modifiers: Sequence[Column]
) -> Column:
    """Adjust a token's valence for all-caps emphasis and the ``modifiers`` one, two and three tokens before it."""
    boost = F.when(has_caps_emphasis, ALL_CAPS_BOOST).otherwise(0.0)
    negation = F.lit(1.0)
    for modifier, decay in zip(modifiers, DECAY_BY_DISTANCE, strict=True):
        increment = MODIFIER_BOOST * decay
        boost += (
            F.when(modifier == "booster", increment)
            .when(modifier == "dampener", -increment)
            .otherwise(0.0)
        )
        negation *= F.when(modifier == "negator", NEGATION_FACTOR).otherwise(1.0)
    return (valence + F.signum(valence) * boost) * negation


def contrast_factor(position: Column, but_position: Column) -> Column:
    """Weight tokens after the first 'but' higher than those before it. ``but_position`` is null if there is none."""
    return (
        F.when(position < but_position, BEFORE_BUT)
        .when(position > but_position, AFTER_BUT)
        .otherwise(1.0)
    )


def punctuation_emphasis(text: Column) -> Column:
    """Return the increase in valence magnitude from exclamation marks and repeated question marks."""
    n_questions = count_char(text, "?")
    question_boost = (
        F.when(n_questions > 3, MANY_QUESTIONS_BOOST)
        .when(n_questions > 1, n_questions * QUESTION_BOOST)
        .otherwise(0.0)
    )
    return (
        F.least(count_char(text, "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
        + question_boost
    )


def compound_score(valence_sum: Column, emphasis: Column) -> Column:
    """Normalize a text's summed valence to [-1, 1]. Emphasis is not applied when the sum is zero."""
    adjusted_sum = valence_sum + F.signum(valence_sum) * emphasis
    return F.round(
        adjusted_sum / F.sqrt(adjusted_sum * adjusted_sum + NORMALIZATION_ALPHA), 4
    )


def classify_sentiment(score: Column, inclusive: bool) -> Column:
    """Classify a score as 'positive', 'negative' or 'neutral'. Scores at a threshold are polar if ``inclusive``."""
    is_polar = (
        F.abs(score) >= SENTIMENT_THRESHOLD
        if inclusive
        else F.abs(score) > SENTIMENT_THRESHOLD
    )
    return (
        F.when(~is_polar, "neutral").when(score > 0, "positive").otherwise("negative")
    )

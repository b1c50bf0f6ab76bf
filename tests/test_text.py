"""Test text functions against character-level Python reference implementations."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import make_df
from wryscope.columns import STYLE_MEASURES
from wryscope.functions.style import length_bucket
from wryscope.functions.terms import extract_ngrams, tokenize
from wryscope.functions.text import (
    CONTRACTIONS,
    clean_text,
    has_min_clean_words,
    expand_contractions,
)
from wryscope.operators.preparation import with_style

# Synthetic fragments, randomly concatenated to cover overlapping contractions and varied character classes.
FRAGMENTS = [
    *CONTRACTIONS,
    *(contraction.upper() for contraction in CONTRACTIONS),
    *"n't 's 'd ' ' ' ’ s t I ſ ı İ ΟΔΟΣ ß _ - ! ? \" 7 ٣ ² ½ Ⅻ 🙂 𝒜 漢 é".split(),
    *" " * 40,
    *"\t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u2028\u3000\u200b\u0301\x00",
]


def random_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7))) for _ in range(6_000)]


def reference_expand_contractions(text):
    for contraction, expansion in CONTRACTIONS.items():
        text = expansion.join(re.split(f"(?i){contraction}", text))
    return text


def reference_clean_text(text):
    def is_allowed(character):
        category = unicodedata.category(character)
        return (
            category[0] == "L"
            or category in ("Nl", "No")
            or character == "_"
            or character.isspace()
        )

    return " ".join(
        "".join(filter(is_allowed, reference_expand_contractions(text).lower())).split()
    )


@pytest.fixture(scope="module")
def texts(spark):
    contraction_cases = [
        "I'dn't",
        "you'dn't",
        "he'sn't",
        "it'she's",
        "don'that's",
        "'SHE'S'",
        "it'ſ",
        "İ'm",
    ]
    return make_df(
        spark,
        [
            (text,)
            for text in [*EDGE_CASE_TEXTS[1:], *contraction_cases, *random_texts()]
        ],
        "headline string",
    )


def apply_and_collect(df, column_fn):
    return df.select("headline", column_fn(F.col("headline"))).collect()


def test_contractions_are_expanded_sequentially(texts):
    for text, expanded in apply_and_collect(texts, expand_contractions):
        assert expanded == reference_expand_contractions(text)


def test_clean_text_keeps_only_words(texts):
    for text, cleaned in apply_and_collect(texts, clean_text):
        assert cleaned == reference_clean_text(text)


def test_clean_text_is_idempotent(texts):
    assert all(
        is_equal
        for _, is_equal in apply_and_collect(
            texts, lambda text: clean_text(clean_text(text)) == clean_text(text)
        )
    )


@pytest.mark.parametrize("words", [1, 3])
def test_has_min_clean_words_matches_cleaned_word_count(texts, words):
    for text, has_min_words in apply_and_collect(
        texts, lambda text: has_min_clean_words(text, words)
    ):
        assert has_min_words == (len(reference_clean_text(text).split()) >= words), text


def test_style_measures(texts):
    for text, *measures in (
        with_style(texts).select("headline", *STYLE_MEASURES).collect()
    ):
        words = text.split()
        punctuation_counts = [
            sum(character in group for character in text) for group in ("\"'", "!", "?")
        ]
        assert measures == [
            len(text),
            len(words),
            len("".join(words)) / max(len(words), 1),
            *punctuation_counts,
        ]


def test_text_functions_propagate_nulls(spark):
    null_df = with_style(make_df(spark, [(None,)], "headline string"))
    text = F.col("headline")
    derived_cols = [
        clean_text(text),
        expand_contractions(text),
        has_min_clean_words(text, 1),
    ]
    row = null_df.select(*STYLE_MEASURES, *derived_cols).first()
    assert set(row) == {None}


def test_ngrams_skip_single_character_tokens(spark):
    cleaned_df = make_df(
        spark, [("is a plan b",), ("a b",), ("word",)], "headline string"
    )
    results = apply_and_collect(
        cleaned_df, lambda text: extract_ngrams(tokenize(text), "unigram_bigram")
    )
    assert [terms for _, terms in results] == [["is", "plan", "is plan"], [], ["word"]]


def test_length_buckets_are_exact_powers_of_two(spark):
    counts_df = make_df(
        spark, [(count,) for count in (1, 3, 4, 7, 8, 2**29 - 1, 2**29)], "n bigint"
    )
    assert [
        row[0] for row in counts_df.select(length_bucket(F.col("n"))).collect()
    ] == [1, 2, 4, 4, 8, 2**28, 2**29]

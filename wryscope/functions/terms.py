"""Extract unigram and bigram arrays from cleaned text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vocabulary type -> n-gram sizes eligible for that vocabulary.
NGRAM_SIZES = {"unigram": (1,), "bigram": (2,), "unigram_bigram": (1, 2)}


def tokenize(cleaned_text: Column) -> Column:
    """Split cleaned text into tokens, keeping those with at least two code points."""
    return F.filter(F.split(cleaned_text, " "), lambda word: F.char_length(word) > 1)


def extract_bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )


def extract_ngrams(tokens: Column, vocab_type: str) -> Column:
    """Return all n-grams for the given vocabulary type, including duplicates."""
    return F.concat(
        *(
            tokens if size == 1 else extract_bigrams(tokens)
            for size in NGRAM_SIZES[vocab_type]
        )
    )


def ngram_size(term: Column) -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return F.when(term.contains(" "), 2).otherwise(1)

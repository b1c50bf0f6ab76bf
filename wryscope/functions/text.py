"""Text cleaning: contractions, case, digits, punctuation and whitespace."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wryscope.functions.literals import array_literal

# English contractions and their expansions, in replacement order.
CONTRACTIONS = {
    "ain't": "is not",
    "aren't": "are not",
    "can't": "cannot",
    "couldn't": "could not",
    "didn't": "did not",
    "doesn't": "does not",
    "don't": "do not",
    "hadn't": "had not",
    "hasn't": "has not",
    "haven't": "have not",
    "he's": "he is",
    "how's": "how is",
    "I'm": "I am",
    "I've": "I have",
    "I'll": "I will",
    "I'd": "I would",
    "isn't": "is not",
    "it's": "it is",
    "let's": "let us",
    "she's": "she is",
    "shouldn't": "should not",
    "that's": "that is",
    "there's": "there is",
    "they're": "they are",
    "they've": "they have",
    "wasn't": "was not",
    "we're": "we are",
    "we've": "we have",
    "weren't": "were not",
    "what's": "what is",
    "where's": "where is",
    "who's": "who is",
    "won't": "will not",
    "wouldn't": "would not",
    "you're": "you are",
    "you've": "you have",
    "you'll": "you will",
    "you'd": "you would",
}

# Regex character classes, without the brackets. Whitespace includes the four ASCII separator control characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_CHARACTER = r"\p{L}\p{N}_"

# Characters retained by cleaning: word characters other than decimal digits.
_ALLOWED_CHARS = r"\p{L}\p{Nl}\p{No}_"

# Both patterns check the most common ASCII characters first to avoid most Unicode table lookups.
_NONSTANDARD_SPACE_PATTERN = rf"[[^ -~]&&[{WHITE_SPACE}]]"
_CLEANUP_PATTERN = rf"([{ascii_lowercase} ]*[{_ALLOWED_CHARS}{WHITE_SPACE}]*)[^{_ALLOWED_CHARS}{WHITE_SPACE}]*"


def normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with an ASCII space."""
    return F.regexp_replace(text, _NONSTANDARD_SPACE_PATTERN, " ")


def split_on_whitespace(text: Column) -> Column:
    """Split text on each whitespace character. Consecutive whitespace produces empty strings."""
    return F.split(normalize_whitespace(text), " ")


def extract_raw_words(text: Column) -> Column:
    """Return the non-empty whitespace-delimited tokens, preserving punctuation."""
    return F.array_remove(split_on_whitespace(text), "")


def expand_contractions(text: Column) -> Column:
    """Expand contractions so that negations and verbs are preserved when punctuation is removed.

    Matching ignores case and word boundaries ("outlet's" becomes "outlet us") and requires a straight
    apostrophe. A single regex pass isolates the words containing an apostrophe, and only those are checked.
    """
    segments = F.regexp_extract_all(text, F.lit(r"[^']*[^\p{L}']|[\p{L}']+"), 0)
    expanded = F.transform(
        segments,
        lambda part: F.when(part.contains("'"), _expand_word(part)).otherwise(part),
    )
    return F.when(text.contains("'"), F.array_join(expanded, "")).otherwise(text)


def _expand_word(word: Column) -> Column:
    """Expand an exact match by map lookup. For a substring match, apply every replacement rule in order."""
    lookup = ",".join(
        f"{short.lower()}:{long}"
        for short, long in CONTRACTIONS.items()
        if not any(other in short for other in CONTRACTIONS if other != short)
    )
    rules = array_literal(
        [(f"(?iu){short}", long) for short, long in CONTRACTIONS.items()],
        "array<string>",
    )
    replaced = F.aggregate(
        rules, word, lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1])
    )
    has_match = word.rlike(f"(?iu)'..?(?<={'|'.join(CONTRACTIONS)})")
    return F.coalesce(
        F.try_element_at(F.str_to_map(F.lit(lookup)), F.lower(word)),
        F.when(has_match, replaced),
        word,
    )


def clean_text(text: Column) -> Column:
    """Expand contractions, lowercase the text, remove digits and punctuation, and collapse whitespace.

    Removed characters are not replaced with spaces, so "co-op" becomes "coop".
    """
    stripped = F.regexp_replace(
        F.lower(expand_contractions(text)), _CLEANUP_PATTERN, "$1"
    )
    return F.trim(F.regexp_replace(normalize_whitespace(stripped), "  +", " "))


def has_min_clean_words(text: Column, min_words: int) -> Column:
    """Check whether ``clean_text`` would leave at least ``min_words`` words, without running it.

    The regex stops as soon as it has matched enough words. Checking the raw text first is safe because
    expanding contractions never reduces the word count. Null text yields null.
    """
    pattern = rf"\A(?:[^{_ALLOWED_CHARS}]*+[^{WHITE_SPACE}]++){{{min_words}}}"
    return text.rlike(pattern) | expand_contractions(text).rlike(pattern)


def count_words(cleaned_text: Column) -> Column:
    """Count the words in cleaned text. Null text yields null."""
    return (
        F.when(cleaned_text == "", 0)
        .otherwise(F.array_size(F.split(cleaned_text, " ")))
        .cast("long")
    )


def find_whole_words(text: Column, words: tuple[str, ...]) -> Column:
    """Return all whole-word matches in the lowercased text. ``words`` must be lowercase."""
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    pattern = rf"(?<![{WORD_CHARACTER}])(?:{alternatives})(?![{WORD_CHARACTER}])"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)

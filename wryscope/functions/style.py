"""Writing style features computed from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wryscope.columns import STYLE_MEASURES


def count_char(text: Column, char: str) -> Column:
    """Count occurrences of the ASCII character ``char`` in the text."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))).cast(
        "long"
    )


def style_measures(text: Column, tokens: Column) -> list[Column]:
    """Return the six style columns for raw text and its ``split_on_whitespace`` tokens. Null text yields nulls."""
    word_count = F.array_size(F.array_remove(tokens, "")).cast("long")
    whitespace_count = F.array_size(tokens) - 1
    values = (
        F.char_length(text).cast("long"),
        word_count,
        (F.char_length(text) - whitespace_count) / F.greatest(word_count, F.lit(1)),
        count_char(text, '"') + count_char(text, "'"),
        count_char(text, "!"),
        count_char(text, "?"),
    )
    return [
        value.alias(name) for name, value in zip(STYLE_MEASURES, values, strict=True)
    ]


def length_bucket(word_count: Column) -> Column:
    """Round a positive word count down to a power of two."""
    return F.pow(F.lit(2), F.length(F.bin(word_count)) - 1).cast("long")

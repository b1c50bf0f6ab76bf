"""Compression-based quality rules: prose compresses predictably, repetitive text far more and noise hardly at all."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.execution import get_unused_column_name
from wryscope.llm.texts import hash_shingles, with_measures

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size over uncompressed size.
# Short texts compress less. The bounds allow for scripts with one to three bytes per character.
PROSE_COMPRESSION_BOUNDS = (
    (64, 0.35, 1.00),
    (256, 0.30, 0.98),
    (1024, 0.24, 0.76),
    (4096, 0.19, 0.70),
    (16384, 0.16, 0.65),
    (65536, 0.13, 0.60),
)

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_FRAME_OVERHEAD_BYTES = 9
_MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double, rejected_as string"
)


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and compression thresholds for filtering text.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated n-grams.
    Its Zstandard compression ratio must lie within ``bands``, which are interpolated over the log of its length.
    To catch low-quality sections within normal prose, chunks of ``chunk_bytes`` are checked against the same bands.
    Outlier chunks may make up at most ``max_odd_chunk_share`` of the bytes.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BOUNDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def limits(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted compression ratio for a text of ``n_bytes`` bytes."""
        lengths, min_ratios, max_ratios = zip(*self.bands, strict=True)
        log_length = math.log(max(n_bytes, 1))
        knots = [math.log(length) for length in lengths]
        return np.interp(log_length, knots, min_ratios), np.interp(
            log_length, knots, max_ratios
        )

    def assess(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        """Yield a tuple of quality metrics per text. The last element is the rejection reason, or None."""
        compressor = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        )
        full_chunk_limits = self.limits(self.chunk_bytes)

        def compute_ratio(data: bytes) -> float:
            return (
                (len(compressor.compress(data)) - _FRAME_OVERHEAD_BYTES) / len(data)
                if data
                else 1.0
            )

        def is_outlier(chunk: bytes) -> bool:
            min_ratio, max_ratio = (
                full_chunk_limits
                if len(chunk) == self.chunk_bytes
                else self.limits(len(chunk))
            )
            return not min_ratio <= compute_ratio(chunk) <= max_ratio

        for text in texts:
            n_words, *counts, n_repeat_words = _compute_base_counts(
                text, self.repeat_window
            )
            chunks = (
                text[start : start + self.chunk_bytes]
                for start in range(0, len(text), self.chunk_bytes)
            )
            outlier_share = sum(
                len(chunk) for chunk in chunks if is_outlier(chunk)
            ) / max(len(text), 1)
            text_ratio, (min_ratio, max_ratio) = compute_ratio(text), self.limits(
                len(text)
            )
            violations = {
                "too_short": n_words < self.min_words,
                "repeated_words": 100 * n_repeat_words
                > self.max_repeat_percent * n_words,
                "repetitive": text_ratio < min_ratio,
                "incompressible": text_ratio > max_ratio,
                "odd_chunks": outlier_share > self.max_odd_chunk_share,
            }
            base_failed = violations["too_short"] or violations["repeated_words"]
            reason = next(
                (rule for rule, violated in violations.items() if violated), None
            )
            yield n_words, *counts, n_repeat_words, base_failed, reason is None, text_ratio, outlier_share, reason


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each row's full ``text``, a ``kept`` flag and the first rule it violates.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in n-grams that occur more
    than once. ``base_failed`` reflects only the word-based rules. Null and empty texts have zero counts and are
    rejected as too short. Rows, including duplicates, are processed independently without a shuffle. Existing
    columns with these names are replaced.
    """
    return with_measures(documents, _MEASURES_SCHEMA, rules.assess)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``. Input columns are unchanged, even if named like a metric."""
    reason_col = get_unused_column_name(documents, "fault")
    assessed_df = with_measures(
        documents,
        f"{reason_col} string",
        lambda texts: (row[-1:] for row in rules.assess(texts)),
    )
    return assessed_df.filter(F.col(reason_col).isNull()).drop(reason_col)


def _compute_base_counts(
    text: bytes, ngram_size: int
) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words, ngram_size),
    )


def _count_words_in_repeated_ngrams(words: Sequence[bytes], ngram_size: int) -> int:
    hashes = hash_shingles(words, ngram_size)
    sorted_hashes = np.sort(hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated_hashes):
        return 0
    starts = np.flatnonzero(
        repeated_hashes.take(repeated_hashes.searchsorted(hashes), mode="clip")
        == hashes
    )
    return int(np.minimum(np.diff(starts), ngram_size).sum()) + ngram_size

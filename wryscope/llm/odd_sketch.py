"""MinHash LSH bands and odd sketches of word shingles (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two texts cancel out in the XOR of their bitmaps,
so the Hamming distance estimates how many samples differ. The estimate is most precise for very similar texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from statistics import NormalDist

import numpy as np
import xxhash

from wryscope.llm.texts import splitmix64, hash_shingles

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class OddSketcher:
    """Similarity settings and sketch computation for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text forms a single shingle. Two sets match if their Jaccard similarity is at least ``threshold``. ``miss_rate``
    is the false negative rate of LSH banding for a pair exactly at the threshold, and approximately that of the
    sketch filter. More similar pairs are missed less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    bits: int = 1024
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.bits % 64:
            raise ValueError(
                "Give at least one word, a threshold above 0 and up to 1, and bits in multiples of 64."
            )
        if self._chance_of_no_band(1) > self.miss_rate:
            raise ValueError(
                "These samples are too few to reach the miss rate at this threshold."
            )

    @cached_property
    def band_width(self) -> int:
        """The largest number of samples per band that meets ``miss_rate``. Wider bands give fewer false positives."""
        return max(
            width
            for width in range(1, self.samples + 1)
            if self._chance_of_no_band(width) <= self.miss_rate
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """The largest Hamming distance whose similarity estimate is within sampling error of the threshold."""
        symmetric_diff_size = 2 * self.samples * (1 - self.threshold)
        load = 4 * symmetric_diff_size / self.bits
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        collision_variance = (
            self.bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        margin = -NormalDist().inv_cdf(self.miss_rate / 10) * math.sqrt(
            sampling_variance + collision_variance
        )
        return max(
            distance
            for distance in range(self.bits + 1)
            if self.estimate(distance) >= self.threshold - margin
        )

    def estimate(self, hamming_distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two odd sketches."""
        if 2 * hamming_distance >= self.bits:
            return 0.0
        return max(
            0.0,
            1
            + self.bits
            / (4 * self.samples)
            * math.log1p(-2 * hamming_distance / self.bits),
        )

    def is_similar(self, overlap, total_size):
        """Apply the exact Jaccard test, given the intersection size and the sum of set sizes as numbers or columns."""
        numerator, denominator = self._threshold_ratio
        return overlap * denominator >= (total_size - overlap) * numerator

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set as sorted 64-bit hashes. They are signed so that they stay sorted in a Spark array."""
        words = text.lower().split()
        hashes = np.sort(
            hash_shingles(words, min(self.shingle_words, len(words)) or 1).view(
                np.int64
            )
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def fingerprints(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        """Yield each text's shingle count, both halves of a 128-bit digest of its shingle set, and its band keys."""
        shingle_sets = [self.shingles(text) for text in texts]
        for shingles, bands in zip(
            shingle_sets, self._bands(self._samples(shingle_sets)), strict=True
        ):
            yield len(shingles), *np.frombuffer(
                xxhash.xxh3_128_digest(shingles), np.int64
            ), bands

    def sketches(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        """Return each text's band keys, odd sketch (packed into 64-bit words) and shingle set."""
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = self._samples(shingle_sets)
        return zip(
            self._bands(signatures),
            self._parities(signatures),
            shingle_sets,
            strict=True,
        )

    @cached_property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _chance_of_no_band(self, width: int) -> float:
        return (1 - self.threshold**width) ** (self.samples // width)

    def _samples(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each minimum together with its sample index.

        Each odd multiplier defines a permutation of the odd 32-bit integers.
        """
        salts = np.arange(1, self.samples + 1, dtype=np.uint64) << 32
        multipliers = splitmix64(salts + self.seed).astype(np.uint32) | 1
        minima = np.full((len(shingle_sets), self.samples), 0xFFFFFFFF, np.uint32)
        for set_minima, shingles in zip(minima, shingle_sets, strict=True):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        return splitmix64(salts + minima)

    def _bands(self, signatures: np.ndarray) -> np.ndarray:
        n_used = self.samples - self.samples % self.band_width
        return (
            signatures[:, :n_used]
            .reshape(len(signatures), -1, self.band_width)
            .sum(axis=2)
            .view(np.int64)
        )

    def _parities(self, signatures: np.ndarray) -> np.ndarray:
        bit_indices = (signatures % self.bits).astype(np.int64) + self.bits * np.arange(
            len(signatures)
        )[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * self.bits
        )
        return np.packbits(flip_counts & 1).view(np.int64).reshape(len(signatures), -1)

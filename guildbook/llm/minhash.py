"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit minwise hashing", WWW 2010)."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from guildbook.llm.arrays import (
    GOLDEN_GAMMA,
    matrix_to_list_array,
    run_starts,
    mix64,
    to_struct_array,
)
from guildbook.llm.frames import Columns
from guildbook.llm.words import NON_BLANK, TokenizedTexts

SIGNATURE_SCHEMA = """n_shingles bigint, shingle_set struct<high bigint, low bigint>,
    bands array<bigint>, sketch array<bigint>"""
_MAX_BAND_SIZE = 8


class MinHasher:
    """Computes MinHash signatures and compares texts against a Jaccard similarity threshold.

    The LSH bands and the estimate cutoff are each chosen to give a false negative rate of at most
    ``miss_rate`` for pairs exactly at ``threshold``. The rate is much lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int,
        threshold: float,
        bits: int,
        miss_rate: float,
        seed: int,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "shingle_words must be positive; threshold and miss_rate are shares"
            )
        if bits not in (1, 2, 4, 8):
            raise ValueError(f"bits must be 1, 2, 4 or 8, not {bits}")
        self.shingle_words = shingle_words
        self.bits = bits
        self.threshold = Fraction(str(threshold))
        capped_threshold = min(threshold, 0.99)
        # Use the longest band with a collision probability of at least 25% at the threshold.
        self.band_length = max(
            1, min(int(math.log(0.25, capped_threshold)), _MAX_BAND_SIZE)
        )
        self.n_bands = math.ceil(
            math.log(miss_rate, 1 - capped_threshold**self.band_length)
        )
        self.n_minima = self.n_bands * self.band_length
        random_values = mix64(
            np.arange(self.n_minima, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
        )
        self.multipliers = random_values.astype(np.uint32) | np.uint32(1)
        self.least_estimate = self._corrected(
            self._fewest_agreements(capped_threshold, miss_rate)
        )

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

        A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
        """
        words = TokenizedTexts.of(texts, NON_BLANK)
        hashes = words.hashes()
        remaining = words.remaining()
        shingles = hashes.copy()
        for offset in range(1, min(self.shingle_words, len(words))):
            extended = shingles[:-offset] * GOLDEN_GAMMA + hashes[offset:]
            np.copyto(shingles[:-offset], extended, where=remaining[:-offset] > offset)
        is_valid = remaining >= self.shingle_words
        is_valid[words.bounds[:-1][words.counts > 0]] = True
        shingles = mix64(shingles[is_valid])
        bounds = np.searchsorted(np.flatnonzero(is_valid), words.bounds)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[bounds[:-1][words.counts > 0]] = True
        return shingles[is_first], np.searchsorted(np.flatnonzero(is_first), bounds)

    def sign(self, texts: pa.Array) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns. Only ``n_shingles`` is valid for empty sets."""
        shingles, bounds = self.shingle_sets(texts)
        sizes = np.diff(bounds)
        minima = self._minima(shingles, bounds)
        bands = minima.reshape(len(texts), self.n_bands, self.band_length).sum(axis=2)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(np.uint64(0), np.cumsum(values))[bounds]).view(
                np.int64
            )

        return {
            "n_shingles": sizes,
            "shingle_set": to_struct_array(
                high=sum_per_text(shingles), low=sum_per_text(mix64(shingles))
            ),
            "bands": matrix_to_list_array(bands.view(np.int64)),
            "sketch": matrix_to_list_array(self._pack(minima).view(np.int64)),
        }

    def estimates(self, sketches: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities for a small batch of sketches."""
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
        mismatches = np.zeros((len(sketches), len(sketches)), np.int32)
        for column in sketches.view(np.uint64).T:
            diff_bits = column[:, None] ^ column
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> np.uint64(1 << step)
            mismatches += np.bitwise_count(diff_bits & low_bit_mask)
        return self._corrected(self.n_minima - mismatches)

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two non-empty sets' exact Jaccard similarity meets the threshold."""
        intersection = int(
            np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
        )
        union = len(a) + len(b) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's minimum per permutation, rehashed so its low bits are unbiased."""
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        values = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        minima = np.zeros((len(bounds) - 1, self.n_minima), np.uint64)
        for index, multiplier in enumerate(self.multipliers):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, index] = np.minimum.reduceat(permuted, starts)
        return mix64(
            minima | np.arange(self.n_minima, dtype=np.uint64) << np.uint64(32)
        )

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        per_word = 64 // self.bits
        low_bits = minima & np.uint64((1 << self.bits) - 1)
        low_bits = np.pad(low_bits, ((0, 0), (0, -self.n_minima % per_word))).reshape(
            len(low_bits), -1, per_word
        )
        return (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        """Estimate similarity from a match count, correcting for random b-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.n_minima - collision_prob) / (1 - collision_prob)

    def _fewest_agreements(self, similarity: float, miss_rate: float) -> int:
        """Return the ``miss_rate`` quantile of the binomial match count at this similarity."""
        match_prob = similarity + (1 - similarity) * 0.5**self.bits
        pmf = np.ones(1)
        for _ in range(self.n_minima):
            pmf = np.convolve(pmf, [1 - match_prob, match_prob])
        return int(np.searchsorted(np.cumsum(pmf), miss_rate))

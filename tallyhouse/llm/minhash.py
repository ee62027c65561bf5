"""Word shingling, MinHash signatures and BayesLSH candidate filtering for Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.words import extend_hashes, split_words

# Signatures store 16 bits per MinHash value, so random collisions add only 1 in 65,536 to the match rate.
NUM_PERMUTATIONS = 128
_PERMUTATIONS_PER_STEP = 32
_MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
).astype(np.uint32)


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of words per shingle position, and the offsets of each text's shingles.

    A non-empty text shorter than ``width`` words produces a single zero-padded shingle.
    """
    lengths = np.diff(offsets)
    text_indices = offsets_to_segment_ids(offsets)
    padded = np.zeros(len(words) + width * len(lengths), words.dtype)
    padded[np.arange(len(words)) + width * text_indices] = words
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(
        offsets[:-1] + width * np.arange(len(lengths)), shingle_counts
    )
    return [padded[shift:][starts] for shift in range(width)], lengths_to_offsets(
        shingle_counts
    )


def compute_signatures(texts: pa.Array, width: int) -> np.ndarray:
    """Return a MinHash signature of ``NUM_PERMUTATIONS`` values per text. Texts without words get all zeros."""
    tokens = split_words(texts)
    (hashes, *remaining_words), offsets = _shingle_words(
        tokens.hashes(), tokens.bounds, width
    )
    for words in remaining_words:
        hashes = extend_hashes(hashes, words)
    # Force values to be odd: multiplying by an odd multiplier permutes them and never produces 0.
    values = (hashes >> 32).astype(np.uint32) | 1
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint64)
    permutation_minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in _MULTIPLIERS
    ]
    min_hashes[has_words] = np.transpose(permutation_minima)
    return splitmix64(min_hashes).astype(np.uint16)


def exact_shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's set of shingle ids and the total number of distinct shingles.

    Ids come from dictionary-encoding the words rather than hashing them, so they never collide.
    """
    tokens = split_words(texts)
    word_ids = (
        tokens.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    (shingle_ids, *remaining_words), offsets = _shingle_words(
        word_ids, tokens.bounds, width
    )
    word_bits = int(word_ids.max(initial=0)).bit_length()
    for word_ids in remaining_words:
        if int(shingle_ids.max(initial=0)).bit_length() + word_bits > 63:
            shingle_ids, _ = pd.factorize(shingle_ids)
        shingle_ids = shingle_ids << word_bits | word_ids
    shingle_ids, distinct_shingles = pd.factorize(shingle_ids)
    text_shingle_keys = pd.unique(offsets_to_segment_ids(offsets) << 32 | shingle_ids)
    return np.split(
        text_shingle_keys & 0xFFFFFFFF,
        np.searchsorted(text_shingle_keys >> 32, np.arange(1, len(texts))),
    ), len(distinct_shingles)


def posterior_tail_probability(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, given a uniform prior.

    The posterior is Beta(num_matches + 1, num_compared - num_matches + 1), whose upper tail is a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


@dataclass(frozen=True)
class BayesLSHFilter:
    """Select the signature pairs to verify exactly (Satuluri and Parthasarathy, "Bayesian LSH", 2012)."""

    threshold: float
    tolerance: float

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band size and number of bands.

        Uses the largest band size, then the fewest bands, that keep the false negative rate at the threshold
        within the tolerance.
        """
        for band_size in (4, 2, 1):
            for num_bands in range(1, NUM_PERMUTATIONS // band_size + 1):
                if (1 - self.threshold**band_size) ** num_bands <= self.tolerance:
                    return band_size, num_bands
        raise ValueError(
            f"{NUM_PERMUTATIONS} MinHash values cannot meet this tolerance at so low a threshold."
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count after each 32-value step for the posterior tail to reach ``tolerance``."""
        return [
            (
                next(
                    m
                    for m in range(num_compared + 1)
                    if posterior_tail_probability(self.threshold, m, num_compared)
                    >= self.tolerance
                )
                if self.threshold < 1
                else num_compared
            )
            for num_compared in range(
                _PERMUTATIONS_PER_STEP, NUM_PERMUTATIONS + 1, _PERMUTATIONS_PER_STEP
            )
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare rows ``left`` and ``right`` of ``signatures`` incrementally, pruning pairs with too few matches."""
        match_counts = np.zeros(len(left), np.uint8)
        for step_values, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            is_equal = step_values.take(left, axis=0) == step_values.take(right, axis=0)
            match_counts += np.bitwise_count(np.packbits(is_equal).view(np.uint32))
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the first matching band of each pair, which must match in at least one band.

        Pairs are verified only in that band, which deduplicates candidates across bands.
        """
        band_size, num_bands = self.banding
        band_keys = signatures.view(f"u{band_size * signatures.itemsize}")[
            :, :num_bands
        ]
        return (band_keys.take(left, axis=0) == band_keys.take(right, axis=0)).argmax(
            axis=1
        )

"""Binary fuse filters (Graf and Lemire, 2022): static approximate membership at about nine bits per key.

Each key hashes to three slots in consecutive segments of an array, which is filled so that the XOR of the
three equals the key's fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import splitmix64

_MAX_ATTEMPTS = 100


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that are the only occupant of a slot. Return each round's keys and those slots."""
    keys = np.arange(slots.shape[1])
    counts = np.bincount(slots.ravel(), minlength=size)
    key_sums = np.zeros(size, np.int64)
    np.add.at(key_sums, slots.ravel(), np.tile(keys, 3))
    rounds = []
    singleton_slots = np.flatnonzero(counts == 1)
    while len(singleton_slots):
        keys, first_indices = np.unique(key_sums[singleton_slots], return_index=True)
        rounds.append((keys, singleton_slots[first_indices]))
        freed_slots = slots[:, keys].ravel()
        np.subtract.at(counts, freed_slots, 1)
        np.subtract.at(key_sums, freed_slots, np.tile(keys, 3))
        singleton_slots = freed_slots[counts[freed_slots] == 1]
    return rounds


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter over 64-bit integers. Its three fields are all that needs to be serialised."""

    seed: int
    segment_length: int
    fingerprints: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, which may be empty or contain duplicates."""
        keys = np.unique(keys)
        # Sizing formulas from the paper, for arity 3.
        log_count = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_count / math.log(3.33) + 2.25), 16)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_count)
        size = max(math.ceil(capacity / segment_length), 3) * segment_length
        for seed in range(_MAX_ATTEMPTS):
            slots, key_fingerprints = cls(seed, segment_length, bytes(size))._locate(
                keys
            )
            rounds, fingerprints = _peel(slots, size), np.zeros(size, np.uint8)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                for peeled, singleton_slots in reversed(rounds):
                    fingerprints[singleton_slots] = key_fingerprints[
                        peeled
                    ] ^ np.bitwise_xor.reduce(fingerprints[slots[:, peeled]])
                return cls(seed, segment_length, fingerprints.tobytes())
            size += segment_length
        raise RuntimeError(
            f"No filter was found for {len(keys)} keys in {_MAX_ATTEMPTS} attempts."
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each key."""
        hashes = splitmix64(splitmix64(keys.view(np.uint64)) + self.seed)
        length = self.segment_length
        first = (hashes >> 32) * (len(self.fingerprints) - 2 * length) >> 32
        second = (first + length) ^ (hashes >> 16 & length - 1)
        third = (first + 2 * length) ^ (hashes & length - 1)
        return np.stack((first, second, third)).astype(np.int64), splitmix64(
            hashes
        ).astype(np.uint8)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        slots, key_fingerprints = self._locate(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.fingerprints, np.uint8)[slots])
            == key_fingerprints
        )

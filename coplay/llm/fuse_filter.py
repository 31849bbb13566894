"""A binary fuse filter (Graf and Lemire, Journal of Experimental Algorithmics 2022).

A static approximate membership filter for 64-bit keys, using 9 to 10 bits per key. It has no false
negatives and a false positive rate of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _peel(
    slots: np.ndarray, table_size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys in rounds, pairing each with a slot no other remaining key uses. Return ``None`` if peeling fails."""
    num_keys = slots.shape[1]
    slot_counts = np.bincount(slots.ravel(), minlength=table_size)
    key_sums = np.zeros(table_size, np.int64)
    np.add.at(key_sums, slots.ravel(), np.tile(np.arange(num_keys), 3))
    rounds = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.subtract.at(key_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
    return None if slot_counts.any() else rounds


@dataclass(frozen=True)
class FuseFilter:
    """A byte table in which a key's three slots, in consecutive segments, XOR to the key's 8-bit fingerprint."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys. Duplicates are allowed, and key order does not affect the result."""
        keys = np.unique(keys)
        # Segment length and size factor follow the paper's values for 3-wise filters.
        log_n = math.log(max(len(keys), 2))
        segment_length = 2 ** min(18, int(log_n / math.log(3.33) + 2.25))
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n)
        num_segments = max(3, math.ceil(len(keys) * size_factor / segment_length))
        for seed in count():
            fuse_filter = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint8),
            )
            slots, fingerprints = fuse_filter._locate(keys)
            rounds = _peel(slots, len(fuse_filter.table))
            if rounds is not None:
                for key_indices, assigned_slots in reversed(rounds):
                    fuse_filter.table[assigned_slots] = fingerprints[
                        key_indices
                    ] ^ np.bitwise_xor.reduce(fuse_filter.table[slots[:, key_indices]])
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means definitely absent; true means possibly present."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_hash = _splitmix64(_splitmix64(keys.view(np.uint64)) + self.seed)
        offset_hash = _splitmix64(key_hash)
        segment = (key_hash >> 8) % (len(self.table) // self.segment_length - 2)
        slots = [
            (segment + i) * self.segment_length
            + (offset_hash >> 20 * i) % self.segment_length
            for i in range(3)
        ]
        return np.stack(slots).astype(np.int64), key_hash.astype(np.uint8)

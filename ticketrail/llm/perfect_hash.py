"""A minimal perfect hash of byte strings, by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ticketrail.llm.arrays import RaggedArray, splitmix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to n distinct slots, with no probing.

    A key's hash selects a bucket. The bucket's pilot either displaces its keys' hashes to free slots or, if it is
    negative, directly encodes the slot of the bucket's only key.
    """

    keys: RaggedArray
    pilots: np.ndarray
    key_in_slot: np.ndarray

    @classmethod
    def of(cls, keys: RaggedArray) -> PerfectHash:
        hashes, size = keys.hashes(), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("a perfect hash needs one or more keys, all different")
        buckets = _bucket(hashes, size)
        key_bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        pilots = np.zeros(size, np.int64)
        key_in_slot = np.full(size, -1, np.int32)

        # Place large buckets first, while most slots are free. Buckets of equal size try their next pilot together.
        for bucket_size in range(key_bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(key_bucket_sizes == bucket_size)
            while len(pending):
                pilots[buckets[pending]] += 1
                slots = _slot(hashes[pending], pilots[buckets[pending]], size)
                has_collision = (key_in_slot[slots] >= 0) | (
                    np.bincount(slots, minlength=size)[slots] > 1
                )
                needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                key_in_slot[slots[~needs_retry]] = pending[~needs_retry]
                pending = pending[needs_retry]

        singletons = np.flatnonzero(key_bucket_sizes == 1)
        free_slots = np.flatnonzero(key_in_slot < 0)
        pilots[buckets[singletons]], key_in_slot[free_slots] = ~free_slots, singletons
        return cls(keys, pilots, key_in_slot)

    def find(self, strings: RaggedArray) -> np.ndarray:
        """Return each string's key index, or -1 if absent. Non-keys also hash to a slot, so bytes are compared too."""
        hashes, size = strings.hashes(), len(self.keys)
        key_indices = self.key_in_slot[
            _slot(hashes, self.pilots[_bucket(hashes, size)], size)
        ]
        candidate_indices = np.flatnonzero(
            self.keys.lengths[key_indices] == strings.lengths
        )
        candidates = strings.take(candidate_indices)
        match_indices = candidate_indices[
            candidates.holding(
                candidates.values
                != self.keys.take(key_indices[candidate_indices]).values
            ).sums()
            == 0
        ]
        result = np.full(len(strings), -1, np.int32)
        result[match_indices] = key_indices[match_indices]
        return result


def _bucket(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).astype(np.int64)


def _slot(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return np.where(
        pilots < 0, ~pilots, _bucket(splitmix64(hashes ^ splitmix64(pilots)), size)
    )

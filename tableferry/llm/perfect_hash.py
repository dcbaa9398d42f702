"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n distinct 64-bit fingerprints to slots 0 to n - 1. Fingerprints are hashed into buckets of
about two. Each bucket has a pilot: a seed that maps its fingerprints to free slots or, if negative,
the encoded slot of its only fingerprint.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import GOLDEN_GAMMA, hash_range_index, mix64


def bucket_count(size: int) -> int:
    """Return the number of buckets, and thus pilots, for ``size`` fingerprints."""
    return size // 2 + 1


def compute_buckets(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return each fingerprint's bucket index, used to look up its pilot."""
    return hash_range_index(fingerprints, bucket_count(size))


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    """Return each fingerprint's slot given its bucket's pilot. Unknown fingerprints get one too."""
    hashed_slots = hash_range_index(
        mix64(fingerprints + pilots.astype(np.uint64) * GOLDEN_GAMMA), size
    )
    return np.where(pilots < 0, -1 - pilots, hashed_slots)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest first, searching equal-sized buckets as one batch."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("fingerprints must be distinct")
    buckets = compute_buckets(fingerprints, size)
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(size), "<i4")
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pending = pending[np.argsort(buckets[pending])].reshape(-1, bucket_size)
        pilot = 0
        while len(pending):
            slots = compute_slots(fingerprints[pending], np.array([pilot]), size)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[placed]] = True
            pilots[buckets[pending[placed, 0]]] = pilot
            pending, pilot = pending[~placed], pilot + 1
    pilots[np.sort(buckets[bucket_sizes == 1])] = -1 - np.flatnonzero(~occupied)
    return pilots

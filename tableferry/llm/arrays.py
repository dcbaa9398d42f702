"""NumPy helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is collision-free."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_range_index(hashes: np.ndarray, num_ranges: int | np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to the index of one of ``num_ranges`` equal, contiguous ranges."""
    return (((hashes >> 32) * np.asarray(num_ranges, np.uint64)) >> 32).astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    boundaries = [*run_starts(values).tolist(), len(values)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield int(values[start]), slice(start, end)


def find_sorted_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def compress(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle, grouping their bytes by significance first."""
    byte_planes = values.astype("<u8").reshape(-1).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.copy().reshape(-1), 1)


def decompress(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress`` into a flat array of signed 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(-1)


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return the raw bytes as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )

"""A blocked Bloom filter, split into slices that are built by separate tasks.

All bits for a key are in one 64-bit word, so a probe costs one memory access.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tableferry.llm.arrays import hash_range_index, mix64, sizes_to_offsets
from tableferry.storage import create_scratch_folder, generate_unique_id, write_bytes

_BITS_PER_KEY = 5

# The low 16 bits of a hash select the bit mask to set in its word.
_BIT_MASKS = np.bitwise_or.reduce(
    [
        np.uint64(1) << ((mix64(np.arange(1 << 16) + 1) >> 6 * bit) & 63)
        for bit in range(_BITS_PER_KEY)
    ]
)


def _get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return _BIT_MASKS[hashes.view(np.int64) & 0xFFFF]


def build_filter_slice(hashes: np.ndarray, bits: int) -> bytes:
    """Build a filter slice of roughly ``bits`` bits from uniformly distributed hashes."""
    words = np.zeros(bits // 64 + 1, "<u8")
    np.bitwise_or.at(
        words, hash_range_index(hashes, len(words)), _get_bit_masks(hashes)
    )
    return words.tobytes()


class BloomFilter:
    """A Bloom filter of ``slice_count`` slices, indexed from 0. Missing slices are empty."""

    def __init__(self, bits: bytes | str, lengths: Mapping[int, int], slice_count: int):
        self._bits = bits
        self._starts = np.zeros(slice_count, np.int64)
        self._sizes = np.ones(slice_count, np.uint64)
        sizes = np.array(list(lengths.values()), np.int64) // 8
        # The first word is an all-zero sentinel shared by all missing slices.
        self._starts[list(lengths)], self._sizes[list(lengths)] = (
            1 + sizes_to_offsets(sizes)[:-1],
            sizes,
        )

    @classmethod
    def of(cls, slices: Mapping[int, bytes], slice_count: int) -> BloomFilter:
        """Build an in-memory filter by concatenating slices."""
        lengths = {slice_id: len(bits) for slice_id, bits in slices.items()}
        return cls(b"".join([bytes(8), *slices.values()]), lengths, slice_count)

    @classmethod
    def broadcast(
        cls, spark: SparkSession, slices: Iterable[tuple[int, bytes]], slice_count: int
    ) -> BloomFilter:
        """Stream slices into a file that Spark distributes to every executor.

        Workers on an executor memory-map the same file, whereas a broadcast variable would give
        each its own copy. The returned filter is small enough to serialise with each task.
        """
        filename = f"filter-{generate_unique_id()}.bits"
        lengths = {}

        def iter_chunks() -> Iterator[bytes]:
            yield bytes(8)
            for slice_id, bits in slices:
                lengths[slice_id] = len(bits)
                yield bits

        path = f"{create_scratch_folder(spark, 'filter').path}/{filename}"
        write_bytes(spark, path, iter_chunks())
        spark.sparkContext.addFile(path)
        return cls(filename, lengths, slice_count)

    def may_hold(self, slice_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Probe each hash in its slice. False positives are possible; false negatives are not."""
        indices = self._starts[slice_ids] + hash_range_index(
            hashes, self._sizes[slice_ids]
        )
        masks = _get_bit_masks(hashes)
        return (self._words[indices] & masks) == masks

    @cached_property
    def _words(self) -> np.ndarray:
        if isinstance(self._bits, bytes):
            return np.frombuffer(self._bits, "<u8")
        return np.asarray(np.memmap(SparkFiles.get(self._bits), "<u8", mode="r"))

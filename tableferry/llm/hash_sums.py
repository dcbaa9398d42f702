"""Sums by 64-bit hash, for keys as numerous as the words of a corpus.

A row for every n-gram would make a shuffle several times the size of the text. Instead, tasks add
up equal keys, sort them and send whole ranges of the hash order as compressed blocks. No task
writes to more than ``FAN_OUT`` ranges, so blocks stay large however large the corpus is: further
shuffles cut the ranges finer, adding up equal keys each time. That also makes a tree of partial
sums for a key that occurs everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    compress,
    decompress,
    hash_range_index,
    run_starts,
    runs,
)

KEYS_PER_RANGE = 1_000_000
FAN_OUT = 512

# Unsigned keys, and a matrix with one column of values for each key.
Sums = tuple[np.ndarray, np.ndarray]

BLOCK_SCHEMA = "range BIGINT, lane BIGINT, gaps BINARY, sums BINARY"


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> Sums:
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values.take(order, axis=1), starts, axis=1)


def _count(keys: np.ndarray) -> Sums:
    keys = np.sort(keys)
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))[None]


def _split_into_blocks(
    keys: np.ndarray, sums: np.ndarray, ranges: int, lane: int
) -> pa.RecordBatch:
    cuts = dict(runs(hash_range_index(keys, ranges)))
    gaps = [compress(np.diff(keys[cut], prepend=np.uint64(0))) for cut in cuts.values()]
    return pa.record_batch(
        {
            "range": pa.array(list(cuts), pa.int64()),
            "lane": pa.array([lane] * len(cuts), pa.int64()),
            "gaps": pa.array(gaps, pa.binary()),
            "sums": pa.array(
                [compress(sums[:, cut]) for cut in cuts.values()], pa.binary()
            ),
        }
    )


def _merge_blocks(blocks: pa.Table) -> Sums:
    keys = [
        np.cumsum(decompress(gaps).view(np.uint64))
        for gaps in blocks["gaps"].to_pylist()
    ]
    sums = [
        decompress(block.as_py()).reshape(-1, len(own))
        for block, own in zip(blocks["sums"], keys)
    ]
    return _sum_by_key(np.concatenate(keys), np.concatenate(sums, axis=1))


class HashRanges:
    """A cut of the hash order into ``count`` ranges, each small enough for one task."""

    def __init__(self, expected_keys: int):
        wanted = max(2, math.ceil(expected_keys / KEYS_PER_RANGE))
        self._shuffles = math.ceil(math.log(wanted, FAN_OUT))
        self._fan_out = math.ceil(wanted ** (1 / self._shuffles))
        self.count = self._fan_out**self._shuffles

    def blocks(
        self, keys: np.ndarray, values: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """In a task, add up values by key, or else count the keys, into rows of type ``BLOCK``."""
        lane = TaskContext.get().partitionId() % (self.count // self._fan_out)
        sums = _count(keys) if values is None else _sum_by_key(keys, values)
        return _split_into_blocks(*sums, self._fan_out, lane)

    def sum(
        self,
        blocks: DataFrame,
        finish: Callable[[int, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Add up all tasks' blocks by key.

        ``finish`` gets the number, the sorted keys and the sums of each range that has keys.
        """

        def last_merge(own: pa.Table) -> pa.Table:
            return finish(own["range"][0].as_py(), *_merge_blocks(own))

        for shuffle in range(2, self._shuffles + 1):
            blocks = self._cut_finer(blocks, self._fan_out**shuffle)
        return blocks.groupBy("range").applyInArrow(last_merge, schema)

    def _cut_finer(self, coarse: DataFrame, ranges: int) -> DataFrame:
        """Lanes share out a range that is too wide for one task; they unite as ranges narrow."""

        def cut(blocks: pa.Table) -> pa.Table:
            lane = blocks["lane"][0].as_py() % (self.count // ranges)
            return pa.table(_split_into_blocks(*_merge_blocks(blocks), ranges, lane))

        return coarse.groupBy("range", "lane").applyInArrow(cut, BLOCK_SCHEMA)

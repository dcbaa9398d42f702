"""Key-based partitioning: range shards, hash buckets and stripes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import column, columns, constant

SHARD_COLUMN = "shard_no"


@dataclass(frozen=True)
class KeyRange:
    """A table shard of ``row_count`` rows with keys from ``low`` to ``high``, inclusive."""

    shard_no: int
    low: Any
    high: Any
    row_count: int


def shard_number(key: Column, upper_bounds: Sequence[Any]) -> Column:
    """Return the 1-based shard number of a key, given ascending range boundaries.

    Upper bounds are inclusive, and null keys are assigned to the first shard.
    """
    cases = [
        F.when(key > constant(bound), index + 2)
        for index, bound in enumerate(upper_bounds)
    ]
    return F.coalesce(*reversed(cases), F.lit(1))


def with_shard_numbers(
    df: DataFrame, key_column: str, ranges: Sequence[KeyRange]
) -> DataFrame:
    """Add a ``shard_no`` column with the 1-based index of the range containing each row's key."""
    upper_bounds = [key_range.high for key_range in ranges[:-1]]
    return df.withColumn(SHARD_COLUMN, shard_number(column(key_column), upper_bounds))


def hash_bucket(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return a deterministic 0-based bucket by hashing the key columns concatenated as strings.

    Nulls are treated as empty strings.
    """
    concatenated_key = F.concat_ws(
        "", *[value.cast("string") for value in columns(key_columns)]
    )
    return F.pmod(F.xxhash64(concatenated_key), F.lit(num_buckets)).cast("int")


def stripe_number(key: Column, width: int, stripes: int) -> Column:
    """Assign blocks of ``width`` consecutive integer keys round-robin to a fixed number of stripes.

    Partitioning by stripe keeps recently issued keys in a few partitions and bounds the partition
    count regardless of the key distribution.
    """
    return F.pmod(F.floor(key / width), F.lit(stripes)).cast("int")

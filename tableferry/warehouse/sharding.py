"""Shard plans that split the trades table for parallel loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import shards
from tableferry.warehouse.tables import source_rows, source_table

ID_BOUNDS = {"low": "low_id", "high": "high_id"}
ACCOUNT_BOUNDS = {
    "first_key": "first_account",
    "last_key": "last_account",
    "key_count": "account_count",
}


def shard_equal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trades, ordered by ID, into 20 shards with evenly balanced row counts."""
    ranges = shards.equal_count_ranges(
        source_rows(spark, data_dir, "trades"), "trade_id", 20
    )
    return ranges.withColumnsRenamed(ID_BOUNDS)


def shard_equal_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive accounts into up to 20 shards with roughly equal trade counts."""
    ranges = shards.equal_weight_ranges(
        source_rows(spark, data_dir, "trades"), "account_id", 20
    )
    return ranges.withColumnsRenamed(ACCOUNT_BOUNDS)


def shard_partition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the load tasks for eight ID ranges in every partition, with their row counts."""
    grid = shards.partition_grid(source_table(spark, data_dir, "trades"), "trade_id", 8)
    return grid.withColumnsRenamed(ID_BOUNDS)


def shard_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 19 trade ID boundaries between 20 roughly equal shards, without sorting."""
    boundaries = shards.approximate_cuts(
        source_rows(spark, data_dir, "trades"), "trade_id", 20
    )
    return boundaries.withColumnRenamed("cut", "cut_id")

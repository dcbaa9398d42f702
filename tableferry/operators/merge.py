"""Row-level delete, update and upsert for catalog tables.

Data files are immutable, so each operation rewrites the affected partitions, or the whole table if
it is unpartitioned. A failure leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.errors import OptionError, SchemaMismatchError
from tableferry.frames import (
    Condition,
    ObservedMetrics,
    column,
    columns,
    to_column,
    holds,
    union_all,
)
from tableferry.operators.matching import Match, match_columns
from tableferry.sources import CatalogTable, Table

log = logging.getLogger(__name__)

# To limit skew, the most frequent keys above roughly this row count bypass the main upsert shuffle.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000


def delete_rows(table: CatalogTable, where: Condition) -> int:
    """Delete the rows that match a condition and return the number deleted."""
    table.recover()
    partitions = table.partitions_of(table.read().where(to_column(where)))
    metrics = ObservedMetrics(
        table.read(partitions).withColumn("_hit", holds(where)), hits=F.count_if("_hit")
    )
    table.rewrite(metrics.rows.where(~F.col("_hit")), partitions)
    log.info("%s: deleted %d rows", table.name, metrics["hits"])
    return metrics["hits"]


def update_rows(
    table: CatalogTable, where: Condition, assignments: Mapping[str, str | Column]
) -> int:
    """Apply column assignments to the rows that match a condition and return the number updated.

    All expressions are evaluated against the original values. A row moves to another partition if
    its new values belong there.
    """
    schema = table.schema
    if unknown_cols := set(assignments) - set(schema.names):
        raise SchemaMismatchError(f"{table.name} has no columns {sorted(unknown_cols)}")
    values = {
        name: to_column(value).cast(schema[name].dataType)
        for name, value in assignments.items()
    }
    table.recover()
    matched_df = table.read().where(to_column(where))
    partitions = table.partitions_of(
        matched_df.unionByName(matched_df.withColumns(values))
    )
    metrics = ObservedMetrics(
        table.read(partitions).withColumn("_hit", holds(where)), hits=F.count_if("_hit")
    )
    updates = {
        name: F.when(F.col("_hit"), value).otherwise(column(name))
        for name, value in values.items()
    }
    table.rewrite(metrics.rows.withColumns(updates), partitions)
    log.info("%s: updated %d rows", table.name, metrics["hits"])
    return metrics["hits"]


def require_partition_determined_by_key(
    target: CatalogTable, key: Sequence[str]
) -> None:
    """Raise unless the key includes all partition columns, so each key maps to one partition."""
    if target.partitioning and not set(target.partitioning.columns) <= set(key):
        raise OptionError(
            f"the key must include the partition columns of {target.name}"
        )


@dataclass(frozen=True)
class UpsertReport:
    """Summary of an upsert: how many keys were inserted and how many were replaced."""

    keys_inserted: int
    keys_replaced: int
    columns_left_out: tuple[str, ...]


def upsert(
    source: Table,
    target: CatalogTable,
    key: Sequence[str],
    latest_by: Sequence[str],
    match: Match | str = Match.STRICT,
) -> UpsertReport:
    """Upsert the latest source row for each key, replacing all target rows with that key.

    The latest row has the highest ``latest_by`` values, with nulls ranked lowest. Target rows with
    other keys are unchanged. Key comparison is null-safe.
    """
    require_partition_determined_by_key(target, key)
    mapping = match_columns(source.schema, target.schema, match)
    if missing_cols := set(key) - set(mapping.feeds):
        raise SchemaMismatchError(
            f"the key columns {sorted(missing_cols)} are not copied"
        )

    target.recover()
    source_df = (
        source.read() if source.file_format else storage.materialize(source.read())
    )
    partitions = target.partitions_of(mapping.apply(source_df))
    mapped_cols = [value.alias(name) for name, value in mapping.values().items()]
    updates_df = source_df.select(
        *mapped_cols, F.struct(columns(latest_by)).alias("_rank")
    )
    target_df = target.read(partitions)

    hot_dfs, hot_key_count, hot_replaced_count = [], 0, 0
    key_hash = F.xxhash64(*columns(key))
    if hot_hashes := _detect_hot_keys(
        updates_df.select(key_hash).union(target_df.select(key_hash))
    ):
        is_hot = key_hash.isin(hot_hashes)
        hot_dfs, hot_key_count, hot_replaced_count = _merge_hot_keys(
            updates_df.where(is_hot), target_df.where(is_hot), key
        )
        updates_df, target_df = updates_df.where(~is_hot), target_df.where(~is_hot)

    is_source_row = F.col("_rank").isNotNull()
    metrics = ObservedMetrics(
        _merge_by_key(updates_df, target_df, key, target),
        keys=F.count_if(is_source_row),
        replaced=F.count_if(is_source_row & F.col("_known")),
    )
    merged_dfs = [
        df.select(columns(target_df.columns)) for df in [metrics.rows, *hot_dfs]
    ]
    target.rewrite(union_all(merged_dfs), partitions)
    replaced_count = metrics["replaced"] + hot_replaced_count
    report = UpsertReport(
        metrics["keys"] + hot_key_count - replaced_count,
        replaced_count,
        mapping.left_out,
    )
    log.info("%s: %s", target.name, report)
    return report


def _merge_by_key(
    updates_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    target: CatalogTable,
) -> DataFrame:
    """Keep each key's source row with the highest ``_rank``, or its target rows if there is none.

    Uses a single shuffle and sort. For a partitioned target, rows are range-partitioned with the
    partition columns first, so each task writes to only a few table partitions.
    """
    partition_cols = target.partitioning.columns if target.partitioning else []
    key_cols = columns(dict.fromkeys([*partition_cols, *key]))
    union_df = updates_df.unionByName(target_df, allowMissingColumns=True)
    rank_window = Window.partitionBy(key_cols).orderBy(F.desc_nulls_last("_rank"))
    key_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_target_row = F.col("_rank").isNull()
    should_keep = (F.row_number().over(rank_window) == 1) | F.bool_and(
        is_target_row
    ).over(key_window)
    flags = {"_stays": should_keep, "_known": F.bool_or(is_target_row).over(key_window)}
    return (
        (union_df.repartitionByRange(*key_cols) if partition_cols else union_df)
        .withColumns(flags)
        .where("_stays")
    )


def _detect_hot_keys(hashes_df: DataFrame) -> list[int]:
    """Find hot key hashes by sampling. This affects only a key's merge strategy, not its result."""
    fraction = min(1.0, 100 / HOT_KEY_ROWS)
    counts_df = hashes_df.toDF("hash").sample(fraction, seed=0).groupBy("hash").count()
    hot_keys_df = counts_df.where(F.col("count") >= fraction * HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_keys_df.take(MAX_HOT_KEYS)]


def _merge_hot_keys(
    updates_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> tuple[list[DataFrame], int, int]:
    """Merge a few hot keys. Return the merged DataFrames, source key count and replaced key count.

    Partial aggregation reduces each task's source rows to one per key, and broadcast joins avoid
    shuffling the target rows.
    """
    join_key = F.struct(columns(key))
    latest_row = F.max_by(F.struct(columns(target_df.columns)), "_rank").alias("_row")
    latest_df = storage.materialize(
        updates_df.groupBy(join_key.alias("_key")).agg(latest_row)
    )
    unmatched_df = target_df.join(
        F.broadcast(latest_df), join_key == F.col("_key"), "anti"
    )
    replaced_keys_df = (
        target_df.join(F.broadcast(latest_df), join_key == F.col("_key"))
        .select("_key")
        .distinct()
    )
    return (
        [latest_df.select("_row.*"), unmatched_df],
        latest_df.count(),
        replaced_keys_df.count(),
    )

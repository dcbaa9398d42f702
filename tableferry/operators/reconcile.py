"""Reconcile a target table with its source and repair mismatched partitions.

The two sides are unioned and aggregated rather than joined. Partial aggregation then reduces
duplicate rows and hot keys before the shuffle, and comparisons are null-safe.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.errors import RowCountMismatchError
from tableferry.frames import (
    aggregate_to_rows,
    any_of,
    column,
    columns,
    create_local_df,
)
from tableferry.functions.partitions import PARTITION, PartitionSet
from tableferry.operators.matching import Match, match_columns
from tableferry.operators.selection import count_by_partition, find_partitions
from tableferry.sources import Table, Target

log = logging.getLogger(__name__)

WHOLE_TABLE = "ALL"

# HyperLogLog sketches with 2 ** 14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

_IN_SOURCE = "_in_source"


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    source = source.withColumn(_IN_SOURCE, F.lit(True))
    return source.unionByName(target.withColumn(_IN_SOURCE, F.lit(False)))


def _row_counts(weight: Column) -> list[Column]:
    in_source = F.col(_IN_SOURCE)
    return [
        F.sum(F.when(in_source, weight).otherwise(0)).alias("source_rows"),
        F.sum(F.when(~in_source, weight).otherwise(0)).alias("target_rows"),
    ]


def _with_table_rollup(stats_df: DataFrame) -> DataFrame:
    """Duplicate per-partition statistics under ``ALL``, which is present even for empty input."""
    placeholder_df = create_local_df(
        stats_df.sparkSession, [(WHOLE_TABLE,)], f"{PARTITION} STRING"
    )
    names = F.explode(F.array(F.col(PARTITION), F.lit(WHOLE_TABLE)))
    return stats_df.withColumn(PARTITION, names).unionByName(
        placeholder_df, allowMissingColumns=True
    )


def compare_counts(source: Table, target: Table) -> DataFrame:
    """Compare row counts per partition and for the whole table, reported as ``ALL``.

    Returns ``partition_name``, ``source_rows``, ``target_rows``, their ``difference`` and a
    ``verdict``: ``equal``, ``missing`` (source only), ``extra`` (target only) or ``differs``.
    If either table is unpartitioned, only the totals are compared.
    """
    if source.partitioning and target.partitioning:
        count_dfs = [
            count_by_partition(t.read(), t.partitioning, PARTITION)
            for t in (source, target)
        ]
        count_dfs = [df.select(PARTITION, "row_count") for df in count_dfs]
        stats_df = _with_table_rollup(_union_source_and_target(*count_dfs))
    else:
        total_exprs = [
            F.lit(WHOLE_TABLE).alias(PARTITION),
            F.count("*").alias("row_count"),
        ]
        stats_df = _union_source_and_target(
            source.read().agg(*total_exprs), target.read().agg(*total_exprs)
        )
    difference = F.col("target_rows") - F.col("source_rows")
    verdict = (
        F.when(difference == 0, "equal")
        .when(F.col("target_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .otherwise("differs")
    )
    counts_df = stats_df.groupBy(PARTITION).agg(*_row_counts(F.col("row_count")))
    return counts_df.withColumns({"difference": difference, "verdict": verdict})


def verify_counts(source: Table, target: Table) -> int:
    """Return the total row count, raising if source and target counts differ in any partition."""
    counts = {row[PARTITION]: row for row in compare_counts(source, target).collect()}
    if mismatches := {
        name: row.difference for name, row in counts.items() if row.difference
    }:
        raise RowCountMismatchError(
            f"{target.name} differs from {source.name} by {mismatches} rows"
        )
    return counts[WHOLE_TABLE].target_rows


def compare_distinct_keys(source: Table, target: Table, key_column: str) -> DataFrame:
    """Estimate the distinct count of an integer or string key per partition and for ``ALL``.

    Combined with the exact row counts, this distinguishes a duplicate load from missing rows while
    shuffling only one small sketch per task and partition. Returns ``partition_name``,
    ``source_rows``, ``target_rows``, ``source_keys`` and ``target_keys``.
    """
    key_dfs = [
        table.read_labelled().select(PARTITION, column(key_column))
        for table in (source, target)
    ]
    stats_df = (
        _union_source_and_target(*key_dfs)
        .groupBy(PARTITION, _IN_SOURCE)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(column(key_column), SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_distinct(side_filter: Column) -> Column:
        merged_sketch = F.hll_union_agg(F.when(side_filter, F.col("sketch")), True)
        return F.hll_sketch_estimate(merged_sketch)

    return (
        _with_table_rollup(stats_df)
        .groupBy(PARTITION)
        .agg(
            *_row_counts(F.col("row_count")),
            estimate_distinct(F.col(_IN_SOURCE)).alias("source_keys"),
            estimate_distinct(~F.col(_IN_SOURCE)).alias("target_keys"),
        )
    )


def compare_rows(
    source: Table, target: Table, match: Match | str = Match.STRICT
) -> DataFrame:
    """Find missing, duplicated or changed rows in the target, comparing only the mapped columns.

    Returns each distinct row whose counts differ, with ``source_rows`` and ``target_rows``. A
    changed value produces two rows, and an exact copy produces none.
    """
    mapping = match_columns(source.schema, target.schema, match)
    return _find_count_mismatches(
        mapping.apply(source.read()), target.read(), list(mapping.feeds)
    )


def compare_values(
    source: Table,
    target: Table,
    key_columns: Sequence[str],
    match: Match | str = Match.STRICT,
) -> DataFrame:
    """Count value mismatches per column, for keys that occur exactly once on each side.

    Returns each mapped non-key ``column_name`` with the number of ``paired_keys``, the
    ``changed_values`` among them, and the ``lost_values``, which are null only in the target.
    """
    mapping = match_columns(source.schema, target.schema, match)
    value_columns = [name for name in mapping.feeds if name not in key_columns]
    projection = [
        *columns(key_columns),
        F.struct(columns(value_columns)).alias("_values"),
    ]
    combined_df = _union_source_and_target(
        mapping.apply(source.read()).select(projection),
        target.read().select(projection),
    )
    in_source = F.col(_IN_SOURCE)
    paired_df = (
        combined_df.groupBy(columns(key_columns))
        .agg(
            *_row_counts(F.lit(1)),
            F.any_value(F.when(in_source, F.col("_values")), True).alias("_old"),
            F.any_value(F.when(~in_source, F.col("_values")), True).alias("_new"),
        )
        .where((F.col("source_rows") == 1) & (F.col("target_rows") == 1))
    )

    def build_column_metrics(name: str) -> dict[str, Column]:
        source_value = F.col("_old")[name]
        target_value = F.col("_new")[name]
        return {
            "column_name": F.lit(name),
            "paired_keys": F.count("*"),
            "changed_values": F.count_if(~source_value.eqNullSafe(target_value)),
            "lost_values": F.count_if(source_value.isNotNull() & target_value.isNull()),
        }

    return aggregate_to_rows(paired_df, map(build_column_metrics, value_columns))


def _find_count_mismatches(
    source: DataFrame, target: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    compare_cols = columns(column_names)
    combined_df = _union_source_and_target(
        source.select(compare_cols), target.select(compare_cols)
    )
    counts_df = combined_df.groupBy(compare_cols).agg(*_row_counts(F.lit(1)))
    return counts_df.where(F.col("source_rows") != F.col("target_rows"))


@dataclass(frozen=True)
class PartitionRepair:
    """Repair result for one partition. ``action`` is ``kept``, ``recopied`` or ``target_only``."""

    partition_name: str | None
    action: str
    rows_before: int


def repair_partitions(
    source: Table, target: Target, match: Match | str = Match.STRICT, exact: bool = True
) -> list[PartitionRepair]:
    """Recopy only the partitions whose rows differ in the mapped columns.

    Counts and checksums are compared in one scan, without shuffling individual rows. With
    ``exact``, matching partitions are also compared row by row to rule out checksum collisions.
    """
    partitioning = target.require_partitioning()
    target.recover()
    mapping = match_columns(source.schema, target.schema, match)
    mapped_columns = list(mapping.feeds)
    source_partitions = find_partitions(source)

    def read_source(partitions: PartitionSet | None = None) -> DataFrame:
        return mapping.apply(source.read(partitions))

    summary = _compare_partition_checksums(
        partitioning.label(_union_source_and_target(read_source(), target.read())),
        mapped_columns,
    )
    matching_names = {row[PARTITION] for row in summary if row.alike}
    if exact and matching_names:
        to_verify = source_partitions.only(matching_names)
        mismatches_df = _find_count_mismatches(
            read_source(to_verify), target.read(to_verify), mapped_columns
        )
        mismatched_partitions_df = (
            partitioning.label(mismatches_df).select(PARTITION).distinct()
        )
        matching_names -= {row[PARTITION] for row in mismatched_partitions_df.collect()}

    stale = source_partitions.only(set(source_partitions.names) - matching_names)
    if stale.members:
        target.replace(read_source(stale), stale)
    log.info("%s: recopied %s", target.name, stale.names)
    actions = {
        **dict.fromkeys(matching_names, "kept"),
        **dict.fromkeys(stale.names, "recopied"),
    }
    return [
        PartitionRepair(
            row[PARTITION], actions.get(row[PARTITION], "target_only"), row.target_rows
        )
        for row in summary
    ]


def _compare_partition_checksums(
    combined_df: DataFrame, column_names: Sequence[str]
) -> list[Row]:
    """Return each partition's row counts, with ``alike`` true if counts and checksums match."""
    values = columns(column_names)
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*values, *[value.isNull() for value in values])
    # Sum the hash in 21-bit chunks to avoid overflow, even with trillions of rows.
    hash_chunks = [
        F.shiftright("_hash", shift).bitwiseAND(2**21 - 1) for shift in (0, 21, 42)
    ]
    sign = F.when(F.col(_IN_SOURCE), 1).otherwise(-1)
    has_mismatch = any_of(F.sum(sign * term) != 0 for term in [F.lit(1), *hash_chunks])
    grouped = combined_df.withColumn("_hash", row_hash).groupBy(PARTITION)
    return grouped.agg(*_row_counts(F.lit(1)), (~has_mismatch).alias("alike")).collect()

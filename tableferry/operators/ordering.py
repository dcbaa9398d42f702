"""Row numbers and running totals for groups that are too large for a single task.

A window function shuffles an entire group to one task. This module instead sorts rows into range
partitions of similar size, processes each independently, and combines only the partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import broadcast_if_small, columns, create_local_df
from tableferry.functions.schemas import extend_schema, select_fields
from tableferry.storage import checkpoint, materialize

SortOrder = Sequence[str | Column]

# Maximum number of tasks whose partial results a limit merges, regardless of the input file count.
MAX_LIMIT_TASKS = 10_000

_ORIGIN = "_origin"
_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"
_OFFSET = "_offset"


def sort_with_balanced_partitions(
    df: DataFrame, order: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally, allowing a skewed sort key to span multiple partitions.

    The input partition ID is the tiebreaker. Unlike a random salt, it is stable across task
    retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    salted_df = df.withColumn(_ORIGIN, F.spark_partition_id())
    salted_df = salted_df.repartitionByRange(*partition_args, *order, _ORIGIN)
    return salted_df.sortWithinPartitions(*order).drop(_ORIGIN)


class SortedRows:
    """Rows in a fixed sort order within each ``by`` group, or globally if ``by`` is empty.

    The constructor sorts and checkpoints the rows, since Spark would otherwise recompute the range
    boundaries on every pass. Tied rows get consecutive positions.
    """

    def __init__(self, df: DataFrame, order: SortOrder, by: Sequence[str] = ()):
        group_key = F.struct(columns(by)) if by else F.lit(0)
        position_cols = {
            _SLICE: F.spark_partition_id(),
            _PLACE: F.monotonically_increasing_id(),
        }
        sorted_df = sort_with_balanced_partitions(df, [*columns(by), *order])
        self._grouped = bool(by)
        self._rows = checkpoint(
            sorted_df.withColumns({_GROUP: group_key, **position_cols})
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group. Row order is preserved when ungrouped."""
        if not self._grouped:
            return _number_runs(self._rows.drop(_GROUP), [_SLICE], output_col)
        runs = self._rows.groupBy(_GROUP, _SLICE)
        runs = runs.agg(F.max(_PLACE).alias(_PLACE), F.count("*").alias("size"))
        last_row_number = F.sum("size").over(Window.partitionBy(_GROUP).orderBy(_SLICE))
        offset = (last_row_number - F.col(_PLACE)).alias(_OFFSET)
        offsets_df = broadcast_if_small(
            materialize(runs.select(_GROUP, _SLICE, offset))
        )
        return _add_offsets(self._rows, offsets_df, [_GROUP, _SLICE], output_col)

    def total(self, value: Column) -> int:
        """Return the sum of ``value`` over all rows."""
        return self._rows.agg(F.sum(value)).collect()[0][0] or 0

    def with_running_total(self, value: Column, output_col: str) -> DataFrame:
        """Add the inclusive running total of ``value`` within each group, preserving row order.

        A window requires an exchange, so each range partition is sent intact to its own task. Hash
        partitioning would scatter its groups across tasks, or assign several partitions to one.
        """
        preceding_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = (
            self._rows.groupBy(_GROUP, _SLICE)
            .agg(F.sum(value).alias(_OFFSET))
            .withColumn(_OFFSET, F.sum(_OFFSET).over(preceding_window))
            .where(F.col(_OFFSET).isNotNull())
        )
        running_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_PLACE)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        num_partitions = max(1, self._rows.rdd.getNumPartitions())
        # Only a partition's first group can continue from an earlier partition, so the broadcast
        # has at most one row per partition.
        return (
            self._rows.repartitionById(num_partitions, _SLICE)
            .join(F.broadcast(offsets_df), [_GROUP, _SLICE], "left")
            .withColumn(
                output_col,
                F.sum(value).over(running_window) + F.coalesce(_OFFSET, F.lit(0)),
            )
            .drop(_GROUP, _SLICE, _PLACE, _OFFSET)
        )


def number_rows_in_file_order(
    df: DataFrame, split_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers in file order, without shuffling the rows.

    ``split_cols`` identify the file split that each row was read from. Splits are numbered in
    ascending order, and these columns are dropped from the result.
    """
    indexed_df = materialize(df.withColumn(_PLACE, F.monotonically_increasing_id()))
    return _number_runs(indexed_df, split_cols, output_col)


def _number_runs(
    indexed_df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Convert runs of consecutive IDs to gapless row numbers. Assumes one or a few runs per task."""
    runs = indexed_df.groupBy(*run_cols).agg(F.min(_PLACE), F.count("*")).collect()
    offsets, next_row_number = [], 1
    for *key, first_id, row_count in sorted(runs):
        offsets.append((*key, next_row_number - first_id))
        next_row_number += row_count
    schema = extend_schema(
        select_fields(indexed_df.schema, *run_cols), f"{_OFFSET} BIGINT"
    )
    offsets_df = broadcast_if_small(
        create_local_df(indexed_df.sparkSession, offsets, schema), len(offsets)
    )
    return _add_offsets(indexed_df, offsets_df, run_cols, output_col)


def _add_offsets(
    indexed_df: DataFrame,
    offsets_df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    numbered_df = indexed_df.join(offsets_df, list(run_cols)).withColumn(
        output_col, F.col(_PLACE) + F.col(_OFFSET)
    )
    return numbered_df.drop(*run_cols, _PLACE, _OFFSET)


def top_n_rows(
    df: DataFrame, order: SortOrder, limit: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, with a 1-based row number as the first column.

    Intended for small reports. Each task emits only its local top rows, and the window runs only
    on the limited result.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    top_df = df.coalesce(MAX_LIMIT_TASKS).orderBy(*order).limit(limit)
    return top_df.select(row_number.alias(output_col), "*")

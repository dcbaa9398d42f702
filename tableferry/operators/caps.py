"""Limit row counts, overall or per group, without moving all rows to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import broadcast_if_small, columns
from tableferry.operators.ordering import SortOrder, SortedRows
from tableferry.storage import materialize

# Each file is counted in chunks of this many rows, independent of Spark's input splits.
STRETCH_ROWS = 1 << 20

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_ROW_IDS_PER_TASK = 1 << 33


def cap_rows(
    df: DataFrame,
    cap: int,
    order: SortOrder = (),
    group: str | None = None,
    *,
    from_parquet: bool = False,
) -> DataFrame:
    """Keep at most ``cap`` rows overall or per group: the first by ``order``, else arbitrary ones.

    The result is stable across repeated reads. Set ``from_parquet`` if ``df`` is a direct,
    optionally filtered, Parquet scan; any other input is evaluated once and materialized.
    """
    by = [group] if group else []
    if order:
        return _limit_by_sort_order(df, cap, order, by)
    if not from_parquet:
        is_candidate = (
            F.lit(True)
            if by
            else F.monotonically_increasing_id() % _ROW_IDS_PER_TASK < cap
        )
        df = materialize(df.where(is_candidate))
    return _limit_by_file_order(df, cap, by)


def _limit_by_sort_order(
    df: DataFrame, cap: int, order: SortOrder, by: list[str]
) -> DataFrame:
    """Apply the limit within each input partition, then rank only those candidates globally."""
    partition_window = Window.partitionBy(*columns(by), "_task").orderBy(*order)
    ranked_df = df.withColumn("_task", F.spark_partition_id())
    ranked_df = ranked_df.withColumn("_rank", F.row_number().over(partition_window))
    candidates_df = ranked_df.where(F.col("_rank") <= cap).drop("_task", "_rank")
    ranked_df = SortedRows(candidates_df, order, by).numbered("_rank")
    return ranked_df.where(F.col("_rank") <= cap).drop("_rank")


def _limit_by_file_order(df: DataFrame, cap: int, by: list[str]) -> DataFrame:
    """Use row counts to find each group's cutoff in file order, and keep the rows up to it.

    The rows are neither sorted nor shuffled, and files after the last cutoff are not read again.
    """
    indexed_df = df.withColumns(
        {
            "_group": F.struct(F.lit(0), *columns(by)),
            "_file": F.col("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    ).withColumn("_stretch", F.floor(F.col("_row") / STRETCH_ROWS))
    chunk_keys = ["_group", "_file", "_stretch"]
    running_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_file", "_stretch")
    )
    last_chunks_df = materialize(
        indexed_df.groupBy(chunk_keys)
        .count()
        .withColumn("_quota", F.least("count", cap - running_count + F.col("count")))
        .where("_quota > 0")
        .groupBy("_group")
        .agg(F.max(F.struct("_file", "_stretch", "_quota")).alias("last"))
        .select("_group", "last.*")
    )
    num_groups, last_file = last_chunks_df.agg(F.count("*"), F.max("_file")).first()
    indexed_df = indexed_df.where(F.col("_file") <= last_file)
    last_row = F.sort_array(F.collect_list("_row"))[F.col("_quota") - 1].alias("_row")
    cutoffs_df = materialize(
        indexed_df.join(broadcast_if_small(last_chunks_df, num_groups), chunk_keys)
        .groupBy("_group", "_file", "_quota")
        .agg(last_row)
        .select("_group", F.struct("_file", "_row").alias("_end"))
    )
    joined_df = indexed_df.join(broadcast_if_small(cutoffs_df, num_groups), "_group")
    return joined_df.where(F.struct("_file", "_row") <= F.col("_end")).select(
        columns(df.columns)
    )

"""Compact the small files that repeated appends leave in a table's partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableferry.functions.partitions import PartitionSet
from tableferry.sources import CatalogTable

SMALL_FILE_BYTES = 16 * 2**20


def compact_partitions(
    table: CatalogTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> tuple[str | None, ...]:
    """Rewrite partitions with multiple files and a small average file size; return their names.

    The data is unchanged, and only file footers are read to find the partitions. No other job may
    write to them concurrently, since its rows would be lost in the rewrite.
    """
    level = table.require_partitioning().levels[-1]
    table.recover()
    files_df = table.read_labelled().select(
        level, "_metadata.file_path", "_metadata.file_size"
    )
    stats_df = (
        files_df.distinct()
        .groupBy(level)
        .agg(F.count("*").alias("files"), F.avg("file_size").alias("usual_size"))
    )
    fragmented_df = stats_df.where(
        (F.col("files") > 1) & (F.col("usual_size") < small_file_bytes)
    )
    partitions = PartitionSet.named(
        [row[level] for row in fragmented_df.collect()], level
    )
    if partitions.members:
        table.rewrite(table.regroup(table.read(partitions)), partitions)
    return partitions.names

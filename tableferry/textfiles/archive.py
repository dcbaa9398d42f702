"""Archive expired partitions as compressed text, dropping each only after verifying its archive."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.concurrency import run_concurrently
from tableferry.errors import RowCountMismatchError, OptionError
from tableferry.frames import columns, create_local_df
from tableferry.functions.partitions import PartitionSet
from tableferry.operators.selection import find_partitions
from tableferry.sources import CatalogTable
from tableferry.textfiles.export import export_rows
from tableferry.textfiles.formats import Quoted
from tableferry.textfiles.manifest import Export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveResult:
    """The result for one expired partition: its archived row count, or the error on failure."""

    partition: str
    rows: int = 0
    error: Exception | None = None


def archive_partitions(
    table: CatalogTable,
    cutoff: date,
    folder: str,
    *,
    workers: int = 1,
    before_check: Callable[[Export], None] | None = None,
) -> list[ArchiveResult]:
    """Move each partition whose date range ends before ``cutoff`` to its own gzipped archive.

    A partition is dropped only if its archive, when read back, has the same row count and checksum.
    Otherwise the archive is discarded and the other partitions are still processed. The
    ``before_check`` hook is called with each new archive before verification, for example to
    round-trip it through its final storage.

    Archive names include a hash of the source file paths, so an interrupted run reuses its archives
    on restart and late-arriving rows get a new archive. No other job may write to the table
    concurrently.
    """
    if not table.require_partitioning().by_calendar:
        raise OptionError("only partitions that follow the calendar can expire")
    table.recover()
    partitions = find_partitions(table).members
    # Partition names use two-digit years, so the same name can also cover dates a century later.
    retained_names = {
        p.name for p in partitions if p.last_day is None or p.last_day >= cutoff
    }
    expired_names = dict.fromkeys(
        p.name for p in partitions if p.name not in retained_names
    )
    tasks = [
        partial(_archive_partition, table, name, folder, before_check)
        for name in expired_names
    ]
    results = list(run_concurrently(table.spark, tasks, workers))
    if verified_names := [
        result.partition for result in results if result.error is None
    ]:
        empty_df = create_local_df(table.spark, [], table.schema)
        staged = table.stage(empty_df, PartitionSet.named(verified_names))
        table.publish(staged)
        table.drop_emptied(staged)
    return results


def list_archives(spark: SparkSession, folder: str) -> list[Export]:
    """Return the verified archives in a directory. Each is named after its partition."""
    names = [
        name for name in storage.list_names(spark, folder) if not name.startswith("_")
    ]
    return [Export(spark, f"{folder}/{name}") for name in names]


def _archive_partition(
    table: CatalogTable,
    name: str,
    folder: str,
    before_check: Callable[[Export], None] | None,
) -> ArchiveResult:
    spark = table.spark
    partition_df = table.read(PartitionSet.named([name]))
    paths_hash = hashlib.sha256(
        " ".join(sorted(partition_df.inputFiles())).encode()
    ).hexdigest()[:12]
    archive_path = f"{folder}/{name}-{paths_hash}"
    staging_dir = storage.ManagedFolder(spark, folder, "_unproven")
    try:
        archive = Export(spark, archive_path)
        if not storage.exists(spark, archive_path):
            staging_path = f"{staging_dir.path}/archive"
            archive = export_rows(
                partition_df, staging_path, Quoted(), name=name, compression="gzip"
            )
            if before_check is not None:
                before_check(archive)
        actual = _count_and_checksum(archive.read())
        expected = _count_and_checksum(partition_df)
        if actual != expected:
            raise RowCountMismatchError(
                f"{actual[0]} archived rows differ from the {expected[0]} stored"
            )
        if archive.folder != archive_path:
            storage.move(spark, archive.folder, archive_path)
        return ArchiveResult(name, actual[0])
    except Exception as error:
        log.warning("%s stays in %s: %s", name, table.name, error)
        return ArchiveResult(name, error=error)
    finally:
        staging_dir.remove()


def _count_and_checksum(df: DataFrame) -> tuple:
    """Return the row count and checksum. ``xxhash64`` skips nulls, so null flags are hashed too."""
    cols = columns(df.columns)
    row_hash = F.xxhash64(*cols, *(col.isNull() for col in cols)).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())

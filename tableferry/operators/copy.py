"""Copy tables and query results. A plain copy is one scan and one write, without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tableferry.concurrency import run_concurrently
from tableferry.errors import OptionError
from tableferry.frames import Condition
from tableferry.functions.keys import SHARD_COLUMN, KeyRange, hash_bucket
from tableferry.functions.partitions import (
    PARTITION,
    SUBPARTITION,
    Partitioning,
    PartitionSet,
)
from tableferry.operators.load import LoadReport, Mode, load_rows
from tableferry.operators.matching import Match
from tableferry.operators.rejects import Rejects
from tableferry.operators.selection import RecentDays, select_rows
from tableferry.operators.shards import ShardTally, plan_ranges
from tableferry.sources import (
    CatalogTable,
    Database,
    DatabaseTable,
    Table,
    Target,
    View,
)

log = logging.getLogger(__name__)

BUCKET_COLUMN = "bucket_no"


def copy_table(
    source: Table,
    target: Target,
    *,
    partition: str | None = None,
    subpartition: str | None = None,
    recent: RecentDays | None = None,
    where: Condition | None = None,
    cap: int = 0,
    mode: Mode | str = Mode.APPEND,
    match: Match | str = Match.STRICT,
    to_partition: str | None = None,
    to_subpartition: str | None = None,
    rejects: Rejects | None = None,
    regroup: bool = False,
    count_target: bool = False,
) -> LoadReport:
    """Copy all or part of a table into a target whose schema may differ.

    ``partition``, ``subpartition``, ``recent``, ``where`` and ``cap`` select the rows; see
    ``select_rows``. ``mode``, ``match``, ``rejects``, ``regroup`` and ``count_target`` control how
    they are loaded; see ``load_rows``.

    A partitioned target assigns rows to partitions dynamically. Set ``to_partition`` or
    ``to_subpartition`` to restrict the load to one partition and reject rows that belong elsewhere.
    """
    if cap and Mode(mode) is Mode.REPLACE_WHERE:
        raise OptionError(
            "a capped copy cannot replace all the rows that pass its filter"
        )
    target_partition = _resolve_target_partition(target, to_partition, to_subpartition)
    if target_partition is not None and rejects is None:
        raise OptionError("loading into a named partition needs a place for rejects")
    selection = select_rows(
        source,
        partition=partition,
        subpartition=subpartition,
        recent=recent,
        where=where,
        cap=cap,
    )
    return load_rows(
        selection.rows,
        target,
        mode=mode,
        match=match,
        partitions=target_partition or selection.partitions,
        where=where,
        rejects=rejects,
        regroup=regroup,
        count_target=count_target,
    )


def _resolve_target_partition(
    target: Target, partition: str | None, subpartition: str | None
) -> PartitionSet | None:
    if partition and subpartition:
        raise OptionError("give only one of to_partition and to_subpartition")
    if not partition and not subpartition:
        return None
    level = PARTITION if partition else SUBPARTITION
    resolved = target.require_partitioning(level).partition_named(
        partition or subpartition, level
    )
    return PartitionSet(level, (resolved,))


def copy_tables(
    table_pairs: Sequence[tuple[Table, Target]], *, workers: int = 1, **options
) -> list[LoadReport]:
    """Copy each source to its target with the same ``copy_table`` options.

    Up to ``workers`` tables are copied concurrently. Partition patterns are resolved per table.
    """
    if not table_pairs:
        raise OptionError("the list of tables is empty")
    copy_jobs = [
        partial(copy_table, source, target, **options) for source, target in table_pairs
    ]
    return list(run_concurrently(table_pairs[0][0].spark, copy_jobs, workers))


def copy_by_name(
    spark: SparkSession,
    tables: Sequence[str],
    *,
    from_database: Database | None = None,
    to_database: Database | None = None,
    to_schema: str | None = None,
    to_table: str | None = None,
    partitioning: Partitioning | None = None,
    split_on: str | Mapping[str, str] | None = None,
    **options,
) -> list[LoadReport]:
    """Copy tables named ``schema.table``. The target's schema and name default to the source's.

    A side with no database uses the Spark catalog. ``partitioning`` applies to database tables,
    which have no partition metadata. ``split_on`` parallelizes their reads across connections; pass
    one column for all tables or a per-table mapping. Other options are passed to ``copy_tables``.
    """
    if to_table is not None and len(tables) != 1:
        raise OptionError("a target table can be named for a single source only")

    def resolve_table(database: Database | None, name: str) -> Target:
        split_col = split_on.get(name) if isinstance(split_on, Mapping) else split_on
        return (
            database.table(name, partitioning, split_col)
            if database
            else CatalogTable(spark, name)
        )

    table_pairs = []
    for source in tables:
        schema, _, table = source.rpartition(".")
        if not schema:
            raise OptionError(f"name a source as schema.table, not {source!r}")
        target = f"{to_schema or schema}.{to_table or table}"
        if from_database == to_database and target.lower() == source.lower():
            raise OptionError(f"{source} cannot be copied onto itself")
        table_pairs.append(
            (resolve_table(from_database, source), resolve_table(to_database, target))
        )
    return copy_tables(table_pairs, **options)


def copy_query(
    spark: SparkSession,
    sql: str,
    target: Target | str,
    *,
    parameters: Mapping[str, object] | None = None,
    mode: Mode | str = Mode.APPEND,
    **options,
) -> LoadReport:
    """Load the result of a Spark SQL query, matching columns by name and casting their types.

    A string ``target`` names a catalog table. For SQL in a database's native dialect, pass
    ``Database.query(sql)`` to ``copy_table``.
    """
    if not target:
        raise OptionError("a query copy needs the name of its target")
    if isinstance(target, str):
        target = CatalogTable(spark, target)
    query = View.of_query(spark, sql, parameters)
    return copy_table(query, target, mode=mode, **{"match": Match.NAME, **options})


@dataclass(frozen=True)
class ShardedReport:
    """The load report for a sharded copy, with each shard's key bounds and row count."""

    load: LoadReport
    shards: Sequence[KeyRange]


def copy_sharded(
    source: Table,
    target: Target,
    key: str,
    shards: int,
    *,
    partition: str | None = None,
    subpartition: str | None = None,
    where: Condition | None = None,
    **options,
) -> ShardedReport:
    """Copy a table in ranges of ``key`` with approximately equal row counts.

    A database source is read with one connection per range. File sources are already read in
    parallel, so their rows are only counted per range during the copy. All shards share one write,
    so if any fails, none is loaded. Other options are passed to ``load_rows``.
    """
    selection = select_rows(
        source, partition=partition, subpartition=subpartition, where=where
    )
    options |= {"partitions": selection.partitions, "where": where}
    if isinstance(source, DatabaseTable):
        ranges = plan_ranges(selection.rows, key, shards)
        df = source.read_ranges(key, ranges, selection.partitions).drop(SHARD_COLUMN)
        report = load_rows(df if where is None else df.where(where), target, **options)
    else:
        shard_counter = ShardTally(selection.rows, key, shards)
        report = load_rows(shard_counter.rows, target, **options)
        ranges = shard_counter.ranges()
    for key_range in ranges:
        log.info("%s: %s", target.name, key_range)
    return ShardedReport(report, ranges)


def copy_bucket(
    source: Table,
    target: Target,
    key: Sequence[str],
    bucket: int,
    buckets: int,
    **options,
) -> LoadReport:
    """Copy one hash bucket of a table, so a large copy can be split across separate runs.

    If the target has an integer ``bucket_no`` column, it is set to the bucket number. Other options
    are passed to ``copy_table``.
    """
    if not 0 <= bucket < buckets:
        raise OptionError(f"bucket {bucket} is not one of 0 to {buckets - 1}")
    df = source.read().where(hash_bucket(key, buckets) == bucket)
    df = df.withColumn(BUCKET_COLUMN, F.lit(bucket))
    return copy_table(View(df, source.name, source.partitioning), target, **options)

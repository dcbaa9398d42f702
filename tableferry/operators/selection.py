"""Select source rows by applying partition selection, a filter and a row limit, in that order."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import PartitionNotFoundError, OptionError
from tableferry.frames import (
    Condition,
    column,
    columns,
    prevent_inlining,
    to_column,
    create_local_df,
)
from tableferry.functions.partitions import (
    PARTITION,
    SUBPARTITION,
    Partition,
    Partitioning,
    PartitionSet,
)
from tableferry.operators.caps import cap_rows
from tableferry.operators.ordering import SortOrder
from tableferry.sources import Table

# Lookback in days for an open-ended range.
OPEN_END_DAYS = 750


@dataclass(frozen=True)
class RecentDays:
    """A lookback window in days, counted back from ``as_of`` (day 0).

    A ``span`` of ``N`` means days 0 to N-1, and ``"a:b"`` days a to b-1. Either end may be open.
    """

    as_of: date
    span: int | str

    def bounds(self) -> tuple[date, date]:
        """Return the start and end dates, both inclusive."""
        parsed = re.fullmatch(r"(?:([0-9]*):)?([0-9]*)", str(self.span).strip())
        if parsed is None or not parsed[0]:
            raise OptionError(f"a range of days is N or a:b, not {self.span!r}")
        start = int(parsed[1] or 0)
        end = int(parsed[2] or OPEN_END_DAYS)
        if start >= end:
            raise OptionError(f"the range {self.span!r} holds no day")
        return self.as_of - timedelta(days=end - 1), self.as_of - timedelta(days=start)


@dataclass(frozen=True)
class Selection:
    """The selected rows, without and with partition name columns, and the selected partitions."""

    rows: DataFrame
    labelled: DataFrame
    partitions: PartitionSet | None


def select_rows(
    source: Table,
    *,
    partition: str | None = None,
    subpartition: str | None = None,
    recent: RecentDays | None = None,
    where: Condition | None = None,
    cap: int = 0,
    cap_order: SortOrder = (),
) -> Selection:
    """Select rows from a source table.

    ``partition`` is a regular expression that must match the full partition name, so a plain name
    works too. ``subpartition`` may match anywhere in a subpartition's name. ``recent`` selects the
    partitions that overlap its date range. Empty partitions are never selected.

    ``cap`` limits the rows matching ``where``, per partition if partitions were selected and
    overall otherwise; 0 means no limit. The first rows by ``cap_order`` are kept, or arbitrary
    rows if no order is given.
    """
    if cap < 0:
        raise OptionError("a cap cannot be negative")
    partitions = resolve_partitions(source, partition, subpartition, recent)
    df = source.read() if partitions is None else source.read_labelled(partitions)
    if where is not None:
        df = df.where(to_column(where))
    if cap:
        group_column = partitions and partitions.level
        if source.has_one_reader and not group_column and not cap_order:
            # The source is read by a single task anyway, so a limit lets it stop fetching early.
            df = df.limit(cap)
        df = cap_rows(
            df,
            cap,
            cap_order,
            group_column,
            from_parquet=source.file_format == "parquet",
        )
    return Selection(df.select(columns(source.schema.names)), df, partitions)


def resolve_partitions(
    source: Table,
    partition: str | None = None,
    subpartition: str | None = None,
    recent: RecentDays | None = None,
) -> PartitionSet | None:
    """Resolve one of three mutually exclusive partition selectors; return None if none is set."""
    if sum(option is not None for option in (partition, subpartition, recent)) > 1:
        raise OptionError("give only one of partition, subpartition and recent")
    if recent is not None:
        names = _partition_names_for_dates(source, *recent.bounds())
        return find_partitions(source, PARTITION, F.col(PARTITION).isin(list(names)))
    if partition is not None:
        matched = find_partitions(
            source, PARTITION, F.col(PARTITION).rlike(rf"\A(?:{partition})\z")
        )
    elif subpartition is not None:
        matched = find_partitions(
            source, SUBPARTITION, F.col(SUBPARTITION).rlike(subpartition)
        )
    else:
        return None
    if not matched.members:
        raise PartitionNotFoundError(
            f"nothing in {source.name} matches {partition or subpartition!r}"
        )
    return matched


def find_partitions(
    table: Table, level: str = PARTITION, name_filter: Column | None = None
) -> PartitionSet:
    """List the non-empty partitions matching ``name_filter``, oldest first.

    Only the partitioning columns are scanned, and stored tables are pruned to the matching
    partitions. Nothing is fetched for the other partitions, so there may be any number of them.
    """
    partitioning = table.require_partitioning(level)
    name_filter = F.lit(True) if name_filter is None else name_filter
    counts_df = count_by_partition(
        table.partition_values(level, name_filter), partitioning, level
    )
    partitions = [
        Partition(*fields) for *fields, _ in counts_df.where(name_filter).collect()
    ]
    partitions.sort(
        key=lambda partition: (partition.first_day or date.min, partition.name or "")
    )
    return PartitionSet(level, tuple(partitions))


def count_by_partition(
    df: DataFrame, partitioning: Partitioning, level: str
) -> DataFrame:
    """Return each ``Partition``'s fields and ``row_count``, with its name in column ``level``.

    Rows are grouped by date first, so that a name is built once per partition instead of per row.
    """
    value = column(partitioning.column)
    null_value = F.lit(None)
    by_calendar = partitioning.by_calendar
    counts_df = df.groupBy(
        (
            partitioning.first_day(value) if by_calendar else null_value.cast("date")
        ).alias("first_day"),
        (null_value if by_calendar else value).alias("value"),
        (
            column(partitioning.sub_column) if level == SUBPARTITION else null_value
        ).alias("sub_value"),
    ).agg(F.count("*").alias("row_count"))
    partition_key = F.col("first_day" if by_calendar else "value")
    return counts_df.select(
        prevent_inlining(
            partitioning.name(level, partition_key, F.col("sub_value"))
        ).alias(level),
        "first_day",
        partitioning.last_day(F.col("first_day")).alias("last_day"),
        "value",
        "sub_value",
        "row_count",
    )


def _partition_names_for_dates(
    table: Table, start_date: date, end_date: date
) -> set[str]:
    """Return the names of the partitions that overlap an inclusive date range."""
    partitioning = table.require_partitioning()
    if not partitioning.by_calendar:
        raise OptionError("recent days need partitions that follow the calendar")
    days = [
        (start_date + timedelta(days=offset),)
        for offset in range((end_date - start_date).days + 1)
    ]
    calendar_df = create_local_df(table.spark, days, "day DATE")
    return {
        row[0]
        for row in calendar_df.select(
            partitioning.name(PARTITION, F.col("day"))
        ).collect()
    }


def created_since(column_name: str, as_of: date, lookback_days: int) -> Condition:
    """Build a filter for timestamps later than midnight ``lookback_days`` days before ``as_of``."""
    return column(column_name) > F.lit(as_of - timedelta(days=lookback_days))

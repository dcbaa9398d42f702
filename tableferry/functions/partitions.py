"""Partition naming rules, partition sets and partition filters."""

from __future__ import annotations

import calendar
import re
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.frames import any_of, column, columns, constant, quoted
from tableferry.functions.datetimes import COMPACT_DATE, format_date
from tableferry.functions.sqltext import literal

PARTITION = "partition_name"
SUBPARTITION = "subpartition_name"

PARTITION_RULES = ("day", "half_month", "month", "range", "value")
FIRST_HALF_DAYS = 15

_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_NAME_PATTERNS = {
    "day": r"P(?P<year>[0-9]{4})(?P<month>[0-9]{2})(?P<day>[0-9]{2})",
    "half_month": r"(?P<month>[A-Z]{3})_(?P<year>[0-9]{2})(?P<half>[12])",
    "month": r"M(?P<year>[0-9]{4})(?P<month>[0-9]{2})",
}


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme that derives each row's partition name from ``column``.

    The ``day``, ``half_month`` and ``month`` rules produce names like ``P20241210``, ``DEC_241``
    and ``M202412``, and ``value`` uses the value itself. For ``range``, ``last_days`` maps custom
    partition names to inclusive end dates. If ``sub_column`` is set, its value is appended to form
    the subpartition name: ``DEC_241_ORBIT``.
    """

    rule: str
    column: str
    sub_column: str | None = None
    last_days: Mapping[str, date | str] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if self.rule not in PARTITION_RULES:
            raise OptionError(
                f"partition rule {self.rule!r} is not one of {', '.join(PARTITION_RULES)}"
            )
        if (self.rule == "range") != bool(self.last_days):
            raise OptionError("the rule 'range', and no other, needs last_days")

    @property
    def by_calendar(self) -> bool:
        return self.rule != "value"

    @property
    def columns(self) -> list[str]:
        """The names of the partition key columns."""
        return [self.column, self.sub_column] if self.sub_column else [self.column]

    @property
    def levels(self) -> list[str]:
        """The names of the columns that ``label`` adds."""
        return [PARTITION, SUBPARTITION] if self.sub_column else [PARTITION]

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's partition name, and its subpartition name if there are two levels."""
        key_columns = columns(self.columns)
        return df.withColumns(
            {level: self.name(level, *key_columns) for level in self.levels}
        )

    def regroup(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that each task has few partitions and large partitions span many tasks.

        Each task writes one file per table partition, so this adds a shuffle to avoid many small
        files. It is unnecessary if the data is already roughly sorted by partition.
        """
        return (
            self.label(df).hint("rebalance", *self.levels).select(columns(df.columns))
        )

    def name(
        self, level: str, value: Column, sub_value: Column | None = None
    ) -> Column:
        """Return the partition or subpartition name for the given key values."""
        if level == SUBPARTITION:
            return F.concat_ws(
                "_", self.name(PARTITION, value), sub_value.cast("string")
            )
        if not self.by_calendar:
            # Spark writes empty strings and nulls to the same partition.
            return F.nullif(value.cast("string"), F.lit(""))
        date_col = value.cast("date")
        if self.rule == "range":
            return self._of_range(date_col, "name")
        if self.rule == "day":
            return F.concat(F.lit("P"), format_date(date_col, COMPACT_DATE))
        if self.rule == "month":
            return F.concat(F.lit("M"), format_date(date_col, "YYYYMM"))
        half = F.when(F.dayofmonth(date_col) <= FIRST_HALF_DAYS, "1").otherwise("2")
        return F.concat(format_date(date_col, "MON_RR"), half)

    def first_day(self, value: Column) -> Column:
        """Return the first day of the date partition containing ``value``."""
        date_col = value.cast("date")
        if self.rule == "range":
            return self._of_range(date_col, "first_day")
        if self.rule == "day":
            return date_col
        month_start = F.trunc(date_col, "month")
        if self.rule == "month":
            return month_start
        second_half_start = F.date_add(month_start, FIRST_HALF_DAYS)
        return F.when(date_col < second_half_start, month_start).otherwise(
            second_half_start
        )

    def last_day(self, value: Column) -> Column:
        """Return the last day of the date partition containing ``value``."""
        date_col = value.cast("date")
        if self.rule == "range":
            return self._of_range(date_col, "last_day")
        if self.rule == "day":
            return date_col
        if self.rule == "month":
            return F.last_day(date_col)
        first_half_end = F.date_add(F.trunc(date_col, "month"), FIRST_HALF_DAYS - 1)
        return F.when(date_col <= first_half_end, first_half_end).otherwise(
            F.last_day(date_col)
        )

    def partition_named(self, name: str, level: str = PARTITION) -> Partition:
        """Parse a partition name into its date range or values. Two-digit years are 1950 to 2049.

        Values are returned as strings. For a ``value`` subpartition, they are left unset unless the
        name contains exactly one underscore.
        """
        if not self.by_calendar:
            values = [name] if level == PARTITION else name.split("_")
            is_unambiguous = len(values) == self.levels.index(level) + 1
            return (
                Partition(name, None, None, *values)
                if is_unambiguous
                else Partition(name)
            )
        name_pattern = _NAME_PATTERNS.get(self.rule) or "|".join(
            map(re.escape, self.last_days)
        )
        suffix_pattern = "" if level == PARTITION else "(?:_(?P<sub>.*))?"
        if match := re.fullmatch(
            f"(?P<own>{name_pattern}){suffix_pattern}", name, re.DOTALL
        ):
            with suppress(ValueError):
                return Partition(
                    name, *self._days_of(match), None, match.groupdict().get("sub")
                )
        raise OptionError(f"{name!r} is no name of a partition by {self.rule}")

    def _days_of(self, match: re.Match) -> tuple[date, date]:
        if self.rule == "range":
            return next(
                (p.first_day, p.last_day)
                for p in self._ranges()
                if p.name == match["own"]
            )
        if self.rule == "half_month":
            year = 1950 + (int(match["year"]) - 50) % 100
            month = _MONTHS.index(match["month"]) + 1
        else:
            year = int(match["year"])
            month = int(match["month"])
        first_day = 1
        last_day = calendar.monthrange(year, month)[1]
        if self.rule == "day":
            first_day = last_day = int(match["day"])
        elif self.rule == "half_month" and match["half"] == "1":
            last_day = FIRST_HALF_DAYS
        elif self.rule == "half_month":
            first_day = FIRST_HALF_DAYS + 1
        return date(year, month, first_day), date(year, month, last_day)

    def _ranges(self) -> list[Partition]:
        ends = sorted(
            (date.fromisoformat(str(end)), name) for name, end in self.last_days.items()
        )
        starts = [date.min, *[end + timedelta(days=1) for end, _ in ends[:-1]]]
        return [Partition(name, start, end) for start, (end, name) in zip(starts, ends)]

    def _of_range(self, date_col: Column, attribute: str) -> Column:
        """Return an attribute of the range partition containing a date, or null if out of range."""
        cases = [
            F.when(
                date_col <= constant(partition.last_day),
                constant(getattr(partition, attribute)),
            )
            for partition in self._ranges()
        ]
        return F.coalesce(*cases)


@dataclass(frozen=True)
class Partition:
    """A partition or subpartition. Rows with a null partition key share an unnamed partition.

    Partitions discovered in a table also carry their date range or ``value``, and ``sub_value``.
    """

    name: str | None
    first_day: date | None = None
    last_day: date | None = None
    value: Any = None
    sub_value: Any = None

    def comparisons(self, partitioning: Partitioning) -> list[tuple[str, str, Any]]:
        """Return the partition's known predicates as ``(column, operator, value)`` tuples."""
        has_upper_bound = self.last_day not in (None, date.max)
        predicates = [
            (partitioning.column, "=", self.value),
            (partitioning.column, ">=", self.first_day),
            (
                partitioning.column,
                "<",
                self.last_day + timedelta(days=1) if has_upper_bound else None,
            ),
            (partitioning.sub_column, "=", self.sub_value),
        ]
        return [
            (name, op, bound) for name, op, bound in predicates if bound is not None
        ]


@dataclass(frozen=True)
class PartitionSet:
    """A set of partitions at one level, either ``PARTITION`` or ``SUBPARTITION``."""

    level: str
    members: tuple[Partition, ...]

    @classmethod
    def named(cls, names: Iterable[str | None], level: str = PARTITION) -> PartitionSet:
        """Create a partition set from names only."""
        return cls(level, tuple(Partition(name) for name in names))

    @property
    def names(self) -> tuple[str | None, ...]:
        return tuple(dict.fromkeys(partition.name for partition in self.members))

    def only(self, names: Container[str | None]) -> PartitionSet:
        """Return the subset of partitions with the given names."""
        return PartitionSet(
            self.level, tuple(p for p in self.members if p.name in names)
        )

    def by_name(self) -> Column:
        """Build a filter for these partitions on the name column from ``Partitioning.label``."""
        is_selected = F.col(self.level).isin(
            [name for name in self.names if name is not None]
        )
        return (
            is_selected | F.col(self.level).isNull()
            if None in self.names
            else is_selected
        )

    def by_value(self, partitioning: Partitioning) -> Column:
        """Build a pushdown filter for files and databases that covers at least these partitions.

        Adjacent dates are merged into ranges and values into IN lists to scale to many partitions.
        """
        partitions_by_sub_value = defaultdict(list)
        for partition in self.members:
            partitions_by_sub_value[partition.sub_value].append(partition)
        sub_values_by_ranges = defaultdict(list)
        for sub_value, partitions in partitions_by_sub_value.items():
            sub_values_by_ranges[_merge_partition_ranges(partitions)].append(sub_value)
        return any_of(
            _build_range_filter(partitioning, ranges)
            & _among(partitioning.sub_column, sub_values)
            for ranges, sub_values in sub_values_by_ranges.items()
        )


def _merge_partition_ranges(partitions: Sequence[Partition]) -> tuple[Partition, ...]:
    """Return unnamed copies of the partitions, merging adjacent or overlapping date ranges."""
    merged: list[Partition] = []
    for partition in sorted(
        partitions, key=lambda partition: partition.first_day or date.min
    ):
        prev_end = merged[-1].last_day if merged else None
        if (
            prev_end
            and partition.first_day
            and (partition.first_day - prev_end).days <= 1
        ):
            merged[-1] = Partition(
                None, merged[-1].first_day, max(prev_end, partition.last_day)
            )
        else:
            merged.append(
                Partition(
                    None, partition.first_day, partition.last_day, partition.value
                )
            )
    return tuple(merged)


def _build_range_filter(
    partitioning: Partitioning, partitions: Sequence[Partition]
) -> Column:
    if not partitioning.by_calendar:
        return _among(
            partitioning.column, [partition.value for partition in partitions]
        )

    def build_predicate(partition: Partition) -> str:
        bounds = partition.comparisons(partitioning)
        return " AND ".join(
            f"{quoted(name)} {op} {literal(bound)}" for name, op, bound in bounds
        )

    return F.expr(
        " OR ".join(build_predicate(partition) or "true" for partition in partitions)
    )


def _among(column_name: str | None, values: Sequence[Any]) -> Column:
    """Build an IN predicate. Matches all rows if ``values`` contains None (null or unknown)."""
    return (
        F.lit(True)
        if None in values
        else column(column_name).isin([*map(constant, values)])
    )

"""Load rows into a target. This is the final step of every copy and file load."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError, TargetNotEmptyError
from tableferry.frames import (
    Condition,
    ObservedMetrics,
    to_column,
    first_matching_label,
    create_local_df,
)
from tableferry.functions.partitions import PartitionSet
from tableferry.functions.schemas import select_fields
from tableferry.operators.matching import ColumnMapping, Match, match_columns
from tableferry.operators.rejects import (
    REJECT_REASON_COLUMN,
    Rejects,
    build_column_checks,
    build_partition_check,
)
from tableferry.sources import Target
from tableferry.storage import materialized

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """Write mode that determines how a load handles the target's existing rows."""

    APPEND = "append"
    """Keep all existing rows."""

    IF_EMPTY = "if_empty"
    """Fail if the target is not empty."""

    CREATE = "create"
    """Create the target with the input schema; fail if it already exists."""

    REPLACE = "replace"
    """Overwrite all existing rows."""

    REPLACE_PARTITIONS = "replace_partitions"
    """Overwrite the selected partitions, including those that receive no new rows."""

    REPLACE_WHERE = "replace_where"
    """Overwrite the rows that match the filter, within the selected partitions if specified."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``rows_before`` and ``rows_after`` are None unless requested."""

    target: str
    rows_written: int
    rows_rejected: int
    columns_left_out: tuple[str, ...]
    columns_unfilled: tuple[str, ...]
    partitions: tuple[str | None, ...]
    rows_before: int | None
    rows_after: int | None
    rows_discarded: int = 0


def load_rows(
    rows: DataFrame,
    target: Target,
    *,
    mode: Mode | str = Mode.APPEND,
    match: Match | str = Match.STRICT,
    partitions: PartitionSet | None = None,
    where: Condition | None = None,
    rejects: Rejects | None = None,
    regroup: bool = False,
    count_target: bool = False,
) -> LoadReport:
    """Map rows to the target schema and write them. A failed load leaves existing rows intact.

    ``partitions`` and ``where`` select the rows that ``replace_partitions`` and ``replace_where``
    overwrite. If ``rejects`` is set, rows that violate the target's nullability, types or declared
    lengths, or that belong outside ``partitions``, are quarantined there instead of being loaded,
    with all their columns and a reject reason.

    ``regroup`` first repartitions the rows by the target's partitioning, which avoids many small
    files when the input is unordered. ``count_target`` counts target rows before and after the load.
    """
    mode = Mode(mode)
    if mode is Mode.REPLACE_PARTITIONS and partitions is None:
        raise OptionError("replacing partitions needs a choice of partitions")
    if mode is Mode.REPLACE_WHERE and where is None:
        raise OptionError("replacing the rows that pass a filter needs a filter")
    if mode is Mode.REPLACE and partitions is not None:
        raise OptionError(
            "'replace' would also empty the other partitions; use replace_partitions"
        )
    with ExitStack() as stack:
        if mode is Mode.CREATE:
            stack.enter_context(target.creating(rows.schema))
            match = Match.POSITION
        target.recover()
        if mode is Mode.IF_EMPTY and not target.read().isEmpty():
            raise TargetNotEmptyError(f"{target.name} holds rows already")
        mapping = match_columns(rows.schema, target.schema, match)
        if mode is Mode.REPLACE_WHERE:
            _require_filter_columns_mapped(where, mapping, target)
        rows_rejected = 0
        if rejects is not None:
            checked_df = _with_reject_reasons(
                rows, mapping, target, partitions, rejects
            )
            rows, rows_rejected = _quarantine_rejects(
                stack.enter_context(materialized(checked_df)), rejects
            )
        rows_before = target.count() if count_target else None
        mapped_df = (
            target.regroup(mapping.apply(rows)) if regroup else mapping.apply(rows)
        )
        rows_written = _write(mapped_df, target, mode, partitions, where)
    report = LoadReport(
        target=target.name,
        rows_written=rows_written,
        rows_rejected=rows_rejected,
        columns_left_out=mapping.left_out,
        columns_unfilled=mapping.unfilled,
        partitions=partitions.names if partitions else (),
        rows_before=rows_before,
        rows_after=target.count() if count_target else None,
    )
    log.info("%s", report)
    return report


def _require_filter_columns_mapped(
    where: Condition, mapping: ColumnMapping, target: Target
) -> None:
    """Raise if the filter uses an unmapped column, since a rerun would not match the new rows."""
    try:
        create_local_df(
            target.spark, [], select_fields(target.schema, *mapping.feeds)
        ).where(to_column(where))
    except AnalysisException as error:
        if error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise OptionError(
                f"the filter may only name {list(mapping.feeds)}"
            ) from error


def _with_reject_reasons(
    rows: DataFrame,
    mapping: ColumnMapping,
    target: Target,
    partitions: PartitionSet | None,
    rejects: Rejects,
) -> DataFrame:
    checks = list(build_column_checks(mapping, rejects.labels))
    if (
        partitions
        and target.partitioning
        and partitions.level in target.partitioning.levels
    ):
        checks.append(build_partition_check(mapping, target.partitioning, partitions))
    return rows.withColumn(REJECT_REASON_COLUMN, first_matching_label(checks))


def _quarantine_rejects(
    checked_df: DataFrame, rejects: Rejects
) -> tuple[DataFrame, int]:
    """Write the rejected rows, and return the valid rows and the reject count."""
    rejected = ObservedMetrics(
        checked_df.where(F.col(REJECT_REASON_COLUMN).isNotNull())
    )
    rejected.rows.write.parquet(rejects.folder)
    rejects.enforce(rejected.row_count)
    return checked_df.where(F.col(REJECT_REASON_COLUMN).isNull()), rejected.row_count


def _write(
    rows: DataFrame,
    target: Target,
    mode: Mode,
    partitions: PartitionSet | None,
    where: Condition | None,
) -> int:
    if mode is Mode.REPLACE:
        return target.replace(rows)
    if mode is Mode.REPLACE_PARTITIONS:
        return target.replace(rows, partitions)
    if mode is Mode.REPLACE_WHERE:
        return target.replace(rows, partitions, where)
    return target.append(rows)

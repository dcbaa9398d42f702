"""Detect rows that violate the target's constraints before they can fail the whole load."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.errors import RejectLimitExceededError
from tableferry.frames import holds
from tableferry.functions.partitions import Partitioning, PartitionSet
from tableferry.functions.schemas import (
    declared_length,
    is_required,
    select_fields,
    type_class,
)
from tableferry.operators.matching import ColumnMapping

REJECT_REASON_COLUMN = "reject_reason"
DEFAULT_ERROR_LIMIT = 10


@dataclass(frozen=True)
class Rejects:
    """Output location and error limit for a load's rejected rows.

    ``folder`` must not exist yet. If more than ``limit`` rows are rejected, nothing is loaded; None
    means no limit. ``labels`` overrides the column names used in reject reasons.
    """

    folder: str
    limit: int | None = DEFAULT_ERROR_LIMIT
    labels: Mapping[str, str] = field(default_factory=dict)

    def enforce(self, rejected_count: int) -> None:
        """Raise if the number of rejected rows exceeds the limit."""
        if self.limit is not None and rejected_count > self.limit:
            raise RejectLimitExceededError(
                f"{rejected_count} rows were rejected, more than the limit of {self.limit}; "
                f"see {self.folder}"
            )


def build_column_checks(
    mapping: ColumnMapping, labels: Mapping[str, str]
) -> Iterator[tuple[Column, str]]:
    """Yield a source-row reject condition and reason per target constraint, in column order."""
    for target_field in mapping.target:
        label = labels.get(target_field.name, target_field.name)
        source_field = mapping.feeds.get(target_field.name)
        value = mapping.source_value(target_field.name)
        if is_required(target_field):
            yield value.isNull(), f"missing_{label}"
        if source_field is None:
            continue
        cast_value = value.try_cast(target_field.dataType)
        if source_field.dataType != target_field.dataType:
            reason = "too_large" if type_class(source_field) == "number" else "invalid"
            yield value.isNotNull() & cast_value.isNull(), f"{label}_{reason}"
        if declared_length(target_field) is not None:
            yield F.length(cast_value) > declared_length(
                target_field
            ), f"{label}_too_long"


def build_partition_check(
    mapping: ColumnMapping, partitioning: Partitioning, allowed: PartitionSet
) -> tuple[Column, str]:
    """Return a reject condition and reason for source rows outside the allowed target partitions."""
    partition_fields = select_fields(mapping.target, *partitioning.columns)
    values = [
        mapping.source_value(f.name).try_cast(f.dataType) for f in partition_fields
    ]
    is_allowed = partitioning.name(allowed.level, *values).isin(list(allowed.names))
    return ~holds(is_allowed), "wrong_partition"

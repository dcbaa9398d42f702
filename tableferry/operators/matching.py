"""Map source columns to a target with a different schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import SchemaMismatchError
from tableferry.frames import column
from tableferry.functions.schemas import field_signature, type_class

BASIC_CLASSES = {"text", "number", "date"}


class Match(StrEnum):
    """Rule for matching source columns to target columns. Name matching is case-insensitive."""

    STRICT = "strict"
    """Match on name, type and declared length, so values are never converted."""

    NAME = "name"
    """Match on name and cast to the target type."""

    BASIC = "basic"
    """Match on name if both columns are text, number or date, and cast to the target type."""

    POSITION = "position"
    """Match on ordinal position and cast to the target type."""


@dataclass(frozen=True)
class ColumnMapping:
    """The result of matching two schemas. ``feeds`` maps target column names to source fields."""

    source: StructType
    target: StructType
    feeds: Mapping[str, StructField]

    @property
    def left_out(self) -> tuple[str, ...]:
        """The unmapped source columns, which are not copied."""
        mapped_names = {field.name for field in self.feeds.values()}
        return tuple(name for name in self.source.names if name not in mapped_names)

    @property
    def unfilled(self) -> tuple[str, ...]:
        """The unmapped target columns, which are null in new rows."""
        return tuple(name for name in self.target.names if name not in self.feeds)

    def source_value(self, target_name: str) -> Column:
        """Return the uncast source column for a target column, or a null literal if unmapped."""
        return (
            column(self.feeds[target_name].name)
            if target_name in self.feeds
            else F.lit(None)
        )

    def values(self) -> dict[str, Column]:
        """Return the source expression for each target column, cast to the target type."""
        return {
            field.name: self.source_value(field.name).cast(field.dataType)
            for field in self.target
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Project source rows to the target's column names, order and types."""
        return df.select([value.alias(name) for name, value in self.values().items()])


def match_columns(
    source: StructType, target: StructType, match: Match | str = Match.STRICT
) -> ColumnMapping:
    """Build the column mapping between two schemas. Raise if no column can be copied."""
    match = Match(match)
    if match is Match.POSITION:
        if len(source) != len(target):
            raise SchemaMismatchError(
                f"{len(source)} source columns cannot feed {len(target)}"
            )
        return ColumnMapping(source, target, dict(zip(target.names, source)))

    by_name = {field.name.lower(): field for field in source}
    name_matches = [
        (by_name[tgt.name.lower()], tgt)
        for tgt in target
        if tgt.name.lower() in by_name
    ]
    field_map = {
        tgt.name: src for src, tgt in name_matches if _is_compatible(src, tgt, match)
    }
    if not field_map:
        raise SchemaMismatchError(
            f"{source.names} and {target.names} share no column ({match} match)"
        )
    return ColumnMapping(source, target, field_map)


def _is_compatible(source: StructField, target: StructField, match: Match) -> bool:
    if match is Match.STRICT:
        return field_signature(source) == field_signature(target)
    if match is Match.BASIC:
        return {type_class(source), type_class(target)} <= BASIC_CLASSES
    return True

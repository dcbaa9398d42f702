"""Serialization of typed values to and from the fields of text records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import SchemaMismatchError
from tableferry.frames import column
from tableferry.functions.datetimes import (
    format_date,
    format_timestamp,
    parse_datetime,
    to_utc_timestamp_ntz,
)
from tableferry.functions.schemas import PATTERN_KEY, type_class


def to_text(field: StructField, mask: str) -> Column:
    """Format a column as a string, preserving nulls. ``mask`` applies to dates and timestamps."""
    _require_scalar_type(field)
    value = column(field.name)
    match field.dataType:
        case DateType():
            return format_date(value, mask)
        case TimestampNTZType():
            return format_timestamp(value, mask)
        case TimestampType():
            return format_timestamp(to_utc_timestamp_ntz(value), mask)
    # Unlike cast, try_cast never formats small decimals in scientific notation.
    return value.try_cast("string")


def from_text(text: Column, field: StructField, masks: Sequence[str]) -> Column:
    """Strictly parse a string column as the field's type, returning null for invalid values.

    Whitespace is not trimmed, and numbers that exceed the column's scale are rejected.
    """
    _require_scalar_type(field)
    if type_class(field) in ("date", "timestamp"):
        value = parse_datetime(text, masks, field.dataType)
    else:
        value = text.try_cast(field.dataType)
    pattern = field.metadata.get(PATTERN_KEY) or _number_pattern(field.dataType)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value


def pack_row(schema: StructType) -> Column:
    """Serialize a row of arbitrary scalar values as hex-encoded JSON for ``unpack_rows``."""
    values = [
        (
            F.unix_micros(column(field.name))
            if _has_time_zone(field)
            else column(field.name)
        )
        for field in schema
    ]
    return F.hex(F.to_json(F.array([value.cast("string") for value in values])))


def unpack_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize rows from a single column produced by ``pack_row``."""
    string_values = F.from_json(F.unhex(packed_df[0]).cast("string"), "array<string>")
    typed_columns = []
    for index, field in enumerate(schema):
        text = F.col("texts")[index]
        value = F.timestamp_micros(text.cast("long")) if _has_time_zone(field) else text
        typed_columns.append(
            value.cast(field.dataType).alias(field.name, metadata=field.metadata)
        )
    return packed_df.select(string_values.alias("texts")).select(typed_columns)


def _has_time_zone(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _number_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        max_integer_digits = max(data_type.precision - data_type.scale, 1)
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return f"-?[0-9]{{1,{max_integer_digits}}}{fraction_pattern}"
    return None


def _require_scalar_type(field: StructField) -> None:
    if type_class(field) is None:
        raise SchemaMismatchError(
            f"{field.simpleString()} cannot be a field of a text record"
        )

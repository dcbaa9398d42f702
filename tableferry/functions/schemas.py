"""Schema helpers for database-style column constraints.

Declared lengths, NOT NULL constraints and regex patterns are stored in field metadata. Spark
preserves it in files and catalog tables but does not enforce it, so a copy can match columns by
declared length without failing on longer values.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    CharType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tableferry.errors import SchemaMismatchError

LENGTH_KEY = "declared_length"
REQUIRED_KEY = "required"
PATTERN_KEY = "pattern"

# Spark's metadata key for the original type of a CHAR(n) or VARCHAR(n) column exposed as a string.
_CHAR_VARCHAR_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

_TYPE_CLASSES = {
    "text": (StringType, CharType, VarcharType),
    "number": NumericType,
    "date": DateType,
    "timestamp": (TimestampNTZType, TimestampType),
    "boolean": BooleanType,
}


def declare(ddl: str, patterns: Mapping[str, str] | None = None) -> StructType:
    """Build a schema from a DDL string such as ``id BIGINT NOT NULL, name VARCHAR(60)``.

    ``patterns`` maps column names to regular expressions that values must fully match when loaded
    from a file.
    """
    fields = []
    for field in StructType.fromDDL(ddl):
        data_type = field.dataType
        metadata = dict(field.metadata)
        if isinstance(data_type, (CharType, VarcharType)):
            data_type, metadata[LENGTH_KEY] = StringType(), data_type.length
        if not field.nullable:
            metadata[REQUIRED_KEY] = True
        if patterns and field.name in patterns:
            metadata[PATTERN_KEY] = patterns[field.name]
        fields.append(StructField(field.name, data_type, True, metadata))
    return StructType(fields)


def with_lengths(schema: StructType, lengths: Mapping[str, int]) -> StructType:
    """Add declared lengths to a schema read from files, which do not store them."""
    return StructType(
        [
            (
                StructField(
                    field.name, field.dataType, True, {LENGTH_KEY: lengths[field.name]}
                )
                if field.name in lengths
                else field
            )
            for field in schema
        ]
    )


def get_field(schema: StructType, name: str) -> StructField:
    """Look up a field by name, case-insensitively as Spark and databases do."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise SchemaMismatchError(f"{name} is not among the columns {schema.names}")


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields, in the order given."""
    return StructType([get_field(schema, name) for name in names])


def extend_schema(schema: StructType, ddl: str) -> StructType:
    """Return a schema with the columns in ``ddl`` appended."""
    return StructType([*schema, *declare(ddl)])


def declared_length(field: StructField) -> int | None:
    """Return a string column's declared length in code points, if it has one."""
    if LENGTH_KEY in field.metadata:
        return field.metadata[LENGTH_KEY]
    match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(_CHAR_VARCHAR_TYPE_KEY, "")
    )
    return int(match[1]) if match else None


def is_required(field: StructField) -> bool:
    """Return whether a column was declared ``NOT NULL``."""
    return field.metadata.get(REQUIRED_KEY, False)


def type_class(field: StructField) -> str | None:
    """Classify a field as text, number, date, timestamp or boolean; None if nested or binary."""
    for name, types in _TYPE_CLASSES.items():
        if isinstance(field.dataType, types):
            return name
    return None


def field_signature(field: StructField) -> tuple[str, str, int | None]:
    """Return the lowercase name, type and declared length used to compare columns."""
    return field.name.lower(), field.dataType.simpleString(), declared_length(field)


def has_same_columns(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same columns in the same order."""
    return [field_signature(field) for field in left] == [
        field_signature(field) for field in right
    ]

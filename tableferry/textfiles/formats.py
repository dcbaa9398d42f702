"""Record formats for text files: delimited, fixed-width and quoted (CSV)."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import OptionError, SchemaMismatchError
from tableferry.frames import any_of, column, holds
from tableferry.functions import datetimes
from tableferry.functions.schemas import declared_length, type_class
from tableferry.functions.text import to_text
from tableferry.storage import generate_unique_id
from tableferry.textfiles.records import (
    BYTE_ORDER_MARK,
    IS_FIRST,
    RECORD,
    Reader,
    mark_first_records,
    read_records,
    with_file_metadata,
)

# Default fixed-width field sizes by type. String fields use their declared length.
FIELD_WIDTHS = {"number": 32, "date": 28, "timestamp": 28, "boolean": 5}

LINE_BREAKS = ("\n", "\r")

HAD_HEADER = "had_header"

_QUOTED_FIELD = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def field_column_name(index: int) -> str:
    """Return the name of the column where ``RecordFormat.with_fields`` puts a field's raw value."""
    return f"field_{index}"


@dataclass(frozen=True, kw_only=True)
class RecordFormat(ABC):
    """Base class for serializing rows to text records and reading them back.

    Writes use the first date or timestamp mask; reads accept any of them.
    With ``leading_header``, a load skips the first line of every file regardless of its content.
    """

    kind: ClassVar[str]

    terminator: str = "\n"
    date_masks: Sequence[str] = (datetimes.LONG_DATE,)
    timestamp_masks: Sequence[str] = (datetimes.LONG_TIMESTAMP,)
    leading_header: bool = False

    @abstractmethod
    def encode(self, schema: StructType) -> Column:
        """Serialize a row to a record, without the terminator."""

    @abstractmethod
    def misfit(self, schema: StructType) -> Column:
        """Return a non-null condition that is true for rows that would not survive a round trip."""

    @abstractmethod
    def header(self, schema: StructType) -> str:
        """Return the header line, without the line ending."""

    @abstractmethod
    def with_fields(self, records_df: DataFrame, schema: StructType) -> DataFrame:
        """Add a raw string column for each field. Missing fields are null."""

    def read(self, reader: Reader, path: str) -> DataFrame:
        """Read raw records with their source file metadata, as a batch or a stream."""
        return read_records(reader, path, self.terminator)

    def without_headers(self, records_df: DataFrame) -> DataFrame:
        """Strip headers from a batch and set ``had_header``. Header-only records become null."""
        if not self.leading_header:
            return records_df.withColumn(HAD_HEADER, F.lit(False))
        return _strip_header_line(mark_first_records(records_df), F.col(IS_FIRST))

    def record_faults(self, schema: StructType) -> list[tuple[Column, str]]:
        """Return record-level validation checks as (failure condition, label) pairs."""
        return []

    def fitted_to(self, schema: StructType) -> RecordFormat:
        """Return the format with its schema-dependent settings resolved."""
        return self

    def masks(self, field: StructField) -> Sequence[str]:
        """Return the format masks for a date or timestamp column."""
        return self.date_masks if type_class(field) == "date" else self.timestamp_masks

    def settings(self) -> dict[str, Any]:
        """Serialize the format to a dict accepted by ``format_from_settings``."""
        return {"kind": self.kind, **asdict(self)}

    def _text(self, field: StructField) -> Column:
        return F.coalesce(to_text(field, self.masks(field)[0]), F.lit(""))

    def _record_endings(self) -> Sequence[str]:
        """Return the strings a reader may treat as terminators. Many also split on a bare CR."""
        return LINE_BREAKS if self.terminator == "\n" else (self.terminator,)


def _strip_header_line(records_df: DataFrame, has_header: Column) -> DataFrame:
    stripped = F.when(has_header, F.get(F.split(RECORD, "\n", 2), 1)).otherwise(
        F.col(RECORD)
    )
    return records_df.withColumns({HAD_HEADER: has_header, RECORD: stripped})


def _starts_with_bom(field: StructField) -> Column:
    """Check for a leading BOM, which would be lost if the record came first in a part file."""
    is_text = type_class(field) == "text"
    return (
        holds(column(field.name).startswith(BYTE_ORDER_MARK))
        if is_text
        else F.lit(False)
    )


def _any_text_contains(schema: StructType, substrings: Sequence[str]) -> Column:
    text_cols = [column(field.name) for field in schema if type_class(field) == "text"]
    return holds(
        any_of(col.contains(substring) for col in text_cols for substring in substrings)
    )


@dataclass(frozen=True, kw_only=True)
class Delimited(RecordFormat):
    """Unquoted fields with a separator of any length. Empty strings are read back as null.

    Missing fields are null and extra fields are ignored, unless ``exact_fields`` rejects both.
    Space-only values are null in columns whose declared length exceeds ``blank_is_null_above``.

    If only some files have a header, or files were concatenated, use ``header_prefix`` to detect
    headers by prefix instead. The header must end in a bare newline inside a record, so a data
    record is never mistaken for a header.
    """

    kind: ClassVar[str] = "delimited"

    separator: str = "|"
    terminator: str = "~\n"
    exact_fields: bool = False
    header_prefix: str | None = None
    blank_is_null_above: int | None = None

    def __post_init__(self):
        if not self.separator or self.terminator in self.separator:
            raise OptionError(
                "fields and records need two different, non-empty terminators"
            )
        if self.header_prefix and (
            self.leading_header or self.terminator in ("\n", "\r\n")
        ):
            raise OptionError(
                "a header that is a file's first line is skipped by leading_header"
            )

    def encode(self, schema: StructType) -> Column:
        return F.concat_ws(self.separator, *map(self._text, schema))

    def misfit(self, schema: StructType) -> Column:
        has_unsafe_text = _any_text_contains(
            schema, [self.separator, *self._record_endings()]
        )
        has_unsafe_text |= _starts_with_bom(schema[0])
        if self._only_texts_collide():
            return has_unsafe_text
        record = self.encode(schema)
        terminator_pos = F.instr(
            F.concat(record, F.lit(self.terminator)), self.terminator
        )
        round_trips = self._split(record) == F.array(*map(self._text, schema))
        return has_unsafe_text | (terminator_pos <= F.length(record)) | ~round_trips

    def header(self, schema: StructType) -> str:
        return self.separator.join(name.upper() for name in schema.names)

    def without_headers(self, records_df: DataFrame) -> DataFrame:
        if not self.header_prefix:
            return super().without_headers(records_df)
        text = F.col(RECORD)
        return _strip_header_line(
            records_df, text.startswith(self.header_prefix) & text.contains("\n")
        )

    def with_fields(self, records_df: DataFrame, schema: StructType) -> DataFrame:
        field_cols = {}
        for index, field in enumerate(schema):
            text = F.get("fields", index)
            content = F.trim(text) if self._blank_is_null(field) else text
            field_cols[field_column_name(index)] = F.when(content != "", text)
        return records_df.withColumn("fields", self._split(F.col(RECORD))).withColumns(
            field_cols
        )

    def record_faults(self, schema: StructType) -> list[tuple[Column, str]]:
        return (
            [(F.size("fields") != len(schema), "field_count")]
            if self.exact_fields
            else []
        )

    def _split(self, record: Column) -> Column:
        return F.split(record, re.escape(self.separator), -1)

    def _only_texts_collide(self) -> bool:
        """Return whether delimiter collisions can occur only within a single string value.

        Otherwise a delimiter may appear in a number or date, or span a field boundary, such as
        ``a|`` followed by ``||``.
        """
        delimiter_chars = self.separator + self.terminator
        value_chars = "".join(["-.", *self.date_masks, *self.timestamp_masks])
        is_safe = all(
            not char.isalnum() and char not in value_chars for char in delimiter_chars
        )
        return is_safe and len(set(delimiter_chars)) == len(delimiter_chars)

    def _blank_is_null(self, field: StructField) -> bool:
        threshold = self.blank_is_null_above
        return threshold is not None and (declared_length(field) or 0) > threshold


@dataclass(frozen=True, kw_only=True)
class FixedWidth(RecordFormat):
    """Space-padded fields at fixed positions. Numbers are right-aligned, other types left-aligned.

    ``positions`` maps each column to its first and last code point (1-based, inclusive). If
    omitted, fields are contiguous and use the default width for their type. Trailing spaces are
    trimmed from strings on read; ``trim_text`` also trims leading spaces.
    """

    kind: ClassVar[str] = "fixed_width"

    positions: Mapping[str, Sequence[int]] | None = None
    trim_text: bool = False
    date_masks: Sequence[str] = (datetimes.SLASH_DATE,)
    timestamp_masks: Sequence[str] = (datetimes.SLASH_TIMESTAMP,)

    def fitted_to(self, schema: StructType) -> FixedWidth:
        if self.positions is not None:
            if missing_columns := set(schema.names) - set(self.positions):
                raise SchemaMismatchError(
                    f"no positions are given for {sorted(missing_columns)}"
                )
            return self
        positions, end = {}, 0
        for field in schema:
            width = FIELD_WIDTHS.get(type_class(field)) or declared_length(field)
            if width is None:
                raise SchemaMismatchError(
                    f"{field.name} needs a declared length to get a fixed width"
                )
            positions[field.name] = (end + 1, end + width)
            end += width
        return replace(self, positions=positions)

    def encode(self, schema: StructType) -> Column:
        segments, prev_end = [], 0
        for field, start, width in self._layout(schema):
            if start <= prev_end:
                raise OptionError(f"{field.name} overlaps the field before it")
            pad = F.lpad if type_class(field) == "number" else F.rpad
            segments += [
                F.lit(" " * (start - 1 - prev_end)),
                pad(self._text(field), width, " "),
            ]
            prev_end = start + width - 1
        return F.concat(*segments)

    def misfit(self, schema: StructType) -> Column:
        overflows = []
        for field, _, width in self._layout(schema):
            if type_class(field) not in ("date", "timestamp"):
                overflows.append(F.length(self._text(field)) > width)
            elif datetimes.mask_width(self.masks(field)[0]) > width:
                raise OptionError(
                    f"the mask of {field.name} is wider than its {width} places"
                )
        has_bom = _starts_with_bom(self._layout(schema)[0][0])
        return any_of(
            [*overflows, has_bom, _any_text_contains(schema, self._record_endings())]
        )

    def header(self, schema: StructType) -> str:
        line = ""
        for field, start, width in self._layout(schema):
            line = line.ljust(start - 1) + field.name.upper().ljust(width)[:width]
        return line

    def with_fields(self, records_df: DataFrame, schema: StructType) -> DataFrame:
        field_cols = {}
        for field, start, width in self._layout(schema):
            trim = F.trim if self.trim_text or type_class(field) != "text" else F.rtrim
            text = F.nullif(trim(F.substring(RECORD, start, width)), F.lit(""))
            field_cols[field_column_name(schema.names.index(field.name))] = text
        return records_df.withColumns(field_cols)

    def _layout(self, schema: StructType) -> list[tuple[StructField, int, int]]:
        """Return (field, start, width) tuples ordered by start position."""
        positions = self.fitted_to(schema).positions
        spans = sorted((tuple(positions[name]), name) for name in schema.names)
        return [(schema[name], start, end - start + 1) for (start, end), name in spans]


@dataclass(frozen=True, kw_only=True)
class Quoted(RecordFormat):
    """RFC 4180 CSV, which can represent any string.

    Strings are always quoted and null is an unquoted empty field, so the two stay distinct. Record
    boundaries cannot be found from the middle of a file, so each file is read by a single task.

    A record is malformed if it has the wrong field count or text after a closing quote. Empty
    lines are skipped.

    With ``multiline=False``, every line is a record, even an empty one, and quoting does not escape
    the terminator. Uncompressed files of any size are then splittable across tasks, and exports
    quarantine rows whose strings contain the terminator.
    """

    kind: ClassVar[str] = "quoted"

    date_masks: Sequence[str] = (datetimes.ISO_DATE,)
    timestamp_masks: Sequence[str] = (datetimes.ISO_TIMESTAMP,)
    multiline: bool = True

    def encode(self, schema: StructType) -> Column:
        field_cols = []
        for field in schema:
            text = to_text(field, self.masks(field)[0])
            field_cols.append(
                text if type_class(field) == "number" else self._quote(text)
            )
        return self._join(field_cols)

    def misfit(self, schema: StructType) -> Column:
        if not self.multiline:
            return _any_text_contains(schema, self._record_endings())
        # A null in a single-column schema would produce an empty line, which readers skip.
        return column(schema.names[0]).isNull() if len(schema) == 1 else F.lit(False)

    def header(self, schema: StructType) -> str:
        return ",".join(
            '"' + name.upper().replace('"', '""') + '"' for name in schema.names
        )

    def read(self, reader: Reader, path: str) -> DataFrame:
        """Read raw CSV records.

        Spark's CSV reader finds record boundaries but exposes raw text only for corrupt records.
        A single-field schema forces multi-field records into the corrupt record column; records
        that really have one field are re-quoted.
        """
        if not self.multiline:
            return self._read_lines(reader, path)
        csv_df = reader.csv(
            path,
            schema=f"sole STRING, {RECORD} STRING",
            columnNameOfCorruptRecord=RECORD,
            # The default nullValue would also convert quoted empty strings to null.
            nullValue=generate_unique_id(),
            escape='"',
            lineSep=self.terminator,
            multiLine=True,
            recursiveFileLookup=True,
        )
        text = F.coalesce(RECORD, self._quote(F.col("sole")))
        if self.terminator not in ("\n", "\r\n"):
            text = F.regexp_replace(text, rf"{re.escape(self.terminator)}\z", "")
        return with_file_metadata(csv_df, path).withColumn(RECORD, text).drop("sole")

    def without_headers(self, records_df: DataFrame) -> DataFrame:
        # The header is the entire first record, even if a column name contains a line break.
        flagged_df = super().without_headers(records_df)
        return flagged_df.withColumn(RECORD, F.when(~F.col(HAD_HEADER), F.col(RECORD)))

    def with_fields(self, records_df: DataFrame, schema: StructType) -> DataFrame:
        fields = F.regexp_extract_all(
            F.concat(RECORD, F.lit(",")), F.lit(_QUOTED_FIELD), 1
        )
        field_cols = {}
        for index in range(len(schema)):
            text = F.get("fields", index)
            unquoted = F.replace(
                F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
            )
            field_cols[field_column_name(index)] = F.when(
                text.startswith('"'), unquoted
            ).when(text != "", text)
        return records_df.withColumn("fields", fields).withColumns(field_cols)

    def record_faults(self, schema: StructType) -> list[tuple[Column, str]]:
        return [
            (F.array_join("fields", ",") != F.col(RECORD), "quotes"),
            (F.size("fields") != len(schema), "field_count"),
        ]

    def _read_lines(self, reader: Reader, path: str) -> DataFrame:
        lines_df = read_records(reader, path, self.terminator)
        if self.terminator != "\n":
            return lines_df
        # Treat CRLF as a line ending, consistent with multiline mode.
        return lines_df.withColumn(RECORD, F.regexp_replace(RECORD, r"\r\z", ""))

    @staticmethod
    def _quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    @staticmethod
    def _join(field_cols: Sequence[Column]) -> Column:
        return F.concat_ws(",", *[F.coalesce(col, F.lit("")) for col in field_cols])


def format_from_settings(settings: Mapping[str, Any]) -> RecordFormat:
    """Build a format from manifest or job file settings. ``kind`` defaults to delimited."""
    formats_by_kind = {cls.kind: cls for cls in (Delimited, FixedWidth, Quoted)}
    options = dict(settings)
    kind = options.pop("kind", Delimited.kind)
    if kind not in formats_by_kind:
        raise OptionError(
            f"record format {kind!r} is not one of {', '.join(formats_by_kind)}"
        )
    return formats_by_kind[kind](**options)

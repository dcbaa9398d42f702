"""Completed exports and the manifests that describe their schema and format."""

from __future__ import annotations

import gzip
import json
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.errors import RowCountMismatchError
from tableferry.frames import create_local_df
from tableferry.operators.ordering import number_rows_in_file_order
from tableferry.sources import Table
from tableferry.textfiles.formats import RecordFormat, format_from_settings
from tableferry.textfiles.parsing import (
    ROW,
    fail_on_bad_records,
    parse_records,
    select_typed_rows,
)
from tableferry.textfiles.records import (
    BLOCK_START,
    FILE_PATH,
    RECORD,
    extract_partition_value,
)

# Spark and most other readers ignore names that start with an underscore.
MANIFEST_FILE = "_manifest.json"
HEADER_FILE = "_header"
QUARANTINE_FOLDER = "_set_aside/rows"


@dataclass(frozen=True)
class Manifest:
    """Metadata required to load an export."""

    table: str
    schema: StructType
    record_format: RecordFormat
    compression: str | None
    has_header: bool
    split_by: str | None
    record_count: int = 0
    set_aside_count: int = 0
    byte_count: int | None = None

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        payload = {field.name: getattr(self, field.name) for field in fields(self)}
        payload.update(
            schema=self.schema.jsonValue(), record_format=self.record_format.settings()
        )
        return json.dumps(payload, indent=2)

    @classmethod
    def from_json(cls, text: str | bytes) -> Manifest:
        """Deserialize a manifest from JSON."""
        payload = json.loads(text)
        payload["schema"] = StructType.fromJson(payload["schema"])
        payload["record_format"] = format_from_settings(payload["record_format"])
        return cls(**payload)

    def layout(self) -> tuple:
        """Return the properties that must match for two exports to share a folder."""
        settings = json.dumps(self.record_format.settings(), sort_keys=True)
        schema_string = self.schema.simpleString()
        return schema_string, settings, self.compression, self.has_header, self.split_by

    def header_file(self) -> tuple[str, bytes]:
        """Return the header's file name and contents, gzipped if the data files are.

        Either way, concatenating the header and the data files produces one valid file.
        """
        line = f"{self.record_format.header(self.schema)}\n".encode()
        if self.compression == "gzip":
            return f"{HEADER_FILE}.gz", gzip.compress(line)
        return HEADER_FILE, line


class Export(Table):
    """An export folder, usable as a copy source that returns the exported rows with their types.

    Reading fails if files are missing, truncated or added after the export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def manifest(self) -> Manifest:
        return Manifest.from_json(
            storage.read_bytes(self.spark, f"{self.folder}/{MANIFEST_FILE}")
        )

    @property
    def name(self) -> str:
        return self.manifest.table

    @property
    def schema(self) -> StructType:
        return self.manifest.schema

    def header(self) -> str | None:
        """Return the stored header line without its newline, or None if there is no header."""
        if not self.manifest.has_header:
            return None
        file_name, _ = self.manifest.header_file()
        raw_bytes = storage.read_bytes(self.spark, f"{self.folder}/{file_name}")
        line = gzip.decompress(raw_bytes) if file_name.endswith(".gz") else raw_bytes
        return line.decode().removesuffix("\n")

    def records(self) -> DataFrame:
        """Return ``record_text``, preceded by the ``split_by`` partition column, if any."""
        records_df = self.manifest.record_format.read(self.spark.read, self.folder)
        return records_df.select(*self._output_name(), RECORD)

    def read_outputs(self) -> DataFrame:
        """Return the typed rows, with the ``split_by`` partition column first, if any."""
        return self._parsed().select(*self._output_name(), f"{ROW}.*")

    def numbered_rows(self, col_name: str = "record_no") -> DataFrame:
        """Return the typed rows with a leading 1-based row number, ordering files by path."""
        parsed_df = self._parsed().select(FILE_PATH, BLOCK_START, ROW)
        return number_rows_in_file_order(
            parsed_df, [FILE_PATH, BLOCK_START], col_name
        ).select(col_name, f"{ROW}.*")

    def set_aside(self) -> DataFrame:
        """Return the intact quarantined rows that the format could not represent."""
        if not self.manifest.set_aside_count:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{QUARANTINE_FOLDER}"
        )

    def verify(self) -> None:
        """Raise if the record count differs from the manifest, e.g. after a file transfer."""
        actual = self.records().count()
        expected = self.manifest.record_count
        if actual != expected:
            raise RowCountMismatchError(
                f"{self.folder} holds {actual} records instead of {expected}"
            )

    def _scan(self) -> DataFrame:
        return select_typed_rows(self._parsed())

    def _output_name(self) -> list[Column]:
        split_by = self.manifest.split_by
        return [extract_partition_value(split_by).alias(split_by)] if split_by else []

    def _parsed(self) -> DataFrame:
        # Skip the record count check when the total file size matches the manifest.
        if (
            storage.get_data_size_bytes(self.spark, self.folder)
            != self.manifest.byte_count
        ):
            self.verify()
        record_format = self.manifest.record_format
        records_df = record_format.read(self.spark.read, self.folder)
        # Check types only: the source table accepted these values, whatever its declared constraints.
        return fail_on_bad_records(
            parse_records(records_df, self.schema, record_format, enforce=False)
        )

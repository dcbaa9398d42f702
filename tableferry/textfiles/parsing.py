"""Turning records into typed rows, and telling the good records from the bad."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.frames import any_of, prevent_inlining, first_matching_label
from tableferry.functions.schemas import declared_length, is_required
from tableferry.functions.text import from_text
from tableferry.storage import materialized
from tableferry.textfiles.formats import HAD_HEADER, RecordFormat, field_column_name
from tableferry.textfiles.records import BLOCK_START, FILE_NAME, FILE_PATH, RECORD

ROW = "row"
BAD_FIELD = "bad_field"
OUTCOME = "outcome"
GOOD = "good"
BAD = "bad"
BLANK = "blank"
HEADER = "header"


def parse_records(
    records: DataFrame,
    schema: StructType,
    record_format: RecordFormat,
    *,
    enforce: bool = True,
    discard_blank: bool = False,
) -> DataFrame:
    """Check every record that the format has read, without failing on any.

    Each record keeps its ``file_name`` and ``record_text`` and gets an ``outcome``. A good one has
    its values in the struct ``row``; a bad one names the first rule it breaks in ``bad_field``.
    ``enforce`` adds the schema's required columns and declared lengths to the rules. With
    ``discard_blank``, a record without any value is blank rather than good or bad. Where a header
    line was skipped, ``had_header`` is true.
    """
    records = record_format.with_fields(record_format.without_headers(records), schema)
    texts = [F.col(field_column_name(place)) for place in range(len(schema))]
    parsed = {}
    members = []
    faults = record_format.record_faults(schema)
    for place, (field, text) in enumerate(zip(schema, texts)):
        parsed[f"value_{place}"] = from_text(text, field, record_format.masks(field))
        value = F.col(f"value_{place}")
        members.append(value.alias(field.name, metadata=field.metadata))
        broken = value.isNull()
        if not (enforce and is_required(field)):
            broken &= text.isNotNull()
        if enforce and declared_length(field) is not None:
            broken |= F.length(value) > declared_length(field)
        faults.append((broken, field.name))

    outcome = F.when(F.col(BAD_FIELD).isNull(), GOOD).otherwise(BAD)
    if discard_blank:
        outcome = F.when(any_of(text.isNotNull() for text in texts), outcome).otherwise(
            BLANK
        )
    outcome = F.when(F.col(RECORD).isNull(), HEADER).otherwise(outcome)
    return (
        records.withColumns(parsed)
        .withColumn(BAD_FIELD, first_matching_label(faults))
        .withColumn(OUTCOME, prevent_inlining(outcome))
        .withColumn(ROW, F.struct(members))
        .select(
            FILE_PATH,
            BLOCK_START,
            FILE_NAME,
            RECORD,
            HAD_HEADER,
            OUTCOME,
            BAD_FIELD,
            ROW,
        )
    )


def stored(parsed: DataFrame) -> AbstractContextManager[DataFrame]:
    """Keep parsed records for the length of a ``with`` block, so that several outputs can use them.

    Parsing costs several times as much as writing and reading its result. The text of good records
    is not kept.
    """
    text = F.when(F.col(OUTCOME) != GOOD, F.col(RECORD)).alias(RECORD)
    return materialized(
        parsed.select(FILE_NAME, text, HAD_HEADER, OUTCOME, BAD_FIELD, ROW)
    )


def filter_by_outcome(parsed: DataFrame, outcome: str) -> DataFrame:
    """Keep the parsed records that have one outcome."""
    return parsed.where(F.col(OUTCOME) == outcome)


def fail_on_bad_records(parsed: DataFrame) -> DataFrame:
    """Keep the good records, and fail the job that reads them if it meets a bad one."""
    complaint = F.format_string("bad %s in %s: %s", BAD_FIELD, FILE_NAME, RECORD)
    keep = F.when(F.col(OUTCOME) == BAD, F.raise_error(complaint)).otherwise(
        F.col(OUTCOME) == GOOD
    )
    return parsed.where(keep)


def select_typed_rows(parsed: DataFrame, file_column: str | None = None) -> DataFrame:
    """Return the values of parsed records, with their file's name in ``file_column`` if given."""
    file_name = [F.col(FILE_NAME).alias(file_column)] if file_column else []
    return parsed.select(*file_name, f"{ROW}.*")

"""Load text files into typed tables.

Bad records are quarantined unchanged, with their original terminator, under
``bad_field=.../file_name=...``. Once corrected, that folder can be loaded like any other input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.errors import OptionError, TargetExistsError
from tableferry.frames import create_local_df
from tableferry.operators.copy import copy_tables
from tableferry.operators.load import LoadReport, load_rows
from tableferry.operators.matching import Match
from tableferry.operators.rejects import Rejects
from tableferry.sources import Target
from tableferry.textfiles.formats import HAD_HEADER, RecordFormat
from tableferry.textfiles.manifest import Export
from tableferry.textfiles.parsing import (
    BAD,
    BAD_FIELD,
    BLANK,
    GOOD,
    OUTCOME,
    fail_on_bad_records,
    parse_records,
    stored,
    select_typed_rows,
    filter_by_outcome,
)
from tableferry.textfiles.records import (
    FILE_NAME,
    RECORD,
    extract_partition_value,
    write_ordered_parts,
)

log = logging.getLogger(__name__)


def load_files(
    path: str,
    record_format: RecordFormat,
    target: Target,
    *,
    schema: StructType | None = None,
    file_column: str | None = None,
    rejects: Rejects | None = None,
    discards: str | None = None,
    **options,
) -> LoadReport:
    """Load the files at ``path`` into the target, recursively.

    ``schema`` defines the record fields, which are matched to the target by name. It defaults to
    the target's columns in order, excluding ``file_column``, which receives the source file name.

    Without ``rejects``, any bad record fails the load. Records with no values are written to the
    ``discards`` folder, if given. Additional options are passed to ``load_rows``.
    """
    records_df = parse_records(
        record_format.read(target.spark.read, path),
        schema or get_record_schema(target, file_column),
        record_format,
        discard_blank=discards is not None,
    )
    rejected_count = discarded_count = 0
    with (
        stored(records_df) if rejects or discards else nullcontext(records_df)
    ) as parsed_df:
        if rejects is not None:
            rejected_count = _set_aside(parsed_df, BAD, rejects.folder, record_format)
            rejects.enforce(rejected_count)
        if discards is not None:
            discarded_count = _set_aside(parsed_df, BLANK, discards, record_format)
        valid_df = (
            fail_on_bad_records(parsed_df)
            if rejects is None
            else filter_by_outcome(parsed_df, GOOD)
        )
        report = load_rows(
            select_typed_rows(valid_df, file_column),
            target,
            match=Match.NAME,
            **options,
        )
    log.info(
        "%s: %d records rejected, %d discarded", path, rejected_count, discarded_count
    )
    return replace(report, rows_rejected=rejected_count, rows_discarded=discarded_count)


def load_each_file(
    path: str,
    record_format: RecordFormat,
    target: Target,
    rejects: Rejects,
    *,
    schema: StructType | None = None,
    file_column: str | None = None,
    discards: str | None = None,
    **options,
) -> DataFrame:
    """Like ``load_files``, but apply the reject limit per file.

    A file that exceeds the limit is skipped entirely, without affecting other files. Returns one
    row per ``file_name`` with ``good_records``, ``bad_records``, ``outcome`` (loaded or refused),
    ``blank_records`` and ``skipped_lines``.
    """
    schema = schema or get_record_schema(target, file_column)
    records_df = record_format.read(target.spark.read, path)
    records_df = parse_records(
        records_df, schema, record_format, discard_blank=discards is not None
    )
    is_bad = F.col(OUTCOME) == BAD
    exceeds_limit = (
        F.lit(False) if rejects.limit is None else F.count_if(is_bad) > rejects.limit
    )

    with stored(records_df) as parsed_df:
        _set_aside(parsed_df, BAD, rejects.folder, record_format)
        if discards is not None:
            _set_aside(parsed_df, BLANK, discards, record_format)
        file_stats_df = storage.materialize(
            parsed_df.groupBy(FILE_NAME).agg(
                F.count_if(F.col(OUTCOME) == GOOD).alias("good_records"),
                F.count_if(is_bad).alias("bad_records"),
                F.when(exceeds_limit, "refused").otherwise("loaded").alias(OUTCOME),
                F.count_if(F.col(OUTCOME) == BLANK).alias("blank_records"),
                F.count_if(HAD_HEADER).alias("skipped_lines"),
            )
        )
        rejected_files_df = filter_by_outcome(file_stats_df, "refused")
        accepted_df = filter_by_outcome(parsed_df, GOOD).join(
            rejected_files_df, FILE_NAME, "left_anti"
        )
        load_rows(
            select_typed_rows(accepted_df, file_column),
            target,
            match=Match.NAME,
            **options,
        )
    return file_stats_df


def get_record_schema(target: Target, *excluded_columns: str | None) -> StructType:
    """Return the target schema, excluding the given columns that do not come from a record."""
    return StructType(
        [field for field in target.schema if field.name not in excluded_columns]
    )


def _set_aside(
    parsed_df: DataFrame, outcome: str, folder: str, record_format: RecordFormat
) -> int:
    if storage.list_names(parsed_df.sparkSession, folder):
        raise TargetExistsError(f"{folder} is not empty")
    records_df = filter_by_outcome(parsed_df, outcome)
    partition_cols = [BAD_FIELD, FILE_NAME] if outcome == BAD else [FILE_NAME]
    write_ordered_parts(records_df, folder, record_format.terminator, partition_cols)
    return records_df.count()


def read_rejected_records(
    spark: SparkSession, folder: str, record_format: RecordFormat
) -> DataFrame:
    """Return the ``file_name``, ``record_text`` and ``bad_field`` of a load's rejected records."""
    if not any(
        name.startswith(BAD_FIELD) for name in storage.list_names(spark, folder)
    ):
        return create_local_df(
            spark, [], f"{FILE_NAME} STRING, {RECORD} STRING, {BAD_FIELD} STRING"
        )
    records_df = record_format.read(spark.read, folder)
    return records_df.select(
        FILE_NAME, RECORD, extract_partition_value(BAD_FIELD).alias(BAD_FIELD)
    )


def load_exports(
    folders: Sequence[str], targets: Sequence[Target], **options
) -> list[LoadReport]:
    """Load exports into targets, paired by position, using each export's manifest.

    All fields are parsed before columns are matched, so a column missing from the target does not
    shift the others. An export whose record count differs from its manifest is rejected. Options
    are passed to ``copy_tables``.
    """
    if len(folders) != len(targets):
        raise OptionError(
            f"{len(folders)} exports cannot be paired with {len(targets)} targets"
        )
    pairs = [
        (Export(target.spark, folder), target)
        for folder, target in zip(folders, targets)
    ]
    return copy_tables(pairs, **options)

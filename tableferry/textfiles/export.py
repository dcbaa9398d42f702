"""Export tables and query results as text files.

An export is a directory of record files written in parallel, plus one header and a manifest. Rows
that the format cannot represent are never truncated or escaped: they are counted and stored intact
in a quarantine directory alongside the records.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.concurrency import run_concurrently
from tableferry.errors import OptionError, SchemaMismatchError, TargetExistsError
from tableferry.frames import Condition, ObservedMetrics, column, columns
from tableferry.functions.schemas import select_fields
from tableferry.functions.text import pack_row, unpack_rows
from tableferry.operators.ordering import (
    SortOrder,
    SortedRows,
    number_rows_in_file_order,
    sort_with_balanced_partitions,
)
from tableferry.operators.selection import select_rows
from tableferry.session import setting
from tableferry.sources import Table, View
from tableferry.textfiles.formats import Delimited, RecordFormat
from tableferry.textfiles.manifest import (
    MANIFEST_FILE,
    QUARANTINE_FOLDER,
    Export,
    Manifest,
)
from tableferry.textfiles.records import (
    BLOCK_START,
    FILE_PATH,
    RECORD,
    read_records,
    write_records,
)

log = logging.getLogger(__name__)

ROW_NUMBER = "##"

# Spark pads part file numbers to five digits, so name order matches numeric order up to this limit.
MAX_SORTED_FILES = 100_000

_IS_QUARANTINED = "is_set_aside"


def export_rows(
    df: DataFrame,
    folder: str,
    record_format: RecordFormat = Delimited(),
    *,
    name: str = "query",
    names: Sequence[str] | None = None,
    header: bool = True,
    compression: str | None = None,
    order_by: SortOrder = (),
    split_by: str | None = None,
    append: bool = False,
) -> Export:
    """Export a DataFrame as text records, with all columns or those in ``names``, in that order.

    ``order_by`` sorts rows globally across files, in file name order. ``split_by`` names a column
    that partitions the output into ``split_by=value`` directories and is omitted from the records.
    The directory must be new or empty, unless ``append`` extends an existing export with the same
    columns and settings.
    """
    spark = df.sparkSession
    schema = select_fields(
        df.schema,
        *names or [col_name for col_name in df.columns if col_name != split_by],
    )
    record_format = replace(record_format.fitted_to(schema), leading_header=False)
    manifest = Manifest(name, schema, record_format, compression, header, split_by)
    manifest = _resolve_manifest(spark, folder, manifest, append)

    written_count, quarantined_count = _write_records_and_quarantine(
        df, folder, manifest, order_by
    )
    manifest = replace(
        manifest,
        record_count=manifest.record_count + written_count,
        set_aside_count=manifest.set_aside_count + quarantined_count,
    )
    _finalize_export(spark, folder, manifest)
    return Export(spark, folder)


def _write_records_and_quarantine(
    df: DataFrame, folder: str, manifest: Manifest, order_by: SortOrder
) -> tuple[int, int]:
    """Write valid records and quarantined rows in a single pass, and return both counts.

    A task can only write one file format, so quarantined rows are staged as hex-encoded text and
    then converted to Parquet.
    """
    spark = df.sparkSession
    schema = manifest.schema
    record_format = manifest.record_format
    partition_cols = [manifest.split_by] if manifest.split_by else []
    quarantine_schema = select_fields(df.schema, *partition_cols, *schema.names)
    options = {"compression": manifest.compression or "none"}
    if order_by:
        df = _sort_across_files(df, [*columns(partition_cols), *order_by])
        options["maxRecordsPerFile"] = "0"
    df = df.withColumn(_IS_QUARANTINED, record_format.misfit(schema))
    metrics = ObservedMetrics(df, set_aside=F.count_if(_IS_QUARANTINED))
    record_text = F.when(F.col(_IS_QUARANTINED), pack_row(quarantine_schema)).otherwise(
        record_format.encode(schema)
    )
    # Stage a new export next to its destination so it can be committed with a single rename.
    staging_parent = (
        folder
        if storage.exists(spark, folder)
        else posixpath.dirname(folder.rstrip("/"))
    )
    staging_dir = storage.ManagedFolder(spark, staging_parent or ".", "_unfinished")
    terminator = record_format.terminator
    try:
        # Concurrent writers let a task skip sorting its rows by output partition.
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16"):
            records_df = metrics.rows.withColumn(RECORD, record_text)
            write_records(
                records_df,
                staging_dir.path,
                terminator,
                [_IS_QUARANTINED, *partition_cols],
                **options,
            )
        storage.make_folder(spark, f"{staging_dir.path}/{_IS_QUARANTINED}=false")
        storage.merge_into(spark, f"{staging_dir.path}/{_IS_QUARANTINED}=false", folder)
        if metrics["set_aside"]:
            packed_df = spark.read.text(
                f"{staging_dir.path}/{_IS_QUARANTINED}=true", lineSep=terminator
            )
            unpack_rows(packed_df, quarantine_schema).write.parquet(
                f"{folder}/{QUARANTINE_FOLDER}", mode="append"
            )
    finally:
        staging_dir.remove()
    return metrics.row_count - metrics["set_aside"], metrics["set_aside"]


def _sort_across_files(df: DataFrame, order_by: SortOrder) -> DataFrame:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sort_with_balanced_partitions(
        df,
        order_by,
        MAX_SORTED_FILES if shuffle_partitions > MAX_SORTED_FILES else None,
    )


def _resolve_manifest(
    spark: SparkSession, folder: str, manifest: Manifest, append: bool
) -> Manifest:
    """Return ``manifest`` for a new export, or the validated existing manifest when appending."""
    entries = storage.list_names(spark, folder)
    if not entries:
        return manifest
    if not append or MANIFEST_FILE not in entries:
        raise TargetExistsError(f"{folder} is not empty")
    existing_manifest = Export(spark, folder).manifest
    if existing_manifest.layout() != manifest.layout():
        raise SchemaMismatchError(
            f"{folder} was exported with other columns or settings"
        )
    return existing_manifest


def _finalize_export(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    """Write the headers, then the manifest, which goes last as it marks the export complete."""
    if manifest.has_header:
        name, content = manifest.header_file()
        entries = storage.list_names(spark, folder)
        for output_dir in [
            folder,
            *[f"{folder}/{entry}" for entry in entries if "=" in entry],
        ]:
            if not storage.exists(spark, f"{output_dir}/{name}"):
                storage.write_bytes(spark, f"{output_dir}/{name}", content)
    manifest = replace(manifest, byte_count=storage.get_data_size_bytes(spark, folder))
    storage.write_bytes(spark, f"{folder}/{MANIFEST_FILE}", manifest.to_json().encode())
    counts = manifest.record_count, manifest.set_aside_count
    log.info("%s: %d records, %d rows set aside", folder, *counts)


def export_table(
    source: Table,
    folder: str,
    record_format: RecordFormat = Delimited(),
    *,
    names: Sequence[str] | None = None,
    partition: str | None = None,
    subpartition: str | None = None,
    where: Condition | None = None,
    cap: int = 0,
    order_by: SortOrder = (),
    **options,
) -> Export:
    """Export all of a table's columns, or only those in ``names``.

    With a ``partition`` or ``subpartition`` pattern, each match is written to a separate output.
    ``cap`` limits each output to its first N rows. Other options are passed to ``export_rows``.
    """
    selection = select_rows(
        source,
        partition=partition,
        subpartition=subpartition,
        where=where,
        cap=cap,
        cap_order=order_by,
    )
    return export_rows(
        selection.labelled,
        folder,
        record_format,
        name=source.name,
        names=names or source.schema.names,
        order_by=order_by,
        split_by=selection.partitions and selection.partitions.level,
        **options,
    )


def export_tables(
    sources: Sequence[Table],
    folder: str,
    record_format: RecordFormat = Delimited(),
    *,
    workers: int = 1,
    **options,
) -> list[Export]:
    """Export each table to a subdirectory named after it, with shared ``export_table`` options."""
    if not sources or len({source.name for source in sources}) < len(sources):
        raise OptionError("give at least one table, and no name twice")
    tasks = [
        partial(
            export_table, source, f"{folder}/{source.name}", record_format, **options
        )
        for source in sources
    ]
    return list(run_concurrently(sources[0].spark, tasks, workers))


def export_query(
    spark: SparkSession,
    sql: str,
    folder: str,
    record_format: RecordFormat = Delimited(),
    *,
    parameters: Mapping[str, object] | None = None,
    **options,
) -> Export:
    """Export the result of a Spark SQL query. Other options are passed to ``export_table``."""
    return export_table(
        View.of_query(spark, sql, parameters), folder, record_format, **options
    )


def export_numbered(
    df: DataFrame,
    order_by: SortOrder,
    folder: str,
    record_format: RecordFormat = Delimited(),
    *,
    split_by: str | None = None,
    **options,
) -> Export:
    """Export sorted rows with a leading ``##`` row number that starts at 1 in each output."""
    numbered_df = SortedRows(df, order_by, by=[split_by] if split_by else []).numbered(
        ROW_NUMBER
    )
    numbered_df = numbered_df.select(columns([ROW_NUMBER, *df.columns]))
    # Numbering within groups adds a shuffle, so re-sort; otherwise the rows are still in order.
    output_order = [column(ROW_NUMBER)] if split_by else []
    return export_rows(
        numbered_df,
        folder,
        record_format,
        order_by=output_order,
        split_by=split_by,
        **options,
    )


def export_lines(
    df: DataFrame, name: str, order_by: SortOrder, folder: str
) -> DataFrame:
    """Write a string column verbatim as ordered lines of text, for example to generate a script.

    Returns the ``line_no`` and ``line`` of each line written. A value that contains line breaks
    produces multiple lines.
    """
    spark = df.sparkSession
    if storage.list_names(spark, folder):
        raise TargetExistsError(f"{folder} is not empty")
    lines_df = _sort_across_files(df, order_by).withColumn(RECORD, column(name))
    write_records(lines_df, folder, "\n", maxRecordsPerFile="0")
    written_df = read_records(spark.read, folder, "\n").select(
        FILE_PATH, BLOCK_START, RECORD
    )
    numbered_df = number_rows_in_file_order(
        written_df, [FILE_PATH, BLOCK_START], "line_no"
    )
    return numbered_df.select("line_no", F.col(RECORD).alias("line"))

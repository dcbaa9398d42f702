"""Read and write raw text records without parsing their fields.

Only the given terminator ends a record, so fields may contain newlines. Uncompressed files of any
size are splittable across tasks. A logical file may also consist of part files under a
``file_name=...`` folder, which are ordered by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tableferry import storage
from tableferry.frames import broadcast_if_small, column, columns

Reader = DataFrameReader | DataStreamReader

RECORD = "record_text"
FILE_NAME = "file_name"
FILE_PATH = "file_path"
BLOCK_START = "block_start"
IS_FIRST = "is_first"

# Spark's readers strip this from the start of every physical file.
BYTE_ORDER_MARK = "\ufeff"

# Spark's folder name placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Records whose positions differ only in this many low-order bits are written to the same part.
_PART_BITS = 20


def with_file_metadata(df: DataFrame, path: str) -> DataFrame:
    """Add each row's source file path, block offset and file name.

    The file name is relative to ``path``, so same-named files in different folders stay distinct.
    """
    base_depth = storage.depth(df.sparkSession, path)
    file_path = F.col("_metadata.file_path")
    relative_path = F.regexp_replace(
        file_path, rf"^[^/]*(?://[^/]*)?+(?:/[^/]++){{0,{base_depth}}}/", ""
    )
    # Partition folders (key=value) only organize a file's parts, so exclude them from its name.
    parent_path = F.regexp_replace(
        relative_path, rf"(?<![^/])(?:{FILE_NAME}=.*|[^/=]*+=[^/]*+/)", ""
    )
    multipart_name = F.concat(
        _unescape(parent_path), extract_partition_value(FILE_NAME, file_path)
    )
    return df.withColumns(
        {
            FILE_PATH: file_path,
            BLOCK_START: F.col("_metadata.file_block_start"),
            FILE_NAME: F.coalesce(multipart_name, _unescape(relative_path)),
        }
    )


def read_records(reader: Reader, path: str, terminator: str) -> DataFrame:
    """Read all files at ``path`` recursively, as a batch or a stream."""
    lines_df = reader.text(path, lineSep=terminator, recursiveFileLookup=True)
    return with_file_metadata(lines_df, path).withColumnRenamed("value", RECORD)


def mark_first_records(records_df: DataFrame) -> DataFrame:
    """Add an ``is_first`` flag that is true for the first record of each file.

    Text files have no row index, so records are materialized with an ID that captures read order.
    """
    indexed_df = storage.materialize(
        records_df.withColumn("_place", F.monotonically_increasing_id())
    )
    first_id = F.min_by("_place", F.struct(FILE_PATH, "_place")).alias("_place")
    first_blocks_df = indexed_df.where(F.col(BLOCK_START) == 0)
    first_ids_df = storage.materialize(first_blocks_df.groupBy(FILE_NAME).agg(first_id))
    first_ids_df = broadcast_if_small(
        first_ids_df.select("_place", F.lit(True).alias(IS_FIRST))
    )
    return (
        indexed_df.join(first_ids_df, "_place", "left")
        .fillna({IS_FIRST: False})
        .drop("_place")
    )


def write_records(
    records_df: DataFrame,
    folder: str,
    terminator: str,
    by: Sequence[str] = (),
    **options: str,
) -> None:
    """Append records to a folder as UTF-8 text, partitioned by the ``by`` columns."""
    writer = (
        records_df.select(*columns(by), RECORD).write.mode("append").partitionBy(*by)
    )
    writer.options(**options).text(folder, lineSep=terminator)


def write_ordered_parts(
    records_df: DataFrame,
    folder: str,
    terminator: str,
    by: Sequence[str],
    position: Column | None = None,
) -> None:
    """Like ``write_records``, but any text round-trips exactly, ordered by ``position``.

    If a part file's first record starts with a BOM, another is prepended for the reader to strip.
    """
    position = F.monotonically_increasing_id() if position is None else position
    part_id = F.format_string(
        "%011x", F.shiftright("_place", _PART_BITS) + (1 << 63 - _PART_BITS)
    )
    # Make partition columns non-nullable; otherwise Spark re-sorts by them with an unstable sort.
    partition_values = {
        name: F.nullif(column(name).cast("string"), F.lit("")) for name in by
    }
    df = records_df.withColumn("_place", position).withColumn(
        "part", F.coalesce(part_id, F.lit(""))
    )
    df = df.withColumns(
        {
            name: F.coalesce(partition_values[name], F.lit(_HIVE_DEFAULT_PARTITION))
            for name in by
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy(*columns(by), "part").orderBy("_place")
    )
    needs_extra_bom = (row_number == 1) & F.col(RECORD).startswith(BYTE_ORDER_MARK)
    escaped_record = F.concat(
        F.when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), RECORD
    )
    write_records(
        df.withColumn(RECORD, escaped_record), folder, terminator, [*by, "part"]
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def extract_partition_value(name: str, path: Column | str = FILE_PATH) -> Column:
    """Extract the value of the innermost ``name=value`` partition in a path, or null if absent."""
    encoded_value = F.substring_index(F.substring_index(path, f"/{name}=", -1), "/", 1)
    # Decode twice: Spark escapes the partition value, then the path is URI-encoded.
    value = _unescape(
        _unescape(F.replace(encoded_value, F.lit(_HIVE_DEFAULT_PARTITION)))
    )
    return F.when(F.contains(path, F.lit(f"/{name}=")), value)

"""Helpers for running Arrow and NumPy code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.llm.arrays import flatten_string_bytes, runs
from tableferry.session import setting
from tableferry.storage import (
    materialize,
    create_scratch_folder,
    generate_unique_id,
    write_bytes,
)

# Approximate bytes of text a task processes at once. A larger document is processed whole.
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_applications_with_package: set[str] = set()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed.

    Also sets a small Arrow batch size unless the session already configures one. With Spark's
    default, each Python worker and its JVM would hold several copies of a 64 MB text batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code').path}/{package_dir.name}-{generate_unique_id()}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, used to choose a partition count."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into slices of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        _, offsets = flatten_string_bytes(batch["text"])
        for _, row_slice in runs(offsets[:-1] // SLICE_BYTES):
            yield batch[row_slice]
    # Workers are reused across tasks, and their memory pools would otherwise stay at peak size.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to small batches of whole documents."""
    prepare_tasks(documents.sparkSession)
    return documents.mapInArrow(
        lambda batches: map(func, split_text_batches(batches)), schema
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Downstream steps read the stored result, so executor loss never triggers a recomputation. Skew
    join optimization is forced for this step, even if it requires an extra shuffle.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _FORCE_SKEW_JOIN_CONF, "true"
    ):
        return materialize(df)

"""Token ids stored in raw binary shards, indexed by a minimal perfect hash on document id.

A store is a folder with the following files. All binary data is little-endian.

- ``shard-N.ids``: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Concatenating
  the shards in order gives the whole corpus in ascending ``doc_id`` order.
- ``index-N.mph``: the index for documents whose id hashes to part N. It contains a 64-bit document
  count, the 32-bit hash pilots, and one ``SLOT_DTYPE`` record per document.
- ``_manifest.json``, which is written last.

Tasks write through PyArrow, so it must be able to access the folder from every executor.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tableferry import storage
from tableferry.errors import OptionError, TargetExistsError
from tableferry.frames import broadcast_if_small
from tableferry.llm import perfect_hash
from tableferry.llm.arrays import to_binary_array, mix64, sizes_to_offsets, runs
from tableferry.llm.encoding import Encoder
from tableferry.llm.tasks import (
    document_id,
    prepare_tasks,
    settle,
    count_text_bytes,
    split_text_batches,
    document_text,
)
from tableferry.operators.ordering import SortedRows, sort_with_balanced_partitions

# The fingerprint is a bijective hash of the document id, so lookups have no false positives.
# ``start`` is the document's token offset in the corpus; ``offset`` is relative to its shard.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_MANIFEST_FILE = "_manifest.json"
_IDS_PER_BATCH = 1 << 20
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Create one with ``write_token_store``; load it with ``open``."""

    folder: str
    id_type: str
    end_id: int
    shards: int
    index_parts: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Load a store from its manifest. Neither this method nor ``get`` needs a Spark session."""
        with _open_input(f"{folder}/{_MANIFEST_FILE}") as file:
            return cls(folder, **json.loads(file.read()))

    def shard_path(self, shard: int) -> str:
        return _shard_path(self.folder, shard)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, in four reads regardless of store size."""
        digest = xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        part = int.from_bytes(digest, signed=True) % self.index_parts
        locations = self._locate(part, np.array([doc_id]))
        return self._read(locations) if locations.num_rows else None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` and read its ``start``, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers. Null and unknown keys are dropped.
        """

        def locate_documents(part_keys: pa.Table) -> pa.Table:
            return pa.table(
                self._locate(
                    part_keys["part"][0].as_py(), part_keys["doc_id"].to_numpy()
                )
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch["n_tokens"].to_numpy()
                for _, row_slice in runs(
                    sizes_to_offsets(sizes)[:-1] // _IDS_PER_BATCH
                ):
                    ids = to_binary_array(
                        self._read(batch[row_slice]), sizes_to_offsets(sizes[row_slice])
                    )
                    yield batch[row_slice].drop_columns(
                        ["offset", "shard"]
                    ).append_column("ids", ids)

        prepare_tasks(keys.sparkSession)
        return (
            keys.select(document_id())
            .dropna()
            .distinct()
            .withColumn("part", _index_part(self.index_parts))
            .groupBy("part")
            .applyInArrow(
                locate_documents,
                ", ".join(f"{name} BIGINT" for name in ("doc_id", *_LOCATION_FIELDS)),
            )
            .repartition(max(1, self.shards), "shard")
            .sortWithinPartitions("start")
            .mapInArrow(
                read_tokens, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
            )
        )

    def _locate(self, part: int, ids: np.ndarray) -> pa.RecordBatch:
        path = _index_path(self.folder, part)
        fingerprints = mix64(ids)
        slots, found = np.zeros(len(ids), SLOT_DTYPE), np.zeros(len(ids), bool)
        with _open_input(path) as file:
            if num_keys := int.from_bytes(file.read_at(8, 0), "little"):
                buckets = perfect_hash.compute_buckets(fingerprints, num_keys)
                pilots = _read_items(file, 8, np.dtype("<i4"), buckets)
                slot_indices = perfect_hash.compute_slots(
                    fingerprints, pilots, num_keys
                )
                slots = _read_items(
                    file,
                    8 + 4 * perfect_hash.bucket_count(num_keys),
                    SLOT_DTYPE,
                    slot_indices,
                )
                found = slots["fingerprint"] == fingerprints
        locations = {
            name: slots[name][found].astype(np.int64) for name in _LOCATION_FIELDS
        }
        return pa.record_batch({"doc_id": ids[found], **locations})

    def _read(self, locations: pa.RecordBatch) -> np.ndarray:
        """Return the documents' concatenated token ids, coalescing adjacent reads in a shard."""
        item_size = np.dtype(self.id_type).itemsize
        chunks = []
        for shard, row_slice in runs(locations["shard"].to_numpy()):
            offsets, sizes = (
                locations[name][row_slice].to_numpy() for name in ("offset", "n_tokens")
            )
            with _open_input(self.shard_path(shard)) as file:
                for _, contiguous_run in runs(offsets - sizes_to_offsets(sizes)[:-1]):
                    num_bytes = item_size * sizes[contiguous_run].sum()
                    chunks.append(
                        file.read_at(
                            num_bytes, item_size * offsets[contiguous_run.start]
                        )
                    )
                    if len(chunks[-1]) < num_bytes:
                        raise OSError(
                            f"{self.shard_path(shard)} is shorter than its index says"
                        )
        return np.frombuffer(b"".join(chunks), self.id_type).astype("<u4")


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_text_bytes: int = 32 << 20,
    keys_per_index_part: int = 100_000,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write a store to an empty folder.

    Null text is treated as empty and produces only ``end_id``. Every row is written, with null ids
    first. For duplicate ids, the index points to the first row in text hash order. Other columns
    are ignored, and empty input produces an empty store.

    Files are renamed into place only once complete, and a retried task writes identical bytes.
    """
    spark = documents.sparkSession
    if shard_text_bytes < 1 or keys_per_index_part < 1:
        raise OptionError("shard_text_bytes and keys_per_index_part must be positive")
    if storage.list_names(spark, folder):
        raise TargetExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    prepare_tasks(spark)
    encoder = Encoder(spark, tokenizer_path, end_id)
    id_type = "<u2" if encoder.largest_id() < 1 << 16 else "<u4"

    num_partitions = max(1, math.ceil(count_text_bytes(documents) / shard_text_bytes))
    documents = documents.select(document_id(), document_text())
    sorted_df = sort_with_balanced_partitions(
        documents, ["doc_id", F.xxhash64("text")], num_partitions
    )
    locations_df = settle(_write_shards(sorted_df, folder, encoder, id_type))
    totals = locations_df.agg(
        F.count("*"), F.sum("n_tokens"), F.max("shard") + 1
    ).first()
    num_documents, num_tokens, num_shards = (total or 0 for total in totals)
    num_parts = max(1, math.ceil(num_documents / keys_per_index_part))
    _write_index(locations_df, folder, num_shards, num_parts)

    store = TokenStore(
        folder, id_type, end_id, num_shards, num_parts, num_documents, num_tokens
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    storage.write_bytes(
        spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2).encode()
    )
    return store


def _write_shards(
    in_order: DataFrame, folder: str, encoder: Encoder, id_type: str
) -> DataFrame:
    """Write each partition as a shard and return each document's location."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(_shard_path(folder, shard)) as file:
            for batch in split_text_batches(batches):
                tokens = encoder.encode(batch["text"])
                file.write(tokens.values.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(batch.num_rows, shard),
                        "offset": tokens_written + tokens.offsets[:-1],
                        "n_tokens": tokens.sizes,
                    }
                )
                tokens_written += len(tokens.values)

    return in_order.mapInArrow(
        write_shard, "doc_id BIGINT, shard BIGINT, offset BIGINT, n_tokens BIGINT"
    )


def _write_index(
    locations_df: DataFrame, folder: str, num_shards: int, num_parts: int
) -> None:
    def write_part(part: pa.Table, entries: pa.Table) -> pa.Table:
        fingerprints = mix64(entries["doc_id"].to_numpy())
        num_keys = entries.num_rows
        pilots = perfect_hash.find_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, num_keys)]
        slot_indices = perfect_hash.compute_slots(fingerprints, key_pilots, num_keys)
        slots = np.zeros(num_keys, SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_FIELDS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _open_atomic_output(_index_path(folder, part["id"][0].as_py())) as file:
            file.write(
                num_keys.to_bytes(8, "little") + pilots.tobytes() + slots.tobytes()
            )
        return part

    shard_sizes = SortedRows(
        locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size")), ["shard"]
    )
    shard_starts = shard_sizes.with_running_total(F.col("size"), "end")
    shard_starts = shard_starts.select(
        "shard", (F.col("end") - F.col("size")).alias("shard_start")
    )
    entries_df = (
        locations_df.dropna(subset="doc_id")
        .join(broadcast_if_small(shard_starts, num_shards), "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
        .groupBy("doc_id")
        .agg(*(F.min_by(name, "start").alias(name) for name in _LOCATION_FIELDS))
        .withColumn("part", _index_part(num_parts))
    )
    cogrouped_parts = (
        locations_df.sparkSession.range(num_parts)
        .groupBy("id")
        .cogroup(entries_df.groupBy("part"))
    )
    cogrouped_parts.applyInArrow(write_part, "id BIGINT").write.format("noop").mode(
        "append"
    ).save()


def _index_part(num_parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_parts))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07}.ids"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index-{part:07}.mph"


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{storage.generate_unique_id()}.unfinished"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def _read_items(
    file: pa.NativeFile, start: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read items from the array at byte offset ``start``, fetching only the range they span."""
    first = int(indices.min())
    last = int(indices.max())
    buffer = file.read_at(
        (last - first + 1) * dtype.itemsize, start + first * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - first]

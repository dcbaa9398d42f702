"""Packs documents into training sequences by best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are packed longest first, each into the best-scoring sequence where it fits
within all three limits. A document is split only if it is longer than a sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.functions.schemas import extend_schema
from tableferry.llm.arrays import to_binary_array, sizes_to_offsets
from tableferry.llm.encoding import Encoder
from tableferry.llm.tasks import (
    document_id,
    map_texts,
    prepare_tasks,
    settle,
    document_text,
)

_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic that selects a sequence for each piece.

    ``attention`` defaults to the cost of a single piece that fills the sequence. A piece that
    exceeds a limit on its own is placed in a separate sequence.

    ``weights`` apply to tokens, documents and attention, each normalized by its limit. The
    ``dot_product`` rule maximizes the weighted dot product of the sequence's load and the piece's
    demand. ``residual_norm`` minimizes the weighted squared norm of the remaining capacity.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)
    rule: Literal["dot_product", "residual_norm"] = "dot_product"

    def __post_init__(self):
        if self.limits.min() < 1 or self.rule not in ("dot_product", "residual_norm"):
            raise OptionError(
                "capacities must be positive, and rule dot_product or residual_norm"
            )

    @cached_property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def merit(self, loads: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score candidate sequences (one per column of ``loads``) for a piece; higher is better."""
        scales = np.array(self.weights) / self.limits / self.limits
        if self.rule == "dot_product":
            return (scales * demand) @ loads
        return -scales @ ((self.limits - demand)[:, None] - loads.astype(float)) ** 2


def cut_pieces(
    documents: DataFrame, tokenizer_path: str, *, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split every ``max_tokens`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length``, and
    ``ids`` as little-endian uint32. A null text is treated as empty and yields one piece containing
    only the end id. Rows are processed independently, so document ids may be null or duplicated.
    Other columns are ignored.
    """
    if max_tokens < 1:
        raise OptionError("max_tokens must be positive")
    encoder = Encoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = encoder.encode(batch["text"])
        piece_counts = -(-tokens.sizes // max_tokens)
        text_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = (
            np.arange(len(text_indices)) - sizes_to_offsets(piece_counts)[text_indices]
        )
        offsets = np.append(
            tokens.offsets[text_indices] + piece_indices * max_tokens,
            len(tokens.values),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": np.diff(offsets),
                "ids": to_binary_array(tokens.values, offsets),
            }
        )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_texts(
        documents.select(document_id(), document_text()), tokenize_and_split, schema
    )


def estimate_pieces(documents: DataFrame, max_tokens: int = 2048) -> int:
    """Estimate an upper bound on the piece count of ``cut_pieces`` without tokenizing."""
    piece_count = F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / max_tokens) + 1
    return documents.agg(F.sum(piece_count)).first()[0] or 0


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    *,
    pool_pieces: int = 8192,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Pieces are repartitioned round-robin into pools of about ``pool_pieces``, regardless of id,
    length or source, and each pool is packed by one task. The overhead is about one partially filled
    sequence per pool. Unless ``expected_pieces`` is given, the input is first materialized and
    counted.

    A null ``length`` is treated as 0, and ties in length are broken by ``doc_id`` and ``piece``.
    Other columns are passed through. Every row is packed, including duplicates; if sequences score
    equally, the earliest is used. Empty input gives empty output.
    """
    if pool_pieces < 1:
        raise OptionError("pool_pieces must be positive")
    prepare_tasks(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    if expected_pieces is None:
        pieces = settle(pieces)
        expected_pieces = pieces.count()
    num_pools = max(1, math.ceil(expected_pieces / pool_pieces))
    schema = extend_schema(
        pieces.schema.toNullable(), "sequence_id BIGINT, offset BIGINT"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            pool = pa.Table.from_batches(batches).sort_by(_LONGEST_FIRST)
            sequence_ids, offsets = pack_best_fit(
                pool["length"].fill_null(0).to_numpy(), capacity
            )
            *columns, partition_ids = pool.columns
            sequence_ids = sequence_ids * num_pools + partition_ids[0].as_py()
            yield from pa.table(
                [*columns, sequence_ids, offsets], schema.names
            ).to_batches(1024)

    partitioned = pieces.repartition(num_pools).withColumn(
        "sequence_id", F.spark_partition_id()
    )
    return partitioned.mapInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Pack pieces in input order and return a two-row array of sequence ids and offsets."""
    loads = np.zeros((3, len(lengths)), np.int64)
    num_sequences = 0
    assignments = np.zeros((2, len(lengths)), np.int64)
    for piece_index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        has_capacity = loads[:, :num_sequences] <= (capacity.limits - demand)[:, None]
        candidates = np.flatnonzero(has_capacity.all(axis=0))
        if len(candidates):
            sequence_id = candidates[
                capacity.merit(loads[:, candidates], demand).argmax()
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        assignments[:, piece_index] = sequence_id, loads[0, sequence_id]
        loads[:, sequence_id] += demand
    return assignments

"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into blocks, each with one sorted list per dimension. A query scans
each list from its highest-scoring end and scores every vector it encounters. The values at the
current depth give an upper bound on the score of any unseen vector, and the scan stops once that
bound falls below the k-th best score. The per-block top-k results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.llm.tasks import prepare_tasks, settle

# The inner product of two vectors with squared norms below this limit cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62

# The number of block pairs grows with both inputs. Above this limit, tasks search several each.
MAX_TASKS = 100_000


class SearchHits(NamedTuple):
    """A block's top hits in descending score order, and the number of vectors scored."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class SortedListIndex:
    """A block of integer vectors with one sorted list of row indices per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._ascending = np.argsort(vectors.T, axis=1).astype(np.int32)

    def search(self, query: np.ndarray, k: int, excluded: np.ndarray) -> SearchHits:
        """Return the top k vectors that are not excluded, breaking ties by lowest row index."""
        num_vectors = len(self._vectors)
        dimensions = np.flatnonzero(query)
        if not len(dimensions):
            indices = np.flatnonzero(~excluded)[:k]
            return SearchHits(indices, np.zeros(len(indices), np.int64), 0)
        weights = query[dimensions]
        indices = scores = np.empty(0, np.int64)
        unseen, depth, num_scored = ~excluded, 0, 0
        while unseen.any():
            # Grow the scan depth geometrically, reading at most 50% deeper than necessary.
            steps = np.arange(depth, depth := min(num_vectors, depth + depth // 2 + 1))
            ranks = np.where(weights[:, None] > 0, num_vectors - 1 - steps, steps)
            visited = self._ascending[dimensions[:, None], ranks]
            new_indices = np.flatnonzero(np.bincount(visited[unseen[visited]]))
            unseen[new_indices], num_scored = False, num_scored + len(new_indices)
            indices = np.append(indices, new_indices)
            scores = np.append(scores, self._vectors[new_indices] @ query)
            top_k = np.lexsort([indices, -scores])[:k]
            indices, scores = indices[top_k], scores[top_k]
            threshold = math.sumprod(
                weights.tolist(), self._vectors[visited[:, -1], dimensions].tolist()
            )
            # Compare strictly: an unseen vector matching the k-th score could win the tie-break.
            if len(scores) == k and threshold < int(scores[-1]):
                break
        return SearchHits(indices, scores, num_scored)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    scale: int = 1024,
    block_values: int = 1 << 19,
    block_queries: int = 1024,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k hits.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(scale * x), and the score is the exact inner product. Ties are broken by
    smallest id, and a query never matches its own id. It returns fewer than k rows if there are
    fewer candidates.

    A row is dropped if its id or vector is null, or if the vector contains a null or non-finite
    value or its norm is too large for 64-bit scores. Vectors with fewer dimensions are zero-padded.
    Duplicate vectors are separate candidates, while queries with the same id share one ranking.

    A task holds about ``block_values`` components and ``block_queries`` queries at a time.
    """
    if min(k, scale, block_values, block_queries) < 1:
        raise OptionError("k, scale and the block sizes must be positive")
    prepare_tasks(vectors.sparkSession)
    vectors, queries = (
        settle(df.withColumn("row", F.monotonically_increasing_id()))
        for df in (
            _quantise_vectors(vectors, scale),
            _quantise_vectors(queries, scale).distinct(),
        )
    )
    num_values = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    num_blocks = math.ceil(num_values / block_values)
    num_batches = max(1, math.ceil(queries.count() / block_queries))

    def search_group(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(query_batch, block, k)

    vectors = vectors.withColumn("block", _assign_block(num_blocks)).withColumn(
        "batch", _explode_block_ids(num_batches)
    )
    queries = queries.withColumn("block", _explode_block_ids(num_blocks)).withColumn(
        "batch", _assign_block(num_batches)
    )
    # Fix the partition count: AQE coalesces by data size, but cost depends on the number of pairs.
    num_tasks = min(2 * num_blocks * num_batches, MAX_TASKS)
    grouped_queries, grouped_vectors = (
        df.repartition(num_tasks, "block", "batch").groupBy("block", "batch")
        for df in (queries, vectors)
    )
    hits = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_group, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _quantise_vectors(df: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Also filters invalid vectors: a null makes the sum null, and NaN compares above any number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return df.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    ).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _iter_padded_matrices(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix)`` pairs, with ids ascending and one zero-padded vector per row.

    Vectors share a matrix only if their dimensions are within a factor of two, so a single
    high-dimensional outlier cannot inflate the block's memory usage.
    """
    block = block.sort_by("vec_id")
    widths = pc.list_value_length(block["vector"]).to_numpy()
    _, exponents = np.frexp(widths)
    for exponent in np.unique(exponents):
        in_bucket = exponents == exponent
        rows = block.filter(in_bucket)
        value_mask = np.arange(widths[in_bucket].max()) < widths[in_bucket, None]
        matrix = np.zeros(value_mask.shape, np.int64)
        matrix[value_mask] = rows["vector"].combine_chunks().flatten().to_numpy()
        yield rows["vec_id"].to_numpy(), matrix


def _search_block(query_batch: pa.Table, block: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    for ids, vectors in _iter_padded_matrices(block):
        index = SortedListIndex(vectors)
        width = vectors.shape[1]
        for query_id, vector in zip(
            query_batch["vec_id"].to_numpy(), query_batch["vector"]
        ):
            components = vector.values.to_numpy()[:width]
            query = np.pad(components, (0, width - len(components)))
            row_indices, scores, _ = index.search(query, k, excluded=ids == query_id)
            hits.append(
                np.stack(
                    [np.full(len(row_indices), query_id), ids[row_indices], scores]
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])

"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are sorted by hash and range-partitioned into fragments, as in FS-Join (Rong et al., 2017).
Each document's shingle set is thus split into one segment per fragment. The overlap of two sets is
computed per fragment and summed for the pair.

Three lossless pruning steps keep the number of candidate pairs close to the number of documents:

1. A document is pruned if it has too many exclusive shingles (found in no other document) to reach
   the similarity threshold. This removes most of a corpus.
2. Identical shingle sets are deduplicated before the join.
3. Prefix filtering compares two sets only if they share one of their rarest shingles and both have
   enough more frequent shingles left. A widely quoted passage generates no candidate pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tableferry.errors import OptionError
from tableferry.frames import broadcast_if_small, columns
from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    hash_range_index,
    sizes_to_offsets,
    run_starts,
)
from tableferry.llm.components import connected_components
from tableferry.llm.hash_sums import BLOCK_SCHEMA, HashRanges
from tableferry.llm.tasks import document_id, map_texts, settle, document_text
from tableferry.llm.words import hash_ngrams, hash_words

# Approximate number of sets per block when joining sets that share a shingle.
BLOCK_SETS = 1024


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased. A document's set contains its distinct n-grams of ``width`` words,
    compared by 64-bit hash; a shorter document uses all its words as a single shingle. A null or
    wordless text has an empty set and matches nothing. Texts are never truncated.

    Only ``doc_id`` and ``text`` are read. Each row is a separate document, even if its id is null
    or duplicated, and empty input gives empty results. The constructor eagerly reads the corpus and
    materializes the candidate sets.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        width: int = 5,
        percent: int = 75,
        fragments: int = 4,
    ):
        if width < 1 or fragments < 1 or not 0 < percent <= 100:
            raise OptionError(
                "width and fragments must be positive, and percent from 1 to 100"
            )
        self._width = width
        self._percent = percent
        self._fragments = fragments
        documents = documents.select(document_id(), document_text())
        self._members = settle(_compute_set_signatures(documents, width))
        self._sets = settle(self._distinct_sets(self._that_may_link(documents)))
        self._prefixes = settle(self._rarest_shingles())

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        The component id is the smallest id in the row's connected component, including its own, or
        null if there is none. Sets are first compared with the leader (most typical set) of each of
        their prefix shingles. After that, only pairs that are not yet connected are compared, so
        the cost of a large cluster of near-duplicates is linear in its size.
        """
        clusters = self._sets.select("set_id", F.col("set_id").alias("class"))
        clusters = self._unite(clusters, self._pairs_with_leaders())
        clusters = self._unite(clusters, self._pairs_across(clusters))
        sets = self._sets.select("set_id", "digest", "first_id").join(
            clusters, "set_id"
        )
        component_ids = settle(
            sets.groupBy("class").agg(F.min("first_id").alias("component_id"))
        )
        return self._for_members(sets.join(component_ids, "class"), "component_id")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative``.

        The representative is the smallest id among documents with an identical shingle set.
        """
        sets = self._sets.withColumnRenamed("first_id", "representative")
        return self._for_members(sets, "representative")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets; ``membership`` maps them to their duplicates.

        The columns are the representatives ``left_id`` and ``right_id`` (smaller id first),
        ``intersection_size`` and ``union_size``.
        """
        singletons = self._sets.select("set_id", F.col("set_id").alias("class"))
        ids = self._sets.select("set_id", "first_id")
        matches = self._links(self._pairs_across(singletons))
        matches = matches.join(ids.toDF("a", "id_a"), "a").join(
            ids.toDF("b", "id_b"), "b"
        )
        pair = F.sort_array(F.array("id_a", "id_b"))
        return matches.select(
            pair[0].alias("left_id"),
            pair[1].alias("right_id"),
            "intersection_size",
            "union_size",
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        segments = self._sets.select("set_id", F.posexplode("segments")).where(
            F.size("col") > 0
        )
        return (
            pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .distinct()
            .join(segments.toDF("a", "fragment", "segment_a"), "a")
            .join(segments.toDF("b", "fragment", "segment_b"), ["b", "fragment"])
            .withColumn(
                "partial_overlap", F.size(F.array_intersect("segment_a", "segment_b"))
            )
            .groupBy("a", "b", "sizes")
            .agg(F.sum("partial_overlap").alias("intersection_size"))
            .withColumn("union_size", F.col("sizes") - F.col("intersection_size"))
            .where(
                100 * F.col("intersection_size") >= self._percent * F.col("union_size")
            )
        )

    def _that_may_link(self, documents: DataFrame) -> DataFrame:
        """Prune documents that share too few shingles with the rest of the corpus to match."""
        num_rows, num_shingles = self._members.agg(
            F.count("*"), F.sum("n_shingles")
        ).first()
        stats = _count_exclusive_shingles(
            documents, self._width, num_rows, num_shingles or 0
        )
        stats = stats.unionByName(
            self._members.drop("digest"), allowMissingColumns=True
        )
        exclusive_count = F.coalesce(F.sum("own"), F.lit(0))
        has_enough_overlap = 100 * exclusive_count <= (100 - self._percent) * F.max(
            "n_shingles"
        )
        # Rows with a duplicate id have their counts combined, so they cannot be safely pruned.
        is_candidate = (has_enough_overlap | (F.count("n_shingles") > 1)).alias("open")
        ids = settle(
            stats.groupBy("doc_id").agg(is_candidate).where("open").select("doc_id")
        )
        ids = broadcast_if_small(ids.toDF("open_id"))
        return documents.join(ids, F.col("doc_id").eqNullSafe(F.col("open_id")), "semi")

    def _distinct_sets(self, documents: DataFrame) -> DataFrame:
        return (
            _compute_set_signatures(documents, self._width, self._fragments)
            .where("n_shingles > 0")
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(
                F.min("doc_id").alias("first_id"), F.first("segments").alias("segments")
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's prefix: the shingles that could be the rarest it shares with a match.

        Given the rarest shared shingle, the overlap is limited to that shingle and the set's more
        frequent ones. This gives ``reach``, an upper bound on the size of the matching set.
        """
        shingle = F.explode(F.flatten("segments")).alias("shingle")
        postings = self._sets.select("set_id", "size", shingle)
        shared = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .where("holders > 1")
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("holders"), "shingle"
        )
        max_overlap = F.col("most_overlap")
        size = F.col("size")
        max_match_size = (
            F.floor(max_overlap * (100 + self._percent) / self._percent) - size
        )
        return (
            postings.join(settle(shared), "shingle")
            .withColumn(
                "most_overlap", F.row_number().over(frequency_window).cast("bigint")
            )
            .where(100 * max_overlap >= self._percent * size)
            .select("shingle", "set_id", "size", max_match_size.alias("reach"))
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair a shingle's sets with its leader, the one with the lowest share of rarer shingles."""
        rank_key = F.struct(F.col("reach") / F.col("size"), "set_id", "size", "reach")
        leaders = self._prefixes.groupBy("shingle").agg(F.max(rank_key).alias("leader"))
        leaders = leaders.select(
            "shingle", "leader.set_id", "leader.size", "leader.reach"
        )
        pairs = _rename_for_join_side(leaders, "a").join(
            _rename_for_join_side(self._prefixes, "b"), "shingle"
        )
        return pairs.where((F.col("a") != F.col("b")) & _size_filter())

    def _pairs_across(self, clusters: DataFrame) -> DataFrame:
        """Pair sets that share a prefix shingle but belong to different clusters.

        A shingle's largest cluster is excluded from the probe side, so it is never self-joined.
        """
        postings = self._prefixes.join(clusters, "set_id")
        multi_cluster = (
            postings.groupBy("shingle", "class")
            .agg(F.count("*").alias("sets"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("classes"),
                F.max(F.struct("sets", "class"))["class"].alias("largest_class"),
                F.min("size").alias("smallest_size"),
                F.ceil(F.sum("sets") / BLOCK_SETS).alias("blocks"),
            )
            .where("classes > 1")
        )
        postings = settle(
            postings.join(multi_cluster, "shingle").where("reach >= smallest_size")
        )
        postings = postings.withColumn(
            "seeks", F.col("class") != F.col("largest_class")
        )
        pair_cols = "shingle", "set_id", "size", "reach", "class", "seeks"
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        hashed_block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")
        probes = _rename_for_join_side(
            postings.where("seeks").select(*pair_cols, all_blocks), "a"
        )
        candidates = _rename_for_join_side(
            postings.select(*pair_cols, hashed_block), "b"
        )
        is_canonical = ~F.col("seeks_b") | (F.col("class_a") < F.col("class_b"))
        return probes.join(candidates, ["shingle", "block"]).where(
            is_canonical & _size_filter()
        )

    def _unite(self, clusters: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the candidate pairs and merge clusters connected by a match."""
        matches = self._links(pairs)
        for side in "ab":
            matches = matches.join(_rename_for_join_side(clusters, side), side)
        edges = settle(matches.select("class_a", "class_b").distinct().toDF("a", "b"))
        merged = clusters.join(
            connected_components(edges).toDF("class", "label"), "class", "left"
        )
        return settle(
            merged.select("set_id", F.coalesce("label", "class").alias("class"))
        )

    def _for_members(self, sets: DataFrame, name: str) -> DataFrame:
        """Look up column ``name`` in ``sets`` for each document, defaulting to its ``doc_id``."""
        joined = self._members.join(sets.select("digest", name), "digest", "left")
        return joined.select(
            "doc_id", "n_shingles", F.coalesce(name, "doc_id").alias(name)
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    ``options`` are passed to ``JaccardJoin``. Rows with a null id are dropped. Rows that share an
    id are treated as versions of one document: if any of them has the smallest id in its component,
    the first in text order is kept.
    """
    is_representative = F.bool_or(F.col("doc_id") == F.col("component_id")).alias(
        "leads"
    )
    by_id = JaccardJoin(documents, **options).components().groupBy("doc_id")
    retained = settle(
        by_id.agg(is_representative, F.count("*").alias("versions")).where("leads")
    )

    def select_retained(condition: str) -> DataFrame:
        ids = broadcast_if_small(retained.where(condition).select("doc_id"))
        return documents.join(ids, "doc_id", "semi").select(columns(documents.columns))

    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        select_retained("versions > 1").groupBy("doc_id").agg(first_row).select("row.*")
    )
    return select_retained("versions = 1").union(deduplicated)


def _rename_for_join_side(df: DataFrame, side: str) -> DataFrame:
    renames = {name: f"{name}_{side}" for name in ("size", "reach", "class", "seeks")}
    return df.withColumnsRenamed({"set_id": side, **renames})


def _size_filter() -> Column:
    return (F.col("size_a") <= F.col("reach_b")) & (F.col("size_b") <= F.col("reach_a"))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in sorted order."""
    words = hash_words(texts)
    needs_padding = (words.sizes > 0) & (words.sizes < width)
    words = words.append(0, np.where(needs_padding, width - words.sizes, 0))
    ngrams_per_text = np.split(hash_ngrams(words.values, width), words.offsets[1:-1])
    sorted_shingles = (np.sort(ngrams[width - 1 :]) for ngrams in ngrams_per_text)
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def _compute_set_signatures(
    documents: DataFrame, width: int, fragments: int | None = None
) -> DataFrame:
    """Compute each shingle set's size and 128-bit digest, and optionally split it into segments."""

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _build_shingle_sets(batch["text"], width)
        signatures = {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles) for shingles in sets],
        }
        if fragments:
            sizes = [
                np.bincount(hash_range_index(hashes, fragments), minlength=fragments)
                for hashes in sets
            ]
            shingles = np.concatenate(sets).view(np.int64)
            segments = pa.ListArray.from_arrays(
                sizes_to_offsets(np.concatenate(sizes)), shingles
            )
            offsets = np.arange(len(sets) + 1) * fragments
            signatures["segments"] = pa.ListArray.from_arrays(offsets, segments)
        return pa.record_batch(signatures)

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
    segments_field = ", segments ARRAY<ARRAY<BIGINT>>" if fragments else ""
    return map_texts(documents, compute_signatures, schema + segments_field)


def _count_exclusive_shingles(
    documents: DataFrame, width: int, num_rows: int, num_shingles: int
) -> DataFrame:
    """Count the shingles exclusive to each document, returning (``doc_id``, ``own``).

    A lower bound is enough to prune a document, so only shingles with an even hash are counted.
    Documents that this fails to prune go through the full similarity join.
    """
    by_shingle = HashRanges(num_shingles // 2)
    by_document = HashRanges(min(num_shingles // 2, num_rows * by_shingle.count))
    # An odd multiplier spreads ids across the hash space, and its modular inverse recovers them.
    multiplier = GOLDEN_GAMMA
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

    def emit_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        sampled = [
            hashes[hashes % 2 == 0]
            for hashes in _build_shingle_sets(batch["text"], width)
        ]
        # Count rows with a null id twice so that their shingles are not attributed to id 0.
        weights = 1 + batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        values = np.stack([weights, batch["doc_id"].fill_null(0).to_numpy()])
        values = np.repeat(values, [len(hashes) for hashes in sampled], axis=1)
        return by_shingle.blocks(np.concatenate(sampled), values)

    def count_exclusive(_: int, hashes: np.ndarray, sums: np.ndarray) -> pa.Table:
        counts, id_sums = sums
        ids, num_exclusive = np.unique(id_sums[counts == 1], return_counts=True)
        return pa.table(
            by_document.blocks(ids.view(np.uint64) * multiplier, num_exclusive[None])
        )

    def decode_totals(_: int, keys: np.ndarray, sums: np.ndarray) -> pa.Table:
        return pa.table({"doc_id": (keys * inverse).view(np.int64), "own": sums[0]})

    partial_counts = by_shingle.sum(
        map_texts(documents, emit_postings, BLOCK_SCHEMA), count_exclusive, BLOCK_SCHEMA
    )
    return by_document.sum(partial_counts, decode_totals, "doc_id BIGINT, own BIGINT")

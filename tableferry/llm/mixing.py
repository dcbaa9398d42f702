"""Mixes sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's target. Sorting by
finish time keeps the target proportions throughout, so the mix is that order truncated at the
budget.

Only ids and sizes are sorted, range-partitioned across tasks, so there is no limit on the size or
number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.frames import broadcast_if_small
from tableferry.llm.tasks import document_id, settle, document_text
from tableferry.llm.words import WORD_PATTERN
from tableferry.operators.ordering import SortedRows
from tableferry.storage import generate_unique_id


@dataclass(frozen=True)
class DataMixture:
    """The result of ``mix_sources``.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``entries`` has one
    row per document. ``schedule`` has one row per sampled occurrence: its ``doc_id``, ``size``,
    zero-based ``epoch``, ``finish`` time, and ``position`` (its word offset in the mix).
    """

    sources: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        sampled_words = self.schedule.groupBy("entry").agg(F.sum("size").alias("taken"))
        joined = self.entries.join(sampled_words, "entry", "left").fillna({"taken": 0})
        return joined.select("doc_id", "size", "source_size", "target", "taken")

    def take(self, documents: DataFrame) -> DataFrame:
        """Return the sampled document rows, once per occurrence in the mix, in arbitrary order.

        Rows are matched on id, source and text. If several rows share that key, an arbitrary one
        represents them all.
        """
        key_col, count_col, copies_col = (f"_{generate_unique_id()}" for _ in range(3))
        input_counts = self.entries.groupBy("identity").count().toDF(key_col, count_col)
        sample_counts = (
            self.schedule.groupBy("identity").count().toDF(key_col, copies_col)
        )
        counts = settle(input_counts.join(sample_counts, key_col))
        keyed = documents.withColumn(key_col, _document_key())
        unique_rows = keyed.join(
            broadcast_if_small(counts.where(F.col(count_col) == 1)), key_col
        )
        duplicate_rows = keyed.join(
            broadcast_if_small(counts.where(F.col(count_col) > 1)), key_col
        )
        deduplicated = unique_rows.union(duplicate_rows.dropDuplicates([key_col]))
        copy_number = F.explode(F.sequence(F.lit(1), F.col(copies_col)))
        return deduplicated.withColumn(copies_col, copy_number).drop(
            key_col, count_col, copies_col
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataMixture:
    """Mix whole documents up to a budget of ``budget_share`` times the corpus word count.

    ``weights`` has a ``weight`` per ``source``; duplicate entries are summed. The budget is split
    by weight, with each source capped at ``max_epochs`` times its size and the excess redistributed
    to the others. Sources without a positive weight are excluded. Null is a valid source.

    A null text has size 0. Such documents use no budget and are sampled in queue order. Every row
    is queued, including duplicates and rows with a null id. Ties in finish time are broken by
    source, epoch and shuffle order, so the mix is deterministic for the same rows and ``seed``.
    Other columns are ignored, and empty input gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise OptionError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    # Wrap the source in a struct to get a null-safe join and sort key.
    queue = F.struct("source").alias("queue")
    size = (
        F.regexp_count(document_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = documents.select(
        document_id(), queue, size, _document_key().alias("identity")
    )
    doc_sizes = settle(doc_sizes.withColumn("entry", F.monotonically_increasing_id()))

    source_weights = (
        weights.where("weight > 0").groupBy(queue).agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = settle(
        sources.join(source_weights, "queue", "left").fillna({"weight": 0})
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _allocate_budget(sources, budget, max_epochs)

    entries = doc_sizes.join(broadcast_if_small(sources), "queue")
    shuffled = entries.where("target > 0").withColumn(
        "turn", F.xxhash64("identity", F.lit(seed))
    )
    source_queues = SortedRows(shuffled, ["turn", "identity"], by=["queue"])
    finish_times = (
        source_queues.with_running_total(F.col("size"), "sent")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", F.expr("(epoch * source_size + sent) / target"))
        .select(
            "entry", "identity", "doc_id", "queue", "turn", "size", "epoch", "finish"
        )
    )
    sorted_by_finish = SortedRows(
        finish_times, ["finish", "queue", "epoch", "turn", "identity"]
    )
    schedule = (
        sorted_by_finish.with_running_total(F.col("size"), "served")
        .where(F.col("served") <= budget)
        .withColumn("position", F.col("served") - F.col("size"))
        .drop("queue", "turn", "served")
    )
    sources = sources.select("queue.source", "source_size", "weight", "target")
    return DataMixture(sources, entries, settle(schedule))


def cycle_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = SortedRows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return sources.numbered("place").select("source", weight.alias("weight"))


def _document_key() -> Column:
    return F.struct(
        document_id(), F.xxhash64("source", F.lit(0), "text").alias("content")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: raise words per unit weight for uncapped sources."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        sums = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = (budget - capped_words) / uncapped_weight

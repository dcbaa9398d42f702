"""Filters documents by per-language perplexity thresholds under a model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.frames import broadcast_if_small
from tableferry.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tableferry.llm.tasks import document_id, settle

# One in this many trusted texts is held out to measure perplexity on unseen high-quality text.
HOLDOUT_MODULUS = 4

# Languages with fewer held-out documents than this fall back to the limit pooled over all languages.
MIN_HOLDOUT_DOCUMENTS = 20

# Quantiles are accurate to one histogram bin of log10(perplexity).
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityClassifier:
    """A language model with perplexity limits calibrated on trusted text.

    ``limits`` holds one limit per ``language``. ``default_limit`` applies to all other languages.
    """

    model: KneserNeyModel
    limits: DataFrame
    default_limit: float

    def classify(self, documents: DataFrame, corpus_quantile: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.

        A language's threshold is its calibrated limit, regardless of how much of its text is low
        quality. Languages with too little trusted text use the greater of ``default_limit`` and the
        ``corpus_quantile`` of their deduplicated texts' perplexities. The threshold is inclusive.

        Null is treated as a separate language. Documents without words are always rejected. Rows
        with the same id, including null, form one document with their minimum ``lang``. Texts are
        never truncated, other columns are ignored, and empty input gives empty output.
        """
        scored = _score_documents(self.model, documents)
        deduplicated = scored.where("n_tokens > 1").dropDuplicates(
            ["language", "digest", "perplexity"]
        )
        fallback = F.greatest("quantile", F.lit(self.default_limit))
        thresholds = settle(
            _compute_language_quantiles(deduplicated, corpus_quantile)
            .join(self.limits, "language", "left")
            .select("language", F.coalesce("limit", fallback).alias("threshold"))
        )
        return scored.join(broadcast_if_small(thresholds), "language", "left").select(
            "doc_id",
            "language.lang",
            "n_tokens",
            "perplexity",
            "threshold",
            F.expr("n_tokens > 1 AND perplexity <= threshold").alias("kept"),
        )


def train_quality_classifier(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    max_documents: int = 10_000,
    trusted_quantile: float = 0.99,
    tolerance: float = 2.0,
    order: int = 3,
) -> QualityClassifier:
    """Fit a classifier on the documents whose ``doc_id`` is in ``trusted_ids``.

    At most ``max_documents`` ids are sampled by hash. Three quarters of their texts are used to
    train a Kneser-Ney model. A language's limit is ``tolerance`` times the ``trusted_quantile`` of
    its held-out perplexities. If there is no held-out text, the limit is infinite.
    """
    if max_documents < 1 or tolerance <= 0:
        raise OptionError("max_documents and tolerance must be positive")
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    trusted = documents.select("doc_id", "text", "lang")
    trusted = settle(
        trusted.join(broadcast_if_small(sampled_ids, max_documents), "doc_id", "semi")
    )
    # Split by text hash so duplicates of a training text cannot leak into the holdout set.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0
    model = train_kneser_ney(trusted.where(~is_held_out), order=order)

    scored = _score_documents(model, trusted.where(is_held_out))
    limits = _compute_language_quantiles(scored, trusted_quantile).where(
        F.col("documents") >= MIN_HOLDOUT_DOCUMENTS
    )
    limits = limits.select("language", (tolerance * F.col("quantile")).alias("limit"))
    pooled = _compute_language_quantiles(
        scored.withColumn("language", F.lit("all")), trusted_quantile
    ).first()
    return QualityClassifier(
        model, limits, tolerance * pooled.quantile if pooled else float("inf")
    )


def _score_documents(model: KneserNeyModel, documents: DataFrame) -> DataFrame:
    """Score each document and add its language and a content ``digest`` for deduplication.

    The language is wrapped in a struct to make it a null-safe join key.
    """
    language = F.struct(F.min("lang").alias("lang"))
    digest = F.expr("bit_xor(DISTINCT xxhash64(text))")
    metadata = (
        documents.groupBy(document_id())
        .agg(language, digest)
        .toDF("id", "language", "digest")
    )
    scores = model.score(documents)
    return settle(
        scores.join(metadata, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")
    )


def _compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's perplexity quantile from a histogram of all its documents with words.

    Each window partition holds a few thousand histogram bins rather than individual documents.
    """
    if not 0 <= quantile <= 1:
        raise OptionError("a quantile must lie between 0 and 1")
    bin_index = (F.floor(F.log10("perplexity") * _BINS_PER_DECADE) + 1).alias("step")
    language_window = Window.partitionBy("language")
    return (
        scored.where("n_tokens > 1")
        .groupBy("language", bin_index)
        .count()
        .withColumn("documents", F.sum("count").over(language_window))
        .withColumn("so_far", F.sum("count").over(language_window.orderBy("step")))
        .where(F.col("so_far") >= quantile * F.col("documents"))
        .groupBy("language", "documents")
        .agg(F.pow(10, F.min("step") / _BINS_PER_DECADE).alias("quantile"))
    )

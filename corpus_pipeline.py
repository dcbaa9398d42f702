"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage returns
empty output for empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import broadcast_if_small, columns
from tableferry.llm import drop_near_duplicates, mask_secrets, queries
from tableferry.llm.packing import estimate_pieces, pack_pieces
from tableferry.llm.tasks import settle
from tableferry.storage import generate_unique_id


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, also dropping null IDs and null or empty text.

    Rows with the same ID are kept or dropped together.
    """
    predictions = queries.labelled_classifier(spark, sf_dir).classify(docs)
    accepted_ids = broadcast_if_small(predictions.where("kept").select("doc_id"))
    return docs.join(accepted_ids, "doc_id", "semi").select(columns(docs.columns))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Null and empty texts are never treated as duplicates. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def mask_leaked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, except widely copied examples, and update ``n_chars`` for modified texts.

    No rows are dropped, and rows with nothing to mask are unchanged.
    """
    original_col = f"_{generate_unique_id()}"
    masked_df = mask_secrets(
        docs.withColumn(original_col, F.col("text")),
        queries.find_secrets_by_source(docs),
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the training mixture weights. Each row appears 0, 1 or 2 times."""
    return queries.build_training_mixture(docs).take(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    expected_pieces = estimate_pieces(docs, queries.SEQUENCE_CAPACITY.tokens)
    packed_df = pack_pieces(
        queries.build_training_pieces(docs),
        queries.SEQUENCE_CAPACITY,
        expected_pieces=expected_pieces,
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_leaked_secrets),
    ("source_mix", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

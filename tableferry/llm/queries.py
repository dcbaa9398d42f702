"""Jobs that run each corpus operator on a full table with production settings.

Every job takes a Spark session and the directory containing the ``documents``, ``labels`` and
``embeddings`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.bloom_lm import train_bloom_model
from tableferry.llm.encoding import resolve_tokenizer_path
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.mixing import DataMixture, cycle_weights, mix_sources
from tableferry.llm.packing import Capacity, cut_pieces, pack_pieces
from tableferry.llm.pseudonyms import pseudonymise
from tableferry.llm.quality_classifier import (
    QualityClassifier,
    train_quality_classifier,
)
from tableferry.llm.quality_rules import judge_by_rules
from tableferry.llm.secret_scan import EXAMPLE, LIVE, attach_findings, find_secrets
from tableferry.llm.threshold_search import search_top_k
from tableferry.llm.token_store import write_token_store
from tableferry.storage import create_scratch_folder

SEQUENCE_CAPACITY = Capacity(tokens=2048)

# Spark redacts a config value from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tableferry.pseudonyms.secret"

# Fallback used only when the config is unset. Anyone can reverse pseudonyms made with this key.
DEMONSTRATION_KEY = "a public key for demonstrations"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on documents labelled as good and not as toxic."""
    trusted_ids = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return train_quality_classifier(
        read_table(spark, data_dir, "documents"), trusted_ids
    )


def find_secrets_by_source(documents: DataFrame) -> DataFrame:
    """Find secrets, treating each source as an owner and each document as a repository."""
    return find_secrets(documents, owner="source", repository="doc_id")


def build_training_mixture(documents: DataFrame) -> DataMixture:
    """Build a mixture with a 1.5x corpus budget, at most two epochs and source weights 5, 2, 1."""
    weights = cycle_weights(documents, (5, 2, 1))
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents, split them into chunks that fit a sequence, and checksum each chunk."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    chunks = cut_pieces(
        documents, tokenizer_path, end_id=0, max_tokens=SEQUENCE_CAPACITY.tokens
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _listed(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ","
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts of live and example secrets.

    The span of a ``certain`` finding covers the full match, so an assignment starts at its keyword.
    """
    documents = read_table(spark, data_dir, "documents")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("bigint").alias(f"n_{value}")

    def to_span(finding: Column) -> Column:
        return finding.withField(
            "start",
            F.when(finding.certain, finding.match_start).otherwise(finding.start),
        )

    spans = F.sort_array(F.transform("findings", to_span))
    return attach_findings(documents, find_secrets_by_source(documents)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(_listed(F.filter(spans, lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        _listed(spans).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return build_training_mixture(read_table(spark, data_dir, "documents")).usage()


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected by its perplexity under a model of trusted text."""
    return labelled_classifier(spark, data_dir).classify(
        read_table(spark, data_dir, "documents")
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the pseudonym count and spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY).encode()
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key)
    n_pseudonyms = F.size("spans").cast("bigint").alias("n_pseudonyms")
    return pseudonymised.select(
        "doc_id", "text", n_pseudonyms, _listed("spans").alias("spans")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and checksum its token ids."""
    documents = read_table(spark, data_dir, "documents")
    store_dir = create_scratch_folder(spark, "tokens").path
    store = write_token_store(
        documents, store_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return store.fetch(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and mark each document as kept or rejected by weighted rule votes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = judge_by_rules(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained with one seventh of the corpus held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    model = train_bloom_model(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 vectors by inner product, using every hundredth vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into sequences, with a checksum of each chunk's token ids."""
    chunks = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(chunks.drop("ids"), SEQUENCE_CAPACITY)

"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import namedtuple
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_df

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
Document = namedtuple(
    "Document", "doc_id text lang source n_chars", defaults=["en", "web", 0]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size count words lines spans findings score kept rank row start end length offset ids piece
    sequence_id weight target taken queue entry identity digest class label shard lane owner
    perplexity threshold language n_tokens n_shingles component_id quality versions a b dotted.name
""".split()

_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(seed: int, num_words: int, vocabulary: int = 500) -> str:
    """Return ``num_words`` random words sampled from a Zipf distribution."""
    ranks = range(1, vocabulary + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=num_words
    )
    return " ".join(f"w{rank}" for rank in sampled_ranks)


EDGE_CASE_DOCUMENTS = [
    Document(1, None),
    Document(2, ""),
    Document(3, " \t\r\n\x0b\x0c"),
    Document(4, "one"),
    Document(5, "  Élan ÉLAN élan no\x1cbreak here 😀 中文\x00nul\r\nOne TWO one two "),
    Document(6, generate_text(6, 80), None, None, None),
    Document(7, generate_text(7, 30_000), "de", ""),
    Document(8, "x" * 20_000),
    Document(9, generate_text(9, 60)),
    Document(9, generate_text(9, 60)),
    Document(10, generate_text(9, 60), "fr", "books"),
    Document(11, generate_text(11, 70)),
    Document(11, generate_text(12, 70)),
    Document(None, generate_text(13, 55)),
    Document(None, None, None, None, None),
    Document(-(2**63), generate_text(14, 20)),
    Document(2**63 - 1, generate_text(15, 20)),
]


def create_corpus_df(spark, documents, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from documents or strings, with extra columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else Document(n, row)
        for n, row in enumerate(documents)
    ]
    df = create_df(spark, COLUMNS, rows).coalesce(num_partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_documents(data_dir: Path | str) -> list[Document]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return sorted(Document(**row) for row in rows)

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tableferry.errors import TargetExistsError
from tableferry.llm import encoding, perfect_hash, queries, token_store
from tableferry.llm.arrays import mix64
from tableferry.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    generate_text,
    read_documents,
)

BYTE_BPE = encoding.resolve_tokenizer_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　́aAé×1.,!'Σ😀«",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize(
    "name, prefix_space",
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_cached_chunk_encoding_matches_full_text_encoding(
    monkeypatch, name, prefix_space
):
    monkeypatch.setattr(encoding, "MAX_CACHE_BYTES", 5000)
    config = json.loads(Path(encoding.resolve_tokenizer_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    caching_tokenizer = encoding._CachingTokenizer(json.dumps(config))
    assert caching_tokenizer._cuts_are_safe != prefix_space

    @settings(deadline=None, max_examples=300)
    @example(
        ["ends in\n\n", "next", "a\n\n<|endoftext|>\n\nb", "a\xa0\n\xa0 b\u3000\n\n"]
    )
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        tokens = caching_tokenizer.encode(pa.array(texts))
        actual = [ids.tolist() for ids in np.split(tokens.values, tokens.offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 50_000])
def test_hash_is_minimal_and_perfect(size):
    fingerprints = mix64(np.arange(size) * 1024)
    pilots = perfect_hash.find_pilots(fingerprints)[
        perfect_hash.compute_buckets(fingerprints, size)
    ]
    assert sorted(perfect_hash.compute_slots(fingerprints, pilots, size)) == list(
        range(size)
    )


def test_lookup_returns_edge_case_rows_and_skips_unknown_keys(spark, tmp_path, encode):
    size_options = {"shard_text_bytes": 30_000, "keys_per_index_part": 1}
    write_token_store(
        create_corpus_df(spark, EDGE_CASE_DOCUMENTS),
        str(tmp_path),
        BYTE_BPE,
        end_id=2,
        **size_options,
    )
    store = TokenStore.open(str(tmp_path))
    assert (store.documents, store.id_type) == (
        len(EDGE_CASE_DOCUMENTS),
        "<u2",
    ) and store.shards > 2
    stored_tokens = np.concatenate(
        [np.fromfile(store.shard_path(n), "<u2") for n in range(store.shards)]
    )
    assert (
        len(stored_tokens)
        == store.tokens
        == sum(len(encode(row.text)) for row in EDGE_CASE_DOCUMENTS)
    )

    unknown_docs = [Document(n, None) for n in (0, *range(100, 200))]
    results = sorted(
        store.fetch(
            create_corpus_df(spark, EDGE_CASE_DOCUMENTS + unknown_docs)
        ).collect()
    )
    assert [row.doc_id for row in results] == sorted(
        {row.doc_id for row in EDGE_CASE_DOCUMENTS} - {None}
    )
    assert [row.start for row in results] == sorted(row.start for row in results)
    for doc_id, start, n_tokens, content in results:
        ids = np.frombuffer(content, "<u4").tolist()
        assert ids in [
            encode(row.text) for row in EDGE_CASE_DOCUMENTS if row.doc_id == doc_id
        ]
        assert (
            ids
            == store.get(doc_id).tolist()
            == stored_tokens[start : start + n_tokens].tolist()
        )
    assert all(store.get(row.doc_id) is None for row in unknown_docs)

    # Deliberately truncate the last shard.
    Path(store.shard_path(store.shards - 1)).write_bytes(b"")
    with pytest.raises(OSError):
        store.get(2**63 - 1)


def test_uint32_token_ids_round_trip_when_tasks_retry_after_write(
    spark, tmp_path, monkeypatch, encode
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def write_then_fail(*args, original_write=token_store._write_shards):
        written_df = original_write(*args)
        return written_df.mapInArrow(fail_first_attempt, written_df.schema)

    monkeypatch.setattr(token_store, "_write_shards", write_then_fail)
    texts = [generate_text(seed, 20) for seed in range(9)]
    store = write_token_store(
        create_corpus_df(spark, texts), str(tmp_path), BYTE_BPE, end_id=2**32 - 1
    )
    assert [store.get(n).tolist() for n in range(9)] == [
        encode(x, 2**32 - 1) for x in texts
    ]
    assert Path(store.shard_path(0)).stat().st_size == 4 * store.tokens


def test_empty_store_returns_no_results_and_rejects_overwrite(spark, tmp_path):
    store = write_token_store(
        create_corpus_df(spark, []), str(tmp_path), BYTE_BPE, end_id=2
    )
    assert (
        store.get(0) is None
        and store.fetch(create_corpus_df(spark, ["a"])).collect() == []
    )
    with pytest.raises(TargetExistsError):
        write_token_store(
            create_corpus_df(spark, ["a"]), str(tmp_path), BYTE_BPE, end_id=2
        )


def test_job_round_trips_every_document(spark, small_dir, encode):
    expected, offset = [], 0
    for row in read_documents(small_dir):
        ids = np.array(encode(row.text), "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_shards(spark, small_dir).collect()) == expected

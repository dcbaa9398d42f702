import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm import (
    Capacity,
    assemble_sequences,
    cut_pieces,
    pack_pieces,
    queries,
)
from tableferry.llm.encoding import resolve_tokenizer_path
from tableferry.llm.packing import pack_best_fit
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    read_documents,
)

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
RULES = ["dot_product", "residual_norm"]


def brute_force_pieces(documents, max_tokens):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for row in documents:
        token_ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece = token_ids[start : start + max_tokens]
            yield row.doc_id, piece_index, start, len(piece), piece.tobytes()


def check_contiguous_sequences(pieces, max_tokens):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= max_tokens
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 24)), st.sampled_from(RULES))
def test_multi_piece_sequences_respect_all_capacity_limits(lengths, rule):
    lengths = np.array(lengths, np.int64)
    sequence_ids, _ = pack_best_fit(
        lengths, Capacity(20, documents=3, attention=150, rule=rule)
    )
    for sizes in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert len(sizes) == 1 or (
            sizes.sum() <= 20 and len(sizes) <= 3 and (sizes**2).sum() <= 150
        )


@pytest.mark.parametrize("rule", RULES)
@pytest.mark.parametrize(
    "weights, chosen", [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_weights_select_among_sequences_with_remaining_capacity(rule, weights, chosen):
    sequence_ids, _ = pack_best_fit(
        np.array([15, 9, 9, 2]), Capacity(20, 4, weights=weights, rule=rule)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_edge_cases_are_split_packed_and_assembled_without_data_loss(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        Document(20, "a " * 511),
        Document(21, "a " * 512),
    ]
    pieces_df = cut_pieces(
        create_corpus_df(spark, documents), WORD_BPE, end_id=0, max_tokens=512
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", F.lit("extra")), Capacity(512), pool_pieces=60
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        brute_force_pieces(documents, 512)
    )
    assert sorted(assemble_sequences(packed_df).collect()) == sorted(
        (
            sequence_id,
            b"".join(x.ids for x in pieces),
            [x.doc_id for x in pieces],
            [x.length for x in pieces],
        )
        for sequence_id, pieces in check_contiguous_sequences(actual, 512).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.build_training_pieces(create_corpus_df(spark, []))
        ).collect()
        == []
    )


def test_job_uses_near_minimum_number_of_sequences(spark, small_dir):
    actual = queries.sequence_packing(spark, small_dir).collect()
    pieces = brute_force_pieces(read_documents(small_dir), 2048)
    assert sorted(row[:5] for row in actual) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    ]
    assert (
        len(check_contiguous_sequences(actual, 2048))
        <= sum(row.length for row in actual) / 2048 + 2
    )

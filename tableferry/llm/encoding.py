"""Encode text as token IDs using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus repeat, so texts are split into chunks at word boundaries that the tokenizer
never merges across. The results are cached so each worker tokenizes a distinct chunk only once.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tableferry.errors import OptionError
from tableferry.llm.arrays import (
    to_binary_array,
    flatten_string_bytes,
    sizes_to_offsets,
)
from tableferry.llm.words import Tokens

MAX_CACHE_BYTES = 32 << 20

_CHUNKS_PER_CALL = 4096


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_GAP, _STOP = _build_byte_mask(b" \n"), _build_byte_mask(b".,;:!?#$%&*)")
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())

# UTF-8 continuation bytes that encode a Latin-1 letter after the lead byte 0xC3.
_ACCENTED_MASK = _build_byte_mask(
    bytes(code - 0x40 for code in range(0xC0, 0x100) if chr(code).isalpha())
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_MASK = _build_byte_mask(b"\x80\x81\x9a\xc2")

# Chunking is disabled if it changes how the tokenizer encodes this text.
_PROBE_TEXT = "It's one of  the 12 345 words.\nIn a\n\nNew York line,\r\n  élan \n (x) \t 中 文 ! é, a.b; c? "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts inside Spark tasks.

    The tokenizer file is read once and broadcast, so executors need no local copy. The only special
    token added is ``end_id``, after each text. No truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        if not 0 <= end_id < 2**32:
            raise OptionError("end_id must fit 32 unsigned bits")
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id

    def largest_id(self) -> int:
        """Return the largest token ID the encoder can produce."""
        return max(
            self._end_id,
            *Tokenizer.from_str(self._definition.value).get_vocab().values(),
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts as little-endian uint32 token IDs. Texts must not be null."""
        return _load(self._definition.value).encode(texts).append(self._end_id)


class _CachingTokenizer:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_chunks = self._known_ids = pa.array([], pa.binary())
        self._cuts_are_safe = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(f"a {token.content} b" for token in added_tokens)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_are_safe = (
            self.encode(pa.array([probe])).values.tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> Tokens:
        data, text_offsets = flatten_string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_are_safe:
            is_boundary[_find_word_ends(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, offsets = flatten_string_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return Tokens(
            id_bytes.view("<u4"),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token IDs for distinct chunks, tokenizing and storing any cache misses."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            midpoint = len(self._known_chunks) // 2
            self._known_chunks, self._known_ids = (
                self._known_chunks[:midpoint],
                self._known_ids[:midpoint],
            )
        chunk_indices = pc.index_in(self._known_chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(misses)
        )
        batches = (
            misses.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, batches)]
        )
        self._known_chunks = pa.concat_arrays([self._known_chunks, misses])
        return self._known_ids.take(cache_indices).cast(pa.large_binary())

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            x.ids
            for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
        return to_binary_array(flat_ids, sizes_to_offsets(list(map(len, ids))))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where whitespace follows non-whitespace or punctuation follows a letter."""
    offsets = 2 + np.flatnonzero(data[2:] < ord("A"))
    current = data[offsets]
    prev = data[offsets - 1]
    prev2 = data[offsets - 2]
    after_letter = _LETTER_MASK[prev] | (prev2 == 0xC3) & _ACCENTED_MASK[prev]
    after_word = (prev > ord(" ")) & ~_MULTIBYTE_SPACE_MASK[prev2]
    return offsets[_GAP[current] & after_word | _STOP[current] & after_letter]


@lru_cache(maxsize=1)
def _load(definition: str) -> _CachingTokenizer:
    # Disable tokenizer parallelism by default: Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition)

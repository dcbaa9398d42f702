"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tableferry.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text i is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def places(self) -> np.ndarray:
        """Return each token's zero-based position within its text."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def prepend(self, token: int, repeats: int | np.ndarray = 1) -> Tokens:
        """Prepend ``repeats`` copies of ``token`` to each text."""
        return self._insert(self.offsets[:-1], token, repeats)

    def append(self, token: int, repeats: int | np.ndarray = 1) -> Tokens:
        """Append ``repeats`` copies of ``token`` to each text."""
        return self._insert(self.offsets[1:], token, repeats)

    def _insert(
        self, positions: np.ndarray, token: int, repeats: int | np.ndarray
    ) -> Tokens:
        values = np.insert(
            self.values, np.repeat(positions, repeats), self.values.dtype.type(token)
        )
        return Tokens(values, sizes_to_offsets(self.sizes + repeats))


def hash_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split texts into words, and hash each distinct word once."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Tokens(
        hashes[codes[is_word]], sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def hash_ngrams(hashes: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token. Callers must skip any that start before their text."""
    combined, shifted = hashes.copy(), hashes
    for lag in range(1, order):
        shifted = shifted[:-1] * GOLDEN_GAMMA
        combined[lag:] += shifted
    return mix64(combined)

"""Vectorized word splitting that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from scorekit.llm.arrays import RaggedArray


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of each text, dictionary-encoded as indices into a per-batch vocabulary."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of_pieces(cls, tokens: RaggedArray, bounds: np.ndarray) -> TokenizedBatch:
        """Dictionary-encode ``tokens``; ``bounds`` gives each text's range of tokens."""
        encoded = tokens.as_bytes().dictionary_encode()
        return cls(RaggedArray(encoded.indices.to_numpy(), bounds), encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_all(self.vocabulary.to_numpy(zero_copy_only=False))[
            self.codes.values
        ]


def hash_all(values: Iterable[bytes | np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def is_between(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    is_upper = is_between(texts.values, "A", "Z")
    return RaggedArray(texts.values + is_upper * np.uint8(0x20), texts.bounds)


def split_words(texts: RaggedArray) -> TokenizedBatch:
    """Split texts on ASCII whitespace."""
    is_word_byte = non_whitespace_mask(texts.values)
    is_word_start = np.ones(len(is_word_byte) + 1, bool)
    is_word_start[1:] = ~is_word_byte
    is_word_start[texts.bounds] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = texts.values[is_word_byte]
    words = RaggedArray(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return TokenizedBatch.of_pieces(
        words, np.searchsorted(np.flatnonzero(is_word_start), texts.bounds)
    )

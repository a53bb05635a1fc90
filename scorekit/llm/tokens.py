"""Text encoding with a pretrained tokenizer from the ``tokenizers`` library."""

import math
import os
import threading
import time
import weakref
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorekit.llm.arrays import RaggedArray
from scorekit.llm.words import TokenizedBatch, is_between

TOKEN_ID = np.dtype("<u4")
MAX_CACHE_BYTES = 48 * 2**20
_ENCODE_BYTES = 2**17
_IDLE_SECONDS = 15

_IS_MARK = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_PROBE = "It's 12,345.6 km...  Ünï,\n\nx.\nA\t b!! ΟΔΟΣ é \u0301 漢字 z\u00a0 we'll #1 \n c?' "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    ``by_words`` encodes each distinct word once and caches the result. This is several times
    faster and gives the same ids for tokenizers that never merge across word boundaries; encoding
    raises ``ValueError`` if a probe text shows a mismatch. With ``literal_specials``, special
    token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    by_words: bool = False
    literal_specials: bool = False

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text and append ``end_id``. Invalid UTF-8 is replaced with U+FFFD."""
        encoder = _get_encoder(self)
        encoder.last_used = time.monotonic()
        token_ids = encoder.by_words(texts) if self.by_words else encoder.whole(texts)
        terminated_ids = np.insert(token_ids.values, token_ids.bounds[1:], self.end_id)
        return RaggedArray.of_sizes(terminated_ids, token_ids.sizes + 1)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read tokenizer JSON from ``folder`` or ``$TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class _Encoder:
    """A loaded tokenizer with a per-worker LFU cache that maps words to token ids."""

    def __init__(self, encoding: Encoding) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = encoding.literal_specials
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int32)
        self.last_used = time.monotonic()
        probe = RaggedArray.of_bytes(pa.array([_PROBE]))
        if encoding.by_words and not np.array_equal(
            self.by_words(probe)[0], self.whole(probe)[0]
        ):
            raise ValueError(
                "This tokenizer merges across words; encode with by_words=False"
            )

    def whole(self, texts: RaggedArray) -> RaggedArray:
        token_counts, chunks = [], [np.empty(0, TOKEN_ID)]
        for batch in texts.slices(_ENCODE_BYTES):
            strings = [
                text.decode(errors="replace") for text in batch.as_bytes().to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            token_counts.extend(map(len, token_ids))
            chunks.append(np.fromiter(chain.from_iterable(token_ids), TOKEN_ID))
        return RaggedArray.of_sizes(
            np.concatenate(chunks), np.array(token_counts, np.int64)
        )

    def by_words(self, texts: RaggedArray) -> RaggedArray:
        words = _pretokenize(texts)
        word_tokens = RaggedArray.of_bytes(
            self._ids_of(words.vocabulary).take(words.codes.values), TOKEN_ID
        )
        return RaggedArray(word_tokens.values, word_tokens.bounds[words.codes.bounds])

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays(
            [self._ids, self.whole(RaggedArray.of_bytes(uncached_words)).as_bytes()]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._uses = np.pad(self._uses, (0, len(uncached_words)))
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            retained_indices = np.argsort(-self._uses)[: len(self._uses) * 3 // 4]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._uses = self._uses[retained_indices]
        pa.default_memory_pool().release_unused()
        return token_ids


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    """Return an encoder cached across tasks, evicted when idle to free memory for later stages."""
    encoder = _Encoder(encoding)
    threading.Thread(
        target=_evict_idle_encoder, args=[weakref.ref(encoder)], daemon=True
    ).start()
    return encoder


def _evict_idle_encoder(encoder: weakref.ref) -> None:
    while time.monotonic() - getattr(encoder(), "last_used", -math.inf) < _IDLE_SECONDS:
        time.sleep(1)
    if encoder() is not None:
        _get_encoder.cache_clear()
        pa.default_memory_pool().release_unused()


def _pretokenize(texts: RaggedArray) -> TokenizedBatch:
    """Split before a space or newline following a word, and before punctuation after a letter."""
    data = texts.values
    is_word_byte = is_between(data, "!", "~")
    # No character from U+00C0 to U+07FF is whitespace.
    is_word_byte[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & is_word_byte[:-1]
    is_boundary[1:-1] |= _IS_MARK[data[1:]] & is_between(data[:-1] | 0x20, "a", "z")
    is_boundary[texts.bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return TokenizedBatch.of_pieces(
        RaggedArray(data, word_bounds), np.searchsorted(word_bounds, texts.bounds)
    )

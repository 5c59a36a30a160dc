"""BPE encoding with the ``tokenizers`` package, caching the token ids of each distinct word."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from threshmill.llm.words import (
    sizes_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

# An encoding uses about 100 bytes per token, so keep only a few in memory at a time.
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 256
_REMEMBERED_BYTES = 16 << 20
_BYTE_VALUES = np.arange(256)
_IS_LETTER = (_BYTE_VALUES | 0x20 >= ord("a")) & (_BYTE_VALUES | 0x20 <= ord("z"))
# Possible lead bytes of a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(_BYTE_VALUES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BytePairEncoder:
    """Batch encoder whose output matches running the tokenizer at `path` on each full text.

    Plain byte-level BPE never merges across word boundaries, so texts are split into words and the
    token ids of each word are cached. Any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, path: str, read_special_tokens: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not read_special_tokens
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [
            token.content
            for token in added_tokens
            if read_special_tokens or not token.special
        ]
        self._by_word = _is_plain_byte_level(tokenizer)
        # A byte-level token string has one character per byte.
        token_strings = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array(
            [len(token_string or "") for token_string in token_strings]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = to_bytes_and_offsets(texts)
        if not self._by_word:
            return self._encode_whole(from_bytes_and_offsets(data, text_offsets))
        is_boundary = _find_word_boundaries(data)
        for added_token in self._added:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, added_token)
            ).to_pylist():
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        starts = self._borders[cache_indices]
        counts = self._borders[cache_indices + 1] - starts
        ids = self._ids[concat_ranges(starts, counts)]
        return ids, sizes_to_offsets(counts)[word_offsets.searchsorted(text_offsets)]

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._borders = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(-1)] = np.arange(
            len(self._words)
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids, offsets = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._borders = np.concatenate([self._borders, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those that cannot merge to amortize per-call overhead."""
        data, offsets = to_bytes_and_offsets(words)
        is_split = ~_find_word_boundaries(data)[offsets]
        is_split[::_WORDS_PER_TEXT] = is_split[-1] = True
        for added_token in self._added:
            # Concatenation must not create an added token or join a word onto one.
            isolated = pc.indices_nonzero(
                pc.match_substring(words, added_token[0])
            ).to_numpy()
            is_split[isolated] = is_split[isolated + 1] = True
        ids, _ = self._encode_whole(from_bytes_and_offsets(data, offsets[is_split]))
        return ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        id_arrays = [np.empty(0, np.uint32)]
        counts = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
            counts.extend(map(len, encodings))
        return np.concatenate(id_arrays), sizes_to_offsets(counts)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a word and ASCII non-letters that follow a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _IS_LETTER[data]
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    return is_boundary

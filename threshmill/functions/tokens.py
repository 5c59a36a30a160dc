"""Tokenize text using a vocabulary in the Hugging Face ``tokenizers`` format."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from threshmill.functions.batches import slice_batches
from threshmill.session import END_TOKEN_KEY, VOCABULARY_KEY

# An encoding uses about 100 bytes per token, so only a few texts are encoded at a time.
_TEXTS_PER_CALL = 64
# Splitting into words needs many times the input size in memory, so batches are encoded in slices.
_BYTES_PER_SLICE = 1 << 20
# Size limit for the cache of words and token IDs that a task reuses across slices.
_REMEMBERED_BYTES = 4 << 20
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and its end-of-document token ID.

    Set `splits_at_words` if the space before a word always starts a new token, as in byte-level
    BPE. Each task then caches the token IDs of recently seen words, which is much faster.
    """

    path: str
    end_token: int
    splits_at_words: bool = False


def get_session_vocabulary(spark: SparkSession) -> Vocabulary:
    """Return the vocabulary set in the session config, falling back to `get_default_vocabulary`."""
    if path := spark.conf.get(VOCABULARY_KEY, None):
        return Vocabulary(path, int(spark.conf.get(END_TOKEN_KEY)))
    return get_default_vocabulary()


def get_default_vocabulary() -> Vocabulary:
    """The byte-level BPE vocabulary ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR, or {VOCABULARY_KEY} and {END_TOKEN_KEY}."
        )
    return Vocabulary(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 50256, splits_at_words=True
    )


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Return token IDs without truncation, padding or special tokens; empty for null input."""

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return arrow_udf(tokenize, "array<int>")(text)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the length of `token_ids` without sending the IDs to the JVM."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            yield ids.value_lengths().cast(pa.int64())

    return arrow_udf(count_tokens, "bigint")(text)


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode special tokens as plain text so a literal end token cannot terminate its document.
    tokenizer.encode_special_tokens = True
    slices = (texts.fill_null("") for texts in slice_batches(batches, _BYTES_PER_SLICE))
    if vocabulary.splits_at_words:
        return _encode_by_word(tokenizer, slices)
    return (_encode_whole(tokenizer, texts) for texts in slices)


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    id_arrays = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(strings), _TEXTS_PER_CALL):
        chunk = strings[start : start + _TEXTS_PER_CALL]
        encodings = tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        id_arrays.append(
            pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
        )
    return pa.concat_arrays(id_arrays)


def _encode_by_word(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    empty_cache = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))
    cached_words, cached_ids = empty_cache
    for texts in slices:
        words, text_offsets = _split_into_words(texts)
        if cached_words.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES:
            cached_words, cached_ids = empty_cache
        # Dictionary indices follow first-occurrence order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        new_ids = _encode_whole(tokenizer, dict_encoded.dictionary[len(cached_words) :])
        cached_ids = pa.concat_arrays([cached_ids, new_ids])
        ids = cached_ids.take(dict_encoded.indices[len(cached_words) :])
        cached_words = dict_encoded.dictionary
        yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading space, and the text boundaries as word offsets."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]]] = (
        True
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    buffers = (pa.py_buffer(word_offsets), pa.py_buffer(data))
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words, word_offsets.searchsorted(text_offsets)

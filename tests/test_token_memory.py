"""Tokenization processes one small slice of a batch at a time. All test text is synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.support import generate_random_words
from threshmill.functions import tokens


def test_tokenization_peak_memory_is_below_batch_size():
    batch = pa.array([" ".join(generate_random_words(random.Random(0), 1000))] * 2000)
    tracemalloc.start()
    try:
        n_rows = sum(
            map(
                len,
                tokens._encode_batches(iter([batch]), tokens.get_default_vocabulary()),
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == 2000 and peak_bytes < batch.nbytes


@pytest.mark.parametrize("remembered_bytes", [0, 2000, 1 << 20])
def test_token_ids_do_not_depend_on_word_cache_size(monkeypatch, remembered_bytes):
    rng = random.Random(1)
    vocabulary = tokens.get_default_vocabulary()
    words = [*generate_random_words(rng, 300), "é😀", "\n", "", "it's"]
    texts = [
        None,
        *(" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)),
        "",
    ]
    monkeypatch.setattr(tokens, "_BYTES_PER_SLICE", 300)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    batches = [pa.array(texts[:1], pa.string()), pa.array(texts[1:])]
    token_ids = pa.concat_arrays(
        list(tokens._encode_batches(iter(batches), vocabulary))
    ).to_pylist()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    assert token_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

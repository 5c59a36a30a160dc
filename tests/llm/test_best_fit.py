"""Test that packing preserves every token and matches a brute-force best-fit search."""

import os
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import simulate_large_data, assert_same_rows, collect_rows
from threshmill.llm import queries
from threshmill.llm.best_fit import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from threshmill.llm.byte_pairs import BytePairEncoder

TEXT_FRAGMENTS = [
    *"  \n\n\t.,'1é日\u00a0\u2003😀<",
    "the",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
    "|>",
]


def vocabulary(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(
    ("name", "read_special_tokens"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, read_special_tokens):
    encoder = BytePairEncoder(vocabulary(name), read_special_tokens)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = not read_special_tokens

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encodings_match()


@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 21]))
def test_assigns_each_chunk_to_best_fitting_sequence(lengths, window):
    free_space = []
    for length, sequence, offset in zip(lengths, *pack_best_fit(lengths, window)):
        if all(free < length for free in free_space):
            free_space.append(window)
        assert (
            free_space[sequence]
            == window - offset
            == min(free for free in free_space if free >= length)
        )
        free_space[sequence] -= length


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_best_fit([9], 8)


def test_packing_layout_on_sample_data(spark, sample):
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = []
    for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    layout = collect_rows(queries.packing_layout(spark, sample).orderBy("offset"))
    assert_same_rows([row[:5] for row in layout], expected)
    token_counts = defaultdict(int)
    for _, _, length, _, _, sequence, offset in layout:
        assert token_counts[sequence] == offset
        token_counts[sequence] += length
    assert max(token_counts.values()) <= 2048 and sum(
        token_counts.values()
    ) > 0.99 * 2048 * len(token_counts)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = make_edge_case_rows() + [(5, "again")] * 300
    tokenizer = Tokenizer.from_file(vocabulary())
    with simulate_large_data(spark):
        chunks_df = with_conflicting_columns(
            tokenize_and_chunk(create_documents_df(spark, rows), 50256, window=512)
        )
        sequences = collect_rows(
            assemble_sequences(
                pack_chunks(chunks_df, 512, shard_size=100), 7, window=512
            )
        )
    actual, expected = [], []
    for _, n_tokens, token_bytes, doc_ids, offsets in sequences:
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[n_tokens:] == [7] * (512 - n_tokens)
        actual += [
            (i, ids[a:b]) for i, (a, b) in zip(doc_ids, pairwise([*offsets, n_tokens]))
        ]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
        expected += [
            (doc_id, ids[start : start + 512]) for start in range(0, len(ids), 512)
        ]
    assert_same_rows(actual, expected)


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, generate_text(i % 9, i % 9)) for i in range(200)]
    )
    single_partition_df, multi_partition_df = (
        pack_chunks(tokenize_and_chunk(docs.repartition(n), 1, 64), 64, shard_size=50)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_and_chunk(create_documents_df(spark, []), 1)), 0
        ).count()
        == 0
    )

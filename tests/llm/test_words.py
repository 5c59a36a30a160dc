"""Tests that word and shingle hashes map one-to-one to a pure Python tokenization."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from threshmill.llm.words import hash_alphanumeric_words, hash_whitespace_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "é",
    "É",
    ".",
    "\u00a0",
    "abcdefgh",
    "x" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


def assert_one_to_one(hashes, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == list(map(len, expected))
    values = [value for row in expected for value in row]
    assert (
        len(set(zip(values, hashes.values)))
        == len(set(values))
        == len(set(hashes.values))
    )


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashes_shingles_of_whitespace_delimited_words(texts, n):
    words = [(text or "").encode().lower().split() for text in texts]
    expected = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n, 0) + 1) if w] for w in words
    ]
    sliced_texts = pa.array(["skipped", *texts], pa.string())[1:]
    shingles = hash_whitespace_words(sliced_texts).shingles(n, short_as_one=True)
    assert_one_to_one(shingles, expected)
    assert shingles.distinct().sizes.tolist() == [len(set(row)) for row in expected]


@given(TEXTS_STRATEGY)
def test_hashes_alphanumeric_words(texts):
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    assert_one_to_one(hash_alphanumeric_words(pa.array(texts, pa.string())), expected)


def test_tokenizes_scripts_without_spaces_by_character():
    assert hash_alphanumeric_words(pa.array(["日本語のtext。"])).sizes.tolist() == [5]

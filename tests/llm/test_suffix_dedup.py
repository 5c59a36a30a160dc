"""Tests for bucketed suffix array deduplication against brute-force substring enumeration."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import simulate_large_data, assert_same_rows, collect_rows
from threshmill.llm import queries
from threshmill.llm.suffix_array import SuffixArray
from threshmill.llm.suffix_dedup import RepeatedSubstrings


def brute_force_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                is_repeated[i : i + min_length] = True
        boundaries = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return result


def maximal_repeats(strings: list[bytes], min_length: int) -> set:
    occurrences_by_substring = defaultdict(set)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                occurrences_by_substring[string[start:end]].add((index, start))

    def is_diverse(occurrences: set, offset: int) -> bool:
        adjacent_bytes = [
            strings[index][pos + offset :][:1] if pos + offset >= 0 else b""
            for index, pos in occurrences
        ]
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(substring))
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0\0", b"\0\xff", b"aaa"]), min_size=4), min_size=1
    )
)
def test_suffix_array_reports_each_maximal_repeat_with_all_occurrences(parts):
    strings = list(map(b"".join, parts))
    zeros = np.zeros(len(parts), int)
    suffix_array = SuffixArray(pa.array(strings), zeros, zeros, 8)
    actual = [
        (
            length,
            frozenset(
                zip(suffix_array.string[start:end], suffix_array.offset[start:end])
            ),
        )
        for length, start, end in suffix_array.maximal_repeats()
    ]
    assert len(actual) == len(set(actual)) and set(actual) == maximal_repeats(
        strings, 8
    )


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_rows = brute_force_repeats(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in reference_rows
    ]
    assert_same_rows(queries.repeated_byte_removal(spark, data_dir), expected)


def test_boundary_lengths_periodic_text_and_edge_cases(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    texts = [f"<{a[:200]}>", f"[{a[:200]}]", f"<{b[:199]}>", f"[{b[:199]}]"]
    texts += [c[:150], c[150:300], c[:300], "x" * 200, "y" * 201, "ab" * 101]
    texts += [
        f"é{generate_text(3, 50)}è",
        f"©{generate_text(3, 50)}ê",
        f"{generate_text(4, 40)} and {generate_text(4, 40)}",
    ]
    texts += [
        (generate_text(n, 60)[:n] * 300)[: 200 + n] for n in (7, 60, 99, 100, 101, 150)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        RepeatedSubstrings(create_documents_df(spark, rows)).removed(),
        brute_force_repeats(rows, 200),
    )


def test_cleaned_preserves_columns_and_removes_whole_characters(spark):
    a, b = generate_text(1, 50), generate_text(2, 50)
    # The characters next to each repeat share leading or trailing UTF-8 bytes across documents.
    cases = [
        (f"1é{a}😀2", "12"),
        (f"3©{a}😁4", "34"),
        (f"5{a}😂{b}6", "56"),
        (f"7Â{b}8", "78"),
    ]
    cases += [
        (None, None),
        ("", ""),
        ("é alone", "é alone"),
        *[(generate_text(3, 50), "")] * 2,
    ]
    docs_df = create_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(cases)]
    )
    cleaned_df = RepeatedSubstrings(docs_df).cleaned()
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (i, cases[i][1], *other_values) for i, _, *other_values in collect_rows(docs_df)
    ]
    assert_same_rows(cleaned_df, expected)


def test_splits_skewed_passage_into_small_buckets(spark):
    rng = random.Random(0)
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(i, 9)} {apply_random_edits(rng, passage, i % 2)} {generate_text(-i, 9)}"
        for i in range(1, 200)
    ]
    rows = list(enumerate(texts))
    with simulate_large_data(spark, rows_per_task=100):
        repeats = RepeatedSubstrings(
            create_documents_df(spark, rows), min_length=40, runs_per_sort=12
        )
        assert_same_rows(repeats.removed(), brute_force_repeats(rows, 40))
    bucket_sizes = Counter(
        seed for seed, _ in collect_rows(repeats._runs.select("seed", "run").distinct())
    )
    assert max(bucket_sizes.values()) <= 12


def test_groups_are_maximal_across_buckets_and_include_nested_repeats(spark):
    passage = generate_text(0, 70)
    texts = [
        f"<{passage}>",
        f"[[{passage}]",
        f"({passage[150:300]})",
        f"{passage[:100]}!",
    ]
    texts += [
        texts[3],
        f"{generate_text(1, 20)}-{generate_text(1, 20)}+{generate_text(1, 20)}",
    ]
    groups = defaultdict(set)
    for repeat_id, length, *occurrence in collect_rows(
        RepeatedSubstrings(create_documents_df(spark, enumerate(texts)), 30).groups()
    ):
        groups[repeat_id, length].add(tuple(occurrence))
    actual = [
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    ]
    assert len(actual) == 5 and set(actual) == maximal_repeats(
        [t.encode() for t in texts], 30
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_no_text_reaches_min_length(spark, rows):
    assert_same_rows(
        RepeatedSubstrings(create_documents_df(spark, rows)).removed(),
        brute_force_repeats(rows, 200),
    )

"""Test that MinHash decontamination matches a brute-force pairwise comparison."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import simulate_large_data, assert_same_rows
from threshmill.llm import queries
from threshmill.llm.decontamination import (
    _LshIndex,
    drop_contaminated,
    flag_contaminated,
)
from threshmill.llm.words import hash_alphanumeric_words


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[i:] for i in range(5))))

    item_shingles = [(item_id, get_shingles(text)) for item_id, text in items]
    result = []
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles
            if item
        ]
        matches = [
            (item_id, containment)
            for item_id, containment in containments
            if containment >= 0.8
        ]
        matched_ids = sorted({item_id for item_id, _ in matches} - {None})
        result.append(
            (
                doc_id,
                bool(matches),
                matched_ids,
                max((containment for _, containment in matches), default=0.0),
            )
        )
    return result


def create_items_df(spark, items: list[tuple]):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_matches_brute_force_on_sample_data(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, read_table_rows(sample, "benchmark", "item_id", "text")
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample), expected)


def test_edited_and_split_items_of_varying_length_across_blocks(spark):
    rng = random.Random(0)
    items = [
        (i, generate_text(i, size))
        for i, size in enumerate([5, 6, 9, 14, 20, 37, 70, 300] * 4)
    ]
    texts = []
    for i, (_, item) in enumerate(items):
        words, filler = item.split(), generate_text(100 + i, 1500)
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        texts += [
            f"{filler} “{', '.join(words).upper()}” {filler}",
            f" {filler} ".join(halves),
        ]
        texts += [
            f"{filler} {apply_random_edits(rng, item, n_edits)}" for n_edits in (1, 2)
        ]
        texts.append(" ".join(words[:-1]))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    items += [items[3], (50, items[4][1]), (51, None), (52, ""), (53, "word")]
    items += [
        (None, generate_text(-1, 30)),
        (54, " ".join(generate_text(-6, 60_000).split()[-20:])),
    ]
    with simulate_large_data(spark):
        actual = flag_contaminated(
            create_documents_df(spark, rows),
            create_items_df(spark, items),
            block_bytes=6000,
        )
        assert_same_rows(actual, brute_force_contamination(rows, items))


def test_lsh_candidates_exclude_unrelated_texts():
    items = pa.table({"item": [b"%d" % i for i in range(50)]})
    index = _LshIndex(
        items.append_column("text", [[generate_text(i, 30) for i in range(50)]]),
        5,
        0.8,
        1e-6,
    )
    texts = [
        generate_text(100, 3000),
        f"{generate_text(101, 900)} {generate_text(7, 30)} {generate_text(102, 900)}",
    ]
    row_indices, item_indices = index.candidates(
        hash_alphanumeric_words(pa.array(texts)).shingles(5)
    )
    assert (row_indices.tolist(), item_indices.tolist()) == ([1], [7])


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, make_edge_case_rows()),
        create_items_df(spark, [(1, generate_text(-3, 20))]),
    )
    assert_same_rows(
        clean_df,
        create_documents_df(
            spark, [r for r in make_edge_case_rows() if r[1] != generate_text(-3, 50)]
        ),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])],
)
def test_empty_documents_or_benchmark(spark, rows, items):
    actual = flag_contaminated(
        create_documents_df(spark, rows), create_items_df(spark, items)
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))

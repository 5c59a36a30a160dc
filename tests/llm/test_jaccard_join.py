"""Test that the fragment-based Jaccard join finds the same components as brute force."""

import random
from itertools import combinations

import pytest

from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    compute_component_roots,
    collect_rows,
)
from threshmill.llm import queries, queries_sql
from threshmill.llm.jaccard_join import JaccardJoin


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def brute_force_components(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, n) for _, text in rows]
    roots = compute_component_roots(
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    )
    ids_by_root: dict[int, list] = {}
    for i, (doc_id, _) in enumerate(rows):
        ids_by_root.setdefault(roots.get(i, i), []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (doc_id, len(shingle_sets[i]), min(ids_by_root[roots.get(i, i)], default=None))
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicates(size: int, max_edits: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        apply_random_edits(rng, generate_text(seed, 150), rng.randint(1, max_edits))
        for _ in range(size)
    ]


def test_matches_sql_on_sample_data(spark, sample):
    actual = queries.similar_text_components(spark, sample)
    assert_matches_sql(actual, sample, queries_sql.SIMILAR_TEXT_COMPONENTS)


def test_clusters_chains_and_edge_cases_on_large_data_code_paths(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[i : i + 100]) for i in range(0, 200, 4)]
    rows = [
        *enumerate([*generate_near_duplicates(150, 5), *chain[::-1]]),
        *make_edge_case_rows(),
    ]
    with simulate_large_data(spark, rows_per_task=100):
        actual = JaccardJoin(create_documents_df(spark, rows), 3, 0.9).components()
        assert_same_rows(actual, brute_force_components(rows, 3, 90))


@pytest.mark.parametrize(("n", "percent"), [(1, 70), (2, 45)])
def test_texts_with_only_frequent_shingles(spark, n, percent):
    rng = random.Random(n)
    letters = "abcdefghijklmnopqrstuvwx"[: 24 // n**2]
    rows = [
        (i, " ".join(rng.choices(letters, k=rng.randint(1, 14)))) for i in range(250)
    ]
    actual = JaccardJoin(
        create_documents_df(spark, rows), n, percent / 100
    ).components()
    assert_same_rows(actual, brute_force_components(rows, n, percent))


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i")]
    rows += [(3, "k l m n o p q r s"), (4, "k l m n o p q r")]
    assert collect_rows(
        JaccardJoin(create_documents_df(spark, rows), 1, 0.9).pairs()
    ) == [(1, 2, 0.9)]


def test_pairs_and_members_cover_all_edges(spark):
    texts = generate_near_duplicates(60, 4)
    rows = list(enumerate([*texts, *texts[:9], None, None, "", ""]))
    shingle_sets = [shingles(text, 3) for _, text in rows]
    edges = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    canonical_ids = [texts.index(text) if text else i for i, text in rows]
    join = JaccardJoin(create_documents_df(spark, rows), 3, 0.85)
    assert_same_rows(
        join.pairs(), [edge for edge in edges if {*edge[:2]} <= {*canonical_ids}]
    )
    expected = [
        (i, canonical_ids[i], sum(i in edge[:2] for edge in edges)) for i, _ in rows
    ]
    assert_same_rows(join.members(), expected)


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated_df = JaccardJoin(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    expected = [
        row for i, row in enumerate(make_edge_case_rows()) if i not in (5, 7, 10)
    ]
    assert_same_rows(deduplicated_df, create_documents_df(spark, expected))


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, monkeypatch):
    original_similar = JaccardJoin._similar
    pair_counts = []

    def spy_similar(join, pairs):
        pair_counts[-1] += pairs.count()
        return original_similar(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_similar", spy_similar)
    for size in (1500, 3000):
        pair_counts.append(0)
        JaccardJoin(
            create_documents_df(spark, enumerate(generate_near_duplicates(size, 3))),
            3,
            0.8,
        ).components()
    assert pair_counts[1] < 2.5 * pair_counts[0] and pair_counts[1] < 30 * 3000


def test_empty_input(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().count() == join.survivors().count() == 0

"""Compare near-duplicate search with brute force on generated tables and large clusters."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    compute_component_roots,
    generate_random_words,
    collect_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from threshmill.functions.ngrams import HashedWords
from threshmill.operators.near_copies.linking import find_exact_edges
from threshmill.operators.near_copies.passage_index import PassageIndex
from threshmill.operators.near_copies.similarity import Similarity, shingle_sets
from threshmill.plans import duplicates, duplicates_sql
from threshmill.scratch import checkpoint
from threshmill.sources.catalog import read_table


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write near-duplicate clusters that overflow a MinHash bucket, plus a change feed for them."""
    rng = random.Random(1)
    template = generate_random_words(rng, 80)
    base_words = generate_random_words(rng, 120)

    def make_suffixed_variant():
        return " ".join(
            template + generate_random_words(rng, rng.choice([1, 1, 5, 17, 18, 30, 40]))
        )

    def make_edited_variant():
        edit_positions = set(rng.sample(range(0, 120, 6), rng.randint(1, 6)))
        return " ".join(
            rng.choice("xy") if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        factory()
        for factory in (make_suffixed_variant, make_edited_variant)
        for _ in range(170)
    ]
    docs = list(enumerate(rng.sample(texts, len(texts)) + texts[:20]))
    incoming = [
        (1000 + i, rng.choice([make_suffixed_variant, make_edited_variant])())
        for i in range(60)
    ]
    now = datetime(2025, 1, 1)
    incoming += docs[::7]
    changes = [
        (i, doc_id, "upsert", now, text) for i, (doc_id, text) in enumerate(incoming)
    ]
    changes += [(500 + doc_id, doc_id, "delete", now) for doc_id in range(6)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), corpus_docs=docs, doc_changes=changes
    )


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_high_recall(actual, expected):
    assert len(set(actual)) == len(actual)
    assert len(set(expected) - set(actual)) <= math.ceil(len(expected) / 100)


@given(
    st.lists(st.one_of(st.none(), st.text("ab\0é \n\x0b", max_size=30))),
    st.integers(1, 6),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    hashed = HashedWords(pa.array(texts, pa.string()))
    starts = hashed.ngram_starts(n)
    word_lists = [(text or "").split() for text in texts]
    positions = [
        (row, i)
        for row, words in enumerate(word_lists)
        for i in range(len(words) - n + 1)
    ]
    assert list(zip(hashed.row[starts], hashed.position(starts))) == positions
    ngrams = [tuple(word_lists[row][i : i + n]) for row, i in positions]
    for hashes in (hashed.hash(starts, n, lane) for lane in (0, 1)):
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_finds_repeated_spans_in_spliced_and_periodic_texts(spark, tmp_path):
    rng = random.Random(4)
    sources = [
        generate_random_words(rng, 400),
        rng.choices("ab", k=400),
        ["tick", "tock"] * 200,
    ]

    def sample_span():
        start = rng.randrange(300)
        return " ".join(
            rng.choice(sources)[start : start + rng.choice([1, 30, 49, 50, 51, 100])]
        )

    docs = [
        (i, " ".join(sample_span() for _ in range(rng.randint(1, 5))))
        for i in range(150)
    ]
    data = write_tables(tmp_path, corpus_docs=docs)
    assert_matches_sql(
        duplicates.repeated_spans(spark, data), data, duplicates_sql.REPEATED_SPANS
    )


def test_near_duplicate_pairs_have_high_recall_and_no_false_positives(
    spark, data, tmp_path, request
):
    expected = fetch_sql_rows(data, duplicates_sql.ALL_SIMILAR_PAIRS)
    actual = collect_rows(duplicates.near_duplicate_pairs(spark, data, str(tmp_path)))
    assert set(actual) <= set(expected)
    assert_high_recall(actual, expected)
    if "crowded" in request.node.name:
        assert not read_published_table(spark, tmp_path / "crowded_buckets").isEmpty()


def test_recall_report_counts_every_true_pair(spark, data):
    true_pairs = fetch_sql_rows(data, duplicates_sql.ALL_SIMILAR_PAIRS)
    band_counts = Counter(
        90 if jaccard >= 0.9 else 80 if jaccard >= 0.8 else 70
        for *_, jaccard in true_pairs
    )
    report = collect_rows(duplicates.near_duplicate_recall(spark, data))
    assert sorted(row[:2] for row in report) == [
        (band, band_counts[band]) for band in (70, 80, 90)
    ]
    assert (
        0
        <= sum(n_true - n_found for _, n_true, n_found, _ in report)
        <= len(true_pairs) / 100
    )


def test_finds_best_match_for_new_documents(spark, data):
    expected = fetch_sql_rows(data, duplicates_sql.EXACT_BEST_MATCHES)
    assert expected
    assert_same_rows(duplicates.match_new_documents(spark, data), expected)


def test_subsequent_batch_reuses_match_index(spark, crowded, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_matches = collect_rows(
        duplicates.match_new_documents(spark, crowded, output_dir)
    )
    changes_only_dir = write_tables(
        tmp_path, doc_changes=fetch_sql_rows(crowded, "FROM doc_changes")
    )
    with simulate_large_data(spark, rows_per_task=100):
        assert_same_rows(
            duplicates.match_new_documents(spark, changes_only_dir, output_dir),
            initial_matches,
        )


def test_deduplication_matches_reference(spark, data, tmp_path):
    result_df = duplicates.deduplicate_corpus(spark, data, str(tmp_path))
    assert_matches_sql(result_df, data, duplicates_sql.EXACT_SURVIVORS)
    retained_ids = {retained_id for _, retained_id, _, _ in collect_rows(result_df)}
    retained_rows = [
        row
        for row in fetch_sql_rows(data, "FROM corpus_docs")
        if row[0] in retained_ids
    ]
    assert_same_rows(read_published_table(spark, tmp_path / "kept"), retained_rows)


def test_deduplication_recovers_after_crash(spark, awkward, tmp_path, monkeypatch):
    with stopping_at(monkeypatch, "kept"):
        duplicates.deduplicate_corpus(spark, awkward, str(tmp_path))
    with simulate_large_data(spark, rows_per_task=40):
        result_df = duplicates.deduplicate_corpus(spark, awkward, str(tmp_path))
        assert_matches_sql(result_df, awkward, duplicates_sql.EXACT_SURVIVORS)


def test_cluster_update_matches_full_rebuild_and_is_idempotent(
    spark, crowded, tmp_path
):
    for _ in range(2):
        updated_df = duplicates.update_duplicate_clusters(spark, crowded, str(tmp_path))
        assert_matches_sql(updated_df, crowded, duplicates_sql.UPDATED_CLUSTERS)
        assert len(list(tmp_path.glob("**/clusters/write=*"))) == 1
        assert len(list(tmp_path.glob("**/documents/write=*"))) == 2
    with pytest.raises(ValueError, match="new output folder"):
        duplicates.update_duplicate_clusters(
            spark, write_tables(tmp_path / "other"), str(tmp_path)
        )


def test_match_index_is_refreshed_when_corpus_changes(spark, tmp_path):
    changes = [(1, 1, "upsert", datetime(2025, 1, 1), "one two three four five")]
    for stored_id in (5, 6):
        data = write_tables(
            tmp_path, corpus_docs=[(stored_id, changes[0][4])], doc_changes=changes
        )
        matches_df = duplicates.match_new_documents(spark, data, f"{tmp_path}/out")
        assert_same_rows(matches_df, [(1, stored_id, 1.0)])


def generate_template_variants(count, seed=0):
    """Yield variants of one template, each with six words replaced. Few pairs are near-duplicates."""
    template = generate_random_words(random.Random(5), 200)
    rng = random.Random(seed)
    for _ in range(count):
        edit_positions = set(rng.sample(range(200), 6))
        yield " ".join(
            rng.choice("xyz") if i in edit_positions else word
            for i, word in enumerate(template)
        )


def compute_jaccard_matrix(texts):
    """Return the pairwise Jaccard similarity matrix of the texts' five-word shingles."""
    sets = [set(zip(*(text.split()[i:] for i in range(5)))) for text in texts]
    column_by_shingle = {shingle: i for i, shingle in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(column_by_shingle)), np.float32)
    for row, shingles in enumerate(sets):
        incidence[row, [column_by_shingle[shingle] for shingle in shingles]] = 1
    overlap = (incidence @ incidence.T).astype(np.float64)
    return overlap / (np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap)


@pytest.fixture
def n_verified(monkeypatch):
    """Return a list that records the distinct pair count of each `PassageIndex.verify` call."""
    original_verify, counts = PassageIndex.verify, []

    def count_and_verify(index, pairs):
        pairs = checkpoint(pairs.select("doc_a", "doc_b").distinct())
        counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(PassageIndex, "verify", count_and_verify)
    return counts


def test_clustering_template_variants_scales_near_linearly(spark, tmp_path, n_verified):
    pair_counts = []
    for size in (3000, 6000):
        texts = list(generate_template_variants(size))
        data = write_tables(tmp_path / str(size), corpus_docs=list(enumerate(texts)))
        clusters = {
            row[0]: row[1]
            for row in collect_rows(duplicates.cluster_duplicates(spark, data))
        }
        assert clusters == compute_component_roots(
            np.argwhere(compute_jaccard_matrix(texts) >= 0.7).tolist()
        )
        pair_counts.append(sum(n_verified) - sum(pair_counts))
    assert pair_counts[1] < 2.5 * pair_counts[0] and pair_counts[1] < 30 * 6000


def test_matching_template_variants_verifies_few_candidate_pairs(
    spark, tmp_path, n_verified
):
    texts = list(generate_template_variants(1500))
    changes = [
        (i, -1, "upsert", datetime(2025, 1, 1), text)
        for i, text in enumerate(texts[1000:])
    ]
    data = write_tables(
        tmp_path, corpus_docs=list(enumerate(texts[:1000])), doc_changes=changes
    )
    scores = compute_jaccard_matrix(texts)[1000:, :1000].tolist()
    expected = [
        (i, row.index(max(row)), max(row))
        for i, row in enumerate(scores)
        if max(row) >= 0.7
    ]
    assert_same_rows(duplicates.match_new_documents(spark, data), expected)
    assert sum(n_verified) < 0.03 * 500 * 1000


def test_large_cluster_is_connected_with_linear_edge_count(spark, tmp_path):
    template = " ".join(generate_random_words(random.Random(2), 60))
    data = write_tables(
        tmp_path, corpus_docs=[(i, f"{template} number {i}") for i in range(20_000)]
    )
    shingles_df = shingle_sets(read_table(spark, data, "corpus_docs"), Similarity())
    edges = collect_rows(find_exact_edges(PassageIndex(shingles_df, 0.7)))
    assert len(edges) < 2 * 20_000
    assert compute_component_roots(edges) == dict.fromkeys(range(20_000), 0)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_exact_search_on_dense_random_sets(spark, threshold):
    rng = random.Random(3)
    sets = [set(rng.sample(range(22), rng.randint(1, 12))) for _ in range(700)]
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = [(i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in pairs]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    rows = [(i, sorted(shingles)) for i, shingles in enumerate(sets)]
    schema = "doc_id long, shingles array<long>"
    index = PassageIndex(spark.createDataFrame(rows, schema), threshold)
    assert_same_rows(index.similar_pairs(), expected)
    assert compute_component_roots(
        collect_rows(find_exact_edges(index))
    ) == compute_component_roots(expected)

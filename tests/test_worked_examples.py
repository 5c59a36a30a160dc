"""Small test cases with expected results computed by hand, independently of the reference SQL."""

import math
from datetime import datetime, timedelta

import pytest

from tests.support import (
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)
from threshmill.operators import perplexity
from threshmill.plans import activity, reports, scoring, scoring_sql, sensitive
from threshmill.session import BROADCAST_BYTES_KEY, settings


def timestamp_at(minutes):
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


@pytest.fixture
def rated(tmp_path):
    """Trained on "a b a b c", the model has V = 4, C(a) = C(b) = C(a, b) = 2 and C(b, a) = 1."""
    texts = ["a b a b c", "A B", "b a", "a c z", "a"]
    docs = [*((i, text, "en") for i, text in enumerate(texts)), (5, "a b", "de")]
    return write_tables(
        tmp_path, corpus_docs=docs, doc_ratings=[(0, "r", 1), (5, "r", 0)]
    )


EXPECTED_PERPLEXITIES = [
    (0, "en", 4, (2 * 3 * 2 * 3) ** 0.25),
    (1, "en", 1, 2.0),
    (2, "en", 1, 3.0),
    (3, "en", 2, math.sqrt(6 * 4)),
    (4, "en", 0, None),
    (5, "de", 1, None),
]


def test_perplexity_scores_and_cutoff(spark, rated):
    assert_same_rows(scoring.score_perplexity(spark, rated), EXPECTED_PERPLEXITIES)
    result = scoring.filter_by_perplexity(spark, rated).select(
        "doc_id", "cutoff", "keep"
    )
    assert_same_rows(
        result, [(i, math.sqrt(24) if i < 5 else None, i < 4) for i in range(6)]
    )


def test_large_model_join_shuffles_only_rare_terms(spark, sample, monkeypatch):
    original_lookup = perplexity.lookup
    shuffled_counts = []

    def spy_lookup(df, lookup_df, join_keys, *args):
        if join_keys == ["term"]:
            assert "text" not in df._jdf.queryExecution().optimizedPlan().toString()
            shuffled_counts.append(df.count())
        return original_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(perplexity, "lookup", spy_lookup)
    monkeypatch.setattr(perplexity, "_HEAD_TERMS", 10_000)
    with simulate_large_data(spark, rows_per_task=10_000):
        scores = scoring.score_perplexity(spark, sample)
        assert_matches_sql(scores, sample, scoring_sql.PERPLEXITIES)
        n_terms = 2 * scores.groupBy().sum("n_bigrams").first()[0]
    assert len(shuffled_counts) == 1 and shuffled_counts[0] < 0.7 * n_terms


def test_large_model_join_does_not_shuffle_unseen_terms(spark, tmp_path, monkeypatch):
    original_lookup = perplexity.lookup
    shuffled_counts = []

    def spy_lookup(df, lookup_df, join_keys, *args):
        if join_keys == ["term"]:
            shuffled_counts.append(df.count())
        return original_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(perplexity, "lookup", spy_lookup)
    monkeypatch.setattr(perplexity, "_HEAD_TERMS", 3)
    docs = [(0, "a b a b c", "en"), (1, " ".join(f"w{i}" for i in range(1001)), "en")]
    data_dir = write_tables(tmp_path, corpus_docs=docs, doc_ratings=[(0, "r", 1)])
    with settings(spark, {BROADCAST_BYTES_KEY: 64}):
        scores = scoring.score_perplexity(spark, data_dir)
        assert_same_rows(scores, [EXPECTED_PERPLEXITIES[0], (1, "en", 1000, 4.0)])
    assert len(shuffled_counts) == 1 and shuffled_counts[0] < 2000 / 5


def test_identify_language(spark, tmp_path):
    docs = [
        (1, "ab", "en"),
        (2, "cd", "de"),
        (3, "AB ab cd", None),
        (4, "ab cd", "xx"),
        (5, "z"),
    ]
    expected = [(1, "en", 1.0, True), (2, "de", 1.0, True), (3, "en", 4 / 6, False)]
    expected += [(4, "de", 0.5, False), (5, None, None, False)]
    data_dir = write_tables(tmp_path, corpus_docs=docs)
    assert_same_rows(scoring.identify_language(spark, data_dir), expected)


def test_asof_join_and_purchase_attribution(spark, tmp_path):
    events = [
        (1, timestamp_at(0), timestamp_at(0), 7, "view", 10),
        (2, timestamp_at(5), timestamp_at(5), 7, "purchase", None, 4.0),
        (3, timestamp_at(9), timestamp_at(9), 7, "view", 11),
        (4, timestamp_at(9), timestamp_at(9), 7, "view", 10),
        (5, timestamp_at(9), timestamp_at(9), 7, "purchase", None, 2.5),
        (6, timestamp_at(9), timestamp_at(9), 8, "purchase", None, 1.0),
    ]
    source_changes = [(1, 10, "upsert", timestamp_at(3), "text", "en", "new")]
    docs = [(10, "text", "en", "old")]
    data_dir = write_tables(
        tmp_path, reader_events=events * 2, doc_changes=source_changes, corpus_docs=docs
    )
    matches = activity.asof_join(spark, data_dir).select("event_id", "view_event_id")
    assert_same_rows(matches, [(2, 1), (5, 4), (6, None)])
    expected = [("old", 1, 1, 4.0), ("new", 1, 1, 2.5), (None, 1, 1, 1.0)]
    assert_same_rows(activity.purchase_attribution(spark, data_dir), expected)


def test_dropped_events_per_watermark_delay(spark, tmp_path):
    # Lag behind the first event: none (received at the same time), then 1, 10 and 61 minutes.
    times = [(100, 200), (0, 200), (99, 201), (90, 202), (39, 203)]
    events = [
        (i, timestamp_at(ts), timestamp_at(received))
        for i, (ts, received) in enumerate(times)
    ]
    report = activity.watermark_loss_report(
        spark, write_tables(tmp_path, reader_events=events)
    )
    dropped_by_delay = {60: 2, 600: 1, 3600: 1, 21600: 0, 86400: 0}
    assert_same_rows(
        report, [(delay, 5, n, n / 5) for delay, n in dropped_by_delay.items()]
    )


def test_benchmark_exposure(spark, tmp_path):
    item = " ".join("abcdefghijklmno")
    docs = [
        (4, item[:25].upper(), "en", "x"),
        (3, f"z {item[4:]}", "en", "x"),
        (2, item[:23]),
    ]
    data_dir = write_tables(tmp_path, documents=docs, benchmark=[(1, item), (2, "a b")])
    expected = [(1, 3, 2, 2, 1, 3), (2, 0, 0, 0, 0, None)]
    assert_same_rows(sensitive.benchmark_exposure(spark, data_dir), expected)


def test_revenue_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        region=[(0, "North")],
        nation=[(1, "Alba", 0)],
        customer=[(2, 1)],
        orders=[(3, 2, timestamp_at(0)), (4, 2, None)],
        lineitem=[(3, 100.0, 0.25), (3, 100.0, 0.25), (4, 10.0, 0.5), (9, 7.0, 0.0)],
    )
    expected = [
        ("year", "North", "Alba", 2025, 2, 150.0),
        ("year", "North", "Alba", None, 1, 5.0),
    ]
    expected += [("nation", "North", "Alba", None, 3, 155.0)]
    expected += [
        ("region", "North", None, None, 3, 155.0),
        ("total", None, None, None, 3, 155.0),
    ]
    assert_same_rows(reports.revenue_report(spark, data_dir), expected)

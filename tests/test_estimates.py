"""Tests that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests.support import collect_rows, fetch_sql_rows
from threshmill.plans import (
    activity,
    activity_sql,
    reports,
    reports_sql,
    text,
    text_sql,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(result_df, exact_rows):
    estimates = {row[:-2]: row[-2:] for row in collect_rows(result_df)}
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:-2]] == pytest.approx(row[-2:], rel=0.05, abs=2)


def test_approx_distinct_content(spark, data):
    exact_rows = fetch_sql_rows(data, reports_sql.EXACT_DISTINCT_CONTENT)
    assert_estimates_close(reports.distinct_content_approx(spark, data), exact_rows)


def test_approx_active_users(spark, data):
    exact_rows = fetch_sql_rows(data, activity_sql.EXACT_ACTIVE_USERS)
    assert_estimates_close(activity.window_users_approx(spark, data), exact_rows)


def test_approx_common_lines(spark, data):
    exact_counts = dict(fetch_sql_rows(data, text_sql.EXACT_LINE_COUNTS))
    [(n_docs,)] = fetch_sql_rows(data, "SELECT count(text) FROM corpus_docs")
    estimates = dict(collect_rows(text.common_lines_approx(spark, data)))
    assert {
        line for line, count in exact_counts.items() if count > n_docs / 100
    } <= set(estimates)
    for line, estimate in estimates.items():
        assert exact_counts[line] >= n_docs / 200
        assert abs(estimate - exact_counts[line]) <= n_docs / 200


def test_approx_length_quantiles(spark, data):
    groups = defaultdict(list, {("total", None): []})
    for lang, length in fetch_sql_rows(
        data, f"SELECT lang, {text_sql.N_WORDS} FROM documents"
    ):
        groups["lang", lang].append(length)
        groups["total", None].append(length)
    report = collect_rows(reports.corpus_report_approx(spark, data))
    assert len(report) == len(groups)
    for level, lang, n_docs, n_words, *quantiles in report:
        lengths = groups[level, lang]
        assert (n_docs, n_words) == (len(lengths), sum(lengths))
        for p, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in (lengths or [None])
            assert sum(length <= value for length in lengths) >= (p - 0.005) * n_docs
            assert sum(length < value for length in lengths) <= (p + 0.005) * n_docs

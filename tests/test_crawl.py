"""Tests for the jobs that process raw crawl pages, against row-by-row reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import (
    simulate_large_data,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from tests.tokens import EOS_TOKEN_ID, encode, reconstruct_token_streams
from threshmill.functions.markup import parse_html
from threshmill.plans import duplicates_sql, sensitive_sql, text_sql, web, web_sql
from threshmill.plans.crawl_dataset import crawl_to_packed_dataset


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def load_fetches_newest_first(data_dir):
    """Return (page_id, host, URL, text) per page, newest first. Text is None for failed fetches."""
    pages_sql = f"""
        SELECT page_id, host, canonical_url, if(http_status = 200, html, NULL)
        FROM ({web_sql.PAGES_WITH_CANONICAL_URL}) ORDER BY fetched_at DESC, page_id DESC"""
    return [
        (*page, html and parse_html(html)[1])
        for *page, html in fetch_sql_rows(data_dir, pages_sql)
    ]


def test_extracts_html_text(spark, data):
    pages = fetch_sql_rows(data, "SELECT page_id, html FROM crawl_pages")
    expected = [
        (page_id, *((None, None) if html is None else parse_html(html)))
        for page_id, html in pages
    ]
    assert_same_rows(web.extract_html_text(spark, data), expected)


def test_removes_site_boilerplate(spark, data):
    pages = [
        (page_id, host, url, re.findall(".+", text))
        for page_id, host, url, text in load_fetches_newest_first(data)
        if host and text is not None
    ]
    urls_by_host_line = defaultdict(set)
    for _, host, url, lines in pages:
        for line in lines:
            urls_by_host_line[host, line].add(url)
    expected = []
    for page_id, host, _, lines in pages:
        content_lines = [
            line for line in lines if len(urls_by_host_line[host, line]) < 3
        ]
        expected.append(
            (page_id, host, "\n".join(content_lines), len(lines) - len(content_lines))
        )
    assert any(row[3] for row in expected)
    with simulate_large_data(spark):
        assert_same_rows(web.remove_site_boilerplate(spark, data), expected)


def test_pages_to_shards_recovers_from_crash(spark, data, tmp_path, monkeypatch):
    pages = load_fetches_newest_first(data)
    extracted_dir = write_tables(
        tmp_path, corpus_docs=[(page[0], page[3]) for page in pages]
    )
    quality_passed_ids = {
        row[0] for row in fetch_sql_rows(extracted_dir, text_sql.RULE_RESULTS) if row[1]
    }
    unblocked_ids = {row[0] for row in fetch_sql_rows(data, web_sql.UNBLOCKED_PAGES)}
    outcomes = {}
    latest_id_by_url = {}
    first_id_by_text = {}
    for page_id, _, url, text in pages:
        if text is None:
            outcomes[page_id] = "failed_fetch"
        elif url is None:
            outcomes[page_id] = "bad_url"
        elif page_id not in unblocked_ids:
            outcomes[page_id] = "blocked"
        elif latest_id_by_url.setdefault(url, page_id) != page_id:
            outcomes[page_id] = "superseded"
        elif page_id not in quality_passed_ids:
            outcomes[page_id] = "low_quality"
    expected = []
    for page_id, _, url, text in sorted(pages):
        if (
            page_id not in outcomes
            and first_id_by_text.setdefault(text, page_id) == page_id
        ):
            expected.append((page_id, url, "kept", text))
        else:
            expected.append((page_id, url, outcomes.get(page_id, "duplicate"), None))

    with stopping_at(monkeypatch, "rejected"):
        web.pages_to_shards(spark, data, f"{tmp_path}/out")
    with simulate_large_data(spark):
        audit_rows = collect_rows(web.pages_to_shards(spark, data, f"{tmp_path}/out"))
    assert_same_rows([row[:4] for row in audit_rows], expected)
    assert all(
        (shard is not None) == (outcome == "kept")
        for _, _, outcome, _, shard in audit_rows
    )


@pytest.fixture
def leaky(large, tmp_path):
    """Copy the large tables and simulate contamination by adding pages to the evaluation set."""
    table_names = (
        "crawl_pages",
        "blocked_hosts",
        "corpus_docs",
        "doc_ratings",
        "eval_passages",
    )
    tables = {name: fetch_sql_rows(large, f"FROM {name}") for name in table_names}
    tables["eval_passages"] += [
        (-page[0], "quoted", page[3]) for page in load_fetches_newest_first(large)[:20]
    ]
    return write_tables(tmp_path / "leaky", **tables)


def test_end_to_end_pipeline_resumes_and_packs_only_clean_text(
    spark, leaky, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with stopping_at(monkeypatch, "release"):
        crawl_to_packed_dataset(spark, leaky, str(output_dir))
    audit_rows = collect_rows(crawl_to_packed_dataset(spark, leaky, str(output_dir)))
    assert len(list(output_dir.glob("stages/extraction/write=*"))) == 1
    with pytest.raises(ValueError, match="new output folder"):
        crawl_to_packed_dataset(spark, leaky, str(output_dir), {"min_quality": 0.9})

    page_ids = fetch_sql_rows(leaky, "SELECT page_id FROM crawl_pages")
    assert_same_rows([row[:1] for row in audit_rows], page_ids)
    outcome_counts = Counter(row[1] for row in audit_rows)
    assert outcome_counts["kept"] > len(audit_rows) / 3
    for outcome in (
        "blocked",
        "failed_rules",
        "high_perplexity",
        "duplicate",
        "contaminated",
    ):
        assert outcome_counts[outcome] > 0

    released_df = read_published_table(spark, output_dir / "stages/release").where(
        "outcome IS NULL"
    )
    texts = dict(collect_rows(released_df.select("doc_id", "text")))
    token_streams = reconstruct_token_streams(
        read_published_table(spark, output_dir / "sequences")
    )
    columns = ["doc_id", "split", "shard", "token_offset", "n_tokens"]
    index_df = read_published_table(spark, output_dir / "index").select(columns)
    copy_counts = Counter()
    for doc_id, split, shard, offset, n_tokens in collect_rows(index_df):
        assert token_streams[split, shard][offset : offset + n_tokens] == [
            *encode(texts[doc_id]),
            EOS_TOKEN_ID,
        ]
        copy_counts[doc_id, split] += 1
    assert copy_counts == {
        (row[0], row[3]): row[4] for row in audit_rows if row[1] == "kept"
    }
    assert {split for (_, split), count in copy_counts.items() if count > 1} == {
        "train"
    }

    passages = fetch_sql_rows(leaky, "FROM eval_passages")
    packed_docs_dir = write_tables(
        tmp_path, corpus_docs=list(texts.items()), eval_passages=passages
    )
    assert not fetch_sql_rows(packed_docs_dir, sensitive_sql.SHARED_EVALUATION_NGRAMS)
    assert not fetch_sql_rows(
        packed_docs_dir,
        f"FROM ({duplicates_sql.ALL_SIMILAR_PAIRS}) WHERE jaccard > 0.8",
    )
    findings = {
        row[1]
        for row in fetch_sql_rows(packed_docs_dir, sensitive_sql.FINDINGS_BY_SOURCE)
    }
    assert all(finding.startswith("license") for finding in findings)

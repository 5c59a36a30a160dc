"""Tests for corpus releases and incremental datasets across reruns and crashes."""

import random
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    generate_random_words,
    collect_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from tests.tokens import EOS_TOKEN_ID, encode
from threshmill.plans import intake_sql, releases, releases_sql


def test_release_directory_contains_only_latest_release(
    spark, awkward, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "release", write_no=2):
        releases.publish_corpus_release(spark, awkward, str(tmp_path))
    status_df = releases.publish_corpus_release(spark, awkward, str(tmp_path))
    assert_matches_sql(status_df, awkward, releases_sql.RELEASE_CHANGES)
    select_prefix = "SELECT doc_id, text, lang, source FROM"
    stored_rows = fetch_sql_rows(
        awkward, f"{select_prefix} '{tmp_path}/release/**/*.parquet'"
    )
    assert_same_rows(
        stored_rows,
        fetch_sql_rows(awkward, f"{select_prefix} ({intake_sql.MERGED_DOCUMENTS})"),
    )
    changed_df = status_df.where("status <> 'unchanged'").select("doc_id", "status")
    assert_same_rows(read_published_table(spark, tmp_path / "changes"), changed_df)


def test_incremental_crawl_appends_only_new_documents(spark, tmp_path, monkeypatch):
    words = generate_random_words(random.Random(0), 4000)

    def make_text(start, length=100):
        return " ".join(words[start : start + length])

    # Texts offset by 10 words are near-duplicates; by 20 they are not. The email address is fake.
    pages = [
        (1, 1, make_text(0), "kept"),
        (2, 1, make_text(10), "near_copy"),
        (3, 1, make_text(0), "duplicate"),
        (4, 1, "too short", "low_quality"),
        (5, 2, make_text(0), "known"),
        (6, 2, make_text(10), "known"),
        (7, 2, make_text(20), "kept"),
        (8, 3, make_text(30), "known"),
        (9, 3, make_text(1000, 1500), "kept"),
        (11, 3, f"{make_text(3000)} nobody@example.com", "kept"),
    ]

    def ingest_crawl(name, selected_pages):
        crawl_rows = [
            (
                i,
                f"http://site.example/{i}",
                datetime(2025, 3, 10 * load_no - 9),
                200,
                f"<p>{text}</p>",
            )
            for i, load_no, text, _ in selected_pages
        ]
        data = write_tables(tmp_path / name, crawl_pages=crawl_rows)
        return releases.extend_packed_dataset(
            spark, data, f"{tmp_path}/out", n_shards=2
        )

    with stopping_at(monkeypatch, "pages", write_no=2):
        ingest_crawl("all", pages)
    published_files = set(tmp_path.glob("out/sequences/**/*.parquet"))
    audit_rows = sorted(collect_rows(ingest_crawl("without_the_first", pages[4:])))
    assert published_files < set(tmp_path.glob("out/sequences/**/*.parquet"))
    assert [row[:3] for row in audit_rows] == [
        (i, load_no, outcome) for i, load_no, _, outcome in pages
    ]
    assert read_published_table(spark, tmp_path / "out/index").count() == 4

    streams = {}
    sequences_df = read_published_table(spark, tmp_path / "out/sequences").orderBy(
        "seq_no"
    )
    for load_no, shard, ids in collect_rows(
        sequences_df.select("load_no", "shard", "token_ids")
    ):
        streams.setdefault((load_no, shard), []).extend(ids)
    for (_, load_no, outcome, shard, seq_no, start, n_tokens), (_, _, text, _) in zip(
        audit_rows, pages
    ):
        if outcome == "kept":
            expected = [
                *encode(text.replace("nobody@example.com", "[EMAIL]")),
                EOS_TOKEN_ID,
            ]
            assert (
                streams[load_no, shard][2048 * seq_no + start :][:n_tokens] == expected
            )
    assert sum(map(len, streams.values())) == sum(row[-1] or 0 for row in audit_rows)
    with pytest.raises(ValueError, match="new output folder"):
        ingest_crawl("changed", pages[:1])

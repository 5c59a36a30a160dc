"""Tests for published tables, merges and scratch storage."""

from datetime import datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from threshmill.operators import changes
from threshmill.plans import datasets, intake, intake_sql
from threshmill.scratch import measure, get_scratch_root
from threshmill.sources import merged_table
from threshmill.sources.catalog import read_table
from threshmill.sources.outputs import OutputValidationError
from threshmill.sources.table import Table


def values(spark, *rows):
    values_sql = ", ".join(f"({number}, '{part}')" for number, part in rows)
    return spark.sql(f"VALUES {values_sql} AS t(n, part)")


def test_write_modes(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd name"), ["part"])
    assert not table.exists()
    first_snapshot = table.overwrite(values(spark, (1, "a"), (2, "b/c d")))
    table.append(values(spark, (3, "a")), load="second")
    table.append(values(spark, (3, "a")), load="second")
    assert_same_rows(table.read(), [(1, "a"), (3, "a"), (2, "b/c d")])
    table.replace_partitions(values(spark, (4, "a"), (5, "e")))
    table.append(values(spark, (6, "a")), replacing="part=e")
    assert_same_rows(table.read(), [(4, "a"), (6, "a"), (2, "b/c d")])
    assert_same_rows(first_snapshot, [(1, "a"), (2, "b/c d")])
    assert_same_rows(table.read(part=["b/c d", None]), [(2, "b/c d")])
    with pytest.raises(ValueError, match="not partitioned"):
        table.read(n=[2])
    assert len(table.unused_folders()) == 3
    assert table.overwrite(first_snapshot.limit(0)).isEmpty()


def test_failed_writes_publish_nothing(spark, tmp_path):
    def fail_validation(df):
        raise OutputValidationError

    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(OutputValidationError):
        table.overwrite(spark.range(5), check=fail_validation)
    with pytest.raises(ValueError, match="does not fit"):
        table.append(values(spark, (1, "a")))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        assert Table(spark, str(tmp_path)).overwrite(spark.range(3)).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_plain_parquet_reader_sees_each_row_once_after_crash_and_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    expected = fetch_sql_rows(awkward, "SELECT doc_id FROM corpus_docs")
    datasets.write_shards(spark, awkward, str(tmp_path))
    with stopping_at(monkeypatch, "shards"):
        datasets.write_shards(spark, awkward, str(tmp_path))
    for _ in range(2):
        datasets.write_shards(spark, awkward, str(tmp_path))
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/shards").select("doc_id"), expected
        )
    all_files_query = f"SELECT doc_id FROM '{tmp_path}/shards/**/*.parquet'"
    assert_same_rows(fetch_sql_rows(awkward, all_files_query), expected)
    assert len(list(tmp_path.glob("shards/_manifest-*"))) == 2


def test_append_stays_idempotent_after_later_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for load_id in [
        "first",
        ("stream", 0),
        ("stream", 1),
        ("stream", 1),
        ("stream", 2),
        "first",
    ]:
        table.append(spark.range(1), load_id)
    assert table.read().count() == 4
    assert table._manifest().loads == {"first": 0, "stream": 2}


def test_different_load_with_same_range_and_size_is_not_treated_as_replay(
    spark, tmp_path
):
    for run, ids in enumerate([(1, 4, 9), (1, 5, 9)]):
        change_feed = [(i, i, "upsert", datetime(2025, 1, 1), "text") for i in ids]
        data_dir = write_tables(tmp_path / str(run), doc_changes=change_feed)
        merged = intake.merge_doc_changes(spark, data_dir, f"{tmp_path}/out", n_loads=1)
    assert_same_rows(merged.select("doc_id"), [(1,), (4,), (5,), (9,)])


@pytest.mark.parametrize("order", list(permutations(range(3)))[3:])
def test_upserts_are_order_independent_and_idempotent(
    spark, awkward, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(merged_table, "_MAX_PENDING_LOADS", 1)
    store = changes.open_document_store(spark, str(tmp_path))
    store.initialize(
        changes.documents_to_versions(read_table(spark, awkward, "corpus_docs"))
    )
    change_feed = changes.changes_to_versions(read_table(spark, awkward, "doc_changes"))
    for step, batch_id in enumerate([*order, order[0]]):
        store.upsert(change_feed.where(f"change_id div 3 % 3 = {batch_id}"))
        if step == 1:
            store.compact()
    assert_matches_sql(
        changes.get_current_documents(store), awkward, intake_sql.MERGED_DOCUMENTS
    )


def test_interrupted_merge_stays_readable_and_resumes(
    spark, awkward, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "documents", write_no=2):
        intake.merge_doc_changes(spark, awkward, str(tmp_path))
    stored = changes.get_current_documents(
        changes.open_document_store(spark, f"{tmp_path}/documents")
    )
    corpus = fetch_sql_rows(
        awkward, "SELECT doc_id, text, lang, source, NULL FROM corpus_docs"
    )
    assert_same_rows(stored, corpus)

    merged = intake.merge_doc_changes(spark, awkward, str(tmp_path))
    assert_matches_sql(merged, awkward, intake_sql.MERGED_DOCUMENTS)
    files_before = set(Path(tmp_path, "documents").rglob("*"))
    intake.merge_doc_changes(spark, awkward, str(tmp_path))
    assert set(Path(tmp_path, "documents").rglob("*")) == files_before
    invalid_filter = "doc_id IS NULL OR op IS NULL OR op = 'UPSERT'"
    expected = fetch_sql_rows(
        awkward, f"SELECT DISTINCT * FROM doc_changes WHERE {invalid_filter}"
    )
    assert_same_rows(read_published_table(spark, tmp_path / "quarantine"), expected)


def test_recrawl_merge_resumes_between_loads(spark, awkward, tmp_path, monkeypatch):
    with stopping_at(monkeypatch, "pages", write_no=2):
        intake.merge_recrawled_pages(spark, awkward, str(tmp_path))
    pages = intake.merge_recrawled_pages(spark, awkward, str(tmp_path))
    assert_matches_sql(pages, awkward, intake_sql.LATEST_PAGES)


def test_measure_reports_uncompressed_size(spark):
    df = spark.range(100).selectExpr(
        "array(named_struct('s', repeat('x', 1000000))) AS nested"
    )
    measured = measure(df)
    assert measured.n_rows == 100
    assert 100_000_000 < measured.n_bytes < 101_000_000
    assert not measured.fits_broadcast


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))

    context.getCheckpointDir = lambda: "hdfs:///shared/run"
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"

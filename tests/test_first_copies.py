"""Tests for exact deduplication that avoids shuffling document text. Test data is synthetic."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    generate_random_words,
    stages_run,
    write_tables,
)
from threshmill.operators.exact_copies import deduplicate_exact
from threshmill.plans.duplicates import near_duplicate_recall
from threshmill.session import BROADCAST_BYTES_KEY, settings
from threshmill.sources import catalog


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_in_place_deduplication_keeps_lowest_doc_id(spark, broadcast_bytes):
    rows = [
        (3, "a"),
        (1, "a"),
        (2, "b"),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "c"),
        (1, "d"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        deduplicated_df = deduplicate_exact(docs_df, in_place=True)
    assert deduplicated_df.dtypes == deduplicate_exact(docs_df).dtypes
    assert_same_rows(
        deduplicated_df,
        [(1, "a", 2), (2, "b", 1), (5, "", 1), (6, "c", 2), (1, "d", 1)],
    )


def test_recall_report_does_not_shuffle_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "is_small", lambda *args: False)
    rng = random.Random(0)
    texts = [
        " ".join("".join(generate_random_words(rng, 300)) for _ in range(8))
        for _ in range(60)
    ]
    data = write_tables(
        tmp_path, corpus_docs=list(enumerate([*texts, texts[0], texts[1] + " "]))
    )
    with stages_run(spark) as stages:
        report = near_duplicate_recall(spark, data).collect()
    assert_same_rows(report, [(70, 0, 0, None), (80, 0, 0, None), (90, 1, 1, 1.0)])
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, texts)) / 3
    )

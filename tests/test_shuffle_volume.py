"""Jobs shuffle far fewer rows than the corpus has words, even above the broadcast threshold.

All test text is synthetic.
"""

import random

import pytest

from tests.support import generate_random_words, stages_run, write_tables
from threshmill import cli
from threshmill.operators import perplexity
from threshmill.session import BROADCAST_BYTES_KEY, settings

N_DOCS, N_WORDS = 20, 3000


@pytest.fixture
def rows_per_word(spark, tmp_path):
    """Return a function that measures a job's shuffled rows per word on long near-duplicates."""
    texts = [
        " ".join(generate_random_words(random.Random(i // 2), N_WORDS))
        for i in range(N_DOCS)
    ]
    docs = [
        (-1, "a b a b c", "en"),
        *((i, f"{text} {i}", "en") for i, text in enumerate(texts)),
    ]
    data_dir = write_tables(tmp_path, corpus_docs=docs, doc_ratings=[(-1, "r", 1)])

    def run_job(job_name, broadcast_bytes=100_000):
        with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}), stages_run(
            spark
        ) as stages:
            assert cli.discover_jobs()[job_name](spark, data_dir).collect()
        return sum(stage.shuffleWriteRecords() for stage in stages) / (N_DOCS * N_WORDS)

    return run_job


def test_update_duplicate_clusters_shuffle_volume(rows_per_word):
    assert 0 < rows_per_word("update_duplicate_clusters") < 0.1


def test_duplicate_threshold_report_shuffle_volume(rows_per_word):
    assert 0 < rows_per_word("duplicate_threshold_report") < 0.1


def test_near_duplicate_recall_shuffle_volume(rows_per_word):
    assert 0 < rows_per_word("near_duplicate_recall") < 0.1


def test_split_by_cluster_shuffle_volume(rows_per_word):
    assert 0 < rows_per_word("split_by_cluster") < 0.1


def test_filter_by_perplexity_shuffle_volume(rows_per_word, monkeypatch):
    monkeypatch.setattr(perplexity, "_HEAD_TERMS", 3)
    assert 0 < rows_per_word("filter_by_perplexity", broadcast_bytes=64) < 0.4

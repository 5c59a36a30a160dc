"""Splits are written without buffering their text in memory. All test text is synthetic."""

import random

from tests.support import generate_random_words, stages_run, write_tables
from threshmill.plans.datasets import split_by_cluster


def test_writing_splits_does_not_sort_corpus(spark, tmp_path):
    docs = [
        (i, " ".join(generate_random_words(random.Random(i), 8))) for i in range(200)
    ]
    data_dir = write_tables(tmp_path, corpus_docs=docs)
    with stages_run(spark) as stages:
        rows = split_by_cluster(spark, data_dir).collect()
    assert len(rows) == 200 and {row.split for row in rows} == {
        "train",
        "validation",
        "test",
    }
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == 200)
    # A sort allocates at least one memory page per task.
    page_bytes = spark.sparkContext._jsc.sc().env().memoryManager().pageSizeBytes()
    assert write_stage.peakExecutionMemory() < write_stage.numTasks() * page_bytes / 2

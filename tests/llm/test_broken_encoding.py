"""Test handling of stored text with invalid UTF-8. The corrupt bytes and password are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import generate_text
from tests.support import assert_same_rows, collect_rows
from threshmill.llm.best_fit import tokenize_and_chunk
from threshmill.llm.co_training import CoTraining
from threshmill.llm.decontamination import drop_contaminated
from threshmill.llm.secret_scan import masked, secret_spans
from threshmill.llm.toxicity import score_toxicity

BENCHMARK_ITEM = generate_text(0, 20)
INVALID_UTF8_TEXTS = [
    b"\xff\xfe " + BENCHMARK_ITEM.encode(),
    b"caf\xe9 password=madeup123 \xe2\x82",
    b"\x80",
]


@pytest.fixture
def docs(spark):
    binary_df = spark.createDataFrame(
        enumerate(INVALID_UTF8_TEXTS), "doc_id bigint, text binary"
    ).coalesce(1)
    return binary_df.withColumn("text", col("text").cast("string"))


def test_detects_and_masks_secrets(docs):
    actual = docs.where("doc_id = 1").select(
        masked(docs.text), secret_spans(docs.text)[0]["start"]
    )
    assert collect_rows(actual) == [("caf� password=[SECRET] �", 14)]


def test_detects_benchmark_items(docs):
    items_df = docs.where("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    assert_same_rows(drop_contaminated(docs, items_df).select("doc_id"), [(1,), (2,)])


def test_tokenizes_invalid_bytes_as_replacement_characters(spark, docs):
    texts = (text.decode(errors="replace") for text in INVALID_UTF8_TEXTS)
    repaired_df = spark.createDataFrame(enumerate(texts), docs.schema).coalesce(1)
    assert_same_rows(tokenize_and_chunk(docs, 1), tokenize_and_chunk(repaired_df, 1))


@pytest.mark.parametrize(
    "score", [score_toxicity, CoTraining([], [], n_exchanges=0).score]
)
def test_scores_all_rows(docs, score):
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )
    assert len(collect_rows(score(docs, labels))) == len(INVALID_UTF8_TEXTS)

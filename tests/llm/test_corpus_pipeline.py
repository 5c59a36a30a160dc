"""Test that each pipeline stage operates on the output of the previous stage."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import create_documents_df, make_edge_case_rows, read_table_rows
from tests.llm.test_best_fit import vocabulary
from tests.support import collect_rows, write_tables
from threshmill.scratch import materialize


def decode_documents(chunks_df) -> dict[int, str]:
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(vocabulary())
    for doc_id, token_bytes in collect_rows(
        chunks_df.orderBy("start").select("doc_id", "ids")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_packed_output_reflects_every_stage(spark, sample, tmp_path):
    docs = read_table_rows(sample, "documents", *corpus_pipeline.DOCUMENT_COLUMNS)
    labels = read_table_rows(sample, "labels", "doc_id", "quality", "toxic")
    items = read_table_rows(sample, "benchmark", "item_id", "text")
    quality_by_id = {doc_id: label for doc_id, label, _ in labels}
    high_quality_texts = [
        text
        for doc_id, text, *_ in docs
        if quality_by_id.get(doc_id) and len(text) > 2000
    ]
    a, b, c = (
        " ".join(text.replace("=", "").split(" ")[::-1])
        for text in high_quality_texts[-3:]
    )
    # The password is a dummy test value.
    extra_texts = [
        a,
        a,
        f"{a} And more.",
        f"{b} {items[0][1]}",
        f"{c} password=madeup123",
        "$$$ " * 300,
    ]
    docs += [
        (-9 + i, text, "en", "src1", len(text)) for i, text in enumerate(extra_texts)
    ]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels, benchmark=items)

    texts = decode_documents(corpus_pipeline.run(spark, data_dir))
    assert {i: text for i, text in texts.items() if i < 0} == {
        -9: a,
        -5: f"{c} password=[SECRET]",
    }
    assert len(set(texts.values())) == len(texts) > 0.7 * len(docs)
    assert not any(item in text for _, item in items for text in texts.values())
    assert sum(quality_by_id.get(doc_id) == 0 for doc_id in texts) <= 2


@pytest.mark.parametrize(
    ("rows", "n_kept"),
    [([], 0), (make_edge_case_rows(), len(make_edge_case_rows()) - 3)],
)
def test_stages_preserve_document_schema(spark, empty, rows, n_kept):
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    docs = create_documents_df(spark, rows)
    expected_dtypes = docs.select(corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, empty))
        assert docs.dtypes == expected_dtypes
    assert docs.count() == pack(spark, docs, empty).where("start = 0").count() == n_kept

"""Tests that HTML extraction bounds memory use by processing each batch in small slices."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from threshmill.functions.markup import extract_page_content


def test_html_extraction_peak_memory_is_below_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    batch = pa.array([f"<title>t</title><p>{'x' * 8000}</p>"] * 2000)
    tracemalloc.start()
    try:
        n_rows = sum(map(len, extract_page_content(iter([batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == 2000 and peak_bytes < batch.nbytes

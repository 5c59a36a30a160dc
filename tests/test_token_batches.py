"""Arrow batches sent to the tokenizer UDF are bounded in size. All test text is synthetic."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from threshmill.functions.tokens import get_default_vocabulary
from threshmill.operators import packing
from threshmill.operators.token_shards import write_token_shards
from threshmill.sources.outputs import Outputs


def test_worker_receives_large_partition_in_small_batches(spark, tmp_path, monkeypatch):
    def emit_batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[texts.nbytes]] * len(texts), pa.list_(pa.int32()))

    batch_bytes_udf = arrow_udf(emit_batch_bytes, "array<int>")
    monkeypatch.setattr(
        packing, "token_ids", lambda text, vocabulary: batch_bytes_udf(text)
    )
    docs = spark.range(1000, 2000, numPartitions=1).selectExpr(
        "id AS doc_id",
        "repeat(concat(id, ' '), 2000) AS text",
        "'train' AS split",
        "0 AS shard",
    )
    outputs = Outputs(spark, str(tmp_path))
    assert write_token_shards(docs, outputs, get_default_vocabulary()).count() == 1000
    (sequence,) = outputs.table("sequences").read().collect()
    assert 10_000 < max(sequence.token_ids[::2]) < 1 << 20

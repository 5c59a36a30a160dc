"""Write documents as shards of packed token sequences, with an index and validated totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, size

from threshmill.functions.tokens import Vocabulary
from threshmill.operators.packing import (
    SEQUENCE_LENGTH,
    pack,
    assign_token_offsets,
    materialize_tokens,
)
from threshmill.scratch import materialize
from threshmill.sources.outputs import OutputValidationError, Outputs
from threshmill.sources.table import rebalance_by

_SHARD_COLUMNS = ["split", "shard"]


def write_token_shards(
    docs: DataFrame,
    out: Outputs,
    vocabulary: Vocabulary,
    order_by: Sequence[str] = ("doc_id",),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack and write documents by ``split`` and ``shard``, and return the written ``index``.

    ``sequences`` is published only if every shard's token count matches the index. The per-shard
    ``totals`` table is written last, so its presence means that all three tables are complete.
    """
    tokenized = materialize_tokens(docs, vocabulary)
    offsets = materialize(assign_token_offsets(tokenized, _SHARD_COLUMNS, order_by))

    def validate_token_counts(sequences: DataFrame) -> None:
        negated_counts = sequences.select(*_SHARD_COLUMNS, -size("token_ids"))
        by_shard = (
            offsets.select(*_SHARD_COLUMNS, "n_tokens")
            .union(negated_counts)
            .groupBy(*_SHARD_COLUMNS)
        )
        if (
            mismatch := by_shard.agg(F.sum("n_tokens").alias("missing"))
            .where("missing <> 0")
            .first()
        ):
            raise OutputValidationError(
                f"Stored tokens differ from the index: {mismatch.asDict()}."
            )

    packed = rebalance_by(
        pack(tokenized, offsets, _SHARD_COLUMNS, order_by, length), *_SHARD_COLUMNS
    )
    out.table("sequences", _SHARD_COLUMNS).overwrite(
        packed, check=validate_token_counts
    )
    index = out.table("index").overwrite(offsets)
    totals = index.groupBy(*_SHARD_COLUMNS).agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    n_sequences = ceil(col("n_tokens") / length)
    out.table("totals").overwrite(totals.withColumn("n_sequences", n_sequences))
    return index

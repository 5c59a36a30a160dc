"""Pack token streams into fixed-length sequences.

A running sum gives each document its token offset in its stream. Each document is then split
independently, so a single stream can be packed in parallel across the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from threshmill.functions.common import floor_divide
from threshmill.functions.tokens import Vocabulary, token_ids
from threshmill.operators.joins import adaptive_join
from threshmill.operators.ordered import aggregate_before
from threshmill.scratch import materialize
from threshmill.session import settings

SEQUENCE_LENGTH = 2048
# By default an Arrow batch has up to 10,000 texts, and the Python worker holds several copies.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 768 << 10}


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, add_end: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, optionally appending the end token."""
    ids = token_ids(col("text"), vocabulary)
    if add_end:
        ids = concat(ids, array(lit(vocabulary.end_token)))
    encoded = docs.withColumn("token_ids", ids).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def materialize_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize in small Arrow batches, appending the end token, and `materialize` the result."""
    with settings(docs.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(tokenize(docs, vocabulary, add_end=True))


def assign_token_offsets(
    tokenized: DataFrame, stream: Sequence[str], order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Drop ``token_ids`` and add each document's starting ``token_offset`` in its stream.

    Rows are grouped by the `stream` columns and sorted by the `order` columns, which must be
    unique.
    """
    token_counts = tokenized.drop("token_ids")
    offsets = aggregate_before(
        token_counts, stream, order, F.sum, "n_tokens", "token_offset"
    )
    return offsets.fillna({"token_offset": 0})


def pack_by_id(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_shards: int,
    length: int = SEQUENCE_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Pack non-empty texts, sharded by ``doc_id`` mod `n_shards`; return sequences and offsets."""
    shard = pmod("doc_id", n_shards).cast("int").alias("shard")
    sharded = docs.where("text <> ''").select("doc_id", "text", shard)
    tokenized = materialize_tokens(sharded, vocabulary)
    offsets = assign_token_offsets(tokenized, ["shard"])
    return pack(tokenized, offsets, ["shard"], length=length), offsets


def pack(
    tokenized: DataFrame,
    places: DataFrame,
    stream: Sequence[str],
    order: Sequence[str] = ("doc_id",),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split each stream into numbered sequences of `length` tokens; only the last may be shorter.

    `places` is the output of `assign_token_offsets`. ``doc_ids`` lists the documents with tokens
    in a sequence, and ``doc_starts`` gives the position of each one's first token in it.
    """
    join_keys = [*stream, *order]
    with_offsets = adaptive_join(
        tokenized.where("n_tokens > 0"),
        places.select(*join_keys, "token_offset"),
        join_keys,
    )
    doc_start = col("token_offset")
    doc_end = doc_start + col("n_tokens")

    def build_chunk(seq_no: Column) -> Column:
        chunk_start = greatest(doc_start, seq_no * length)
        chunk_length = least(doc_end, (seq_no + 1) * length) - chunk_start
        tokens = F.slice(
            "token_ids",
            (chunk_start - doc_start + 1).cast("int"),
            chunk_length.cast("int"),
        )
        start_in_seq = (chunk_start % length).cast("int")
        return struct(
            seq_no.alias("seq_no"), start_in_seq.alias("start"), tokens.alias("tokens")
        )

    seq_numbers = sequence(
        floor_divide(doc_start, length), floor_divide(doc_end - 1, length)
    )
    return (
        with_offsets.select(
            *stream, "doc_id", inline(transform(seq_numbers, build_chunk))
        )
        .groupBy(*stream, "seq_no")
        .agg(
            sort_array(collect_list(struct("start", "doc_id", "tokens"))).alias(
                "pieces"
            )
        )
        .select(
            *stream,
            "seq_no",
            flatten("pieces.tokens").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.start").alias("doc_starts"),
        )
        .withColumn("is_tail", size("token_ids") < length)
    )

"""Detect evaluation items that have leaked into documents, using word n-gram overlap.

N-grams are compared by 128-bit hashes of their lowercased words.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import LongType, StructField, StructType

from threshmill.functions.batches import slice_batches
from threshmill.functions.ngrams import HashedWords
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.scratch import Measured, measure

_NGRAM_HASH_COLUMNS = ["gram_high", "gram_low"]


def shared_ngrams(docs: DataFrame, items: DataFrame, n: int = 13) -> DataFrame:
    """Count distinct shared n-grams per document and item, and the fraction of the item covered."""
    return (
        _match_ngrams(docs, _item_ngrams(items, n), n, ["doc_id"])
        .groupBy("doc_id", "item_id", "n_grams")
        .agg(count_distinct(*_NGRAM_HASH_COLUMNS).alias("n_shared"))
        .withColumn("item_coverage", col("n_shared") / col("n_grams"))
        .drop("n_grams")
    )


def with_contaminated(docs: DataFrame, items: DataFrame, n: int = 13) -> DataFrame:
    """Add a ``contaminated`` flag that is true if the document shares an n-gram with any item."""
    matches = _match_ngrams(
        docs, measure(_explode_ngrams(items, n, []).distinct()), n, ["doc_id"]
    )
    flagged = matches.select("doc_id", lit(True).alias("contaminated")).distinct()
    return adaptive_join(docs, flagged, ["doc_id"], "left").fillna(
        {"contaminated": False}
    )


def item_exposure(docs: DataFrame, items: DataFrame, n: int = 13) -> DataFrame:
    """Count each item's n-grams found in the corpus, and the matching documents and sources."""
    item_ngrams = _item_ngrams(items, n)
    ngram_counts = item_ngrams.rows.select("item_id", "n_grams").distinct()
    exposure = (
        _match_ngrams(docs, item_ngrams, n, ["doc_id", "source"])
        .groupBy("item_id")
        .agg(
            count_distinct(*_NGRAM_HASH_COLUMNS).alias("n_exposed"),
            count_distinct("doc_id").alias("n_docs"),
            count_distinct("source").alias("n_sources"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )
    return (
        items.select("item_id")
        .distinct()
        .join(ngram_counts, "item_id", "left")
        .join(exposure, "item_id", "left")
        .fillna(0, ["n_grams", "n_exposed", "n_docs", "n_sources"])
    )


def _item_ngrams(items: DataFrame, n: int) -> Measured:
    ngrams = _explode_ngrams(items, n, ["item_id"]).distinct()
    return measure(
        ngrams.withColumn("n_grams", count("*").over(Window.partitionBy("item_id")))
    )


def _match_ngrams(
    docs: DataFrame, item_ngrams: Measured, n: int, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Join document n-grams to `item_ngrams`, using a Bloom filter to reduce shuffle volume."""
    bloom_filter = BloomFilter(item_ngrams.rows.select("gram_high"), item_ngrams.n_rows)
    return lookup(
        _explode_ngrams(docs, n, passthrough_columns, bloom_filter),
        item_ngrams,
        _NGRAM_HASH_COLUMNS,
    )


def _explode_ngrams(
    texts: DataFrame,
    n: int,
    passthrough_columns: Sequence[str],
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    fields = [texts.schema[name] for name in passthrough_columns]
    schema = StructType(
        fields + [StructField(name, LongType()) for name in _NGRAM_HASH_COLUMNS]
    )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = HashedWords(batch["text"])
            starts = words.ngram_starts(n)
            if bloom_filter:
                starts = starts[bloom_filter.may_hold(words.hash(starts, n))]
            passthrough_arrays = [
                batch[name].take(words.row[starts]) for name in passthrough_columns
            ]
            hashes = [words.hash(starts, n, lane) for lane in (0, 1)]
            yield pa.record_batch(passthrough_arrays + hashes, names=schema.names)

    return texts.select(*passthrough_columns, "text").mapInArrow(
        explode_batches, schema
    )

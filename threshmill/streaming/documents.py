"""Streaming jobs for documents and their change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when
from pyspark.sql.streaming import DataStreamWriter

from threshmill.functions.hashing import fingerprint
from threshmill.functions.sensitive import mask_sensitive
from threshmill.functions.text import normalize, word_count
from threshmill.operators.changes import (
    changes_to_versions,
    documents_to_versions,
    open_document_store,
    newest_versions,
    filter_upserts,
)
from threshmill.operators.classifier import score_texts
from threshmill.operators.quality import DEFAULT_RULES, QualityRule, apply_rules
from threshmill.scratch import checkpoint
from threshmill.sources.outputs import Outputs
from threshmill.sources.table import LoadId
from threshmill.streaming.batches import append_to_parquet, foreach_batch


def first_seen_documents(docs: DataFrame, out: Outputs) -> DataStreamWriter:
    """Deduplicate documents by text and append them to ``documents``.

    Keeps the lowest ``doc_id`` from the first batch containing each text, whereas
    ``dropDuplicates`` would keep an arbitrary row. The state store holds only a count per
    fingerprint: a text is new if and only if its running count equals its count in the batch.
    """
    docs = docs.drop("feed_position")
    fingerprinted_df = docs.where(col("text").isNotNull()).withColumn(
        "content", fingerprint(col("text"))
    )
    counts_df = fingerprinted_df.groupBy("content").agg(count("*").alias("n_seen"))

    def append_new_documents(batch_df: DataFrame, load: LoadId) -> None:
        deduplicated_df = batch_df.groupBy("content").agg(
            (count("doc_id") == F.max("n_seen")).alias("is_new"),
            *(min_by(column, "doc_id").alias(column) for column in docs.columns),
        )
        out.table("documents").append(
            deduplicated_df.where("is_new").select(docs.columns), load
        )

    docs_and_counts_df = fingerprinted_df.unionByName(
        counts_df, allowMissingColumns=True
    )
    return foreach_batch(docs_and_counts_df, out, append_new_documents).outputMode(
        "update"
    )


def quality_gate(
    changes: DataFrame, out: Outputs, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataStreamWriter:
    """Write valid upserts, normalized and masked, to ``accepted`` and failures to ``rejected``."""
    normalized_df = _distinct_upserts(changes).withColumn(
        "text", normalize(col("text"))
    )
    masked_text = when(col("keep"), mask_sensitive(col("text"))).alias("text")
    columns = ["change_id", "doc_id", "keep", "failed_rules", masked_text]
    results_df = apply_rules(normalized_df, rules).select(columns)

    def route_batch(batch_df: DataFrame, load: LoadId) -> None:
        out.table("accepted").append(
            batch_df.where("keep").drop("keep", "failed_rules"), load
        )
        out.table("rejected").append(
            batch_df.where("NOT keep").drop("keep", "text"), load
        )

    return foreach_batch(results_df, out, route_batch)


def score_documents(
    changes: DataFrame, out: Outputs, model: LogisticRegressionModel
) -> DataStreamWriter:
    """Append the model's ``probability`` for each upsert to the Parquet folder ``scores``."""
    return append_to_parquet(
        score_texts(model, _distinct_upserts(changes)), out, "scores"
    )


def source_totals(
    changes: DataFrame, out: Outputs, corpus: DataFrame
) -> DataStreamWriter:
    """Apply changes to ``documents``, seeded from `corpus`, and maintain ``totals`` per source.

    Word counts are stored with the documents, so a batch never has to read the stored text.
    """
    store = open_document_store(out.spark, out.path("documents"))
    totals_table = out.table("totals")
    store.initialize(_with_word_count(documents_to_versions(corpus)))
    if not totals_table.exists():
        totals_table.overwrite(
            _sum_counts_by_source(_get_signed_counts(store.read(), 1))
        )

    def apply_changes(batch_df: DataFrame, load: LoadId) -> None:
        versions_df = _with_word_count(changes_to_versions(batch_df))
        before_df = checkpoint(
            newest_versions(store.versions_of(versions_df).drop("text", "lang"))
        )
        after_df = newest_versions(
            before_df.unionByName(versions_df.drop("text", "lang"))
        )
        deltas_df = _get_signed_counts(after_df, 1).union(
            _get_signed_counts(before_df, -1)
        )
        # Write the totals first: a replay needs the pre-upsert documents to compute the deltas.
        totals_table.overwrite(
            _sum_counts_by_source(totals_table.read().union(deltas_df)), load
        )
        store.upsert(versions_df, load)

    return foreach_batch(changes, out, apply_changes)


def _distinct_upserts(changes: DataFrame) -> DataFrame:
    """Deduplicate upserts by ID. State never expires, as redeliveries can arrive at any time."""
    return (
        filter_upserts(changes)
        .select("change_id", "doc_id", "text")
        .dropDuplicates(["change_id"])
    )


def _with_word_count(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn("n_words", word_count(col("text")))


def _get_signed_counts(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.where(~col("deleted")).select(
        "source", lit(sign).alias("n_docs"), (sign * col("n_words")).alias("n_words")
    )


def _sum_counts_by_source(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(column).alias(column) for column in ("n_docs", "n_words"))
    return counts_df.groupBy("source").agg(*sum_exprs).where("n_docs > 0")

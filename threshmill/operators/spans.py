"""Find long word spans duplicated from an earlier document (based on Lee et al., 2022).

Shuffling a hash for every sliding window of words would move several times the corpus size.
Instead, each window is keyed by its *anchor*, the phrase inside it with the minimum hash (Schleimer
et al., "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually
share one, so a single row represents a whole run of windows, called an *anchor span*.

If an anchor occurs in only one document, its spans are pruned. If all of an anchor's spans are
identical, they are matched in full. Only the remaining spans, which lie at the boundaries of
duplicated text, are compared window by window. The result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lag, struct

from threshmill.functions.batches import slice_batches
from threshmill.functions.ngrams import HashedWords
from threshmill.operators.joins import lookup
from threshmill.scratch import checkpoint


def find_repeated_spans(docs: DataFrame, n: int = 50) -> DataFrame:
    """Return the maximal spans covered by `n`-word windows that also occur in a lower ``doc_id``."""
    docs = docs.select("doc_id", "text")
    id_bounds = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]

    spans = checkpoint(_anchor_spans(docs, n))
    all_identical = (F.min("hash") == F.max("hash")).alias("alike")
    shared_anchors = (
        spans.groupBy("anchor")
        .agg(*id_bounds, all_identical)
        .where("first_id < last_id")
    )
    candidates = lookup(spans, shared_anchors, ["anchor"])

    boundary_spans = candidates.where("NOT alike").groupBy("doc_id")
    boundary_spans = boundary_spans.agg(
        collect_list(struct("start", "end")).alias("stretches")
    )
    windows = checkpoint(_windows(lookup(docs, boundary_spans, ["doc_id"]), n))
    shared_hashes = (
        windows.groupBy("high", "low").agg(*id_bounds).where("first_id < last_id")
    )
    matched_windows = lookup(windows, shared_hashes, ["high", "low"])

    repeated = candidates.where("alike").unionByName(
        matched_windows, allowMissingColumns=True
    )
    return _merge_spans(repeated.where("doc_id > first_id"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Assumes that a span that starts later also ends later.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        spans.withColumn("opens", col("start") > lag("end").over(doc_window))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start_word"),
            (F.max("end") - F.min("start")).alias("n_words"),
        )
        .drop("span")
    )


def _anchor_spans(docs: DataFrame, n: int) -> DataFrame:
    """Return the word range [``start``, ``end``) of each run of windows with the same anchor."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = HashedWords(batch["text"])
            starts = words.ngram_starts(n)
            if not len(starts):
                continue
            anchors = words.lowest_phrases(n, max(1, n * 2 // 5))[starts]
            row_indices = words.row[starts]
            is_new_run = (anchors[1:] != anchors[:-1]) | (
                row_indices[1:] != row_indices[:-1]
            )
            run_starts = np.flatnonzero(np.append(True, is_new_run))
            lengths = np.diff(run_starts, append=len(starts)) + n - 1
            start_positions = words.position(starts[run_starts])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices[run_starts]),
                    "start": start_positions,
                    "end": start_positions + lengths,
                    "anchor": anchors[run_starts],
                    "hash": words.hash(starts[run_starts], lengths, lane=1),
                }
            )

    return docs.mapInArrow(
        extract_spans, "doc_id long, start long, end long, anchor long, hash long"
    )


def _windows(docs: DataFrame, n: int) -> DataFrame:
    """Return the 128-bit hash of every `n`-word window within the spans in ``stretches``."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = HashedWords(batch["text"])
            span_starts, span_ends = (
                bound.to_numpy() for bound in batch["stretches"].flatten().flatten()
            )
            counts = span_ends - span_starts - n + 1
            row_indices = (
                pc.list_parent_indices(batch["stretches"]).to_numpy().repeat(counts)
            )
            positions = np.arange(counts.sum()) + (
                span_starts + counts - counts.cumsum()
            ).repeat(counts)
            starts = words.first_word[row_indices] + positions
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": positions,
                    "end": positions + n,
                    "high": words.hash(starts, n, lane=0),
                    "low": words.hash(starts, n, lane=1),
                }
            )

    return docs.mapInArrow(
        hash_windows, "doc_id long, start long, end long, high long, low long"
    )

"""Line-level deduplication within a document, across a corpus and across a site's pages."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from threshmill.functions.hashing import fingerprint
from threshmill.functions.text import (
    non_blank_lines,
    deduplicate_lines,
    has_word,
    split_lines,
)
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.scratch import checkpoint


def dedup_lines_within(docs: DataFrame) -> DataFrame:
    """Keep the first occurrence of each line of ``text``, and add ``n_removed``.

    Blank lines are preserved.
    """
    return _rebuild_text(docs, deduplicate_lines(split_lines(col("text"))))


def remove_common_lines(docs: DataFrame, max_docs: int = 5) -> DataFrame:
    """Remove non-blank lines found in more than `max_docs` documents, and add ``n_removed``."""
    occurrences = _line_occurrences(docs, ["doc_id"])
    doc_lines = docs.select(
        explode(array_distinct(non_blank_lines(col("text")))).alias("line")
    )
    common_lines = (
        doc_lines.groupBy(fingerprint(col("line")).alias("line"))
        .count()
        .where(col("count") > max_docs)
        .select("line")
    )
    return _remove_lines_by_position(
        docs, "doc_id", lookup(occurrences, common_lines, ["line"], "left_semi")
    )


def remove_site_boilerplate(pages: DataFrame, min_urls: int = 3) -> DataFrame:
    """Remove lines found under at least `min_urls` distinct canonical URLs of the same ``host``."""
    occurrences = _line_occurrences(
        pages.withColumn("address", fingerprint(col("canonical_url"))),
        ["page_id", "host", "address"],
    )
    boilerplate = (
        occurrences.groupBy("host", "line")
        .agg(count_distinct("address").alias("n_urls"))
        .where(col("n_urls") >= min_urls)
        .select("host", "line")
    )
    lines_to_remove = lookup(
        occurrences.drop("address"), boilerplate, ["host", "line"], "left_semi"
    )
    return _remove_lines_by_position(pages, "page_id", lines_to_remove)


def frequent_lines(
    docs: DataFrame, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Return every ``line`` in more than `share` of the documents, with an estimated ``n_docs``.

    A batch emits a line only if it appears in more than `error` of that batch's documents. Rare
    lines, the vast majority, are therefore never shuffled, and counts are underestimated by at most
    `error` times the number of documents. Lines up to `error` below `share` may also be returned.
    """
    if not 0 <= error < share:
        raise ValueError("error must be smaller than share.")

    def count_lines_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["lines"].flatten().value_counts()
            counts = counts.filter(
                pc.greater(counts.field("counts"), error * len(batch))
            )
            yield pa.record_batch(counts.flatten(), names=["line", "n_docs"])
            null_line = pa.nulls(1, counts.field("values").type)
            yield pa.record_batch([null_line, [len(batch)]], names=["line", "n_docs"])

    counts = checkpoint(
        docs.where(col("text").isNotNull())
        .select(array_distinct(non_blank_lines(col("text"))).alias("lines"))
        .mapInArrow(count_lines_per_batch, "line string, n_docs bigint")
        .groupBy("line")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    total_docs = counts.where(col("line").isNull()).select("n_docs").scalar()
    is_frequent = col("line").isNotNull() & (
        col("n_docs") >= total_docs * (share - error)
    )
    return counts.where(is_frequent)


def _line_occurrences(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``position`` and fingerprint of each non-blank ``line``."""
    return (
        docs.select(
            *columns, posexplode(split_lines(col("text"))).alias("position", "line")
        )
        .where(has_word(col("line")))
        .withColumn("line", fingerprint(col("line")))
    )


def _remove_lines_by_position(
    docs: DataFrame, id_col: str, lines_to_remove: DataFrame
) -> DataFrame:
    """Drop the lines listed in `lines_to_remove`. Only their positions are joined to `docs`."""
    positions = lines_to_remove.groupBy(id_col).agg(
        collect_list("position").alias("_doomed")
    )
    joined = adaptive_join(docs, positions, [id_col], "left").withColumn(
        "_lines", split_lines(col("text"))
    )
    lines = col("_lines")
    retained_positions = array_except(sequence(lit(0), size(lines) - 1), "_doomed")
    retained_lines = coalesce(transform(retained_positions, lambda i: lines[i]), lines)
    return _rebuild_text(joined, retained_lines).drop("_doomed", "_lines")


def _rebuild_text(docs: DataFrame, retained_lines: Column) -> DataFrame:
    n_removed = array_size(split_lines(col("text"))) - array_size("_kept")
    return (
        docs.withColumn("_kept", retained_lines)
        .withColumns(
            {
                "text": array_join("_kept", "\n"),
                "n_removed": coalesce(n_removed, lit(0)).cast("long"),
            }
        )
        .drop("_kept")
    )

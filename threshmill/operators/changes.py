"""Apply a change data capture (CDC) feed of upserts and deletes to a corpus.

Existing documents and changes are both converted to version records, and the latest version of
each document wins. Deletes are kept as tombstones so that a late-arriving, older upsert cannot
restore a deleted document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from threshmill.sources.merged_table import MergeOnReadTable

_CONTENT_COLUMNS = ("text", "lang", "source")


def is_valid_change() -> Column:
    """Return whether a change has a ``doc_id`` and a known operation. The result is never null."""
    is_known_op = coalesce(col("op").isin("upsert", "delete"), lit(False))
    return col("doc_id").isNotNull() & is_known_op


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Return the upserts that have a non-null ``doc_id``."""
    return changes.where((col("op") == "upsert") & col("doc_id").isNotNull())


def documents_to_versions(docs: DataFrame) -> DataFrame:
    """Convert existing documents to baseline versions that any change supersedes."""
    return docs.select(
        "doc_id",
        *_CONTENT_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("long").alias("change_id"),
        lit(False).alias("deleted"),
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to versions. Deletes become tombstones with null content."""
    is_delete = col("op") == "delete"
    return changes.where(is_valid_change()).select(
        "doc_id",
        *(when(~is_delete, col(name)).alias(name) for name in _CONTENT_COLUMNS),
        "changed_at",
        "change_id",
        is_delete.alias("deleted"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, ordered by ``changed_at``, then ``change_id``."""
    ordering_key = struct("changed_at", "change_id")
    value_columns = [name for name in versions.columns if name != "doc_id"]
    return versions.groupBy("doc_id").agg(
        *(max_by(name, ordering_key).alias(name) for name in value_columns)
    )


def open_document_store(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the merge-on-read table at `path`, which resolves each document to its latest version."""
    return MergeOnReadTable(spark, path, "doc_id", newest_versions)


def get_current_documents(store: MergeOnReadTable) -> DataFrame:
    """Return the non-deleted documents, each with the ``change_id`` of its latest change."""
    return (
        store.read()
        .where(~col("deleted"))
        .select("doc_id", *_CONTENT_COLUMNS, "change_id")
    )

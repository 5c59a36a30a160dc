"""Ingest delivered files, change feeds and recrawls, quarantining bad rows instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from threshmill.functions.text import char_count
from threshmill.operators import changes, crawl
from threshmill.operators.joins import adaptive_join
from threshmill.scratch import checkpoint, materialize
from threshmill.sources.catalog import SCHEMAS, read_table, table_path
from threshmill.sources.deliveries import read_validated_parquet
from threshmill.sources.merged_table import MergeOnReadTable
from threshmill.sources.outputs import Outputs
from threshmill.sources.records import parse_mixed_lines, read_archived, read_records
from threshmill.sources.replay import split_into_loads
from threshmill.sources.table import Table, rebalance_by

RECORD_SCHEMA = "doc_id bigint, text string, lang string, source string"

_LINEAGE_COLUMNS = ["file_name", "line_no"]


def ingest_json_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load JSON Lines files into ``records``, and malformed lines into ``quarantine``.

    Reads the path or glob pattern in `files` if given, otherwise the ``dump_lines`` archive.
    """
    return _ingest(spark, data_dir, files, "jsonl", Outputs(spark, out_dir))


def ingest_csv_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load CSV files into ``records``, and malformed lines into ``quarantine``.

    Reads the path or glob pattern in `files` if given, otherwise the ``dump_lines`` archive.
    """
    return _ingest(spark, data_dir, files, "csv", Outputs(spark, out_dir))


def ingest_parquet_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate Parquet input, split it into ``accepted`` and ``quarantine``, and count both."""
    out = Outputs(spark, out_dir)
    expected_schema = StructType.fromDDL(SCHEMAS["documents"])
    text_length = char_count(col("text"))
    status = (
        when(text_length == 0, "no_text")
        .when(col("n_chars") == text_length, "accepted")
        .otherwise("wrong_length")
    )
    docs = read_validated_parquet(
        spark, table_path(data_dir, "documents"), expected_schema
    )
    accepted = out.table("accepted").overwrite(docs.where(status == "accepted"))
    rejected = docs.withColumn("status", status).where("status <> 'accepted'")
    return (
        accepted.withColumn("status", lit("accepted"))
        .unionByName(out.table("quarantine").overwrite(rejected))
        .groupBy("source", "status")
        .agg(count("*").alias("n_docs"), F.sum(text_length).alias("total_chars"))
    )


def merge_doc_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Merge the change feed into ``documents``, tolerating late, duplicate and replayed changes.

    Changes with a null ``doc_id`` or an unknown operation go to ``quarantine``.
    """
    out = Outputs(spark, out_dir)
    change_feed = read_table(spark, data_dir, "doc_changes")
    store = changes.open_document_store(spark, out.path("documents"))
    store.initialize(
        changes.documents_to_versions(read_table(spark, data_dir, "corpus_docs"))
    )
    out.table("quarantine").overwrite(
        change_feed.where(~changes.is_valid_change()).distinct()
    )
    for load_name, load_df in split_into_loads(change_feed, "change_id", n_loads):
        store.upsert(changes.changes_to_versions(load_df), load_name)
    return changes.get_current_documents(store)


def merge_recrawled_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Incrementally upsert the latest successful fetch of each canonical URL into ``pages``.

    Fetches with invalid URLs go to ``quarantine``.
    """
    out = Outputs(spark, out_dir)
    fetches = crawl.with_canonical_url(read_table(spark, data_dir, "crawl_pages"))
    has_valid_url = col("host").isNotNull()
    out.table("quarantine").overwrite(
        fetches.where(~has_valid_url).drop("host", "canonical_url")
    )
    pages = MergeOnReadTable(
        spark, out.path("pages"), "canonical_url", crawl.combine_address_records
    )
    for load_name, load_df in split_into_loads(fetches, "page_id", n_loads):
        pages.upsert(crawl.to_url_records(load_df.where(has_valid_url)), load_name)
    pages.compact()
    html_chars = length("html").cast("long").alias("html_chars")
    return pages.read().select(
        "canonical_url", "first_fetched_at", "last_fetched_at", "page_id", html_chars
    )


def land_delivery_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert incoming files into ``documents`` and return the status of every input line.

    Each document keeps the record with the highest (file name, line number), regardless of arrival
    order. Its other records are listed in ``superseded``, and malformed lines go to ``quarantine``.
    All three tables record the source file and line. A file may be redelivered but must not change.
    """
    out = Outputs(spark, out_dir)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    store = MergeOnReadTable(
        spark, out.path("documents"), "doc_id", _get_latest_records
    )
    quarantine = out.table("quarantine")
    superseded = out.table("superseded")
    lines = read_table(spark, data_dir, "dump_lines").withColumn(
        "file", xxhash64("file_name")
    )
    for load_name, load_df in split_into_loads(lines, "file", n_loads):
        if store.table.has(load_name):
            continue
        records = materialize(parse_mixed_lines(load_df.drop("file"), schema))
        valid = records.where("bad_record IS NULL").drop("bad_record")
        versions = valid.select("doc_id", *_LINEAGE_COLUMNS)
        if store.table.exists():
            versions = versions.union(store.versions_of(valid).select(versions.columns))
        malformed = records.where("bad_record IS NOT NULL").select(
            *_LINEAGE_COLUMNS, "bad_record"
        )
        # Upsert the documents last so that a retry can still find the records this load supersedes.
        _append_new_lines(quarantine, malformed)
        _append_new_lines(
            superseded, checkpoint(versions.subtract(_get_latest_records(versions)))
        )
        store.upsert(valid, load_name)
    audit_df = store.read().withColumn("status", lit("stored"))
    for status, table in {"superseded": superseded, "malformed": quarantine}.items():
        status_df = table.read().withColumn("status", lit(status))
        audit_df = audit_df.unionByName(status_df, allowMissingColumns=True)
    return audit_df.select(*_LINEAGE_COLUMNS, "status", *schema.names, "bad_record")


def _ingest(
    spark: SparkSession, data_dir: str, files: str | None, fmt: str, out: Outputs
) -> DataFrame:
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if files:
        records = checkpoint(
            read_records(spark, files, fmt, schema, with_file_name=True)
        )
    else:
        records = checkpoint(
            read_archived(read_table(spark, data_dir, "dump_lines"), fmt, schema)
        )
    is_malformed = col("bad_record").isNotNull()
    valid = out.table("records").overwrite(
        records.where(~is_malformed).drop("bad_record")
    )
    malformed = out.table("quarantine").overwrite(
        records.where(is_malformed).drop(*schema.names)
    )
    return valid.unionByName(malformed, allowMissingColumns=True)


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each document, ordered by file name and line number."""
    sort_key = struct(*_LINEAGE_COLUMNS)
    agg_exprs = (
        max_by(name, sort_key).alias(name) for name in records.drop("doc_id").columns
    )
    return records.groupBy("doc_id").agg(*agg_exprs).select(records.columns)


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    """Append only lines not already in the table, so redelivery in any later load is idempotent."""
    if table.exists():
        existing_keys = adaptive_join(
            table.read().select(_LINEAGE_COLUMNS),
            lines.select(_LINEAGE_COLUMNS),
            _LINEAGE_COLUMNS,
            "left_semi",
        )
        lines = adaptive_join(lines, existing_keys, _LINEAGE_COLUMNS, "left_anti")
    table.append(rebalance_by(lines))

"""Input tables and their declared schemas. Timestamps are ``timestamp_ntz`` values in UTC."""

from pyspark.sql import DataFrame, SparkSession

from threshmill.files import Folder
from threshmill.functions.hashing import rows_digest

SCHEMAS = {
    "corpus_docs": "doc_id bigint, text string, lang string, source string, added_at timestamp_ntz",
    "doc_changes": (
        "change_id bigint, doc_id bigint, op string, changed_at timestamp_ntz, "
        "text string, lang string, source string"
    ),
    "doc_ratings": "doc_id bigint, rater string, quality int, toxic int",
    "doc_vectors": "doc_id bigint, embedding array<float>",
    "probe_vectors": "probe_id bigint, embedding array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "dump_lines": "file_name string, line_no bigint, fmt string, raw_line string",
    "crawl_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "blocked_hosts": "host string, reason string",
    "eval_passages": "item_id bigint, suite string, text string",
    "benchmark": "item_id bigint, text string",
    "chat_turns": (
        "message_id bigint, conv_id bigint, turn bigint, role string, text string, "
        "sent_at timestamp_ntz"
    ),
    "reader_events": (
        "event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, user_id bigint, "
        "event_type string, doc_id bigint, value double, props string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Below this on-disk size per core, a table has too few row groups to keep all cores busy.
_SMALL_BYTES_PER_CORE = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the table's name and a digest of its file metadata, without opening any file."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return (
        name,
        files.agg(rows_digest(["path", "length", "modificationTime"])).first()[0],
    )


def is_small(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's on-disk size is below the per-core threshold."""
    threshold_bytes = spark.sparkContext.defaultParallelism * _SMALL_BYTES_PER_CORE
    return Folder(spark, table_path(data_dir, name)).is_smaller_than(threshold_bytes)


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if it is small.

    A large table already has enough input splits and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    if is_small(spark, data_dir, name):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df

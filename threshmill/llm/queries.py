"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from threshmill.llm.best_fit import tokenize_and_chunk, pack_chunks
from threshmill.llm.co_training import CoTraining
from threshmill.llm.decontamination import flag_contaminated
from threshmill.llm.grid_join import cluster_similar_vectors
from threshmill.llm.jaccard_join import JaccardJoin
from threshmill.llm.license_scan import scan_licenses
from threshmill.llm.secret_scan import PATTERN_KINDS, scan_secrets
from threshmill.llm.suffix_dedup import RepeatedSubstrings
from threshmill.llm.toxicity import score_toxicity
from threshmill.llm.url_filter import apply_url_rules, create_rules_df
from threshmill.sources.catalog import is_small, table_path

END_TOKEN = 1
# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table. With `spread`, repartition one too small to split across all cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    if spread and is_small(spark, data_dir, table_name):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_input(spark, data_dir, "documents", spread=True)
    return flag_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document.

    ``spans`` lists every secret as ``kind:start:end``; an assignment's span covers its name and
    value. ``base_sha256`` is the digest of that list, excluding the spans confirmed by parsing.
    """

    def count_kind(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pattern_spans = F.filter("secrets", lambda span: ~span.confirmed)
    docs = read_input(spark, data_dir, "documents", spread=True)
    return scan_secrets(docs, with_names=True).select(
        "doc_id",
        *map(count_kind, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the most specific rule that matches its URL."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return JaccardJoin(docs, n=3, threshold=0.9).components()


def similar_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity >= 0.9, marking each cluster's lowest id as kept."""
    return cluster_similar_vectors(
        read_input(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result per document."""
    deduplicated = RepeatedSubstrings(
        read_input(spark, data_dir, "documents"), min_length=200
    ).removed()
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position and CRC-32."""
    docs = read_input(spark, data_dir, "documents", spread=True)
    chunks = tokenize_and_chunk(docs, END_TOKEN, read_special_tokens=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_input(spark, data_dir, "documents", spread=True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, and decide whether to keep it."""
    docs = read_input(spark, data_dir, "documents", spread=True)
    return CoTraining().score(docs, read_input(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, overall and by category."""
    docs = read_input(spark, data_dir, "documents", spread=True)
    return score_toxicity(docs, read_input(spark, data_dir, "labels"))

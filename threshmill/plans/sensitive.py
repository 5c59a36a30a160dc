"""Detect PII, secrets, license terms and benchmark contamination before release or training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threshmill.functions.sensitive import PII_MASKS, SECRET_MASKS, license_tags
from threshmill.operators.contamination import item_exposure, shared_ngrams
from threshmill.operators.redaction import findings_report, redact
from threshmill.sources.catalog import read_spread, read_table


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count email addresses, phone numbers, payment cards and IPv4 addresses."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return redact(docs.select("doc_id", "text"), PII_MASKS)


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count secrets: long values assigned to keys such as ``token`` or ``password``."""
    return redact(
        read_spread(spark, data_dir, "corpus_docs").select("doc_id", "text"),
        SECRET_MASKS,
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each document with the licenses that its text mentions."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return docs.select("doc_id", license_tags(col("text")).alias("licenses"))


def sensitive_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each source that contain PII, secrets or license terms."""
    return findings_report(read_spread(spark, data_dir, "corpus_docs"), by="source")


def flag_contamination(
    spark: SparkSession, data_dir: str, n_words: int = 13
) -> DataFrame:
    """Find pairs of documents and evaluation items that share a word n-gram."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return shared_ngrams(docs, read_table(spark, data_dir, "eval_passages"), n_words)


def benchmark_exposure(
    spark: SparkSession, data_dir: str, n_words: int = 13
) -> DataFrame:
    """Report each benchmark item's n-gram overlap with the corpus, to identify items safe to use."""
    docs = read_spread(spark, data_dir, "documents")
    return item_exposure(docs, read_table(spark, data_dir, "benchmark"), n_words)

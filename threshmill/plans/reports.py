"""Aggregate reports on the corpus and on sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from threshmill.functions.text import word_count
from threshmill.functions.tokens import get_session_vocabulary
from threshmill.operators import reports
from threshmill.operators.exact_copies import deduplicate_exact
from threshmill.sources.catalog import read_spread, read_table


def corpus_language_summary(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Count documents and words per language, excluding exact duplicates and short documents."""
    docs = read_spread(spark, data_dir, "documents")
    return (
        deduplicate_exact(docs.withColumn("n_words", word_count(col("text"))))
        .where(col("n_words") >= min_words)
        .groupBy("lang")
        .agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals and exact length quantiles by language and source, with subtotals."""
    return reports.length_report(
        read_spread(spark, data_dir, "corpus_docs"), ["lang", "source"]
    )


def corpus_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals and approximate length quantiles per language and overall."""
    return reports.length_report_approx(
        read_spread(spark, data_dir, "documents"), ["lang"]
    )


def distinct_content_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct texts and lines per source, to see what deduplication would save."""
    return reports.distinct_content_report(
        read_spread(spark, data_dir, "corpus_docs"), by="source"
    )


def token_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per source and language before and after deduplication, to plan a data mix."""
    docs = read_spread(spark, data_dir, "documents")
    return reports.token_counts_by_group(
        docs, ["source", "lang"], get_session_vocabulary(spark)
    )


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounted revenue by the customer's region and nation and by year, with subtotals."""
    tables = ("lineitem", "orders", "customer", "nation", "region")
    return reports.revenue_by_geography(
        **{name: read_table(spark, data_dir, name) for name in tables}
    )

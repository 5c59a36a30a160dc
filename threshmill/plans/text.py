"""Clean the corpus text and compute text quality metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threshmill.functions.text import normalize
from threshmill.operators import lines, quality
from threshmill.operators.quality import DEFAULT_RULES, QualityRule
from threshmill.sources.catalog import read_spread


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters and collapse spaces in every document, keeping its line breaks."""
    docs = read_spread(spark, data_dir, "corpus_docs").withColumn(
        "clean", normalize(col("text"))
    )
    is_changed = ~col("clean").eqNullSafe(col("text"))
    return docs.select(
        "doc_id", col("clean").alias("text"), is_changed.alias("changed")
    )


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and line counts and its letter and symbol ratios."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return quality.with_text_stats(docs).select("doc_id", *quality.TEXT_STATS)


def repetition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repeated-line ratio and top-bigram ratio."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return quality.with_repetition_stats(docs).select(
        "doc_id", *quality.REPETITION_STATS
    )


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[QualityRule | Mapping] = DEFAULT_RULES,
) -> DataFrame:
    """Check each document against the quality rules and list the rules it fails.

    Each item in `rules` may be a `QualityRule` or a mapping of its fields.
    """
    docs = read_spread(spark, data_dir, "corpus_docs")
    return quality.apply_rules(docs, _parse_rules(rules)).select(
        "doc_id", "keep", "failed_rules"
    )


def quality_rule_impact(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[QualityRule | Mapping] = DEFAULT_RULES,
) -> DataFrame:
    """Report failures per source and rule, and what disabling only that rule would recover."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return quality.rule_impact(docs, "source", _parse_rules(rules))


def dedup_lines_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines within each document, keeping the first occurrence."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return lines.dedup_lines_within(docs.select("doc_id", "text"))


def remove_common_lines(
    spark: SparkSession, data_dir: str, max_docs: int = 5
) -> DataFrame:
    """Remove boilerplate lines shared by many documents, keeping line order and empty documents."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return lines.remove_common_lines(docs.select("doc_id", "text"), max_docs)


def common_lines_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """List boilerplate lines whose document frequency exceeds `share`, with approximate counts."""
    return lines.frequent_lines(
        read_spread(spark, data_dir, "corpus_docs"), share, share / 5
    )


def _parse_rules(rules: Sequence[QualityRule | Mapping]) -> list[QualityRule]:
    return [
        QualityRule(**rule) if isinstance(rule, Mapping) else rule for rule in rules
    ]

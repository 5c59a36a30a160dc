"""Text quality metrics and rule-based filters. No operation here shuffles document text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    try_divide,
    when,
)

from threshmill.functions.common import bind, true_condition_names
from threshmill.functions.text import non_blank_lines, top_ngram, words

TEXT_STATS = ("n_words", "n_lines", "mean_word_length", "letter_ratio", "symbol_ratio")
REPETITION_STATS = ("repeated_line_ratio", "top_bigram", "top_bigram_ratio")


@dataclass(frozen=True)
class QualityRule:
    """A named rule that requires a metric column to fall within an inclusive range."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")

    def fails(self) -> Column:
        """Return a condition that is true when the metric is out of range or null."""
        return ~coalesce(col(self.measure).between(self.low, self.high), lit(False))


DEFAULT_RULES = (
    QualityRule("word_count", "n_words", 50, 100_000),
    QualityRule("word_length", "mean_word_length", 3, 10),
    QualityRule("letters", "letter_ratio", low=0.7),
    QualityRule("symbols", "symbol_ratio", high=0.1),
    QualityRule("repeated_lines", "repeated_line_ratio", high=0.3),
    QualityRule("top_bigram", "top_bigram_ratio", high=0.2),
)


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add the `TEXT_STATS` columns.

    Ratios are relative to the number of characters in words, and are null if there are no words.
    """
    text = coalesce("text", lit(""))
    with_counts = docs.withColumn("_words", words(text)).withColumns(
        {
            "n_words": size("_words").cast("long"),
            "n_lines": size(non_blank_lines(text)).cast("long"),
            "_n_chars": length(array_join("_words", "")),
            "_non_letters": regexp_replace(text, r"[\p{L}\s]+", ""),
        }
    )
    n_chars = col("_n_chars")
    symbols = regexp_replace("_non_letters", r"[\p{M}\p{N}]+", "")
    return with_counts.withColumns(
        {
            "mean_word_length": try_divide(n_chars, "n_words"),
            "letter_ratio": try_divide(n_chars - length("_non_letters"), n_chars),
            "symbol_ratio": try_divide(length(symbols), n_chars),
        }
    ).drop("_words", "_n_chars", "_non_letters")


def with_repetition_stats(docs: DataFrame) -> DataFrame:
    """Add `REPETITION_STATS`: the duplicate line ratio, and the top bigram and its ratio."""

    def duplicate_line_ratio(lines: Column) -> Column:
        return try_divide(size(lines) - size(array_distinct(lines)), size(lines))

    text = coalesce("text", lit(""))
    return (
        docs.withColumn("_top", top_ngram(words(lower(text)), 2))
        .withColumns(
            {
                "repeated_line_ratio": bind(
                    non_blank_lines(text), duplicate_line_ratio
                ),
                "top_bigram": col("_top.gram"),
                "top_bigram_ratio": col("_top.share"),
            }
        )
        .drop("_top")
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add all metrics, the sorted ``failed_rules`` names, and ``keep`` (true if no rule failed)."""
    return (
        with_repetition_stats(with_text_stats(docs))
        .withColumn(
            "failed_rules",
            true_condition_names({rule.name: rule.fails() for rule in rules}),
        )
        .withColumn("keep", size("failed_rules") == 0)
    )


def rule_impact(
    docs: DataFrame, by: str, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Count, per group and rule, the documents that fail the rule and those that fail only it."""
    outcome_counts = (
        apply_rules(docs, rules)
        .groupBy(by, "failed_rules")
        .agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )
    fails_rule = array_contains("failed_rules", col("rule"))
    is_only_failure = fails_rule & (size("failed_rules") == 1)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        outcome_counts.withColumn("rule", explode(lit([rule.name for rule in rules])))
        .groupBy(by, "rule")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", is_only_failure).alias("n_only"),
            sum_if("n_words", is_only_failure).alias("words_only"),
        )
    )

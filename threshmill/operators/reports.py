"""Summary reports with subtotals. Each first pre-aggregates its input in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile,
    percentile_approx,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    year,
)

from threshmill.functions.common import is_finite
from threshmill.functions.hashing import fingerprint
from threshmill.functions.text import non_blank_lines, word_count
from threshmill.functions.tokens import Vocabulary, token_count
from threshmill.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers give a distinct count with a standard error under 1%.
_SKETCH_BITS = 14


def rollup_with_level(
    df: DataFrame, levels: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Roll up `df`, adding a ``level`` column that distinguishes subtotals from null keys.

    `levels` maps level names to grouping columns. The grand total has the level ``total`` and is
    returned even if `df` is empty.
    """
    keys = list(levels.values())
    level_names = ["total", *levels]
    n_rolled_up = sum(grouping(key).cast("int") for key in keys)
    level = lit(level_names[::-1])[n_rolled_up].alias("level")
    # An all-null placeholder row guarantees a grand total. The measures ignore it as they skip nulls.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    return (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            level, bool_or("_real").alias("_real"), struct(*measures).alias("measures")
        )
        .where(col("_real") | (col("level") == "total"))
        .select("level", *keys, "measures.*")
    )


def length_report(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report document counts, word counts and quantiles of words per document, with subtotals.

    Quantiles are exact and interpolated. They are computed from a histogram of lengths, which
    stays small: a corpus of W words has at most about sqrt(2 W) distinct document lengths.
    """
    histogram = docs.groupBy(*by, word_count(col("text")).alias("length")).count()
    quantiles = percentile("length", list(QUANTILES.values()), col("count"))
    measures = [
        _sum_or_zero(col("count")).alias("n_docs"),
        _sum_or_zero(col("count") * col("length")).alias("n_words"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    ]
    return rollup_with_level(histogram, dict(zip(by, by)), measures)


def length_report_approx(
    docs: DataFrame, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate `length_report` using quantile sketches with rank error at most 1 / `accuracy`."""
    lengths = docs.select(*by, word_count(col("text")).alias("length"))
    quantiles = percentile_approx("length", list(QUANTILES.values()), accuracy)
    measures = [
        count("length").alias("n_docs"),
        _sum_or_zero(col("length")).alias("n_words"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    ]
    return rollup_with_level(lengths, dict(zip(by, by)), measures)


def distinct_content_report(docs: DataFrame, by: str) -> DataFrame:
    """Report exact counts and approximate distinct counts of texts and non-blank lines.

    The result has one row per group plus a grand total.
    """
    text = col("text")
    # Position 0 is the full text and the rest are its lines, so one pass builds both sketches.
    hashes = transform(
        concat(array(text), non_blank_lines(text)), lambda x: xxhash64(x)
    )
    exploded = docs.where(text.isNotNull()).select(
        by, posexplode(hashes).alias("piece", "hash")
    )
    is_full_text = col("piece") == 0
    sketches = exploded.groupBy(by).agg(
        count_if(is_full_text).alias("n_docs"),
        count_if(~is_full_text).alias("n_lines"),
        hll_sketch_agg(when(is_full_text, col("hash")), _SKETCH_BITS).alias("texts"),
        hll_sketch_agg(when(~is_full_text, col("hash")), _SKETCH_BITS).alias("lines"),
    )
    measures = [
        _sum_or_zero(col(name)).alias(name) for name in ("n_docs", "n_lines")
    ] + [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(f"distinct_{name}")
        for name in ("texts", "lines")
    ]
    return rollup_with_level(sketches, {by: by}, measures)


def token_counts_by_group(
    docs: DataFrame, by: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Count tokens per group before and after exact deduplication.

    ``share`` is the group's fraction of all tokens that remain after deduplication.
    """
    text = col("text")
    doc_counts = checkpoint(
        docs.select(
            "doc_id",
            *by,
            fingerprint(text).alias("content"),
            token_count(text, vocabulary).alias("n_tokens"),
        )
    )
    deduplicated = doc_counts.groupBy("content").agg(
        *(min_by(name, "doc_id").alias(name) for name in by),
        F.min("n_tokens").alias("unique_tokens"),
    )
    group_counts = checkpoint(
        doc_counts.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            count("doc_id").alias("n_docs"),
            *(
                _sum_or_zero(col(name)).alias(name)
                for name in ("n_tokens", "unique_tokens")
            ),
        )
    )
    total_unique_tokens = group_counts.agg(F.sum("unique_tokens")).scalar()
    return group_counts.withColumn(
        "share", try_divide("unique_tokens", total_unique_tokens)
    )


def revenue_by_geography(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Report discounted revenue by customer region, nation and order year, with subtotals.

    Line items are pre-aggregated before each join, so a very large order or customer contributes
    only a few rows and does not skew the join.
    """
    price = col("l_extendedprice")
    discount = col("l_discount")
    measures = [
        _sum_or_zero(col("n_lines")).alias("n_lines"),
        F.sum("revenue").alias("revenue"),
    ]
    sales = (
        lineitem.where(is_finite(price) & is_finite(discount))
        .groupBy("l_orderkey")
        .agg(
            count("*").alias("n_lines"), F.sum(price * (1 - discount)).alias("revenue")
        )
        .join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy("o_custkey", year("o_orderdate").alias("order_year"))
        .agg(*measures)
        .join(customer, col("o_custkey") == col("c_custkey"))
        .groupBy("c_nationkey", "order_year")
        .agg(*measures)
        .join(nation, col("c_nationkey") == col("n_nationkey"))
        .join(region, col("n_regionkey") == col("r_regionkey"))
        .withColumnsRenamed({"r_name": "region_name", "n_name": "nation_name"})
    )
    levels = {"region": "region_name", "nation": "nation_name", "year": "order_year"}
    return rollup_with_level(sales, levels, measures)


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))

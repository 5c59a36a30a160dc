"""Helpers for extracting texts from document rows and joining per-text results back.

The join key is ``content``, the fingerprint of a text, and never ``doc_id``. Duplicate texts
therefore add little cost, and null or duplicate ids cannot match results to the wrong text.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

from threshmill.functions.hashing import fingerprint
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.scratch import Measured


def content() -> Column:
    """Return the fingerprint of ``text``, aliased as ``content``."""
    return fingerprint(col("text").cast("string")).alias("content")


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark allows them but Arrow does not."""
    return make_valid_utf8(text.cast("string"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with intermediate columns."""
    return docs.select("doc_id", col("text").cast("string"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` and ``text`` to `findings` on ``content``."""
    return lookup(
        select_id_and_text(docs).select("*", content()), findings, ["content"], "left"
    )


def assign_component_ids(nodes: DataFrame, node_col: str, roots: Measured) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` for that root."""
    nodes_with_root = adaptive_join(
        nodes, roots.renamed(node=node_col), [node_col], "left"
    )
    nodes_with_root = nodes_with_root.withColumn("root", coalesce("root", node_col))
    component_ids = (
        nodes_with_root.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("n_nodes"))
        .where("n_nodes > 1")
        .drop("n_nodes")
    )
    return lookup(nodes_with_root, component_ids, ["root"], "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    row_structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_structs.cast(f"array<struct<{schema}>>"))
    )

"""Redact, count and report sensitive content."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, transform

from threshmill.functions.common import true_condition_names
from threshmill.functions.sensitive import (
    PII_MASKS,
    SECRET_MASKS,
    RegexMask,
    license_tags,
)


def redact(docs: DataFrame, masks: Mapping[str, RegexMask]) -> DataFrame:
    """Apply the masks to ``text`` in order, adding a match count for each, such as ``n_emails``."""
    text = col("text")
    for kind, mask in masks.items():
        match_count = mask.count(text).cast("long")
        docs = docs.withColumns({f"n_{kind}s": match_count, "text": mask.apply(text)})
    return docs


def findings_report(docs: DataFrame, by: str) -> DataFrame:
    """Count the documents in each group that contain each kind of PII, secret or license term."""
    text = col("text")
    # Detect secrets and licenses in the raw text, before any masking.
    raw_findings = concat(
        true_condition_names(
            {kind: mask.count(text) > 0 for kind, mask in SECRET_MASKS.items()}
        ),
        transform(license_tags(text), lambda tag: concat(lit("license:"), tag)),
    )
    pii_findings = true_condition_names(
        {kind: col(f"n_{kind}s") > 0 for kind in PII_MASKS}
    )
    # Add a null finding to every document; its count is the group size used to compute the share.
    findings = concat("untouched", pii_findings, array(lit(None).cast("string")))
    return (
        redact(docs.withColumn("untouched", raw_findings), PII_MASKS)
        .select(by, "doc_id", explode(findings).alias("finding"))
        .groupBy(by, "finding")
        .agg(count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
        .withColumn(
            "share", col("n_docs") / F.max("n_docs").over(Window.partitionBy(by))
        )
        .where(col("finding").isNotNull())
        .select(by, "finding", "n_docs", "share", "first_doc_id")
    )

"""Crawled page processing: URL normalization, blocklists, deduplication and text extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from threshmill.functions.hashing import fingerprint
from threshmill.functions.markup import extract_page_content
from threshmill.functions.urls import (
    canonical_url,
    normalize_host,
    parent_domains,
    url_host,
)
from threshmill.operators.exact_copies import mark_duplicates
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.quality import apply_rules
from threshmill.scratch import checkpoint, materialize


def is_successful_fetch() -> Column:
    """Return whether the response has HTTP status 200 and a body. The result is never null."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def with_canonical_url(pages: DataFrame) -> DataFrame:
    """Add the ``host`` and ``canonical_url`` of ``url``, both null if it is invalid."""
    url = col("url")
    return pages.withColumns(
        {"host": url_host(url), "canonical_url": canonical_url(url)}
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``title`` and readable ``text``."""
    other_columns = [name for name in pages.columns if name != "html"]
    return pages.withColumn("_content", extract_page_content(col("html"))).select(
        *other_columns, "_content.*"
    )


def with_blocked(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag, true if the row's ``host`` or a parent domain is blocklisted."""
    blocked_domains = (
        blocklist.select(normalize_host(col("host")).alias("domain"))
        .dropna()
        .distinct()
    )
    hosts = rows.select("host").distinct()
    domains = hosts.select("host", explode(parent_domains(col("host"))).alias("domain"))
    blocked_hosts = (
        lookup(domains, blocked_domains, ["domain"], "left_semi")
        .select("host")
        .distinct()
    )
    flagged = lookup(
        rows, blocked_hosts.withColumn("blocked", lit(True)), ["host"], "left"
    )
    return flagged.fillna({"blocked": False})


def triage_fetches(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its host, canonical URL and rejection ``outcome``, if any.

    The outcomes are ``failed_fetch``, ``bad_url``, ``blocked`` and ``superseded`` (by a newer
    successful fetch of the same URL). Page bodies are neither parsed nor shuffled.
    """
    fetches = checkpoint(
        with_canonical_url(pages).select(
            "page_id",
            "host",
            "canonical_url",
            "fetched_at",
            is_successful_fetch().alias("good"),
        )
    )
    refetched_urls = (
        fetches.where(col("good") & col("canonical_url").isNotNull())
        .groupBy("canonical_url")
        .agg(
            F.max(struct("fetched_at", "page_id")).alias("newest"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .select("canonical_url", col("newest.page_id").alias("newest_id"))
    )
    outcome = (
        when(~col("good"), "failed_fetch")
        .when(col("canonical_url").isNull(), "bad_url")
        .when(col("blocked"), "blocked")
        .when(col("page_id") != col("newest_id"), "superseded")
    )
    flagged = with_blocked(fetches, blocklist)
    return lookup(
        flagged, refetched_urls, ["canonical_url"], "left", key_source=fetches
    ).select("page_id", "host", "canonical_url", outcome.alias("outcome"))


def extract_eligible_pages(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the rows of `triage_fetches`, extracting ``text`` for pages that were not rejected."""
    triaged = adaptive_join(
        pages.select("page_id", "html"), triage_fetches(pages, blocklist), ["page_id"]
    )
    eligible_html = when(col("outcome").isNull(), col("html"))
    return extract_text(triaged.withColumn("html", eligible_html)).drop("title")


def screen_pages(fetches: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify eligible pages as ``low_quality``, ``duplicate`` or ``kept``.

    Pages rejected by `extract_eligible_pages` retain their outcome.
    """
    pages = extract_eligible_pages(fetches, blocklist)
    is_low_quality = col("outcome").isNull() & ~col("keep")
    screened = apply_rules(pages).select(
        "page_id",
        "canonical_url",
        "text",
        when(is_low_quality, "low_quality").otherwise(col("outcome")).alias("outcome"),
        when(is_low_quality, col("failed_rules")).alias("failed_rules"),
    )
    return mark_duplicates(materialize(screened), "page_id")


def host_report(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count fetches, distinct URLs, successful fetches and distinct bodies per host.

    Also reports each host's last fetch time and whether it is blocked.
    """
    body_hash = when(is_successful_fetch(), fingerprint(col("html")))
    host_stats = (
        with_canonical_url(pages)
        .withColumn("body", body_hash)
        .groupBy("host")
        .agg(
            count("*").alias("n_fetches"),
            count_distinct("canonical_url").alias("n_urls"),
            count("body").alias("n_good"),
            count_distinct("body").alias("n_bodies"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return with_blocked(checkpoint(host_stats), blocklist)


def to_url_records(fetches: DataFrame) -> DataFrame:
    """Convert fetches that have a ``canonical_url`` to records for `combine_address_records`."""
    is_successful = is_successful_fetch()
    return fetches.select(
        "canonical_url",
        col("fetched_at").alias("first_fetched_at"),
        col("fetched_at").alias("last_fetched_at"),
        *(
            when(is_successful, col(name)).alias(name)
            for name in ("page_id", "fetched_at", "html")
        ),
    )


def combine_address_records(records: DataFrame) -> DataFrame:
    """Return the first and last fetch times and the latest successful fetch for each URL."""
    recency = when(col("page_id").isNotNull(), struct("fetched_at", "page_id"))
    return records.groupBy("canonical_url").agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        *(
            max_by(name, recency).alias(name)
            for name in ("page_id", "fetched_at", "html")
        ),
    )

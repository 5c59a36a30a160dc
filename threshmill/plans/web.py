"""Process a raw crawl into canonical URLs, host statistics and clean page text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threshmill.operators import crawl, lines
from threshmill.scratch import materialize
from threshmill.sources.catalog import read_spread, read_table
from threshmill.sources.outputs import Outputs, write_shards


def extract_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and readable text, without scripts, styles, menus and footers."""
    return crawl.extract_text(
        read_spread(spark, data_dir, "crawl_pages").select("page_id", "html")
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and canonical URL of each crawled page."""
    pages = crawl.with_canonical_url(read_table(spark, data_dir, "crawl_pages"))
    return pages.select("page_id", "host", "canonical_url")


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pages from blocked hosts and their subdomains."""
    pages = crawl.with_canonical_url(read_table(spark, data_dir, "crawl_pages"))
    flagged_pages = crawl.with_blocked(
        pages.select("page_id", "url", "host"),
        read_table(spark, data_dir, "blocked_hosts"),
    )
    return flagged_pages.where("NOT blocked").select("page_id", "url", "host")


def host_crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch counts, distinct URL and body counts, and blocklist status per host."""
    pages = read_table(spark, data_dir, "crawl_pages")
    return crawl.host_report(pages, read_table(spark, data_dir, "blocked_hosts"))


def remove_site_boilerplate(
    spark: SparkSession, data_dir: str, min_urls: int = 3
) -> DataFrame:
    """Remove boilerplate lines, such as menus, that repeat across a site's pages."""
    pages = crawl.with_canonical_url(read_spread(spark, data_dir, "crawl_pages"))
    valid_pages = pages.where(crawl.is_successful_fetch() & col("host").isNotNull())
    texts = materialize(
        crawl.extract_text(
            valid_pages.select("page_id", "host", "canonical_url", "html")
        )
    )
    return lines.remove_site_boilerplate(texts, min_urls).drop("canonical_url", "title")


def pages_to_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Write clean, deduplicated page text to ``shards`` and rejection reasons to ``rejected``."""
    outputs = Outputs(spark, out_dir)
    screened = crawl.screen_pages(
        read_spread(spark, data_dir, "crawl_pages"),
        read_table(spark, data_dir, "blocked_hosts"),
    )
    accepted = screened.where("outcome = 'kept'").select(
        "page_id", "canonical_url", "text"
    )
    shards = write_shards(accepted, outputs.path("shards"), "page_id", n_shards)
    rejected = outputs.table("rejected").overwrite(
        screened.where("outcome <> 'kept'").drop("text")
    )
    return (
        shards.withColumn("outcome", lit("kept"))
        .unionByName(rejected, allowMissingColumns=True)
        .select("page_id", "canonical_url", "outcome", "text", "shard")
    )

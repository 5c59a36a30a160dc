"""Update published datasets: replace a corpus release and append to a packed dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, when

from threshmill.functions.common import floor_divide
from threshmill.functions.hashing import fingerprint, rows_digest
from threshmill.functions.sensitive import mask_sensitive
from threshmill.functions.tokens import get_session_vocabulary
from threshmill.operators import changes, crawl, packing
from threshmill.operators.joins import adaptive_join
from threshmill.operators.near_copies.clusters import cluster_documents
from threshmill.operators.near_copies.known import find_stored_near_duplicates
from threshmill.operators.near_copies.similarity import Similarity, shingle_sets
from threshmill.scratch import checkpoint, measure, materialize
from threshmill.sources.catalog import read_spread, read_table
from threshmill.sources.outputs import Outputs
from threshmill.sources.table import rebalance_by

_RELEASE_COLUMNS = ["doc_id", "text", "lang", "source"]


def publish_corpus_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the corpus to ``release``, republish it updated, and write the diff to ``changes``.

    After each publish the directory contains only that release, so any Parquet reader can load it.
    """
    out = Outputs(spark, out_dir)
    corpus = read_table(spark, data_dir, "corpus_docs").select(_RELEASE_COLUMNS)

    def publish(docs: DataFrame) -> DataFrame:
        out.table("release").overwrite(docs)
        return (
            spark.read.schema(docs.schema)
            .parquet(out.path("release"))
            .select(_RELEASE_COLUMNS)
        )

    def hash_rows(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(
            "doc_id", fingerprint(to_json(struct(_RELEASE_COLUMNS))).alias(name)
        )

    previous_hashes = checkpoint(hash_rows(publish(corpus), "before"))
    versions = changes.changes_to_versions(read_table(spark, data_dir, "doc_changes"))
    unchanged = adaptive_join(
        corpus, versions.select("doc_id").distinct(), ["doc_id"], "left_anti"
    )
    upserted = (
        changes.newest_versions(versions).where("NOT deleted").select(_RELEASE_COLUMNS)
    )
    released = publish(unchanged.union(upserted))

    status = when(isnull("before"), "added").when(isnull("after"), "removed")
    diff_df = out.table("changes").overwrite(
        previous_hashes.join(hash_rows(released, "after"), "doc_id", "full")
        .where("NOT before <=> after")
        .select("doc_id", status.otherwise("changed").alias("status"))
    )
    return (
        adaptive_join(released, diff_df, ["doc_id"], "left")
        .fillna({"status": "unchanged"})
        .unionByName(diff_df.where("status = 'removed'"), allowMissingColumns=True)
        .select("doc_id", "status", *_RELEASE_COLUMNS[1:])
    )


def extend_packed_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[str] = ("2025-03-11", "2025-03-21"),
    n_shards: int = 32,
) -> DataFrame:
    """Append each crawl's new content to the packed ``sequences`` without rewriting existing ones.

    Each timestamp in `load_starts` begins a new load. Loads are deduplicated against ``index``,
    which holds the shingles of all pages kept so far, and ``pages`` records each page's outcome and
    packed position. Committed loads may be omitted from the input. A load is rejected if its input
    has changed or if it arrives after a later load was committed.
    """
    out = Outputs(spark, out_dir)
    fetches = read_spread(spark, data_dir, "crawl_pages")
    blocklist = read_table(spark, data_dir, "blocked_hosts")
    start_flags = (
        col("fetched_at") >= lit(ts).cast("timestamp_ntz") for ts in load_starts
    )
    load_no_col = sum((flag.cast("int") for flag in start_flags), lit(1))
    digests = dict(
        fetches.groupBy(load_no_col).agg(rows_digest(fetches.columns)).collect()
    )
    pages_table = out.table("pages")
    for load_no, digest in sorted(digests.items()):
        out.pin(f"load-{load_no}", digest)
        committed = [
            n
            for n in range(load_no, len(load_starts) + 2)
            if pages_table.has(f"load {n}")
        ]
        if not committed:
            pages = crawl.screen_pages(fetches.where(load_no_col == load_no), blocklist)
            _append_load(pages, load_no, out, n_shards)
        elif load_no not in committed:
            raise ValueError(
                f"Load {load_no} comes after load {committed[0]} was added to {out.root}."
            )
    if not pages_table.exists():
        _append_load(crawl.screen_pages(fetches, blocklist), 0, out, n_shards)
    return pages_table.read()


def _append_load(pages: DataFrame, load_no: int, out: Outputs, n_shards: int) -> None:
    """Deduplicate, mask, pack and append one load.

    Appends are idempotent and the outcomes are written last, so an interrupted load can be retried.
    """
    similarity = Similarity()
    index = out.table("index", ["load_no"])
    load_name = f"load {load_no}"
    load_no_col = lit(load_no).alias("load_no")
    pages = materialize(pages.select(col("page_id").alias("doc_id"), "text", "outcome"))
    candidates = pages.where("outcome = 'kept'").drop("outcome")
    shingles = checkpoint(shingle_sets(candidates, similarity))

    indexed_shingles = (
        index.read(load_no=range(load_no)) if index.exists() else shingles.limit(0)
    )
    matches = measure(
        find_stored_near_duplicates(shingles, indexed_shingles, similarity.threshold)
    )
    clusters = cluster_documents(
        adaptive_join(candidates, matches, ["doc_id"], "left_anti"), similarity
    )
    near_duplicates = clusters.where("doc_id <> cluster_id").select(
        "doc_id", lit("near_copy")
    )
    dropped = measure(
        matches.rows.withColumn("reason", lit("known")).union(near_duplicates)
    )

    deduplicated = adaptive_join(candidates, dropped, ["doc_id"], "left_anti")
    masked = deduplicated.withColumn("text", mask_sensitive(col("text")))
    sequences, positions = packing.pack_by_id(
        masked, get_session_vocabulary(out.spark), n_shards
    )
    out.table("sequences", ["load_no"]).append(
        rebalance_by(sequences.select("*", load_no_col)), load_name
    )
    index.append(
        adaptive_join(shingles, dropped, ["doc_id"], "left_anti").select(
            "*", load_no_col
        ),
        load_name,
    )

    offset = col("token_offset")
    outcomes = adaptive_join(pages, dropped, ["doc_id"], "left").join(
        positions, "doc_id", "left"
    )
    page_records = outcomes.select(
        col("doc_id").alias("page_id"),
        load_no_col,
        coalesce("reason", "outcome").alias("outcome"),
        "shard",
        floor_divide(offset, packing.SEQUENCE_LENGTH).alias("seq_no"),
        (offset % packing.SEQUENCE_LENGTH).cast("int").alias("doc_start"),
        "n_tokens",
    )
    out.table("pages").append(page_records, load_name)

"""Build training data from the stored corpus: curate, split, mix, tokenize, pack and shard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from threshmill.functions.hashing import assign_shard
from threshmill.functions.sensitive import license_tags, mask_sensitive
from threshmill.functions.text import char_count, normalize
from threshmill.functions.tokens import get_session_vocabulary
from threshmill.operators import packing, sampling
from threshmill.operators.contamination import with_contaminated
from threshmill.operators.exact_copies import deduplicate_exact, mark_duplicates
from threshmill.operators.joins import adaptive_join
from threshmill.operators.lines import dedup_lines_within
from threshmill.operators.near_copies.clusters import cluster_documents
from threshmill.operators.quality import apply_rules
from threshmill.operators.token_shards import write_token_shards
from threshmill.scratch import materialize
from threshmill.session import settings
from threshmill.sources import outputs
from threshmill.sources.catalog import read_spread, read_table
from threshmill.sources.outputs import OutputValidationError, Outputs

# Sampling rate per source (expected copies of each document). Unlisted sources default to 1.
SOURCE_RATES = {
    "link_farm": 0,
    "open_web": 0.25,
    "forum_dump": 0.5,
    "textbooks": 2.5,
    "encyclopedia": 3,
}
# Concurrent writers let a task keep one file open per split, which avoids sorting rows by split.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def curate_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, filter, decontaminate, deduplicate and mask the corpus.

    Writes the ``curated`` documents, the ``rejected`` ids with reasons, and ``counts`` per outcome.
    """
    out = Outputs(spark, out_dir)
    docs = read_spread(spark, data_dir, "corpus_docs").withColumn(
        "text", normalize(col("text"))
    )
    columns = ["doc_id", "lang", "source", "text", "keep", "failed_rules"]
    cleaned = materialize(apply_rules(dedup_lines_within(docs)).select(columns))
    # Null out rejected text: it is not needed downstream, and the contamination check skips it.
    cleaned = cleaned.withColumn("text", when(col("keep"), col("text")))
    checked = with_contaminated(
        cleaned, read_table(spark, data_dir, "eval_passages")
    ).withColumn(
        "outcome",
        when(~col("keep"), "low_quality").when(col("contaminated"), "contaminated"),
    )
    flagged = mark_duplicates(checked, "doc_id")

    text = col("text")
    curated = flagged.where("outcome = 'kept'").select(
        "doc_id",
        "lang",
        "source",
        mask_sensitive(text).alias("text"),
        license_tags(text).alias("licenses"),
    )
    rejected = flagged.where("outcome <> 'kept'").select(
        "doc_id", "outcome", "failed_rules", "duplicate_of"
    )
    all_outcomes = (
        out.table("curated")
        .overwrite(curated)
        .withColumn("outcome", lit("kept"))
        .unionByName(
            out.table("rejected").overwrite(rejected), allowMissingColumns=True
        )
    )
    out.table("counts").overwrite(
        all_outcomes.groupBy("outcome").agg(count("*").alias("n_docs"))
    )
    return all_outcomes.select("doc_id", "outcome", "duplicate_of", "text", "licenses")


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a train, validation or test split that is stable as the corpus grows."""
    doc_ids = read_table(spark, data_dir, "corpus_docs").select("doc_id")
    return sampling.with_split(doc_ids, "doc_id")


def split_by_cluster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``documents`` partitioned by split, with no duplicates leaking across splits."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    cluster_ids = (
        cluster_documents(docs).where("cluster_size > 1").select("doc_id", "cluster_id")
    )
    clustered = adaptive_join(docs, cluster_ids, ["doc_id"], "left")
    clustered = clustered.withColumn("cluster_id", coalesce("cluster_id", "doc_id"))

    def check_no_split_leakage(df: DataFrame) -> None:
        split_counts = df.groupBy("cluster_id").agg(
            count_distinct("split").alias("n_splits")
        )
        if leak := split_counts.where("n_splits > 1").first():
            raise OutputValidationError(
                f"Cluster {leak.cluster_id} lies in {leak.n_splits} splits."
            )

    table = Outputs(spark, out_dir).table("documents", ["split"])
    split_docs = sampling.with_split(clustered, "cluster_id")
    with settings(spark, _CONCURRENT_WRITERS_CONF):
        written = table.overwrite(split_docs, check=check_no_split_leakage)
    return written.select("doc_id", "cluster_id", "split")


def mix_sources(
    spark: SparkSession, data_dir: str, rates: Mapping[str, float] = SOURCE_RATES
) -> DataFrame:
    """Deterministically downsample or upsample each source at the given rate."""
    resampled = sampling.resample_by_rate(
        read_table(spark, data_dir, "corpus_docs"), "doc_id", "source", rates
    )
    return resampled.select("doc_id", "copy_no", "source")


def write_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Write the corpus as balanced, deterministic ``shards`` and return per-shard statistics."""
    docs = read_table(spark, data_dir, "corpus_docs")
    written = outputs.write_shards(
        docs, Outputs(spark, out_dir).path("shards"), "doc_id", n_shards
    )
    all_shards = spark.range(n_shards, numPartitions=1).selectExpr("int(id) AS shard")
    return (
        written.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("shard")
        .agg(
            count("doc_id").alias("n_rows"),
            F.sum(char_count(col("text"))).alias("total_chars"),
            F.min("doc_id").alias("min_doc_id"),
        )
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and count its tokens."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return packing.tokenize(
        docs.select("doc_id", "text"), get_session_vocabulary(spark)
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 32,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into fixed-length sequences, preserving document boundaries and all tokens."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    sequences, _ = packing.pack_by_id(
        docs, get_session_vocabulary(spark), n_shards, length
    )
    return sequences


def build_token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Deduplicate, split, tokenize and pack the corpus into shards, with a document index.

    Writes the ``sequences``, their ``index`` and per-shard ``totals``.
    """
    docs = read_spread(spark, data_dir, "corpus_docs").where("text <> ''")
    deduplicated = deduplicate_exact(docs.select("doc_id", "text")).drop("n_copies")
    shard = assign_shard(col("doc_id"), n_shards)
    sharded = sampling.with_split(deduplicated, "doc_id").withColumn("shard", shard)
    index = write_token_shards(
        sharded, Outputs(spark, out_dir), get_session_vocabulary(spark)
    )
    return index.select("doc_id", "split", "shard", "token_offset", "n_tokens")

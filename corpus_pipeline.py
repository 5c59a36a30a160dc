"""Five-stage pipeline that turns stored documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last returns a documents DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from threshmill.llm.best_fit import tokenize_and_chunk, pack_chunks
from threshmill.llm.co_training import CoTraining
from threshmill.llm.decontamination import drop_contaminated
from threshmill.llm.jaccard_join import JaccardJoin
from threshmill.llm.queries import END_TOKEN, read_input
from threshmill.llm.secret_scan import masked
from threshmill.scratch import run_stages

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the documents and their labels.

    Null text is scored as empty text, and duplicate rows get the same decision. If there are no
    labels, all rows are kept.
    """
    return CoTraining().accepted(
        docs.select(DOCUMENT_COLUMNS), read_input(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows collapse to one, null ids sort last, and rows with no words are always kept.
    """
    return JaccardJoin(docs.select(DOCUMENT_COLUMNS), n=5, threshold=0.8).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Matching uses only the text, so rows with null or empty text are kept. If the benchmark is
    empty, all rows are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_input(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]`` and recompute ``n_chars``.

    No rows are dropped, and null text remains null.
    """
    masked_df = docs.select(DOCUMENT_COLUMNS).withColumn("text", masked(col("text")))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, and assign each chunk a position in a 2048-token sequence.

    Null or empty text yields only the end token. Use `threshmill.llm.best_fit.assemble_sequences`
    to convert the result to one padded row per sequence.
    """
    return pack_chunks(tokenize_and_chunk(docs, END_TOKEN))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing results as Parquet in the shared directory.

    Every stage drops columns outside `DOCUMENT_COLUMNS` and returns an empty result for empty
    input. Intermediate files are deleted as soon as no downstream stage needs them.
    """
    docs = read_input(spark, sf_dir, "documents", spread=True)
    return run_stages(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )

"""Sample inputs and helpers shared across tests. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tests.support import generate_random_words, collect_rows

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "content text_no root shard size start end key features p doc row rank one first_id n_copies "
    "n_bytes component_id window match words position quality toxic piece_no head _key _part a.b"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) pairs, adding extra columns that must not affect results."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    metadata_columns = {
        "lang": when(col("doc_id") % 5 > 0, "en"),
        "source": when(col("doc_id") % 3 > 0, "web"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(
        spark.createDataFrame(table).withColumns(metadata_columns)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text. Texts from different seeds share no passages."""
    return " ".join(generate_random_words(random.Random(str(seed)), n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly delete words or replace them with one of a few filler words."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["alpha", "beta", "gamma", ""])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return null, blank and very long texts, duplicate rows, and null, shared or extreme ids."""
    duplicate_row = (9006, generate_text(-1, 60))
    shared_text = generate_text(-2, 70)
    return [
        (9000, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "Word"),
        (9005, "word\n"),
        duplicate_row,
        duplicate_row,
        (9007, generate_text(-3, 50)),
        (9007, generate_text(-4, 50)),
        (None, shared_text),
        (2**63 - 1, shared_text.upper()),
        (None, generate_text(-5, 40)),
        (-(2**63), "Ärger\u00a0mit \x00 日本語 😀 İstanbul " * 20),
        (9008, generate_text(-6, 60_000)),
        (9009, "z" * 50_000),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def uses_python_worker(spark: SparkSession, action) -> bool:
    """Return whether any SQL execution triggered by `action` has a Python operator in its plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList(
            max(0, status_store.executionsCount() - 60), 60
        )
        return {
            recent.apply(i).executionId(): recent.apply(i) for i in range(recent.size())
        }

    last_id = max(get_recent_executions(), default=-1)
    action()
    plans = [
        execution.physicalPlanDescription()
        for exec_id, execution in get_recent_executions().items()
        if exec_id > last_id
    ]
    assert plans
    return any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "InPandas")
    )

"""Helpers to build tables, query them with DuckDB and compare results."""

import math
import random
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from threshmill.files import Folder
from threshmill.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, settings
from threshmill.sources.catalog import SCHEMAS
from threshmill.sources.table import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with `run_sql` and return the rows as tuples."""
    return collect_rows(run_sql(data_dir, sql))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order, with a relative float tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or repr(a) == repr(b)
        return a == b

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def read_published_table(spark: SparkSession, path: Path) -> DataFrame:
    """Read the published table at `path`."""
    return Table(spark, str(path)).read()


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": pa.arange(0, len(texts)), "text": texts})
    )


def evaluate(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to `texts` and return the results in input order."""
    docs_df = create_docs_df(spark, texts)
    return [
        value
        for _, value in sorted(
            collect_rows(docs_df.select("doc_id", column_fn(docs_df.text)))
        )
    ]


def generate_random_words(
    rng: random.Random, count: int, letters: str = "aeioubdgklmnprst"
) -> list[str]:
    """Generate random words. Duplicates are possible but rare."""
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def simulate_large_data(spark: SparkSession, rows_per_task: int = 8):
    """Force the large-data code paths: no broadcasts, multiple partitions and skew handling."""
    return settings(
        spark,
        {
            BROADCAST_BYTES_KEY: 0,
            ROWS_PER_TASK_KEY: rows_per_task,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        },
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc, stages = spark.sparkContext, []
    tracker = sc.statusTracker()
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(monkeypatch, table_name: str, write_no: int = 1) -> Iterator[None]:
    """Inject a crash just before the table's `write_no`-th commit and assert that it is raised."""
    original_create_text = Folder.create_text
    commit_attempts = []

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            commit_attempts.append(name)
            if len(commit_attempts) == write_no:
                raise SimulatedCrash("stopped on purpose")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", create_text_or_crash)
        yield


def compute_component_roots(edges: Iterable[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst, *_ in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}

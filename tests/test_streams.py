"""Streaming results are unaffected by crash recovery and micro-batch boundaries."""

from datetime import datetime, timedelta

import pytest

from tests.restatements import REFERENCE_QUERIES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from threshmill.plans import backfills
from threshmill.sources.catalog import SCHEMAS
from threshmill.sources.outputs import Outputs
from threshmill.sources.replay import ReplaySource, OutOfOrder
from threshmill.streaming import documents, events
from threshmill.streaming.batches import run_available_now

# Crash each stream at the last table a micro-batch writes, so the other tables receive it twice.
CRASH_POINTS = {
    backfills.stream_events_to_table: "quarantine",
    backfills.stream_tumbling_windows: "windows",
    backfills.stream_sliding_windows: "windows",
    backfills.stream_sessions: "sessions",
    backfills.stream_asof_join: "waiting",
    backfills.stream_doc_changes: "documents",
    backfills.stream_dedup_documents: "documents",
    backfills.stream_quality_gate: "rejected",
}


@pytest.mark.parametrize("job", CRASH_POINTS, ids=lambda job: job.__name__)
def test_resumes_after_mid_batch_crash(spark, awkward, tmp_path, monkeypatch, job):
    with stopping_at(monkeypatch, CRASH_POINTS[job], write_no=3):
        job(spark, awkward, str(tmp_path), n_batches=5)
    assert_matches_sql(
        job(spark, awkward, str(tmp_path), n_batches=5), awkward, REFERENCE_QUERIES[job]
    )
    if job is backfills.stream_tumbling_windows:
        late_filter = "ts IS NULL OR received_at > ts + INTERVAL 1 HOUR"
        expected = fetch_sql_rows(
            awkward, f"SELECT DISTINCT * FROM reader_events WHERE {late_filter}"
        )
        assert_same_rows(read_published_table(spark, tmp_path / "set_aside"), expected)


@pytest.mark.parametrize(
    ("job", "first_part"),
    [
        (backfills.dedup_stream, "event_id % 2 = 0"),
        (backfills.stream_sessions, "received_at < '2025-03-15'"),
    ],
    ids=["anywhere", "at_the_end"],
)
def test_rerun_ingests_new_source_rows(spark, sample, tmp_path, job, first_part):
    initial_rows = fetch_sql_rows(sample, f"FROM reader_events WHERE {first_part}")
    job(
        spark,
        write_tables(tmp_path, reader_events=initial_rows),
        f"{tmp_path}/out",
        n_batches=2,
    )
    assert_matches_sql(
        job(spark, sample, f"{tmp_path}/out", 2), sample, REFERENCE_QUERIES[job]
    )


def test_sessions_reject_events_older_than_closed_sessions(spark, tmp_path):
    def run_job(run_name, minute):
        data_dir = write_tables(
            tmp_path / run_name,
            reader_events=[(minute, timestamp_at(minute), timestamp_at(minute), 7)],
        )
        backfills.stream_sessions(spark, data_dir, f"{tmp_path}/out")

    run_job("first", 900)
    with pytest.raises(OutOfOrder):
        run_job("second", 0)


def test_replay_source_delivers_ranges_in_order_regardless_of_file_times(
    spark, tmp_path
):
    df, snapshots = spark.range(90).repartition(4), []
    for _ in ReplaySource(df, df.id, str(tmp_path)).deliveries(3):
        snapshots.append(
            sorted(
                collect_rows(spark.read.parquet(f"{tmp_path}/delivery-*").select("id"))
            )
        )
    assert snapshots == [[(i,) for i in range(end)] for end in (30, 60, 90)]


def test_rows_behind_watermark_raise_error(spark, tmp_path):
    deliveries = [
        [(1, timestamp_at(0), timestamp_at(500))],
        [(2, timestamp_at(0), timestamp_at(501))],
        [(3, timestamp_at(0), timestamp_at(0))],
    ]
    runs = run_stream_per_delivery(
        spark, tmp_path, "reader_events", events.distinct_events, deliveries
    )
    with pytest.raises(OutOfOrder, match="1 rows"):
        list(runs)


def timestamp_at(minutes):
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def run_stream_per_delivery(spark, tmp_path, table_name, build_writer, deliveries):
    """Run a stream once per delivery, reusing its checkpoint, and yield the outputs each time."""
    input_dir = tmp_path / "inbox"
    outputs = Outputs(spark, str(tmp_path))
    input_dir.mkdir()
    for i, rows in enumerate(deliveries):
        write_tables(input_dir / str(i), **{table_name: rows})
        stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{input_dir}/*/{table_name}.parquet"
        )
        run_available_now(build_writer(stream, outputs))
        yield outputs


def test_late_event_merges_two_open_sessions(spark, tmp_path):
    deliveries = [
        [
            (1, timestamp_at(0), timestamp_at(0), 7),
            (2, timestamp_at(60), timestamp_at(60), 7),
            (3, timestamp_at(9000), timestamp_at(90), 8),
        ],
        [(4, timestamp_at(30), timestamp_at(90), 7)],
        [(5, timestamp_at(151), timestamp_at(151), 7)],
    ]
    runs = run_stream_per_delivery(
        spark, tmp_path, "reader_events", events.sessions, deliveries
    )
    expected = [
        [
            (7, timestamp_at(0), timestamp_at(0), 1, "open"),
            (7, timestamp_at(60), timestamp_at(60), 1, "open"),
        ],
        [(7, timestamp_at(0), timestamp_at(60), 3, "open")],
        [
            (7, timestamp_at(0), timestamp_at(60), 3, "closed"),
            (7, timestamp_at(151), timestamp_at(151), 1, "open"),
        ],
    ]
    for outputs, expected_sessions in zip(runs, expected):
        assert_same_rows(
            outputs.table("sessions").read().where("user_id = 7"), expected_sessions
        )


def test_late_view_is_matched_to_its_purchase(spark, tmp_path):
    deliveries = [
        [
            (1, timestamp_at(0), timestamp_at(0), 7, "view", 10),
            (2, timestamp_at(60), timestamp_at(120), 7, "purchase"),
        ],
        [(3, timestamp_at(60), timestamp_at(120), 7, "view", 11)],
        [(4, timestamp_at(121), timestamp_at(181), 7, "purchase")],
    ]
    runs = run_stream_per_delivery(
        spark, tmp_path, "reader_events", events.match_purchases, deliveries
    )
    expected = [
        [(2, 10, "open")],
        [(2, 11, "open")],
        [(2, 11, "closed"), (4, None, "open")],
    ]
    for outputs, expected_matches in zip(runs, expected):
        purchases = outputs.table("purchases").read()
        assert_same_rows(
            purchases.select("event_id", "view_doc_id", "state"), expected_matches
        )
    assert_same_rows(
        read_published_table(spark, tmp_path / "waiting").select("event_id"), [(4,)]
    )


def test_dedup_state_survives_restart_and_expires_after_one_hour(spark, tmp_path):
    def run_and_count_state_rows():
        reader = spark.readStream.schema(SCHEMAS["reader_events"])
        stream = reader.parquet(f"{tmp_path}/delivery-*/reader_events.parquet")
        writer = events.distinct_events(stream, Outputs(spark, f"{tmp_path}/out"))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    first = (1, None, timestamp_at(0))
    second = (2, timestamp_at(-9000), timestamp_at(59))
    state_row_counts = []
    for i, rows in enumerate(
        [
            [first, first, second],
            [first, second],
            [(3, timestamp_at(0), timestamp_at(300))],
        ]
    ):
        write_tables(tmp_path / f"delivery-{i}", reader_events=rows)
        state_row_counts.append(run_and_count_state_rows())
    assert state_row_counts == [2, 2, 1]
    deduplicated_df = spark.read.parquet(f"{tmp_path}/out/events")
    assert_same_rows(deduplicated_df.select("event_id"), [(1,), (2,), (3,)])


def test_text_is_emitted_once_even_if_lower_id_arrives_later(spark, tmp_path):
    deliveries = [
        [(9, "a"), (5, "a"), (6, None)],
        [(5, "a"), (1, "a"), (7, "")],
        [(8, "")],
    ]
    build_writer = documents.first_seen_documents
    *_, outputs = run_stream_per_delivery(
        spark, tmp_path, "corpus_docs", build_writer, deliveries
    )
    assert_same_rows(
        outputs.table("documents").read().select("doc_id", "text"), [(5, "a"), (7, "")]
    )

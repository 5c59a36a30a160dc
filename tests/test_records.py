"""Tests for JSON Lines, CSV and Parquet ingestion. The malformed lines are synthetic."""

import csv
import gzip
import json
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from threshmill.plans import intake
from threshmill.sources.deliveries import SchemaMismatchError, read_validated_parquet
from threshmill.sources.records import read_records

HEADER = "doc_id,text,lang,source"
JSON_LINES = [
    '{"doc_id": 1, "text": "a\\n\\u00e9\\"", "lang": "", "source": null, "more": [1, {}]}',
    ' {"source": {"a": [1, true, "é"]}, "lang": 2.5, "text": false, "doc_id": -0}\t',
    '{"doc_id": 9223372036854775807, "Text": "other", "text": "first", "text": "last"}',
    '{"doc_id": 9223372036854775808}',
    '{"doc_id": 2, "text": 1e999, "lang": -1E-999 , "source": 12345678901234567890.5}',
    '{"doc_id": 2, "text": [1.50, {"a": -0.0}, "\\" 1.50,"], "lang": "$1 2.50]"}',
    '{"doc_id": "x", "doc_id": 3}',
    '{"doc_id": 3, "doc_id": "4"}',
    '{"doc_id": 3, "doc_id": null}',
    '{"doc_id": 1.0}',
    '{"doc_id": 1e2}',
    '{"doc_id": true}',
    '{"doc_id": 01}',
    '{"doc_id": 1, "x": NaN}',
    "{'doc_id': 1}",
    '{"doc_id": 1} trailing',
    '{"doc_id": 1},{"doc_id": 2}',
    '{"doc_id": 1},{"doc_id": 2}]',
    '[{"doc_id": 1}]',
    '{}],"objects":[{},{"doc_id": 1}',
    '{"doc_id": 1} // note',
    '{"doc_id": 1,}',
    '{"doc_id": 1, 2.5: 3}',
    '{"doc_id": 1, "text": "\\u0000\\ud83d\\ude42", "x": {"a": 1, "a": 2}}',
    '{"doc_id":\n1}',
    '{"doc_id": 1}\r',
    '﻿{"doc_id": 1}',
    "null",
    "\t",
    "  ",
    "",
]
CSV_LINES = [
    HEADER,
    HEADER + " ",
    '1,"a, ""b""",en, x\\',
    '"-2","",,"""" ',
    '"-2","",,""""',
    "007,\x00,#,\t",
    '1,a"b,en,x',
    '1,"open,en,x',
    "1,a,en",
    "1,a,en,x,",
    " 1,a,en,x",
    "1.0,a,en,x",
    ",a,en,x",
    "9223372036854775808,a,en,x",
    '1,"a\nb",en,x',
    '5,"' + 'long ""quote"" ' * 20_000 + '",en,x',
    " ",
]


def parse_json(line):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_compact_json(value):
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{to_compact_json(k)}:{to_compact_json(v)}"
                    for k, v in value.items()
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(to_compact_json, value)) + "]"
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value, ensure_ascii=False)
        )

    def to_text(value):
        return (
            value if value is None or isinstance(value, str) else to_compact_json(value)
        )

    record = json.loads(line, parse_constant=reject_constant, parse_float=str.encode)
    if not isinstance(record, dict) or type(record.get("doc_id")) is not int:
        raise ValueError(line)
    return record["doc_id"], *(
        to_text(record.get(name)) for name in ("text", "lang", "source")
    )


def parse_csv(line):
    doc_id, text, lang, source = fields = next(csv.reader([line], strict=True))
    remaining = line + ","
    for field in fields:
        is_quoted = remaining.startswith('"')
        if '"' in field and not is_quoted:
            raise ValueError(line)
        remaining = remaining[len(field) + field.count('"') + 2 * is_quoted + 1 :]
    if not re.fullmatch(r"[+-]?[0-9]+", doc_id):
        raise ValueError(line)
    return int(doc_id), text or None, lang or None, source or None


def expected_records(lines, fmt):
    csv.field_size_limit(1 << 30)
    for line in lines:
        if not line.strip(" ") or (fmt == "csv" and line == HEADER):
            continue
        try:
            record = parse_csv(line) if fmt == "csv" else parse_json(line)
            is_valid = -(2**63) <= record[0] < 2**63 and not re.search("[\r\n]", line)
        except (ValueError, csv.Error):
            is_valid = False
        yield (*record, None) if is_valid else (None, None, None, None, line)


def generate_corrupted_lines(lines, count):
    rng = random.Random(0)
    for line in rng.choices(lines, k=count):
        pos = rng.randrange(len(line) + 1)
        yield line[:pos] + rng.choice(["", *'",:{}[]\\ 1-a\t']) + line[
            pos + rng.randrange(3) :
        ]


@pytest.mark.parametrize(
    "job, fmt, lines",
    [
        (intake.ingest_json_lines, "jsonl", JSON_LINES),
        (intake.ingest_csv_records, "csv", CSV_LINES),
    ],
    ids=["jsonl", "csv"],
)
def test_parsed_records_match_python_parsers(spark, sample, tmp_path, job, fmt, lines):
    sample_rows = fetch_sql_rows(
        sample, f"SELECT raw_line FROM dump_lines WHERE fmt = '{fmt}'"
    )
    lines = [
        *lines,
        *lines[:3],
        *generate_corrupted_lines(lines[:10], 3000),
        *(line for (line,) in sample_rows),
    ]
    data = write_tables(
        tmp_path, dump_lines=[("f", i, fmt, line) for i, line in enumerate(lines)]
    )
    expected = list(expected_records(lines, fmt))

    assert_same_rows(job(spark, data, str(tmp_path / "out")), expected)
    malformed_rows = [row[4:] for row in expected if row[4] is not None]
    assert_same_rows(
        read_published_table(spark, tmp_path / "out/quarantine"), malformed_rows
    )


def test_reads_gzipped_csv_with_crlf_and_typed_columns(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b"id,price\r\n1,2.5\r\n2,cheap\r\n3,\r\n")
    )
    records_df = read_records(
        spark, str(tmp_path), "csv", StructType.fromDDL("id long, price double")
    )
    assert_same_rows(
        records_df, [(1, 2.5, None), (None, None, "2,cheap"), (3, None, None)]
    )


def test_reads_typed_json_fields(spark, tmp_path):
    lines = ['{"id": 1, "price": 2.50, "sizes": [0.5]}', '{"id": 2, "price": "cheap"}']
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    schema = StructType.fromDDL("id long, price double, sizes array<double>")
    records_df = read_records(spark, str(tmp_path), "jsonl", schema)
    assert_same_rows(records_df, [(1, 2.5, [0.5], None), (None, None, None, lines[1])])


def test_quarantined_record_includes_source_file_name(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("cut off")
    intake.ingest_json_lines(
        spark, "unused", f"{tmp_path}/out", files=f"{tmp_path}/*.jsonl"
    )
    quarantined_row = read_published_table(spark, tmp_path / "out/quarantine").first()
    assert (
        quarantined_row.bad_record == "cut off"
        and quarantined_row.file_name.endswith("/a.jsonl")
    )


def test_ingestion_tracks_every_line_after_crash_and_load_count_change(
    spark, sample, tmp_path, monkeypatch
):
    lines = fetch_sql_rows(
        sample, "SELECT file_name, line_no, fmt, raw_line FROM dump_lines"
    )
    lines += [(f"é{i % 7}", i, "csv", f"{i % 3},text {i},en,") for i in range(30)]
    lines += [("other", 1, "xml", ""), ("other", 2, "CSV", "1,a,en,x")]
    expected, seen_ids = [], set()
    for *location, fmt, line in sorted(lines, reverse=True):
        is_supported = fmt in ("csv", "jsonl")
        for record in (
            expected_records([line], fmt) if is_supported else [(*[None] * 4, line)]
        ):
            if record[4] is not None:
                expected.append((*location, "malformed", *record))
            elif record[0] in seen_ids:
                expected.append((*location, "superseded", record[0], *[None] * 4))
            else:
                expected.append((*location, "stored", *record))
                seen_ids.add(record[0])
    data = write_tables(tmp_path, dump_lines=lines)
    output_dir = f"{tmp_path}/out"
    with stopping_at(monkeypatch, "documents", write_no=2):
        intake.land_delivery_files(spark, data, output_dir, n_loads=3)
    for _ in range(2):
        assert_same_rows(
            intake.land_delivery_files(spark, data, output_dir, n_loads=2), expected
        )


def ingest_parquet_delivery(spark, tmp_path, second_file):
    input_dir = tmp_path / "a b+c"
    input_dir.mkdir()
    pq.write_table(pa.table({"id": [1], "text": ["a"]}), input_dir / "1.parquet")
    pq.write_table(pa.table(second_file), input_dir / "2.parquet")
    return read_validated_parquet(
        spark, str(input_dir), StructType.fromDDL("id long, text string")
    )


@pytest.mark.parametrize("second_file", [{"id": [2]}, {"id": ["2"], "text": ["b"]}])
def test_schema_mismatch_in_one_parquet_file_rejects_delivery(
    spark, tmp_path, second_file
):
    with pytest.raises(SchemaMismatchError):
        ingest_parquet_delivery(spark, tmp_path, second_file)


def test_null_and_extra_parquet_columns_are_accepted(spark, tmp_path):
    result_df = ingest_parquet_delivery(
        spark, tmp_path, {"id": [2], "text": pa.nulls(1, pa.string()), "extra": [0]}
    )
    assert_same_rows(result_df, [(1, "a"), (2, None)])

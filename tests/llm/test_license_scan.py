"""Test that license notices are detected at any position and only the best match is reported."""

import random

from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    uses_python_worker,
    read_table_rows,
)
from tests.support import simulate_large_data, assert_same_rows
from threshmill.llm import queries
from threshmill.llm.license_scan import scan_licenses
from threshmill.llm.license_templates import TEMPLATES

PHRASES = {
    "All-Rights-Reserved": "all rights reserved",
    "Apache-2.0": "apache license, version 2.0",
    "CC-BY-NC-4.0": "cc by-nc 4.0",
    "GPL-3.0": "gnu general public license, version 3",
    "MIT": "the mit license",
}


def create_templates_df(spark, rows):
    return spark.createDataFrame(rows, "license string, text string")


def test_scans_sample_data_without_python_workers(spark, sample):
    expected = [
        (doc_id, [name for name, phrase in PHRASES.items() if phrase in text.lower()])
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
    ]

    def assert_findings_match():
        assert_same_rows(
            queries.license_findings(spark, sample).drop("containments"), expected
        )

    assert not uses_python_worker(spark, assert_findings_match)


def test_notices_match_own_license_and_edge_case_rows_match_none(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 7 * i)}\n# {text.upper().replace(', ', ',\n# ')} {generate_text(-i, 30)}",
        )
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    rows.append(
        (None, f"All rights reserved. {generate_text(0, 40_000)} See the MIT license.")
    )
    expected = [(i, [name], [1.0]) for i, (name, _) in enumerate(TEMPLATES)]
    expected.append((None, ["All-Rights-Reserved", "MIT"], [1.0, 1.0]))
    expected += [(doc_id, [], []) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        scan_licenses(create_documents_df(spark, rows + make_edge_case_rows())),
        expected,
    )


def test_edited_notices_match_by_exact_containment(spark):
    def get_shingles(text: str) -> set:
        return set(zip(*(text.split()[i:] for i in range(3))))

    rng, rows, expected = random.Random(0), [], []
    templates = [
        (f"L{i}", generate_text(i, size)) for i, size in enumerate([7, 17, 32, 60, 130])
    ]
    for i in range(150):
        name, text = templates[i % 5]
        edited_text = apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 50))
        containment = len(get_shingles(text) & get_shingles(edited_text)) / len(
            get_shingles(text)
        )
        rows.append(
            (
                i,
                f"{generate_text(100 + i, i)} {edited_text} {generate_text(300 + i, 20)}",
            )
        )
        expected.append(
            (i, [name], [containment]) if containment >= 0.8 else (i, [], [])
        )
    templates += [
        templates[0],
        (None, templates[1][1]),
        ("Null", None),
        ("Short", "two words"),
    ]
    with simulate_large_data(spark, rows_per_task=200):
        actual = scan_licenses(
            create_documents_df(spark, rows), create_templates_df(spark, templates)
        )
        assert_same_rows(actual, expected)


def test_ignores_scattered_fragments_and_reports_tied_matches(spark):
    words = generate_text(0, 30).split()
    rows = [
        (1, " ".join([*words[:17], generate_text(1, 400), *words[13:]])),
        (2, " ".join(words)),
    ]
    templates_df = create_templates_df(
        spark, [("A", " ".join(words)), ("B", " ".join(words))]
    )
    actual = scan_licenses(create_documents_df(spark, rows), templates_df)
    assert_same_rows(actual, [(1, [], []), (2, ["A", "B"], [1.0, 1.0])])


def test_empty_documents_or_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    actual = scan_licenses(
        create_documents_df(spark, [(1, "the MIT License")]),
        create_templates_df(spark, []),
    )
    assert_same_rows(actual, [(1, [], [])])

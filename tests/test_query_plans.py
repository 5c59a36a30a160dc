"""Tests for the physical query plans that jobs produce on large inputs."""

import re

import pytest

from threshmill.plans import (
    activity,
    chat,
    datasets,
    duplicates,
    reports,
    sensitive,
    text,
    web,
)
from threshmill.sources import catalog


@pytest.fixture
def plan_of(spark, sample, monkeypatch, capsys):
    monkeypatch.setattr(catalog, "is_small", lambda *args: False)

    def explain(job):
        job(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@parametrize_jobs(
    text.normalize_text,
    text.apply_quality_rules,
    text.dedup_lines_within,
    sensitive.redact_pii,
    sensitive.redact_secrets,
    sensitive.detect_licenses,
    web.normalize_urls,
    datasets.split_dataset,
    datasets.mix_sources,
)
def test_row_level_jobs_scan_once_without_shuffles_or_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 0)
    assert "Python" not in plan


@parametrize_jobs(web.extract_html_text, datasets.tokenize_documents)
def test_python_udfs_run_once_on_arrow_batches(plan_of, job):
    plan = plan_of(job)
    assert (count("ArrowEvalPython", plan), count("Exchange", plan)) == (1, 0)


@parametrize_jobs(
    datasets.mix_sources,
    web.filter_domains,
    chat.validate_conversations,
    activity.sessionize,
)
def test_unused_wide_columns_are_pruned(plan_of, job):
    schemas = re.findall("ReadSchema: .*", plan_of(job))
    assert schemas and not re.search("text:|html:|props:", "".join(schemas))


@parametrize_jobs(
    duplicates.dedup_exact, reports.corpus_language_summary, reports.corpus_report
)
def test_jobs_partially_aggregate_and_drop_text_before_shuffle(plan_of, job):
    plan = plan_of(job)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        "partial_" in plan and shuffle_inputs and "text#" not in "".join(shuffle_inputs)
    )
    assert "min_by(text" not in plan

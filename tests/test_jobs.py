"""Tests for the CLI and for behavior common to all jobs."""

import pytest

from tests.restatements import REFERENCE_QUERIES
from tests.support import collect_rows, read_published_table
from threshmill import cli

# These reports return a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "classifier_threshold_report": 10,
    "corpus_report_approx": 1,
    "distinct_content_approx": 1,
    "near_duplicate_recall": 3,
    "write_shards": 16,
}


@pytest.mark.parametrize(
    "name",
    [name for name, job in cli.discover_jobs().items() if job not in REFERENCE_QUERIES],
)
def test_job_handles_empty_input(spark, empty, name):
    assert len(
        collect_rows(cli.discover_jobs()[name](spark, empty))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_command_applies_job_option(spark, awkward, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = ["--data", awkward, "--out", str(tmp_path)]
    cli.main(["run", "write_shards", *path_args, "--set", "n_shards=3"])
    assert "total_chars" in capsys.readouterr().out
    assert read_published_table(spark, tmp_path / "result").count() == 3
    assert len(list(tmp_path.glob("shards/*/shard=*"))) == 3


def test_run_command_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "write_shards", "--data", "unused", "--set", "shards=3"])
    assert "n_shards" in capsys.readouterr().err

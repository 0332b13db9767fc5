"""Tests for the command-line interface."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.support.tables import assert_rows_equal, collect_rows
from tidemill import cli
from tidemill.operators import extraction
from tidemill.plans import history


def test_runs_job_with_options_and_writes_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    cli.main(
        [
            "read_as_of",
            "--data",
            awkward_dir,
            "--version",
            "5",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "result"),
        collect_rows(history.read_as_of(spark, awkward_dir, version=5)),
    )


def test_parses_model_loader_and_timestamp_arguments():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "generate_answers",
            "--data",
            "x",
            "--load-model",
            "tidemill.operators.extraction:any_verb",
        ]
    )
    assert args.load_model is extraction.any_verb
    args = parse_args(
        ["graph_upsert", "--data", "x", "--first-load-until", "2025-03-02"]
    )
    assert args.first_load_until == datetime(2025, 3, 2, tzinfo=timezone.utc)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out

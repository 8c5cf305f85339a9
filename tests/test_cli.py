"""Tests for the command-line interface."""

from datetime import date

import pytest

from hazecast import cli
from hazecast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


@pytest.mark.parametrize("name", ["batch_features", "fetch_payloads", "hourly_update"])
def test_help_lists_job_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert "--data" in capsys.readouterr().out


def test_report_is_written_to_table_named_after_job(spark, odd_dir, tmp_path):
    cli.main(
        [
            "backfill_plan",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--run-date",
            "2024-06-01",
        ]
    )
    plan_df = Warehouse(spark, tmp_path).table("backfill_plan").read()
    assert collect_sorted_rows(plan_df.selectExpr("max(end_date)")) == [
        (date(2024, 6, 1),)
    ]


def test_streaming_job_accepts_files_per_batch_option(spark, odd_dir, tmp_path):
    cli.main(
        [
            "stream_ingest",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert_same_rows(
        Warehouse(spark, tmp_path).table("poll_readings").read(),
        run_sql_definition("stream_ingest", odd_dir),
    )


def test_prints_preview_when_output_is_omitted(odd_dir, capsys):
    cli.main(["worst_hours", "--data", odd_dir, "--count", "1"])
    assert "worst_rank" in capsys.readouterr().out

"""Tests that streaming output matches batch output regardless of batching, ordering, duplicates or restarts."""

from pathlib import Path

import pytest

from hazecast.plans import ingest
from hazecast.sources.tables import Table
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import polls
from hazecast.streaming.live_table import LiveFeatureTable
from hazecast.streaming.runner import Pace
from tests.support import (
    run_sql_definition,
    write_input_table,
    hour,
    read_records,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STATIC_TABLES = ("live_readings", "online_fields", "model_versions", "model_artifacts")


def copy_static_tables(source_dir, data_dir, streamed_table: str) -> None:
    for name in set(STATIC_TABLES) - {streamed_table}:
        write_input_table(data_dir, name, read_records(source_dir, name))


def test_polled_readings_are_written_to_online_store_and_history(
    spark, odd_dir, tmp_path
):
    live_df = polls.hourly_update(spark, odd_dir, tmp_path)
    output_warehouse = Warehouse(spark, tmp_path)
    online_store = {
        (city, name): value
        for city, name, value in output_warehouse.read("online_fields").collect()
    }
    latest_reading = (
        live_df.filter("city = 'Long' and aqi is not null").orderBy("ts").tail(1)[0]
    )
    assert float(online_store["Long", "aqi"]) == latest_reading.aqi
    assert online_store["Polled 1", "_timestamp"] != "0"
    assert online_store["Young", "humidity"] == "nan"
    write_input_table(tmp_path, "readings", [])
    history_df = ingest.merge_history_live(spark, tmp_path)
    assert collect_sorted_rows(
        history_df.filter("city = 'Polled 1'"), "ts", "aqi"
    ) == collect_sorted_rows(live_df.filter("city = 'Polled 1'"), "ts", "aqi")
    valid_poll_ids = set(
        run_sql_definition("stream_ingest", odd_dir)["poll_id"].to_pylist()
    )
    skipped_poll_ids = {
        row["poll_id"] for row in read_records(odd_dir, "live_polls")
    } - valid_poll_ids
    assert collect_sorted_rows(
        output_warehouse.table("skipped_polls").read(), "poll_id"
    ) == [(poll_id,) for poll_id in sorted(skipped_poll_ids)]


def test_polls_are_parsed_before_state_update(spark, odd_dir, monkeypatch, capsys):
    original_apply = LiveFeatureTable.apply
    monkeypatch.setattr(
        LiveFeatureTable,
        "apply",
        lambda table, readings_df: readings_df.explain()
        or original_apply(table, readings_df),
    )
    polls.hourly_update(spark, odd_dir)
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 2 and "aq_payload" not in plans

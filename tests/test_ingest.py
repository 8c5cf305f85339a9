"""Tests for the output and resume behaviour of the fetch, backfill and live ingestion jobs."""

import json
from datetime import datetime
from urllib.parse import parse_qs, urlparse

import pytest

from hazecast.plans import ingest
from hazecast.sources.fetch import HttpAnswers, RecordedResponseSource
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.polls import hourly_update
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    hour,
    read_records,
    collect_sorted_rows,
)

# Placeholder URLs; the tests stub the HTTP transport, so no requests are sent.
ENDPOINTS = {
    "air_quality": "https://air.invalid/v1",
    "weather": "https://weather.invalid/v1",
}


def test_rerun_retries_only_failed_requests(spark, tmp_path):
    write_input_table(
        tmp_path, "locations", [{"city": "A", "latitude": 1.5, "longitude": -2.0}]
    )

    def make_source(outage: bool) -> HttpAnswers:
        def fake_get(url: str) -> tuple[int, str]:
            query = {
                name: values[0]
                for name, values in parse_qs(urlparse(url).query).items()
            }
            if outage and "weather" in url and query["start_date"] >= "2025-01-01":
                if query["end_date"] == "2025-02-10":
                    raise TimeoutError
                return 502, "Bad gateway"
            values = {
                variable: [float(query["latitude"])]
                for variable in query["hourly"].split(",")
            }
            return 200, json.dumps(
                {"hourly": {"time": [f"{query['start_date']}T00:00"], **values}}
            )

        return HttpAnswers(ENDPOINTS, connections=2, pause_seconds=0, get=fake_get)

    def run_fetch(outage: bool) -> list[tuple]:
        outcomes_df = ingest.fetch_payloads(
            spark, tmp_path, tmp_path, source=make_source(outage), ranges_per_commit=25
        )
        return collect_sorted_rows(outcomes_df.groupBy("outcome", "n_attempts").count())

    assert run_fetch(outage=True) == [("failed", 1, 2), ("ok", 1, 48)]
    assert run_fetch(outage=False) == [("ok", 1, 48), ("ok", 2, 2)]
    history_df = ingest.backfill_history(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(history_df.groupBy("aqi", "pressure").count()) == [
        (1.5, 1.5, 25)
    ]
    skipped_df = Warehouse(spark, tmp_path).table("skipped_responses").read()
    assert collect_sorted_rows(skipped_df, "problem") == [
        ("HTTP status 502",),
        ("no answer",),
    ]


def test_interrupted_fetch_keeps_committed_responses(spark, odd_dir, tmp_path):
    recorded_source = RecordedResponseSource(
        Warehouse(spark, odd_dir).read("backfill_responses")
    )
    requested_chunks = []

    def failing_source(requests_df):
        requested_chunks.append(
            collect_sorted_rows(requests_df.select("chunk_no").distinct())
        )
        if len(requested_chunks) == 3:
            raise OSError("simulated stop")
        responses_df = requests_df.selectExpr(
            "xxhash64(city, feed, chunk_no) as response_id", "*", "503 as http_status"
        )
        return recorded_source(requests_df.limit(0)).unionByName(
            responses_df, allowMissingColumns=True
        )

    with pytest.raises(OSError):
        ingest.fetch_payloads(spark, odd_dir, tmp_path, source=failing_source)
    assert requested_chunks == [[(1,)], [(2,)], [(3,)]]
    committed_df = Warehouse(spark, tmp_path).read("backfill_responses")
    assert committed_df.count() == 2 * 2 * len(read_records(odd_dir, "locations"))


def test_repeated_poll_retries_only_failed_cities_and_feeds_hourly_update(
    spark, tmp_path
):
    write_input_table(
        tmp_path,
        "locations",
        (
            {"city": c, "latitude": float(n), "longitude": 0.0}
            for n, c in enumerate("ABC")
        ),
    )

    def run_poll(minute: int, outage: bool) -> list[tuple]:
        def fake_get(url: str) -> tuple[int, str]:
            query = {
                name: values[0]
                for name, values in parse_qs(urlparse(url).query).items()
            }
            if outage and (query["latitude"], "weather" in url) in (
                ("1.0", False),
                ("2.0", True),
            ):
                raise TimeoutError
            values = dict.fromkeys(query["hourly"].split(","), [minute])
            return 200, json.dumps(
                {"hourly": {"time": [f"{query['end_date']}T08:00"], **values}}
            )

        source = HttpAnswers(ENDPOINTS, 2, 0, fake_get)
        poll_time = datetime(2025, 3, 1, 8, minute)
        outcomes_df = ingest.hourly_poll(
            spark, tmp_path, tmp_path, clock=poll_time, source=source
        )
        return collect_sorted_rows(outcomes_df, "city", "outcome", "n_attempts")

    assert run_poll(5, outage=True) == [
        ("A", "ok", 1),
        ("B", "failed", 1),
        ("C", "no_weather", 1),
    ]
    assert run_poll(9, outage=False) == [
        ("A", "ok", 1),
        ("B", "ok", 2),
        ("C", "no_weather", 1),
    ]
    assert Warehouse(spark, tmp_path).read("live_polls").count() == 3
    live_df = hourly_update(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(live_df, "city", "aqi", "humidity") == [
        ("A", 5, 5),
        ("B", 9, 9),
        ("C", 5, None),
    ]


def test_decode_requires_single_json_value_and_allows_duplicate_keys(spark, tmp_path):
    # Synthetic payloads; all but the first are intentionally malformed.
    body = '{"hourly": {"us_aqi": [1], "time": ["2025-01-01T00:00"], "us_aqi": [2]}}'
    payloads = [body, f'{body},"end"', f'{body},"end"] junk', f"{body},0"]
    base_response = {"feed": "air_quality", "http_status": 200}
    responses = (
        base_response | {"response_id": index, "payload": payload}
        for index, payload in enumerate(payloads)
    )
    write_input_table(tmp_path, "backfill_responses", responses)
    assert collect_sorted_rows(
        ingest.decode_responses(spark, tmp_path), "response_id", "aqi"
    ) == [(0, 2.0)]


def test_replaying_recorded_responses_is_idempotent(spark, odd_dir, tmp_path):
    ingest.fetch_payloads(spark, odd_dir, tmp_path, ranges_per_commit=12)
    assert_same_rows(
        ingest.fetch_payloads(spark, odd_dir, tmp_path),
        run_sql_definition("fetch_payloads", odd_dir),
    )


def test_backfill_without_air_quality_writes_nothing(spark, odd_dir, tmp_path, caplog):
    weather_responses = [
        row
        for row in read_records(odd_dir, "backfill_responses")
        if row["feed"] == "weather"
    ]
    write_input_table(tmp_path / "in", "backfill_responses", weather_responses)
    assert ingest.backfill_history(spark, tmp_path / "in", tmp_path / "out").isEmpty()
    assert not (tmp_path / "out").exists()
    assert "nothing was written" in caplog.text


@pytest.mark.parametrize("batches", [1, 5])
def test_upsert_live_is_idempotent_and_independent_of_batch_count(
    spark, odd_dir, tmp_path, batches
):
    ingest.upsert_live(spark, odd_dir, tmp_path, batches=batches)
    assert_same_rows(
        ingest.upsert_live(spark, odd_dir, tmp_path, batches=batches),
        run_sql_definition("upsert_live", odd_dir),
    )


def test_merge_history_live_is_idempotent(spark, odd_dir, tmp_path):
    first_merge_df = ingest.merge_history_live(spark, odd_dir, tmp_path)
    write_input_table(tmp_path, "live_readings", read_records(odd_dir, "live_readings"))
    assert_same_rows(
        ingest.merge_history_live(spark, tmp_path, tmp_path), first_merge_df
    )


def test_daily_merge_rewrites_only_live_months_and_keeps_late_arriving_data(
    spark, tmp_path
):
    def make_reading(city: str, step: int, aqi: float) -> dict:
        metadata = {"reading_id": step, "write_id": step, "written_at": hour(step)}
        return metadata | {"city": city, "ts": hour(step), "aqi": aqi}

    def run_merge() -> list[tuple]:
        return collect_sorted_rows(
            ingest.merge_history_live(spark, tmp_path, tmp_path), "city", "aqi"
        )

    table = Warehouse(spark, tmp_path).table("readings")
    write_input_table(tmp_path, "readings", [make_reading("A", -2000, 1.0)], part=0)
    write_input_table(tmp_path, "live_readings", [make_reading("A", 0, 2.0)], part=0)
    assert run_merge() == [("A", 1.0), ("A", 2.0)]
    old_month_dir = table.folders()[0]
    write_input_table(tmp_path, "live_readings", [make_reading("A", 1, 3.0)], part=1)
    assert (
        run_merge() == [("A", 1.0), ("A", 2.0), ("A", 3.0)]
        and table.folders()[0] == old_month_dir
    )
    write_input_table(
        tmp_path,
        "readings",
        [make_reading("B", 0, 4.0), make_reading("A", 1, 5.0)],
        part=1,
    )
    assert run_merge() == [("A", 1.0), ("A", 2.0), ("A", 5.0), ("B", 4.0)]


def test_merge_prefers_history_then_latest_live_write(spark, tmp_path):
    def write_and_merge(
        table: str, aqi: float, arrival_hour: int, part: int
    ) -> list[tuple]:
        metadata = {
            "reading_id": arrival_hour,
            "write_id": arrival_hour,
            "written_at": hour(arrival_hour),
        }
        write_input_table(
            tmp_path, table, [metadata | {"city": "A", "ts": hour(0), "aqi": aqi}], part
        )
        return collect_sorted_rows(
            ingest.merge_history_live(spark, tmp_path, tmp_path), "aqi", "source"
        )

    write_input_table(tmp_path, "readings", [], part=0)
    assert write_and_merge("live_readings", 400.0, arrival_hour=1, part=0) == [
        (400.0, "live")
    ]
    assert write_and_merge("live_readings", 20.0, arrival_hour=3, part=1) == [
        (20.0, "live")
    ]
    # Overwrite the latest write in the live log with an older one, while history still has no row for this hour.
    write_input_table(tmp_path, "readings", [], part=1)
    assert write_and_merge("live_readings", 30.0, arrival_hour=2, part=1) == [
        (20.0, "live")
    ]
    assert write_and_merge("readings", 55.0, arrival_hour=4, part=2) == [
        (55.0, "history")
    ]
    assert write_and_merge("live_readings", 70.0, arrival_hour=5, part=2) == [
        (55.0, "history")
    ]


def test_merge_handles_missing_live_table_and_missing_columns(spark, tmp_path):
    partial_schema_df = spark.createDataFrame(
        [(7.0, hour(0), "A", 1)],
        "aqi double, ts timestamp_ntz, city string, reading_id long",
    )
    partial_schema_df.write.parquet(str(tmp_path / "readings.parquet"))
    assert collect_sorted_rows(
        ingest.merge_history_live(spark, tmp_path), "city", "aqi", "pm25", "source"
    ) == [("A", 7.0, None, "history")]

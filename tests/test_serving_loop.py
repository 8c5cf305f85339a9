"""Tests for the streaming serving loop: time-based features and event-time state expiry."""

from datetime import datetime, timedelta
from itertools import accumulate
from random import Random
from statistics import fmean

import pytest

from hazecast.feature_sets import HOURLY
from hazecast.operators.clock_features import add_time_based_features
from hazecast.runtime import create_small_df
from hazecast.sources.schemas import SCHEMAS
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import event_state
from hazecast.streaming.runner import Pace
from hazecast.streaming.serving_loop import TABLE, stream_serving_loop
from tests.support import (
    START,
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    hour,
    read_records,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
START_EPOCH_DAY = (START - datetime(1970, 1, 1)).days


def write(city: str, step: float, aqi: float | None, delay_hours: float = 0.1) -> dict:
    arrival = step + delay_hours
    return {
        "write_id": round(arrival * 1000),
        "city": city,
        "ts": hour(step),
        "written_at": hour(arrival),
        "aqi": aqi,
    }


def make_edge_case_write_log() -> list[dict]:
    """Build a 12-day log with gaps, half-hour timestamps, updates, early and late arrivals, and an inactive city."""
    rng, write_log = Random(0), []
    for city, steps in (
        ("Steady", range(288)),
        ("Returning", [*range(30), *range(200, 288)]),
        ("Gone", range(50)),
    ):
        for step in steps:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                event_hour = step + rng.choice([0] * 9 + [0.5])
                delay_hours = rng.choice([-30, -0.2, 0.1, 0.1, 1.5, 2, 2.1, 40])
                values = {
                    name: rng.choice([None, rng.uniform(-5, 150)])
                    for name in HOURLY.measures
                }
                write_log.append(
                    write(city, event_hour, None, delay_hours)
                    | values
                    | {"write_id": len(write_log)}
                )
    return sorted(write_log, key=lambda record: record["written_at"])


@pytest.fixture
def data_dir(odd_dir, tmp_path):
    for name in ("model_versions", "model_artifacts"):
        write_input_table(tmp_path, name, read_records(odd_dir, name))
    return tmp_path


def state(spark, warehouse_dir, **options):
    checkpoint_path = Warehouse(spark, warehouse_dir).path(
        f"checkpoints/{TABLE}_from_live_readings"
    )
    state_df = spark.read.format("statestore").options(**options).load(checkpoint_path)
    return state_df.selectExpr("*", "key.city", f"key.day - {START_EPOCH_DAY} as day")


@pytest.mark.parametrize("cut", [{}, {"block": timedelta(hours=7)}, {"block_rows": 5}])
def test_missing_hours_do_not_shift_lags_for_any_block_size(spark, cut):
    aqi = {
        step: float(step**2)
        for step in [*range(10), 10.5, *range(12, 40), 34.5, *range(90, 120)]
    }
    readings_df = create_small_df(
        spark,
        (write("A", step, value) for step, value in aqi.items()),
        SCHEMAS["live_readings"],
    )
    features_df = add_time_based_features(readings_df, changed="aqi in (9, 400)", **cut)
    actual = collect_sorted_rows(
        features_df, "ts", "aqi_lag_24h", "aqi_lag_72h", "aqi_rolling_3h"
    )
    affected_steps = sorted(step for step in aqi if 3 <= step <= 20 + 72)
    means = {
        step: fmean(value for other, value in aqi.items() if step - 3 < other <= step)
        for step in affected_steps
    }
    assert actual == [
        (hour(step), aqi.get(step - 24), aqi.get(step - 72), mean)
        for step, mean in means.items()
    ]


def test_late_writes_behind_watermark_are_not_dropped(spark, data_dir, caplog):
    write_log = make_edge_case_write_log()
    for part in range(2):
        write_input_table(data_dir, "live_readings", write_log[part::2], part)
        result_df = stream_serving_loop(spark, data_dir, data_dir)
    assert_same_rows(result_df, run_sql_definition("stream_serving_loop", data_dir))
    assert "out of order" in caplog.text


def test_hour_with_thousands_of_timestamps_is_excluded_from_state(spark, data_dir):
    dense_writes = [
        write("Hot", 30, n % 97) | {"ts": hour(30) + timedelta(microseconds=1 + n)}
        for n in range(4000)
    ]
    write_input_table(
        data_dir,
        "live_readings",
        [write("Hot", 29, 500.0), *dense_writes, *dense_writes[:9]],
        part=0,
    )
    write_input_table(
        data_dir,
        "live_readings",
        [write("Hot", 31, 7.0) | {"ts": dense_writes[50]["ts"] + timedelta(hours=1)}],
        part=1,
    )
    result = (
        stream_serving_loop(spark, data_dir, data_dir, pace=ONE_FILE_PER_BATCH)
        .toPandas()
        .sort_values("ts")
    )
    values = [500, *(record["aqi"] for record in dense_writes), 7]
    assert (
        list(result.aqi) == values
        and result.aqi_lag_1_3_6_12_24_48_72h.iloc[-1][0] == 50
    )
    means = [total / count for count, total in enumerate(accumulate(values), start=1)]
    assert list(result.aqi_rolling_3_6_24_48_72h.str[0]) == pytest.approx(
        means, abs=1e-9
    )
    assert collect_sorted_rows(
        state(spark, data_dir).selectExpr("size(value.groupState.writes) as kept")
    ) == [(2,)]


def test_batch_updates_state_only_for_its_day_and_inactive_cities_expire(
    spark, data_dir
):
    busy_writes = [
        write("Busy", step, 1.0, delay / 100)
        for step in range(200)
        for delay in range(30)
    ]
    write_input_table(
        data_dir,
        "live_readings",
        [*busy_writes, write("Silent", 5, 2.0), write("Other", 190, 3.0)],
        part=0,
    )
    stream_serving_loop(spark, data_dir, data_dir)
    state_df = state(spark, data_dir)
    assert collect_sorted_rows(state_df, "city", "day") == [
        *(("Busy", day) for day in range(5, 9)),
        ("Other", 7),
    ]
    assert state_df.where("city = 'Busy'").select("partition_id").distinct().count() > 1

    # The second write advances the watermark past a day whose state the first write has just read.
    write_input_table(
        data_dir,
        "live_readings",
        [write("Busy", 200, 4.0), write("New", 230, 5.0)],
        part=1,
    )
    latest = stream_serving_loop(spark, data_dir, data_dir).where("aqi = 4").first()
    assert latest.aqi_lag_1_3_6_12_24_48_72h == [1.0] * 7
    changes_df = state(spark, data_dir, readChangeFeed=True, changeStartBatchId=2)
    expected = [("Busy", 5, "delete"), ("Busy", 8, "update"), ("New", 9, "update")]
    assert collect_sorted_rows(changes_df, "city", "day", "change_type") == expected


def test_neighboring_days_are_queried_only_when_prior_state_may_exist(
    spark, data_dir, monkeypatch
):
    lookup_ranges = []
    original_messages = event_state._messages
    monkeypatch.setattr(
        event_state,
        "_messages",
        lambda *args: lookup_ranges.append(args[-1]) or original_messages(*args),
    )
    for part, steps in enumerate([(0, 24, 72), (48, 96)]):
        write_input_table(
            data_dir,
            "live_readings",
            [write("A", step, float(step)) for step in steps],
            part,
        )
        assert_same_rows(
            stream_serving_loop(spark, data_dir, data_dir),
            run_sql_definition("stream_serving_loop", data_dir),
        )
    assert lookup_ranges == [0, 3]

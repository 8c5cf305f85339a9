"""Tests for AQI rules, feature store tables, and serving with missing or corrupt models."""

from datetime import datetime, timedelta, timezone
from itertools import product

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hazecast.domain import MEASURES
from hazecast.errors import MissingInputError
from hazecast.functions import aqi
from hazecast.models.serving import DEFAULT_MEASURE_VALUES
from hazecast.models.stored import MAX_NODES_SETTING
from hazecast.plans import serving, store
from hazecast.plans.features import load_features
from hazecast.sources.warehouse import Warehouse
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    write_merged_history,
    read_records,
    collect_sorted_rows,
    setting,
)


def evaluate_columns(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def number(value: float | None):
    return lit(value).cast("double")


def test_band_upper_bounds_are_inclusive(spark):
    bands = [aqi.band(number(value)) for value in (50, 50.1, 150, 300, 301, None)]
    assert evaluate_columns(spark, *bands) == [
        "Good",
        "Moderate",
        "Unhealthy for Sensitive",
        "Very Unhealthy",
        "Hazardous",
        "Unknown",
    ]
    assert evaluate_columns(spark, *map(aqi.band_colour, bands)) == [
        "green",
        "yellow",
        "orange",
        "purple",
        "maroon",
        "gray",
    ]
    advice = evaluate_columns(spark, *map(aqi.health_advice, bands))
    assert len(set(advice)) == 6 and advice[-1] == ""


def test_delta_is_clipped_per_horizon_and_rejected_if_implausible(spark):
    cases = [
        (100, 10, 1),
        (100, 20, 1),
        (100, 130, 1),
        (100, 131, 1),
        (20, -60, 24),
        (450, 120, 72),
        (100, 99, 3),
        (1, None, 1),
    ]
    forecasts = (
        aqi.guarded_forecast(number(current_aqi), number(delta), lit(horizon))
        for current_aqi, delta, horizon in cases
    )
    assert evaluate_columns(spark, *forecasts) == [
        110,
        115,
        115,
        None,
        0,
        500,
        180,
        None,
    ]


def test_alert_threshold_is_inclusive_only_for_forecasts(spark):
    cases = [(150, 0), (150.1, 0), (150, 1), (149.9, 1), (None, 1)]
    assert evaluate_columns(
        spark, *(aqi.is_alert(number(value), lit(h)) for value, h in cases)
    ) == [False, True, True, False, False]


def test_historical_features_are_selected_by_feature_view(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    requests_df = warehouse.read("feature_requests")
    features_df = load_features(warehouse)
    selected_df = store.get_historical_features(
        requests_df,
        features_df,
        ["time_features:hour", "weather_lag_features:humidity_change_6h"],
    )
    assert selected_df.dtypes[3:6] == [
        ("feature_ts", "timestamp_ntz"),
        ("hour", "int"),
        ("humidity_change_6h", "float"),
    ]
    with pytest.raises(MissingInputError, match="aqi_features:hour"):
        store.get_historical_features(requests_df, features_df, ["aqi_features:hour"])


def test_feature_store_setup_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    store.feature_store_setup(spark, odd_dir, tmp_path)
    first_run_df = warehouse.table("online_features").read()
    store.feature_store_setup(spark, odd_dir, tmp_path)
    assert_same_rows(warehouse.table("online_features").read(), first_run_df)
    views = warehouse.table("feature_views").read().collect()
    assert sorted(len(view.fields) for view in views) == [6, 7, 9, 14, 24, 36]
    assert {(view.entity, view.time_column, view.lifetime) for view in views} == {
        ("city", "ts", timedelta(hours=2))
    }


def test_materialize_upserts_only_cities_in_time_range(spark, odd_dir, tmp_path):
    initial_ts_by_city = dict(
        collect_sorted_rows(
            store.materialize_latest(spark, odd_dir, tmp_path), "city", "ts"
        )
    )
    end = datetime(2025, 2, 12, 9)
    assert collect_sorted_rows(
        store.materialize_latest(spark, odd_dir, tmp_path, end=end, range_hours=1),
        "city",
        "ts",
    ) == [("Long", end)]
    stored_df = Warehouse(spark, tmp_path).table("online_readings").read()
    assert dict(collect_sorted_rows(stored_df, "city", "ts")) == initial_ts_by_city | {
        "Long": end
    }


def test_published_features_match_training_features(spark, odd_dir, tmp_path):
    cells = run_sql_definition(
        "present_feature_cells", write_merged_history(odd_dir, tmp_path / "merged")
    ).to_pandas()
    latest = cells[cells.ts == cells.groupby("city").ts.transform("max")]
    expected = pa.table(
        {
            "city": latest.city,
            "field_name": latest.feature,
            "field_value": latest.value,
            "ts": latest.ts,
        }
    )
    published_df = store.publish_serving_features(spark, odd_dir, tmp_path)
    assert_same_rows(published_df.where("field_name != '_timestamp'"), expected)
    assert (
        published_df.where("field_name = '_timestamp'").count() == latest.city.nunique()
    )
    assert (
        store.online_lookup(spark, tmp_path)
        .where("city = 'Long' and source = 'online'")
        .count()
        == 96
    )


@pytest.mark.parametrize(
    "loader",
    [store.feature_store_setup, store.materialize_latest, store.online_snapshot],
)
def test_every_loader_populates_online_store(spark, tiny_dir, tmp_path, loader):
    loaded_cities = {row.city for row in loader(spark, tiny_dir, tmp_path).collect()}
    lookup_rows = (
        store.online_lookup(spark, tmp_path).where("feature = 'aqi'").collect()
    )
    assert {row.source for row in lookup_rows} == {"online"} and {
        row.city for row in lookup_rows
    } <= loaded_cities


def test_materialize_updates_measures_without_causing_cold_starts(
    spark, small_dir, tmp_path
):
    for name in ("locations", "readings", "live_readings", "online_fields"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")

    def get_fields_and_warm_cities() -> tuple[dict, list]:
        fields = {
            row[:2]: row.field_value
            for row in Warehouse(spark, tmp_path).read("online_fields").collect()
        }
        return fields, collect_sorted_rows(
            store.online_health(spark, tmp_path).where("not is_cold_start"), "city"
        )

    before, warm_before = get_fields_and_warm_cities()
    materialized_rows = store.materialize_latest(spark, tmp_path, tmp_path).collect()
    after, warm_after = get_fields_and_warm_cities()
    assert set(warm_before) <= set(warm_after) and len(warm_before) > 50
    assert {name for (_, name), _ in before.items() ^ after.items()} <= {
        *MEASURES,
        "_timestamp",
    }
    updated_rows = [
        row
        for row in materialized_rows
        if after[row.city, "_timestamp"] != before.get((row.city, "_timestamp"))
    ]
    assert len(updated_rows) > 50
    for row, name in product(updated_rows, MEASURES):
        assert row[name] == (
            float(after[row.city, name]) if (row.city, name) in after else None
        )


def test_publish_overwrites_entire_record_unless_stored_record_is_newer(
    spark, odd_dir, tmp_path
):
    write_input_table(tmp_path, "readings", read_records(odd_dir, "readings"))
    ts_by_city = {"Long": "1.0", "Gappy": "4102444800.0"}
    fields = [
        (city, *field)
        for city in ts_by_city
        for field in (("_timestamp", ts_by_city[city]), ("left over", "1.0"))
    ]
    write_input_table(
        tmp_path,
        "online_fields",
        (dict(zip(("city", "field_name", "field_value"), row)) for row in fields),
    )
    store.publish_serving_features(spark, tmp_path, tmp_path)
    stored_df = Warehouse(spark, tmp_path).read("online_fields")
    assert collect_sorted_rows(stored_df.where("city = 'Gappy'")) == fields[2:]
    assert collect_sorted_rows(
        stored_df.where("city = 'Long'"), "field_name"
    ) == sorted(zip([*slow.FEATURES, "_timestamp"]))


def test_serves_champion_per_horizon_regardless_of_model_family(
    spark, odd_dir, tmp_path
):
    def fill_defaults(row: pd.Series) -> pd.Series:
        """Fill null features with defaults. After gap filling, a feature is null only if its measure is null."""
        defaults = {
            name: DEFAULT_MEASURE_VALUES.get(name.partition("_lag_")[0], 0.0)
            for name in slow.FEATURES
        }
        return row.where(row.notna(), pd.Series(defaults))

    def predict_from_window(steps: list[pd.Series], horizon: int) -> float | None:
        model = read_records(odd_dir, "sequence_artifacts")[0]
        scaling = {entry["feature"]: entry for entry in model["scaling"]}
        delta = next(
            entry["intercept"]
            for entry in model["intercepts"]
            if entry["horizon_h"] == horizon
        )
        for term in (
            term
            for term in model["terms"]
            if term["horizon_h"] == horizon and len(steps) == 24
        ):
            value = steps[term["step"] - 1][term["feature"]]
            scale = scaling[term["feature"]]
            delta += term["weight"] * (value - scale["center"]) / scale["spread"]
        return delta if len(steps) == 24 else None

    expected = []
    ridge = slow.artifacts(odd_dir)["ridge_6h/3"] | {"run_id": "ridge_1h/2"}
    for city, rows in slow.feature_rows(
        write_merged_history(odd_dir, tmp_path / "merged")
    ).groupby("city"):
        steps = [fill_defaults(row) for _, row in rows.tail(24).iterrows()]
        predictions = {
            1: ("ridge_1h", 2, slow.compute_coalition_value(ridge, steps[-1])),
            6: ("boost_6h", 1, None),
        }
        predictions |= {
            horizon: ("sequence_multihorizon", 2, predict_from_window(steps, horizon))
            for horizon in (12, 24)
        }
        expected += [
            (city, horizon, steps[-1].ts, *prediction)
            for horizon, prediction in predictions.items()
        ]

    for name in (
        "readings",
        "live_readings",
        "metric_files",
        "model_versions",
        "sequence_artifacts",
    ):
        write_input_table(tmp_path, name, read_records(odd_dir, name))
    write_input_table(tmp_path, "model_artifacts", [ridge])
    columns = [
        "city",
        "horizon_h",
        "ts",
        "model_name",
        "model_version",
        "predicted_delta",
    ]
    forecasts_df = serving.serve_any_champion(spark, tmp_path).select(columns)
    assert_same_rows(
        forecasts_df, pa.Table.from_pandas(pd.DataFrame(expected, columns=columns))
    )


def test_oversized_model_affects_only_its_own_horizon(spark, odd_dir, caplog):
    with setting(spark, MAX_NODES_SETTING, 2):
        forecasts_df = serving.serve_forecasts(spark, odd_dir)
    assert collect_sorted_rows(
        forecasts_df.where("predicted_delta is not null").select("horizon_h").distinct()
    ) == [(6,)]
    assert "forest_1h version 2 is not loaded" in caplog.text


def test_online_lookup_can_fall_back_for_expired_records(spark, odd_dir):
    def get_online_cities(as_of: datetime) -> list[tuple]:
        lookup_df = store.online_lookup(spark, odd_dir, clock=as_of, expire=True)
        return collect_sorted_rows(
            lookup_df.where("source = 'online'").select("city").distinct()
        )

    assert get_online_cities(datetime(2025, 2, 16, 21)) == [("Gappy",), ("Silent",)]
    assert get_online_cities(datetime(2025, 2, 16, 21, 0, 1)) == [("Silent",)]


def test_corrupt_model_affects_only_its_own_horizon(spark, odd_dir, tmp_path, caplog):
    for name in ("online_fields", "model_versions"):
        write_input_table(tmp_path, name, read_records(odd_dir, name))
    # Deliberately corrupt one model by dropping half of its tree nodes.
    artifacts = read_records(odd_dir, "model_artifacts")
    write_input_table(
        tmp_path,
        "model_artifacts",
        [artifacts[0] | {"nodes": artifacts[0]["nodes"][::2]}, *artifacts[1:]],
    )
    forecasts_df = serving.serve_forecasts(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(
        forecasts_df.where("predicted_delta is not null").select("horizon_h").distinct()
    ) == [(6,), (24,)]
    assert collect_sorted_rows(
        forecasts_df.where("horizon_h = 1").select("band").distinct()
    ) == [("Unknown",)]
    assert "forest_1h version 2 is broken" in caplog.text


def test_as_of_time_is_converted_to_utc(spark, odd_dir):
    as_of = datetime(2025, 7, 1, 9, tzinfo=timezone(timedelta(hours=5)))
    timeline_df = serving.forecast_timeline(spark, odd_dir, clock=as_of).where(
        "city = 'Gappy' and horizon_h = 6"
    )
    assert collect_sorted_rows(timeline_df, "valid_at") == [(datetime(2025, 7, 1, 10),)]

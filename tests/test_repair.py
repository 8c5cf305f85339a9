"""Tests for gap filling and window features against hand-computed values."""

import pytest

from hazecast.domain import MODEL_MEASURES
from hazecast.errors import MissingInputError
from hazecast.feature_sets import (
    DAILY,
    HOURLY,
    LIVE,
    RECURSIVE_FEATURES,
    FeatureGroup,
    FeatureSet,
)
from hazecast.operators import repair
from hazecast.operators.dedup import get_latest_writes
from hazecast.operators.examples import feature_columns
from hazecast.operators.features import add_features, add_live_features
from hazecast.plans import datasets, features
from hazecast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_input_table, hour, collect_sorted_rows

AQI = ["aqi"]


def series(spark, aqi_by_hour: dict[float, float | None]):
    rows = [
        ("A", hour(step), None if value is None else float(value))
        for step, value in aqi_by_hour.items()
    ]
    return spark.createDataFrame(
        rows, "city string, ts timestamp_ntz, aqi double"
    ).coalesce(1)


def collect_in_time_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "ts", column)]


def test_feature_sets_have_expected_sizes():
    assert [len(feature_set.features) for feature_set in (HOURLY, LIVE, DAILY)] + [
        len(RECURSIVE_FEATURES)
    ] == [96, 115, 18, 33]


def test_median_is_computed_after_forward_fill(spark):
    readings_df = series(
        spark, {0: 10} | {9 + step: 20 + 10 * step for step in range(7)}
    )
    repaired_df = repair.flag_gaps(repair.hourly_grid(readings_df, measures=AQI), AQI)
    repaired_df = repair.median_fill(repair.forward_fill(repaired_df, AQI), AQI)
    assert collect_in_time_order(repaired_df, "aqi") == [10] * 7 + [
        15,
        15,
        20,
        30,
        40,
        50,
        60,
        70,
        80,
    ]
    assert collect_in_time_order(repaired_df, "is_imputed") == [0] + [1] * 8 + [0] * 7
    assert collect_in_time_order(repaired_df, "is_long_gap") == [1] * 9 + [0] * 7


def test_six_hour_gap_is_not_flagged_as_long(spark):
    grid_df = repair.flag_gaps(
        repair.hourly_grid(series(spark, {0: 1, 7: 2}), measures=AQI), AQI
    )
    assert collect_in_time_order(grid_df, "is_long_gap") == [0] * 8
    assert collect_in_time_order(repair.forward_fill(grid_df, AQI), "aqi") == [
        1
    ] * 7 + [2]


def test_forward_fill_without_limit_fills_long_gaps(spark):
    grid_df = repair.hourly_grid(series(spark, {0: None, 1: 5, 20: 6}), measures=AQI)
    assert collect_in_time_order(
        repair.forward_fill(grid_df, AQI, limit=None), "aqi"
    ) == [None] + [5] * 19 + [6]


def test_hourly_grid_starts_at_first_timestamp_in_window(spark):
    readings_df = series(spark, {0: 1, 1.5: 2, 2: 3, 2.5: 4, 25: 5})
    grid_df = repair.hourly_grid(readings_df, window_days=1, measures=AQI)
    assert collect_in_time_order(grid_df, "aqi") == [2, 4] + [None] * 22
    assert repair.hourly_grid(readings_df, window_days=0, measures=AQI).count() == 26


def test_computes_labels_and_strict_and_partial_rolling_means(spark):
    readings_df = series(spark, {0: 3, 1: 6, 2: 9, 3: None})
    rolling_groups = (FeatureGroup("aqi", "rolling", (3,)),)
    strict_df = add_features(
        readings_df, FeatureSet(("aqi",), (), rolling_groups, horizons=(1,))
    )
    assert collect_in_time_order(strict_df, "aqi_rolling_3h") == [None, None, 6, None]
    assert (
        collect_in_time_order(strict_df, "aqi_t_plus_1h"),
        collect_in_time_order(strict_df, "aqi_delta_1h"),
    ) == ([6, 9, None, None], [3, 3, None, None])
    partial_df = add_features(
        readings_df, FeatureSet(("aqi",), (), rolling_groups, partial_windows=True)
    )
    assert collect_in_time_order(partial_df, "aqi_rolling_3h") == [None, 4.5, 6, 7.5]


@pytest.mark.parametrize("block_rows", [10, 100])
def test_live_features_are_independent_of_block_size(spark, odd_dir, block_rows):
    readings_df = get_latest_writes(Warehouse(spark, odd_dir).read("live_readings"))
    assert_same_rows(
        add_live_features(readings_df, block_rows),
        add_live_features(readings_df),
        tolerance=0,
    )


def test_90_day_window_yields_2089_rows_and_drops_all_null_features(
    spark, tmp_path, caplog
):
    values = dict.fromkeys(set(MODEL_MEASURES) - {"so2"}, 1.0)
    write_input_table(
        tmp_path,
        "readings",
        (
            {"reading_id": step, "city": "A", "ts": hour(step), **values}
            for step in range(2400)
        ),
    )
    packed_df = features.batch_features(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(
        packed_df.selectExpr(
            "count(*)", "count(so2)", "max(size(pollutant_lag_1_3_6_24h))"
        )
    ) == [(2089, 0, 24)]
    written_cols = feature_columns(Warehouse(spark, tmp_path).table("features").read())
    assert written_cols == [
        name for name in HOURLY.features if not name.startswith("so2")
    ]
    assert "Left out 5 features" in caplog.text

    assert all(
        "/features/" in file
        for file in features.load_features(Warehouse(spark, tmp_path)).inputFiles()
    )
    split_counts_df = datasets.split_summary(spark, tmp_path).filter("horizon_h = 24")
    assert collect_sorted_rows(split_counts_df, "data_split", "n", "n_complete") == [
        ("test", 209 - 24, 0),
        ("train", 1671, 0),
        ("val", 209, 0),
    ]
    folds_df = datasets.walk_forward_folds(spark, tmp_path).filter("fold in (0, 5)")
    expected = [
        (0, "test", 201),
        (0, "train", 1634),
        (0, "val", 182),
        (5, "train", 1510),
        (5, "val", 302),
    ]
    assert collect_sorted_rows(folds_df, "fold", "data_split", "n_rows") == expected


def test_stale_features_are_recomputed_when_readings_change(spark, tmp_path, caplog):
    for part, city in enumerate("AB"):
        write_input_table(
            tmp_path,
            "readings",
            ({"reading_id": n, "city": city, "ts": hour(n)} for n in range(200)),
            part,
        )
        if city == "A":
            features.batch_features(spark, tmp_path, tmp_path, window_days=4)
    city_counts_df = (
        features.load_features(Warehouse(spark, tmp_path)).groupBy("city").count()
    )
    assert collect_sorted_rows(city_counts_df) == [("A", 25), ("B", 25)]
    assert "have changed since batch_features ran" in caplog.text


def test_training_examples_require_feature_table_with_labels(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no feature table"):
        datasets.training_examples(spark, tmp_path)
    Warehouse(spark, tmp_path).table("features").overwrite(series(spark, {0: 1}))
    with pytest.raises(MissingInputError, match="lacks the columns aqi_t_plus_1h"):
        datasets.training_examples(spark, tmp_path)

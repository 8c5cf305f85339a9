"""Tests that partitioning a series into time blocks gives the same results as processing it whole."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from hazecast.domain import MODEL_MEASURES, WEATHER
from hazecast.feature_sets import HOURLY
from hazecast.operators import (
    asof,
    correlation,
    examples,
    features,
    long_series,
    repair,
)
from hazecast.operators.scans import RunningAggregate, scan
from hazecast.plans import datasets, explore, store
from hazecast.plans.features import batch_features, load_features
from hazecast.runtime import materialize
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    read_records,
)


@pytest.fixture(scope="module")
def split_rows(spark, odd_dir):
    return materialize(datasets.load_split_features(Warehouse(spark, odd_dir)))


@pytest.fixture(scope="module")
def grid(spark, odd_dir):
    return materialize(
        load_features(Warehouse(spark, odd_dir)).select("city", "ts", "aqi", *WEATHER)
    )


@pytest.fixture(scope="module")
def whole_history_dir(spark, odd_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("whole_history"))
    for name in ("readings", "feature_requests"):
        write_input_table(data_dir, name, read_records(odd_dir, name))
    batch_features(spark, data_dir, data_dir, window_days=0)
    return data_dir


def has_unbucketed_city_window(df):
    """Check for a time-ordered window partitioned only by city, ignoring (city, block) structs aliased as `city`."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(city#" in plan
    partition_keys = re.findall(
        r"windowspecdefinition\((city#\d+), (?:ts|_hour|_at)#", plan
    )
    return bool(
        set(partition_keys) - set(re.findall(r"block, block#\w+\) AS (city#\d+)", plan))
    )


def test_scan_matches_window_over_full_series(spark):
    df = spark.range(-200, 400).selectExpr(
        "id % 3 as key", "id", "if(hash(id) % 4 = 0, hash(id, 1) % 50, null) as v"
    )
    window_frames = {
        "so far": "unbounded preceding and current row",
        "ahead": "1 following and unbounded following",
        "all": "unbounded preceding and unbounded following",
    }
    aggregates = {
        f"{agg}_{frame[:2]}": RunningAggregate(agg, "v", frame)
        for agg in ("sum", "min", "max")
        for frame in window_frames
    }
    window_exprs = (
        f"{agg}(v) over (partition by key order by id rows between {window_frames[frame]}) as {name}"
        for name, (agg, _, frame) in aggregates.items()
    )
    scanned_df = scan(
        df.withColumn("block", expr("floor(id / 17)")),
        ["key"],
        "block",
        "id",
        aggregates,
    )
    assert_same_rows(scanned_df.drop("block"), df.selectExpr("*", *window_exprs))


def test_features_match_with_blocks_shorter_than_gaps_and_lags(spark, odd_dir):
    readings_df = Warehouse(spark, odd_dir).read("readings")
    block = timedelta(hours=5)
    repaired_df = repair.clip_negative_gases(
        long_series.fill_gaps(readings_df, 0, block)
    )
    blockwise_df = long_series.chronological_split(
        long_series.hourly_features(repaired_df, 10 * block), block
    )
    assert_same_rows(
        blockwise_df,
        examples.chronological_split(
            features.hourly_features(repair.repair(readings_df, 0))
        ),
    )


def test_unlimited_forward_fill_spans_empty_blocks(spark, odd_dir):
    readings_df = Warehouse(spark, odd_dir).read("readings")
    filled_df = long_series.flag_gaps_and_forward_fill(
        long_series.hourly_grid(readings_df, 30, timedelta(hours=2)), limit=None
    )
    expected_df = repair.forward_fill(repair.hourly_grid(readings_df, 30), limit=None)
    assert_same_rows(filled_df.select(expected_df.columns), expected_df)


def test_blockwise_repair_counts_match_full_series(spark, odd_dir):
    readings_df = Warehouse(spark, odd_dir).read("readings")
    blockwise_df = long_series.repair_account(
        long_series.hourly_grid(readings_df, 0, timedelta(hours=5))
    )
    assert_same_rows(
        blockwise_df, repair.repair_account(repair.hourly_grid(readings_df, 0))
    )


def test_median_fills_count_as_clipped_only_when_median_is_negative(spark):
    values_df = spark.range(3000).selectExpr(
        "string(id div 5) as city", "double(nullif(hash(id) % 4, 2)) as no2"
    )
    flagged_df = values_df.selectExpr(
        "*", "no2 is not null as no2_observed", "0 as is_imputed", "0 as is_long_gap"
    )
    expected_df = (
        repair.median_fill(values_df, ["no2"])
        .groupBy("city")
        .agg(expr("count_if(no2 < 0) as n_clipped"))
    )
    assert_same_rows(
        repair.count_repairs(flagged_df, ["no2"]).select("city", "n_clipped"),
        expected_df,
    )


def test_folds_weights_and_windows_match_with_blocks_shorter_than_window(split_rows):
    block = timedelta(hours=17)
    weighted_df = long_series.add_recency_weights(split_rows, 0.3, block)
    assert_same_rows(weighted_df, examples.add_recency_weights(split_rows, 0.3))
    labelled_df = examples.filter_fully_labelled(split_rows.drop("data_split"))
    folds_df = examples.walk_forward_split(labelled_df)
    assert_same_rows(long_series.walk_forward_split(labelled_df, block=block), folds_df)
    windows_df = examples.sliding_windows(folds_df).withColumn(
        "steps", xxhash64("steps")
    )
    assert not windows_df.isEmpty()
    assert_same_rows(
        long_series.sliding_windows(folds_df, block=block).withColumn(
            "steps", xxhash64("steps")
        ),
        windows_df,
    )


def test_blockwise_split_labelled_matches_full_series(split_rows):
    masked_label_exprs = (
        f"if(hash(ts, {index}) % 3 = 0, null, {label}) as {label}"
        for index, label in enumerate(HOURLY.labels)
    )
    df = split_rows.selectExpr("city", "ts", *masked_label_exprs)
    assert_same_rows(
        long_series.split_labelled(df, block=timedelta(hours=17)),
        examples.split_labelled(df),
    )


def test_correlation_lags_span_multiple_blocks(spark, odd_dir, grid):
    readings_df = Warehouse(spark, odd_dir).read("readings")
    block = timedelta(hours=17)
    assert_same_rows(
        correlation.autocorrelations(grid, block=block),
        run_sql_definition("autocorrelation", odd_dir),
    )
    assert_same_rows(
        correlation.fit_trend_lines(readings_df, grid, block),
        run_sql_definition("trend_fit", odd_dir),
    )
    assert has_unbucketed_city_window(correlation.autocorrelations(grid))
    assert not has_unbucketed_city_window(
        correlation.autocorrelations(grid, block=block)
    )


@pytest.mark.parametrize("lifetime_hours", [0, 2, 4.5])
def test_point_in_time_join_uses_latest_feature_row_across_blocks(grid, lifetime_hours):
    requests_df = grid.selectExpr(
        "city", "explode(array(ts, ts + interval 25 minute)) as ts"
    )
    join_args = (
        requests_df,
        grid.where("hash(ts) % 3 = 0"),
        timedelta(hours=lifetime_hours),
        "feature_ts",
    )
    assert_same_rows(
        asof.point_in_time(*join_args, block=timedelta(hours=3)),
        asof.point_in_time(*join_args),
    )


def test_asof_join_finds_latest_weather_across_empty_blocks(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    join_args = warehouse.read("feature_requests").distinct(), warehouse.read(
        "readings"
    )
    joined_df = asof.asof_join_by_hour(
        *join_args, WEATHER, "weather_ts", ["reading_id"], block=timedelta(hours=2)
    )
    assert_same_rows(joined_df, run_sql_definition("asof_weather", odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        *(
            datasets.split_summary,
            datasets.recency_weights,
            datasets.walk_forward_folds,
        ),
        *(
            explore.autocorrelation,
            explore.trend_fit,
            store.point_in_time_join,
            store.asof_weather,
        ),
    ],
)
def test_jobs_on_stored_full_history_avoid_unbucketed_city_windows(
    spark, whole_history_dir, job
):
    result_df = job(spark, whole_history_dir)
    assert not has_unbucketed_city_window(result_df)
    assert not result_df.isEmpty()


def test_million_hour_city_series_is_distributed_across_partitions(spark):
    timestamps_df = spark.range(0, 1_000_001, 10_000).selectExpr(
        "'A' as city", "timestamp_ntz'1910-01-01' + id * interval 1 hour as ts", "id"
    )
    readings_df = timestamps_df.withColumns(
        dict.fromkeys(MODEL_MEASURES, col("id").cast("double"))
    )
    filled_df = long_series.flag_gaps_and_forward_fill(
        long_series.hourly_grid(readings_df)
    )
    step = "((ts - timestamp_ntz'1910-01-01') div interval 1 hour)"
    expected_aqi = f"if({step} % 10000 <= 6, {step} div 10000 * 10000, null)"
    expected_gap = f"if({step} < 1e6, 9999, 0)"
    matches_expected = f"aqi <=> {expected_aqi} and gap_hours = {expected_gap}"
    partition_counts = (
        filled_df.groupBy(spark_partition_id())
        .agg(expr(f"count_if({matches_expected}) as n"))
        .toPandas()
        .n
    )
    assert partition_counts.sum() == 1_000_001 and partition_counts.max() < 400_000

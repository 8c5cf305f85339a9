"""Tests for approximate statistics, sampling, the exploration job and job reports."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from hazecast.errors import MissingInputError
from hazecast.operators.describe import sample_per_city
from hazecast.operators.examples import chronological_split
from hazecast.operators.statistics import exact_quantiles
from hazecast.plans import evaluation, explore, features, quality
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    hour,
    read_records,
    collect_sorted_rows,
)


def group_readings_by_month(data_dir: str):
    readings = run_sql_definition("clean_readings", data_dir).to_pandas()
    return readings.groupby(readings.ts.dt.to_period("M").dt.start_time.dt.date)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    by_month = group_readings_by_month(data_dir)
    profile = quality.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 17 * by_month.ngroups
    for row in profile:
        column = by_month.get_group(row.month_start)[row.column_name]
        assert (row.n_rows, row.n_null) == (len(column), column.isna().sum())
        assert abs(row.approx_distinct - column.nunique()) <= max(
            0.05 * column.nunique(), min(2, column.nunique())
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    by_month = group_readings_by_month(data_dir)
    summary = quality.approx_measure_quantiles(spark, data_dir).collect()
    assert len(summary) == 14 * by_month.ngroups
    for row in summary:
        values = np.sort(by_month.get_group(row.month_start)[row.measure].dropna())
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            *(values[[0, -1]] if len(values) else [None, None]),
        )
        for q, estimate in ((0.5, row.p50), (0.95, row.p95)) if row.n else ():
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - q * row.n).min()
                <= 0.001 * row.n + 1
            )


def test_dataset_overview_reports_table_statistics(spark, odd_dir):
    records = read_records(odd_dir, "live_readings")
    timestamps = [row["ts"] for row in records]
    size_bytes = (Path(odd_dir) / "live_readings.parquet").stat().st_size
    overview_df = quality.dataset_overview(spark, odd_dir, table="live_readings")
    assert collect_sorted_rows(overview_df) == [
        (len(records), 18, 6, min(timestamps), max(timestamps), size_bytes)
    ]


def test_exact_quantiles_match_numpy_across_signs_scales_and_ties(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500),
        "narrow": 1000 + rng.uniform(size=301) * 1e-6,
        "tied": rng.integers(-2, 3, 200).astype(float),
        "pair": np.array([-1e-320, 7.0]),
        "single": np.array([-0.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [("empty", None)]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    result = exact_quantiles(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        probabilities,
    ).collect()
    assert len(result) == len(groups)
    for name, *quantiles in result:
        np.testing.assert_allclose(
            quantiles,
            np.quantile(groups[name], list(probabilities.values())),
            rtol=1e-12,
        )


def test_sample_is_independent_of_row_order_and_other_cities(spark, odd_dir, tmp_path):
    readings = read_records(odd_dir, "readings")
    sample_df = explore.sample_rows(spark, odd_dir)
    city_counts = Counter(row["city"] for row in readings)
    assert collect_sorted_rows(sample_df, "city", "sample_no") == sorted(
        (c, n + 1) for c in city_counts for n in range(min(5, city_counts[c]))
    )
    assert sample_df.select("reading_id").distinct().count() == sample_df.count()
    write_input_table(
        tmp_path,
        "readings",
        [row for row in reversed(readings) if row["city"] == "Gappy"],
    )
    assert collect_sorted_rows(
        explore.sample_rows(spark, tmp_path)
    ) == collect_sorted_rows(sample_df.where("city = 'Gappy'"))
    assert collect_sorted_rows(
        explore.sample_rows(spark, tmp_path, seed=1)
    ) != collect_sorted_rows(sample_df.where("city = 'Gappy'"))


def test_sampling_is_uniform(spark):
    df = spark.range(40_000).selectExpr("id div 10 as city", "id % 10 as place", "id")
    sample_counts = [
        count
        for _, count in sample_per_city(df, ["id"], count=3)
        .groupBy("place")
        .count()
        .collect()
    ]
    np.testing.assert_allclose(sample_counts, [1200] * 10, rtol=0.1)


def test_explore_report_sections_match_standalone_reports(spark, odd_dir, tmp_path):
    explore.explore_report(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    for name in (
        "column_profile",
        "time_coverage",
        "aqi_distribution",
        "measure_summary",
        "edge_rows",
        "worst_hours",
    ):
        assert_same_rows(
            warehouse.table(f"explore/{name}").read(), run_sql_definition(name, odd_dir)
        )
    assert not warehouse.has("explore/label_summary")


def test_explore_report_adds_label_statistics_for_feature_table(
    spark, odd_dir, tmp_path
):
    features.batch_features(spark, odd_dir, tmp_path)
    explore.explore_report(spark, tmp_path, tmp_path, table="features")
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        warehouse.table("explore/label_summary").read(),
        run_sql_definition("label_summary", odd_dir),
    )
    assert_same_rows(
        warehouse.table("explore/aqi_correlations").read(),
        run_sql_definition("top_correlations", odd_dir),
    )


def test_explore_report_skips_sections_with_missing_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table 'live'"):
        explore.explore_report(spark, tmp_path, table="live")
    df = spark.createDataFrame(
        [("A", hour(0), None), ("A", hour(1), 3.0)],
        "city string, ts timestamp_ntz, humidity double",
    )
    Warehouse(spark, tmp_path).table("live").overwrite(df)
    overview_df = explore.explore_report(spark, tmp_path, tmp_path, table="live")
    assert collect_sorted_rows(overview_df) == [
        ("A", 2, 2, hour(0), hour(1), 1, *[None] * 6)
    ]
    assert Warehouse(spark, tmp_path).has("explore/measure_summary")
    assert not Warehouse(spark, tmp_path).has("explore/aqi_distribution")


def test_model_family_summaries_round_trip_and_stay_in_output_dir(
    spark, odd_dir, tmp_path
):
    summary_df = evaluation.metrics_summary(spark, odd_dir, tmp_path)
    report_df = (
        Warehouse(spark, tmp_path).report("ridge_summary").read(summary_df.schema)
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        summary_df.where("model_family = 'ridge'")
    )
    assert len(list((tmp_path / "reports").iterdir())) == 4


def test_errors_by_band_report_is_rounded_to_two_decimals(spark, odd_dir, tmp_path):
    errors_df = evaluation.metrics_by_category(spark, odd_dir, tmp_path)
    report_df = (
        Warehouse(spark, tmp_path).report("errors_by_band").read(errors_df.schema)
    )
    assert_same_rows(report_df, errors_df, tolerance=0.005)
    assert all(row.rmse == round(row.rmse, 2) for row in report_df.collect())

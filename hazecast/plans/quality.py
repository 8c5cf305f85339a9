"""Data quality reports on completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazecast.feature_sets import HOURLY, LIVE
from hazecast.functions.times import hours_interval, timestamp_literal
from hazecast.operators import quality
from hazecast.plans.features import load_features, load_live_features
from hazecast.runtime import run_concurrently
from hazecast.sources.warehouse import Warehouse


def dataset_overview(
    spark: SparkSession, data_dir: str, *, table: str = "readings"
) -> DataFrame:
    """Summarize a history, live or feature table in one row: row, column and city counts, time range and size on disk."""
    data = Warehouse(spark, data_dir)
    return quality.summarize_table(data.read_as_stored(table)).withColumn(
        "n_bytes", lit(data.size(table)).cast("bigint")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the history: data type, null count and exact distinct count."""
    return quality.profile_columns(Warehouse(spark, data_dir).read("readings"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large history cheaply by month, with exact null counts and approximate distinct counts."""
    return quality.sketch_columns_by_month(Warehouse(spark, data_dir).read("readings"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and 95th percentile of every measure across all cities."""
    return quality.sketch_quantiles_by_month(
        Warehouse(spark, data_dir).read("readings")
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time coverage of each city's history: duplicates, gaps and missing hours."""
    return quality.summarize_time_coverage(Warehouse(spark, data_dir).read("readings"))


def gap_list(
    spark: SparkSession, data_dir: str, *, longer_than_hours: float = 2.0
) -> DataFrame:
    """List the gaps between consecutive readings that exceed `longer_than_hours`."""
    return quality.find_gaps(
        Warehouse(spark, data_dir).read("readings"), longer_than_hours
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of populated training and live features and their null rates, per city and weather measure."""
    data = Warehouse(spark, data_dir)
    batch_coverage = quality.weather_coverage(load_features(data), HOURLY.features)
    live_coverage = quality.weather_coverage(load_live_features(data), LIVE.features)
    return batch_coverage.selectExpr("'batch' as feature_set", "*").union(
        live_coverage.selectExpr("'live' as feature_set", "*")
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between training and serving features for the same city and hour."""
    data = Warehouse(spark, data_dir)
    live_features, (min_live_ts,) = run_concurrently(
        spark,
        [
            lambda: load_live_features(data),
            data.read("live_readings").agg(F.min("ts")).first,
        ],
    )
    overlap_filter = (
        col("ts") >= timestamp_literal(min_live_ts) - hours_interval(HOURLY.lookback)
        if min_live_ts
        else lit(False)
    )
    return quality.serving_skew(
        load_features(data, lambda df: df.filter(overlap_filter)), live_features
    )

"""Data quality profiling: null rates, distinct counts, time coverage and training-serving skew."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    hour,
    isnull,
    lit,
    trunc,
    when,
)

from hazecast.domain import MEASURES, SERIES_KEY, WEATHER
from hazecast.feature_sets import HOURLY, LIVE
from hazecast.functions.names import quoted
from hazecast.functions.numbers import percent
from hazecast.functions.times import (
    hours_interval,
    hours_between,
    time_bucket_index,
    whole_hours_between,
)
from hazecast.operators.reshape import aggregate_each, slot_name
from hazecast.operators.statistics import melt_column_pairs
from hazecast.runtime import create_small_df

# Measures that a backfill needs to be useful, and the null percentage above which a measure is flagged.
KEY_MEASURES = ("aqi", "pm25", "temperature", "humidity", "precipitation", "wind_speed")
MAX_NULL_PCT = 30

# Standard errors: 0.8 percent of the count for HyperLogLog, and 0.015 percent of the rank for the KLL sketch.
_SKETCH_LOG_REGISTERS = 14
_QUANTILE_SKETCH_SIZE = 8192


def summarize_table(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column and city counts and its time range."""
    return df.agg(
        F.count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct("city").alias("n_cities"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and exact distinct count.

    Columns of the same type are unpivoted and counted together so that only narrow rows are shuffled. Multiple
    `count_distinct` calls in one aggregation would shuffle a full-width row for every cell.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)

    def count_values(names: list[str]) -> DataFrame:
        melted = df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, names))})) as (slot, value)"
        )
        column_counts = (
            melted.groupBy("slot", "value")
            .count()
            .groupBy("slot")
            .agg(
                F.sum("count").alias("n_rows"),
                expr("sum(if(value is null, count, 0)) as n_null"),
                F.count("value").alias("n_distinct"),
            )
        )
        return column_counts.withColumn("column_name", slot_name(names))

    records = ({"column_name": name, "data_type": dtype} for name, dtype in df.dtypes)
    column_types = create_small_df(
        df.sparkSession, records, "column_name string, data_type string"
    )
    counts = reduce(DataFrame.union, map(count_values, columns_by_type.values()))
    return (
        column_types.join(counts, "column_name", "left")
        .fillna(0)
        .withColumn("null_pct", percent(col("n_null"), col("n_rows")))
        .select(
            "column_name", "data_type", "n_rows", "n_null", "null_pct", "n_distinct"
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", trunc("ts", "month"))


def sketch_columns_by_month(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per month and column. Only sketches are shuffled."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, str]:
        column = quoted(name)
        # Adding zero normalizes -0.0 to 0.0. Hashing first lets the sketch handle any type, as well as empty strings.
        hash_sql = f"if({column} is null, null, xxhash64({column}{' + 0D' if dtypes[name] == 'double' else ''}))"
        distinct_sql = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_LOG_REGISTERS}))"
        )
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "approx_distinct": distinct_sql,
        }

    return aggregate_each(
        _with_month(df), ["month_start"], df.columns, "column_name", build_aggregates
    )


def sketch_quantiles_by_month(
    df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the exact count and range and the approximate median and 95th percentile per month and measure."""

    def build_aggregates(measure: str) -> dict[str, str]:
        sketch_sql = f"kll_sketch_agg_double({measure}, {_QUANTILE_SKETCH_SIZE})"
        return {
            "n": f"count({measure})",
            "min_value": f"min({measure})",
            "p50": f"if(count({measure}) > 0, kll_sketch_get_quantile_double({sketch_sql}, 0.5D), null)",
            "p95": f"if(count({measure}) > 0, kll_sketch_get_quantile_double({sketch_sql}, 0.95D), null)",
            "max_value": f"max({measure})",
        }

    return aggregate_each(
        _with_month(df), ["month_start"], measures, "measure", build_aggregates
    )


def null_rates(
    df: DataFrame, measures: Sequence[str] = KEY_MEASURES, max_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Compute the null percentage per city and measure, and flag those above `max_pct`."""
    counts = aggregate_each(
        df,
        ["city"],
        measures,
        "measure",
        lambda m: {"n_rows": "count(*)", "n_null": f"count_if({m} is null)"},
    )
    n_rows, n_null = col("n_rows"), col("n_null")
    return counts.withColumns(
        {
            "null_pct": percent(n_null, n_rows),
            "is_flagged": n_null * 100 > n_rows * max_pct,
        }
    )


def weather_coverage(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the features that have any data per city and weather measure, and compute their mean null percentage."""

    def build_aggregates(measure: str) -> dict[str, str]:
        counts = [f"count({name})" for name in features if name.startswith(measure)]
        n_features = " + ".join(f"int({count} > 0)" for count in counts)
        n_cells = f"({n_features}) * count(*)"
        null_pct = f"coalesce(try_divide(100D * ({n_cells} - ({' + '.join(counts)})), {n_cells}), 100)"
        return {"n_features": n_features, "null_pct": null_pct}

    return aggregate_each(df, ["city"], WEATHER, "measure", build_aggregates)


def _hourly_runs(readings: DataFrame, join_hours: bool) -> DataFrame:
    """Group each city's timestamps into runs of consecutive hours within a day, or one run each if not `join_hours`.

    Returns `first_ts`, `last_ts`, `n_times` and `n_rows` per run. Timestamps on the same day that are a whole number of
    hours apart are pre-aggregated into one hour bitmask before the shuffle. The row count of each bitmask is
    attributed entirely to its first run.
    """
    hour_masks = readings.groupBy(
        "city", (col("ts") - hours_interval(hour("ts"))).alias("hour_zero")
    ).agg(
        expr("bit_or(shiftleft(1, hour(ts))) as present"), F.count("*").alias("n_rows")
    )
    run_start_mask = "present & ~shiftleft(present, 1)" if join_hours else "present"
    shifted_mask = "shiftright(present, hour)"
    return (
        hour_masks.withColumn("hour", expr("explode(sequence(0, 23))"))
        .filter(f"bit_get({run_start_mask}, hour) = 1")
        .selectExpr(
            "city",
            (
                f"bit_count({shifted_mask} ^ ({shifted_mask} + 1)) - 1 as n_times"
                if join_hours
                else "1 as n_times"
            ),
            f"if(shiftleft({shifted_mask}, hour) = present, n_rows, 0) as n_rows",
            "hour_zero + hour * interval 1 hour as first_ts",
            "first_ts + (n_times - 1) * interval 1 hour as last_ts",
        )
    )


def _spans_with_gaps(readings: DataFrame, longer_than_hours: float) -> DataFrame:
    """Bucket each city's runs by start time, and return each bucket's counts, time range and any preceding long gap.

    A bucket is too short to contain a gap above the threshold, so only its first and last timestamps are needed to
    detect gaps. The window therefore processes one row per bucket, however many timestamps or duplicates it holds.
    """
    gap_threshold = timedelta(hours=longer_than_hours)
    preceding_window = (
        Window.partitionBy("city")
        .orderBy("first_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        _hourly_runs(readings, join_hours=longer_than_hours >= 1)
        .groupBy(
            "city",
            time_bucket_index(
                col("first_ts"), max(gap_threshold, timedelta.resolution)
            ),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_times").alias("n_times"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn("previous_ts", F.max("last_ts").over(preceding_window))
    )
    previous_ts = col("previous_ts")
    first_ts = col("first_ts")
    return spans.withColumn(
        "gap_hours",
        when(
            first_ts > previous_ts + lit(gap_threshold),
            hours_between(previous_ts, first_ts),
        ),
    )


def find_gaps(readings: DataFrame, longer_than_hours: float = 2.0) -> DataFrame:
    """Find the readings that are more than `longer_than_hours` after the previous reading for the same city."""
    gaps = _spans_with_gaps(readings, longer_than_hours).filter("gap_hours is not null")
    return gaps.selectExpr("city", "first_ts as ts", "previous_ts", "gap_hours")


def summarize_time_coverage(readings: DataFrame) -> DataFrame:
    """Summarize each city's time range, duplicates and gaps against an expected one row per hour."""
    expected_hours = whole_hours_between(F.min("first_ts"), F.max("last_ts")) + 1
    return (
        _spans_with_gaps(readings, longer_than_hours=1)
        .groupBy("city")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_rows").alias("n_rows"),
            expected_hours.alias("expected_hours"),
            percent(F.sum("n_rows"), expected_hours).alias("coverage_pct"),
            (F.sum("n_rows") - F.sum("n_times")).alias("n_duplicates"),
            F.count("gap_hours").alias("n_gaps"),
            F.max("gap_hours").alias("largest_gap_hours"),
            expr("coalesce(sum(gap_hours - 1), 0) as missing_hours"),
        )
    )


def serving_skew(
    training: DataFrame, live: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Report how often each training feature's live value is missing for the same city and hour, and how far it differs."""
    features = HOURLY.features
    live_values = live.selectExpr(
        *SERIES_KEY,
        *(
            f"{name if name in LIVE.features else 'double(null)'} as live_{name}"
            for name in features
        ),
    )
    pairs = melt_column_pairs(
        training.join(live_values, list(SERIES_KEY)),
        [],
        [(name, f"live_{name}") for name in features],
    )
    abs_diff = expr(f"if(abs(x - y) < {tolerance!r}, 0, abs(x - y))")
    skew_stats = (
        pairs.filter("x is not null")
        .groupBy("slot")
        .agg(
            F.count("*").alias("n_pairs"),
            count_if(isnull("y")).alias("n_missing"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )
    records = (
        {"slot": slot, "feature": name, "in_live": name in LIVE.features}
        for slot, name in enumerate(features)
    )
    all_features = create_small_df(
        training.sparkSession, records, "slot int, feature string, in_live boolean"
    )
    return (
        all_features.join(skew_stats, "slot", "left")
        .drop("slot")
        .fillna(0, ["n_pairs", "n_missing"])
    )

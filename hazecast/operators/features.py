"""Calendar features, lags, rolling means, differences and labels for the hourly, live and daily feature sets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, sequence

from hazecast.domain import AQI_AND_POLLUTANTS, GAP_FLAGS, SERIES_KEY
from hazecast.feature_sets import (
    DAILY,
    HOURLY,
    LIVE,
    RECURSIVE_LAGS,
    RECURSIVE_WINDOW_SIZES,
    FeatureSet,
)
from hazecast.functions.times import calendar_features, floor_day
from hazecast.operators.dedup import keep_last
from hazecast.operators.repair import BY_TIME
from hazecast.operators.time_cells import MAX_CELL_ROWS, with_time_cells


def _window_sql(
    kind: str, measure: str, step: int, window: str, allow_partial: bool
) -> str:
    frame = f"over ({window} rows {step - 1} preceding)"
    has_window = (
        f"row_number() over ({window}) > 1"
        if allow_partial
        else f"count({measure}) {frame} = {step}"
    )
    return {
        "lag": f"lag({measure}, {step}) over ({window})",
        "change": f"{measure} - lag({measure}, {step}) over ({window})",
        "rolling": f"if({has_window}, avg({measure}) {frame}, null)",
        "t_plus": f"lead({measure}, {step}) over ({window})",
        "delta": f"lead({measure}, {step}) over ({window}) - {measure}",
    }[kind]


def add_features(
    df: DataFrame, feature_set: FeatureSet, series_keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Add a feature set's calendar columns, history features and labels in one pass over each series.

    Offsets are in rows, which equal hours only on an hourly grid. Even with partial windows, the first row of a
    series has no history, so its rolling means are null. The caller is responsible for bounding series length.
    """
    window = f"partition by {', '.join(series_keys)} order by ts"
    window_exprs = [
        f"{_window_sql(group.kind, measure, step, window, feature_set.partial_windows)} as {name}"
        for group in (*feature_set.groups, *feature_set.label_groups)
        for name, (measure, step) in group.members.items()
    ]
    return df.withColumns(calendar_features("ts", feature_set.calendar)).selectExpr(
        "*", *window_exprs
    )


def hourly_features(repaired_df: DataFrame) -> DataFrame:
    """Build the hourly training table from repaired series. Each city's first 72 hours are used only as lookback."""
    numbered_df = repaired_df.selectExpr(
        "ts",
        "city",
        *HOURLY.measures,
        *GAP_FLAGS,
        f"row_number() over ({BY_TIME}) as row_no",
    )
    return (
        add_features(numbered_df, HOURLY)
        .filter(f"row_no > {HOURLY.lookback}")
        .drop("row_no")
    )


def daily_means(
    df: DataFrame, measures: Sequence[str] = AQI_AND_POLLUTANTS
) -> DataFrame:
    """Compute the row count `n_times` and each measure's mean per city and `reading_date`, including partial days."""
    return df.groupBy("city", col("ts").cast("date").alias("reading_date")).agg(
        count("*").alias("n_times"), *(expr(f"avg({m}) as {m}") for m in measures)
    )


def roll_up_daily(hourly_df: DataFrame) -> DataFrame:
    """Build the daily training table from the hourly one. Each city's first week is used only as lookback."""
    daily_df = daily_means(hourly_df).select(
        floor_day(col("reading_date")).alias("ts"), "city", *DAILY.measures
    )
    labels = [
        name
        for horizon in DAILY.horizons
        for name in (DAILY.actual(horizon), DAILY.delta(horizon))
    ]
    return (
        add_features(daily_df, DAILY)
        .dropna(subset=[name for group in DAILY.groups for name in group.members])
        .selectExpr("ts", "city", *DAILY.features, *labels)
    )


def split_into_blocks(readings: DataFrame, block_rows: int, lookback: int) -> DataFrame:
    """Partition each series into blocks of about `block_rows` consecutive rows, and never more than twice that.

    Each row is assigned an `own_block` and replicated to every `block` that needs it: its own, and any later block
    whose lookback includes it.
    """
    bucketed_df = with_time_cells(readings, timedelta(hours=1), block_rows)
    running_count = "sum(count) over (partition by city order by cell)"
    block_ranges = (
        bucketed_df.groupBy("city", "cell")
        .count()
        .selectExpr(
            "city",
            "cell",
            f"({running_count} - count) div {block_rows} as own_block",
            f"({running_count} + {lookback}) div {block_rows} as last_block",
        )
        .filter("last_block > 0")
    )
    # Repartition explicitly: existing partitioning by city would satisfy the window and leave each city in one task.
    return (
        bucketed_df.join(block_ranges, ["city", "cell"], "left")
        .fillna(0, ["own_block", "last_block"])
        .select(
            *readings.columns,
            "own_block",
            explode(sequence("own_block", "last_block")).alias("block"),
        )
        .repartition("city", "block")
    )


def add_live_features(
    readings: DataFrame, block_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Add the live features to `readings`, which are unique per city and timestamp and are not gridded.

    Without a grid, series length is unbounded, so it is checked first. If any series exceeds `block_rows`, features
    are computed in parallel over overlapping blocks. The result is the same either way.
    """
    if readings.groupBy("city").count().filter(col("count") > block_rows).isEmpty():
        return add_features(readings, LIVE)
    blocks_df = split_into_blocks(readings, block_rows, LIVE.lookback)
    return (
        add_features(blocks_df, LIVE, ("city", "block"))
        .filter("block = own_block")
        .drop("block", "own_block")
    )


def latest_live_features(readings: DataFrame) -> DataFrame:
    """Compute the live features for each city's latest reading, using only the rows within its lookback."""
    recent_df = keep_last(readings, ["city"], ["ts"], LIVE.lookback + 1)
    with_next_ts = recent_df.selectExpr("*", f"lead(ts) over ({BY_TIME}) as next_ts")
    return add_features(with_next_ts, LIVE).filter("next_ts is null").drop("next_ts")


def lag_window_features(repaired_df: DataFrame) -> DataFrame:
    """Build the recursive model's table: 24 AQI lags, short rolling means and standard deviations, and `next_delta`."""
    lagged_df = repaired_df.selectExpr(
        *SERIES_KEY,
        "aqi",
        *(
            f"lag(aqi, {lag}) over ({BY_TIME}) as {name}"
            for lag, name in enumerate(RECURSIVE_LAGS, start=1)
        ),
        *(
            f"{function}(aqi) over ({BY_TIME} rows between {span} preceding and 1 preceding) as aqi_roll_{name}_{span}"
            for name, function in (("mean", "avg"), ("std", "stddev_pop"))
            for span in RECURSIVE_WINDOW_SIZES
        ),
        f"lead(aqi) over ({BY_TIME}) - aqi as next_delta",
    )
    return lagged_df.dropna(subset=["aqi", RECURSIVE_LAGS[-1]])

"""Per-city correlations and trend lines. Each column pair uses only the rows where both values are non-null.

The optional `block` duration partitions a grid that is too long for one task per city. It does not affect results.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from hazecast.domain import AQI_AND_POLLUTANTS, WEATHER
from hazecast.functions.names import string_array_literal
from hazecast.functions.numbers import round_for_ranking
from hazecast.operators.dedup import top_n_per_group
from hazecast.operators.long_series import with_window_columns
from hazecast.operators.repair import BY_TIME
from hazecast.operators.reshape import slot_name
from hazecast.operators.statistics import melt_column_pairs, linear_regression_stats

AUTOCORRELATION_LAGS = (1, 2, 3, 6, 12, 24, 48, 72, 168)


def pairwise_correlations(
    df: DataFrame, measures: Sequence[str] = AQI_AND_POLLUTANTS
) -> DataFrame:
    """Return each city's correlation matrix in long format. One triangle is computed and then mirrored."""
    pairs = list(combinations_with_replacement(measures, 2))
    a, b = (slot_name(side) for side in zip(*pairs))
    symmetric_pairs = array_distinct(array(array(a, b), array(b, a)))
    return (
        linear_regression_stats(
            melt_column_pairs(df, ["city"], pairs), ["city", "slot"]
        )
        .withColumn("pair", explode(symmetric_pairs))
        .selectExpr(
            "city", "pair[0] as measure_a", "pair[1] as measure_b", "n_pairs", "r"
        )
    )


def regress_aqi_on_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Regress AQI on each column, returning the fitted line and correlation per city and `column_name`."""
    pairs = melt_column_pairs(df, ["city"], [(name, "aqi") for name in columns])
    return (
        linear_regression_stats(pairs, ["city", "slot"])
        .withColumn("column_name", slot_name(columns))
        .drop("slot")
    )


def top_aqi_correlations(
    df: DataFrame, columns: Sequence[str], count: int = 15
) -> DataFrame:
    """Return the `count` columns with the highest absolute correlation with AQI for each city."""
    corr_df = regress_aqi_on_columns(df, columns).filter("r is not null")
    order = [round_for_ranking(F.abs("r")).desc(), "column_name"]
    return top_n_per_group(corr_df, ["city"], order, count, "corr_rank").select(
        "city", "corr_rank", "column_name", "r"
    )


def _with_lagged_aqi(
    grid: DataFrame, lags: Mapping[str, int], block: timedelta | None
) -> DataFrame:
    lag_exprs = {
        name: f"lag(aqi, {lag}) over ({BY_TIME})" for name, lag in lags.items()
    }
    return with_window_columns(grid, lag_exprs, block, back=max(lags.values()))


def autocorrelations(
    grid: DataFrame,
    lags: Sequence[int] = AUTOCORRELATION_LAGS,
    block: timedelta | None = None,
) -> DataFrame:
    """Compute the autocorrelation of hourly AQI per city and lag, with a strength category."""
    lags_by_name = {str(lag): lag for lag in lags}
    return regress_aqi_on_columns(
        _with_lagged_aqi(grid, lags_by_name, block), list(lags_by_name)
    ).selectExpr(
        "city",
        "int(column_name) as lag_h",
        "n_pairs",
        "r",
        "case when r > 0.7 then 'Strong' when r > 0.4 then 'Moderate' else 'Weak' end as strength",
    )


def fit_trend_lines(
    readings: DataFrame, grid: DataFrame, block: timedelta | None = None
) -> DataFrame:
    """Fit per-city regressions of AQI on raw PM2.5, on each gridded weather measure and on its own 24-hour lag."""
    grid_cols = (*WEATHER, "aqi_24h_earlier")
    lagged_df = _with_lagged_aqi(grid, {"aqi_24h_earlier": 24}, block)
    # Cities with too little history for the feature table still appear in the output, with n = 0.
    expected = (
        readings.select("city")
        .distinct()
        .withColumn("column_name", explode(string_array_literal(grid_cols)))
    )
    fits_df = expected.join(
        regress_aqi_on_columns(lagged_df, grid_cols), ["city", "column_name"], "left"
    )
    direction = when(round_for_ranking(col("r")) > 0, "higher").when(
        col("r").isNotNull(), "lower"
    )
    return fits_df.unionByName(regress_aqi_on_columns(readings, ["pm25"])).select(
        "city",
        col("column_name").alias("predictor"),
        coalesce("n_pairs", lit(0)).alias("n"),
        "slope",
        "intercept",
        "r",
        direction.alias("direction"),
    )

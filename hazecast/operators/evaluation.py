"""Evaluation of forecasts against actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from hazecast.domain import SPLITS
from hazecast.functions.aqi import band, clamp_aqi
from hazecast.functions.times import hours_interval
from hazecast.operators.dedup import deduplicate_readings

# Thresholds on validation RMSE minus training RMSE: within GOOD_FIT_GAP is a good fit; above OVERFIT_GAP is overfit.
GOOD_FIT_GAP = 5
OVERFIT_GAP = 15


def error_metrics(actual: Column, prediction: Column) -> dict[str, Column]:
    """Build the `n`, `rmse`, `mae` and `r2` aggregates. R2 is null if `actual` is constant."""
    error = prediction - actual
    mse = avg(error * error)
    return {
        "n": count(error),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
    }


def split_metrics(actual: Column, prediction: Column) -> list[Column]:
    """Build the `SPLIT_rmse`, `SPLIT_mae`, `SPLIT_r2` and `n_SPLIT` aggregates for each `data_split` value."""
    by_split = {
        split: error_metrics(when(col("data_split") == split, actual), prediction)
        for split in SPLITS
    }
    return [
        *(
            by_split[split][name].alias(f"{split}_{name}")
            for split in SPLITS
            for name in ("rmse", "mae", "r2")
        ),
        *(by_split[split]["n"].alias(f"n_{split}") for split in SPLITS),
    ]


def join_actuals(forecast_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Join distinct logged forecasts to the `actual` AQI and add `forecast`, dropping rows that cannot be evaluated."""
    actuals = deduplicate_readings(readings, ["aqi"]).selectExpr(
        "city", "ts as valid_at", "aqi as actual"
    )
    return (
        forecast_log.distinct()
        .withColumn("valid_at", col("ts") + hours_interval(col("horizon_h")))
        .join(actuals, ["city", "valid_at"])
        .dropna(subset=["actual", "aqi_now", "predicted_delta"])
        .withColumn("forecast", clamp_aqi(col("aqi_now") + col("predicted_delta")))
    )


def absolute_and_delta_metrics(eval_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per group for the forecast AQI ('absolute') and the unclamped change ('delta')."""
    stacked_df = eval_df.selectExpr(
        *keys,
        "stack(2, 'absolute', actual, forecast, 'delta', actual - aqi_now, predicted_delta)"
        " as (metric_scale, truth, prediction)",
    )
    metrics = error_metrics(col("truth"), col("prediction"))
    return stacked_df.groupBy(*keys, "metric_scale").agg(
        *(column.alias(name) for name, column in metrics.items())
    )


def errors_by_band(eval_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute test-set errors per group and actual AQI band, excluding out-of-range actuals."""
    metrics = error_metrics(col("actual"), col("forecast"))
    return (
        eval_df.filter("data_split = 'test' and actual between 0 and 501")
        .groupBy(*keys, band(col("actual")).alias("band"))
        .agg(
            metrics["n"].alias("n"),
            avg("actual").alias("mean_aqi"),
            metrics["mae"].alias("mae"),
            metrics["rmse"].alias("rmse"),
        )
    )


def format_band_errors(errors: DataFrame) -> DataFrame:
    """Round the output of `errors_by_band` to two decimals for display."""
    return errors.withColumns(
        {name: F.round(name, 2) for name in ("mean_aqi", "mae", "rmse")}
    )


def summarize_families(eval_df: DataFrame) -> DataFrame:
    """Summarize each model family and horizon: per-split metrics, overfitting verdict and family-level test means."""
    gap = col("val_rmse") - col("train_rmse")
    verdict = (
        when(F.abs(gap) < GOOD_FIT_GAP, "good")
        .when(gap > OVERFIT_GAP, "overfit")
        .when(gap.isNotNull(), "mild")
    )
    family_window = Window.partitionBy("model_family")
    return (
        eval_df.filter(col("data_split").isin(*SPLITS))
        .groupBy("model_family", "horizon_h")
        .agg(*split_metrics(col("actual"), col("forecast")))
        .withColumns(
            {
                "gap": gap,
                "verdict": verdict,
                "family_test_rmse": avg("test_rmse").over(family_window),
                "family_test_r2": avg("test_r2").over(family_window),
            }
        )
    )

"""Jobs for the recursive model, which feeds its one-hour forecasts back as inputs to forecast multiple steps ahead."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from hazecast.domain import DEFAULT_RUN_DATE, SERIES_KEY
from hazecast.feature_sets import RECURSIVE_FEATURES
from hazecast.functions.aqi import clamp_aqi
from hazecast.functions.names import to_double_array
from hazecast.functions.times import hours_interval
from hazecast.models.families import RECURSIVE, Effort
from hazecast.models.recursive import ROLLOUT_HOURS, rollout
from hazecast.models.registry import Registry
from hazecast.models.stored import FitResult, predict_column
from hazecast.models.trees import open_trainer
from hazecast.operators.dedup import keep_last
from hazecast.operators.evaluation import error_metrics, split_metrics
from hazecast.operators.examples import chronological_split, stored_by_feature
from hazecast.operators.repair import BY_TIME
from hazecast.plans.features import lag_window_stats
from hazecast.plans.training import RUN_SCHEMA, describe_run
from hazecast.runtime import run_concurrently, create_small_df
from hazecast.sources.metric_reports import write_metric_report
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROLLOUT_SCHEMA = "city string, origin_ts timestamp_ntz, step int, forecast double, actual double, aqi double"
_OUTLOOK_SCHEMA = "city string, step int, origin_ts timestamp_ntz, valid_at timestamp_ntz, forecast double, test_rmse double"


def _load_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = to_double_array(RECURSIVE_FEATURES).alias("inputs")
    return chronological_split(
        lag_window_stats(spark, data_dir).select(
            *SERIES_KEY, "aqi", inputs, "next_delta"
        )
    )


def _roll_out_test_split(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    registered_models = Registry(Warehouse(spark, data_dir)).latest(
        ["recursive_1h"], RECURSIVE_FEATURES, stage="Production"
    )
    if not registered_models:
        return create_small_df(spark, [], _ROLLOUT_SCHEMA)
    # The test split is the tail of each city's series, so filtering to it before the window drops no future actuals.
    future_actuals = expr(
        f"collect_list(aqi) over ({BY_TIME} rows between 1 following and {steps} following)"
    )
    forecasts = rollout(registered_models[0].model, col("inputs"), steps)
    return (
        _load_split_rows(spark, data_dir)
        .filter("data_split = 'test'")
        .withColumn("came_true", future_actuals)
        .repartition(*SERIES_KEY)
        .select("*", posexplode(forecasts).alias("slot", "forecast"))
        .selectExpr(
            "city",
            "ts as origin_ts",
            "slot + 1 as step",
            "forecast",
            "get(came_true, slot) as actual",
            "aqi",
        )
    )


def recursive_rollout(
    spark: SparkSession, data_dir: str, *, steps: int = ROLLOUT_HOURS
) -> DataFrame:
    """Roll out the production one-hour model from every test hour and return the forecasts with their actuals."""
    return _roll_out_test_split(spark, data_dir, steps).drop("aqi")


def rollout_errors(
    spark: SparkSession, data_dir: str, *, steps: int = ROLLOUT_HOURS
) -> DataFrame:
    """Compute the recursive model's error metrics per step, alongside the RMSE of a persistence (no-change) baseline."""
    model_metrics, baseline_metrics = (
        error_metrics(col("actual"), col(prediction_col))
        for prediction_col in ("forecast", "aqi")
    )
    return (
        _roll_out_test_split(spark, data_dir, steps)
        .filter("actual is not null")
        .groupBy("step")
        .agg(
            *(metric.alias(name) for name, metric in model_metrics.items()),
            baseline_metrics["rmse"].alias("no_change_rmse"),
        )
    )


def _record(
    dataset: DataFrame, fit_result: FitResult, output: Warehouse, run_date: date
) -> float | None:
    """Evaluate the model's one-step forecasts, write its reports, register it and return its test RMSE."""
    spark = output.spark
    predictions = dataset.withColumn(
        "change",
        predict_column([fit_result.model.whole()], "inputs", RECURSIVE_FEATURES)[0],
    )
    metrics = predictions.agg(
        *split_metrics(expr("aqi + next_delta"), clamp_aqi(expr("aqi + change")))
    )
    run = (
        describe_run("recursive", 1, fit_result, uuid.uuid4().hex)
        | metrics.first().asDict()
    )
    runs = create_small_df(spark, [run], f"{RUN_SCHEMA}, {metrics.schema.toDDL()}")
    trials = create_small_df(
        spark,
        fit_result.trial_records,
        "rate double, depth int, trees int, val_rmse double",
    )
    run_concurrently(
        spark,
        [
            lambda: output.report("recursive_candidates").write(trials),
            lambda: write_metric_report(
                output, "recursive", runs.withColumnRenamed("model_name", "model")
            ),
            lambda: Registry(output).register(
                runs,
                run_date,
                fit_result.nodes.withColumn("run_id", lit(run["run_id"])),
            ),
        ],
    )
    return run["test_rmse"]


def train_recursive_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    effort: Effort = "full",
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Fit boosted trees on the one-hour AQI delta and forecast 72 hours recursively from each city's latest hour.

    Registers the model as recursive_1h. Writes the recursive_forecasts table and the
    recursive_candidates and recursive_metrics reports.
    """
    output = Warehouse(spark, output_dir)
    with stored_by_feature(
        _load_split_rows(spark, data_dir), RECURSIVE_FEATURES
    ) as dataset:
        with open_trainer(
            dataset, RECURSIVE_FEATURES, RECURSIVE, labels=["next_delta"]
        ) as trainer:
            if not trainer.can_tune("next_delta"):
                log.error(
                    "There are no labelled train and val rows. No model was trained."
                )
                return create_small_df(spark, [], _OUTLOOK_SCHEMA)
            fit_result = trainer.tune("next_delta", RECURSIVE.candidates(1, effort))
        test_rmse = _record(dataset, fit_result, output, run_date)

        step = col("slot") + 1
        forecasts = (
            keep_last(dataset.filter("data_split = 'test'"), ["city"], ["ts"])
            .select(
                *SERIES_KEY,
                posexplode(rollout(fit_result.model, col("inputs"))).alias(
                    "slot", "forecast"
                ),
            )
            .select(
                "city",
                step.alias("step"),
                col("ts").alias("origin_ts"),
                (col("ts") + hours_interval(step)).alias("valid_at"),
                "forecast",
                lit(test_rmse).cast("double").alias("test_rmse"),
            )
        )
        return output.table("recursive_forecasts").overwrite(forecasts)

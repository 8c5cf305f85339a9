"""Evaluate logged forecasts against actual readings."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.operators import evaluation
from hazecast.runtime import run_concurrently
from hazecast.sources.warehouse import Warehouse


def _load_forecasts_with_actuals(warehouse: Warehouse) -> DataFrame:
    return evaluation.join_actuals(
        *warehouse.read_to_shuffle("forecast_log", "readings")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 per model family, horizon and split, for both absolute and delta predictions."""
    forecasts_with_actuals = _load_forecasts_with_actuals(Warehouse(spark, data_dir))
    return evaluation.absolute_and_delta_metrics(
        forecasts_with_actuals, ["model_family", "horizon_h", "data_split"]
    )


def metrics_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute test errors by actual AQI band. Writes the `errors_by_band` table and report."""
    output = Warehouse(spark, output_dir)
    keys = ["model_family", "horizon_h"]
    errors_df = evaluation.errors_by_band(
        _load_forecasts_with_actuals(Warehouse(spark, data_dir)), keys
    )
    stored_df = output.table("errors_by_band").overwrite(errors_df)
    output.report("errors_by_band").write(
        evaluation.format_band_errors(stored_df), order=[*keys, "mean_aqi"]
    )
    return stored_df


def metrics_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize metrics in one wide row per model family and horizon, with an overfitting assessment.

    Writes the `metrics_summary` table and a `FAMILY_summary` report for each model family.
    """
    output = Warehouse(spark, output_dir)
    forecasts_with_actuals = _load_forecasts_with_actuals(Warehouse(spark, data_dir))
    summary = output.table("metrics_summary").overwrite(
        evaluation.summarize_families(forecasts_with_actuals)
    )

    def write_family_report(family: str) -> None:
        # The family name comes from the data, so URL-encode it to keep it a single, safe path segment.
        report = output.report(f"{quote(family, safe='')}_summary")
        report.write(summary.filter(col("model_family") == family), order=["horizon_h"])

    run_concurrently(
        spark,
        [
            partial(write_family_report, family)
            for (family,) in summary.select("model_family").distinct().collect()
        ],
    )
    return summary

"""Serving jobs: per-city forecasts from the production models, and user-facing views of them."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    nanvl,
    regexp_extract,
    upper,
    when,
)

from hazecast.domain import DEFAULT_AS_OF_TIME, HORIZONS, SERIES_KEY
from hazecast.errors import MissingInputError
from hazecast.feature_sets import HOURLY
from hazecast.functions.aqi import band, guarded_forecast, health_advice, is_alert
from hazecast.functions.names import string_array_literal, to_double_array
from hazecast.functions.times import hours_interval, timestamp_literal
from hazecast.models import serving
from hazecast.models.pipelines import serving_pipeline
from hazecast.models.registry import RegisteredModel, Registry
from hazecast.operators.online import COLD_START_FEATURES
from hazecast.plans.features import load_features
from hazecast.plans.promotion import ChampionSelection
from hazecast.plans.store import latest_merged_features, online_lookup
from hazecast.runtime import run_concurrently
from hazecast.sources.tables import SavedPipeline
from hazecast.sources.warehouse import Warehouse


def _load_cities_and_models(
    spark: SparkSession, data_dir: str, clock: datetime
) -> tuple[DataFrame, list[RegisteredModel]]:
    registry = Registry(Warehouse(spark, data_dir))
    online_features, models = run_concurrently(
        spark, [lambda: online_lookup(spark, data_dir), registry.served]
    )
    return serving.pivot_features_by_city(online_features, clock), models


def serving_vectors(
    spark: SparkSession, data_dir: str, *, clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return each production model's input vector per city, in training order, with defaults for missing features."""
    return serving.input_vectors(*_load_cities_and_models(spark, data_dir, clock))


def serve_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Score each city's current features with the production models and apply guardrails. Writes the forecasts table.

    A missing or invalid model is logged and produces null forecasts for its horizon; other horizons are unaffected.
    """
    city_features, models = _load_cities_and_models(spark, data_dir, clock)
    if not models:
        raise MissingInputError(
            "The registry has no production model; train and promote one first."
        )
    forecasts = serving.build_published_forecast(
        city_features, models, ["city", "source"]
    ).select(
        "city",
        "horizon_h",
        "source",
        "model_name",
        "model_version",
        "current_aqi",
        "predicted_delta",
        "forecast",
        "band",
    )
    return Warehouse(spark, output_dir).table("forecasts").overwrite(forecasts)


def serve_any_champion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each horizon with the latest run date's champion, regardless of family. Writes champion_forecasts.

    The sequence model needs a lookback window, which the online store does not hold, so features are computed from each
    city's history and live readings with the same logic as in training. A champion whose model is missing or invalid is
    logged and produces null forecasts; other horizons are unaffected.
    """
    data = Warehouse(spark, data_dir)
    selection = ChampionSelection(data, data)
    champions = selection.winners.filter(col("horizon_h").isin(*HORIZONS)).select(
        "horizon_h", "model_name"
    )
    versions = selection.promoted.select("model_name", "model_version", "run_id")
    models = Registry(data).load(champions.join(versions, "model_name"))
    forecasts = serving.forecast_from_windows(
        latest_merged_features(data, serving.required_history_rows(models)), models
    )
    metadata_cols = ("city", "horizon_h", "ts", "model_name", "model_version")
    table = Warehouse(spark, output_dir).table("champion_forecasts")
    return table.overwrite(
        forecasts.select(
            *metadata_cols, "current_aqi", "predicted_delta", "forecast", "band"
        )
    )


def forecast_timeline(
    spark: SparkSession, data_dir: str, *, clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return each city's current AQI (as horizon 0) and all available forecasts, with their AQI bands."""
    city_features, models = _load_cities_and_models(spark, data_dir, clock)
    horizon = col("horizon_h")
    valid_at = timestamp_literal(clock) + hours_interval(horizon)
    return (
        serving.build_published_forecast(
            city_features, [RegisteredModel(horizon_h=0), *models], ["city", "aqi"]
        )
        .withColumn("aqi", when(horizon == 0, col("aqi")).otherwise(col("forecast")))
        .filter("aqi is not null")
        .select(
            "city",
            horizon,
            valid_at.alias("valid_at"),
            "aqi",
            band(col("aqi")).alias("band"),
        )
    )


def hazard_alerts(
    spark: SparkSession, data_dir: str, *, clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """List the cities whose current or forecast AQI triggers a health alert, with the band and health advice."""
    alerts = forecast_timeline(spark, data_dir, clock=clock).filter(
        is_alert(col("aqi"), col("horizon_h"))
    )
    return alerts.withColumn("advice", health_advice(col("band")))


def forecast_summary(
    spark: SparkSession, data_dir: str, *, clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return all six horizons per city with model metadata, flagging or hiding unreliable forecasts.

    Forecasts from a model with a negative test R2 are flagged as approximate, and hidden if the city is also in cold start.
    """
    city_features, models = _load_cities_and_models(spark, data_dir, clock)
    loaded_by_horizon = {entry.horizon_h: entry for entry in models if entry.model}
    horizon_models = [
        loaded_by_horizon.get(horizon, RegisteredModel(horizon_h=horizon))
        for horizon in HORIZONS
    ]
    is_approximate = coalesce(col("test_r2") < 0, lit(False))
    is_hidden = is_approximate & (col("n_available") < COLD_START_FEATURES)
    return serving.build_published_forecast(
        city_features, horizon_models, ["city", "n_available"]
    ).select(
        "city",
        "horizon_h",
        upper("model_family").alias("model_family"),
        *("n_features", "test_rmse", "test_r2", "n_available"),
        is_approximate.alias("is_approximate"),
        when(~is_hidden, col("forecast")).alias("shown_forecast"),
    )


def _actuals_by_horizon() -> Column:
    return map_from_arrays(
        lit(list(HORIZONS)), to_double_array(map(HOURLY.actual, HORIZONS))
    ).alias("actuals")


def score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch score the full feature table with the production models and attach the actuals. Writes scored_history."""
    data = Warehouse(spark, data_dir)
    features, models = run_concurrently(
        spark, [lambda: load_features(data), Registry(data).served]
    )
    scored = serving.forecast(
        features,
        [entry for entry in models if entry.model],
        [*SERIES_KEY, _actuals_by_horizon()],
    ).selectExpr(
        *SERIES_KEY,
        "horizon_h",
        "model_name",
        "predicted_delta",
        "forecast",
        "actuals[horizon_h] as actual",
    )
    return Warehouse(spark, output_dir).table("scored_history").overwrite(scored)


def replay_pipeline(features: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Compute the `score_history` rows with a `serving_pipeline`, whose prediction column names encode model and horizon."""
    prediction_cols = [
        stage.getPredictionCol()
        for stage in pipeline.stages
        if isinstance(stage, HasPredictionCol)
    ]
    predictions = pipeline.transform(features).select(
        *SERIES_KEY,
        serving.current_aqi().alias("current_aqi"),
        _actuals_by_horizon(),
        explode(
            map_from_arrays(
                string_array_literal(prediction_cols), to_double_array(prediction_cols)
            )
        ).alias("model_name", "output"),
    )
    horizon = regexp_extract("model_name", r"_(\d+)h$", 1).cast("int")
    delta = nanvl("output", lit(None))
    return predictions.select(
        *SERIES_KEY,
        horizon.alias("horizon_h"),
        "model_name",
        delta.alias("predicted_delta"),
        guarded_forecast(col("current_aqi"), delta, horizon).alias("forecast"),
        col("actuals")[horizon].alias("actual"),
    )


def pipeline_score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the production models as a single Spark ML pipeline, reload it and batch score the feature table.

    The output matches `score_history`, but no Python runs on the executors. Writes the scored_history table and saves
    the pipeline under serving_pipeline, where any Spark application can load it.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    saved_pipeline = SavedPipeline(spark, output.path("serving_pipeline"))

    def save_and_reload_pipeline() -> PipelineModel:
        saved_pipeline.save(
            serving_pipeline(
                spark, [entry for entry in Registry(data).served() if entry.model]
            )
        )
        return saved_pipeline.load()

    scored = replay_pipeline(
        *run_concurrently(
            spark, [lambda: load_features(data), save_and_reload_pipeline]
        )
    )
    return output.table("scored_history").overwrite(scored)

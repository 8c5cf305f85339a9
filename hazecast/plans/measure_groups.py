"""Serving for cities with missing measures, using models trained on exactly the features each city has."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, md5, struct, to_json

from hazecast.domain import DEFAULT_RUN_DATE, HORIZONS
from hazecast.models.measure_groups import (
    GROUP_KEY,
    fit_groups,
    forecast_by_group,
    group_model_name,
    missing_measures,
    score_groups,
)
from hazecast.models.registry import Registry
from hazecast.operators.dedup import keep_last
from hazecast.operators.evaluation import split_metrics
from hazecast.operators.examples import vectorize
from hazecast.plans.datasets import load_split_features
from hazecast.plans.features import latest_features
from hazecast.runtime import cached, materialize, create_small_df
from hazecast.sources.schemas import SCHEMAS
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _train_and_promote_group_models(
    features: DataFrame, registry: Registry, run_date: date
) -> None:
    """Tune each group's models on `features`, register them and promote them to Production."""
    models = materialize(fit_groups(features))
    metrics = (
        score_groups(features, models)
        .groupBy(*GROUP_KEY)
        .agg(*split_metrics(col("actual"), col("forecast")))
    )
    models_with_metadata = models.join(metrics, list(GROUP_KEY)).withColumns(
        {
            "run_id": md5(concat(group_model_name(), lit(uuid.uuid4().hex))),
            "model_family": lit("ridge"),
            "model_name": group_model_name(),
            "label_kind": lit("delta"),
            "best_params": to_json(struct("alpha")),
        }
    )
    empty_artifacts = create_small_df(
        features.sparkSession, [], SCHEMAS["model_artifacts"]
    )
    runs = materialize(
        empty_artifacts.unionByName(
            models_with_metadata.drop("alpha"), allowMissingColumns=True
        )
    )
    registry.register(runs, run_date)
    registry.release(runs)


def _load_production_models(registry: Registry, model_names: DataFrame) -> DataFrame:
    """Return the Production model for each name in `model_names` as a DataFrame, as there may be too many to collect."""
    production_versions = (
        registry.versions()
        .filter("current_stage = 'Production'")
        .join(model_names, "model_name", "left_semi")
    )
    alphas = registry.runs().selectExpr(
        "run_id", "double(get_json_object(best_params, '$.alpha')) as alpha"
    )
    artifacts = keep_last(production_versions, ["model_name"], ["model_version"]).join(
        registry.artifacts(), "run_id"
    )
    return artifacts.join(alphas, "run_id", "left").select(
        "model_name", "alpha", "intercept", "features", "terms"
    )


def _forecast_by_group(features: DataFrame, output: Warehouse) -> DataFrame:
    latest_rows = materialize(
        keep_last(
            features.select("city", "ts", "aqi", "inputs", "missing_measures"),
            ["city"],
            ["ts"],
        )
    )
    by_horizon = latest_rows.withColumn("horizon_h", explode(lit(list(HORIZONS))))
    scoring_inputs = by_horizon.withColumn("model_name", group_model_name())
    models = materialize(
        _load_production_models(
            Registry(output), scoring_inputs.select("model_name").distinct()
        )
    )
    forecasts = output.table("group_forecasts").overwrite(
        forecast_by_group(scoring_inputs, models)
    )
    missing_model_counts = (
        forecasts.filter("model_name is null")
        .groupBy("horizon_h")
        .agg(count("*"), F.min("city"))
    )
    for horizon, city_count, example_city in sorted(missing_model_counts.collect()):
        log.warning(
            "%d cities, such as %s, have no model for %d hours; see group_forecasts.",
            city_count,
            example_city,
            horizon,
        )
    return forecasts


def serve_measure_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train: bool = True,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Register a model per horizon for each set of missing measures, and forecast each city with its group's models.

    Missing measures are not imputed, and there is no fallback to another group's model: a missing model is logged and
    its forecast is null. A new version only archives the previous version with the same model name. If `train` is
    false, training is skipped and the models already in the output registry are served. Writes the group_forecasts table.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    if not train:
        return _forecast_by_group(
            vectorize(latest_features(data)).withColumn(
                "missing_measures", missing_measures()
            ),
            output,
        )
    with cached(
        load_split_features(data).withColumn("missing_measures", missing_measures())
    ) as features:
        _train_and_promote_group_models(features, Registry(output), run_date)
        return _forecast_by_group(features, output)

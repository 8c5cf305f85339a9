"""Model registry rules: champion selection per horizon, stage transitions and serving version selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from hazecast.domain import HORIZONS, SERVED_FAMILIES
from hazecast.functions.names import model_name, string_array_literal
from hazecast.operators.dedup import keep_first
from hazecast.runtime import create_small_df


def select_champions(metrics: DataFrame, criterion: str = "test_rmse") -> DataFrame:
    """Select the metrics row with the lowest `criterion` for each run date and horizon.

    The default follows the service in selecting on test error, which makes the champion's test error slightly
    optimistic. Pass "val_rmse" to keep the test split out of model selection.
    """
    candidate = struct("model_family", "model", "test_rmse", "test_mae", "test_r2")
    return (
        metrics.dropna(subset=["horizon_h", criterion])
        .groupBy("run_date", "horizon_h")
        .agg(
            min_by(candidate, struct(criterion, "model_family", "record_no")).alias(
                "best"
            ),
            count("*").alias("n"),
        )
        .select(
            "run_date",
            "horizon_h",
            "best.model_family",
            model_name(col("best.model_family"), col("horizon_h")).alias("model_name"),
            *("best.model", "best.test_rmse", "best.test_mae", "best.test_r2"),
            col("n").alias("n_candidates"),
        )
    )


def select_versions_to_promote(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """Select each champion's highest version in the None or Staging stage, falling back to its highest overall."""
    order_by = [
        col("current_stage").isin("None", "Staging").desc(),
        desc("model_version"),
        "run_id",
    ]
    return keep_first(
        versions.join(champions, "model_name", "left_semi"), ["model_name"], order_by
    )


def stage_changes(
    versions: DataFrame, champions: DataFrame, promoted: DataFrame
) -> DataFrame:
    """Add each version's `new_stage` after moving the `promoted` runs to Production.

    `champions` has the columns `horizon_h` and `model_name`. A champion's other Production versions are archived, as
    are those of competing model families for the same horizon. All transitions are based on the pre-promotion stages.
    """
    promoted = promoted.select("run_id", lit(True).alias("is_promoted"))
    competing_names = transform(
        string_array_literal(SERVED_FAMILIES),
        lambda family: model_name(family, col("horizon_h")),
    )
    affected_models = champions.select(
        explode(array_append(competing_names, col("model_name"))).alias("model_name")
    ).distinct()

    new_stage = (
        when(col("is_promoted"), "Production")
        .when(col("is_contested") & (col("current_stage") == "Production"), "Archived")
        .otherwise(col("current_stage"))
    )
    return (
        versions.join(promoted, "run_id", "left")
        .join(
            affected_models.withColumn("is_contested", lit(True)), "model_name", "left"
        )
        .select(*versions.columns, new_stage.alias("new_stage"))
    )


def select_serving_versions(versions: DataFrame) -> DataFrame:
    """Select one version to serve per horizon, even when several are in Production.

    Picks the model with the most recently created Production version, then that model's highest Production version.
    """
    served_models = (
        {
            "model_name": f"{family}_{horizon}h",
            "model_family": family,
            "horizon_h": horizon,
            "precedence": precedence,
        }
        for precedence, family in enumerate(SERVED_FAMILIES)
        for horizon in HORIZONS
    )
    schema = "model_name string, model_family string, horizon_h int, precedence int"
    candidates = (
        versions.filter("current_stage = 'Production'")
        .join(
            create_small_df(versions.sparkSession, served_models, schema), "model_name"
        )
        .withColumn(
            "name_created",
            expr("max(creation_timestamp) over (partition by horizon_h, model_name)"),
        )
    )
    order_by = [
        desc("name_created"),
        "precedence",
        desc("model_version"),
        desc("creation_timestamp"),
        "run_id",
    ]
    return keep_first(candidates, ["horizon_h"], order_by).select(
        "horizon_h",
        "model_family",
        "model_name",
        "model_version",
        "run_id",
        "test_rmse",
        "test_r2",
    )

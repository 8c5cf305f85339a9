"""Ridge models for cities that are missing a measure entirely. Cities with the same measures share a model."""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    expr,
    format_string,
    lit,
    map_from_arrays,
    size,
    substring_index,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.functions.aqi import band, guarded_forecast, clamp_aqi
from hazecast.functions.names import string_array_literal
from hazecast.models.moments import HorizonMoments, partial_moments_by_horizon
from hazecast.models.ridge import RidgeSearch
from hazecast.models.serving import current_aqi
from hazecast.operators.examples import explode_by_horizon
from hazecast.operators.joins import join_summary

GROUP_KEY = ("missing_measures", "horizon_h")

# Group terms into partial sums to keep the model's expression tree shallow.
_TERMS_PER_SUM = 8

_MODEL_SCHEMA = (
    "missing_measures string, horizon_h int, alpha double, intercept double, features array<string>, "
    "terms array<struct<feature string, center double, spread double, weight double>>"
)


def missing_measures() -> Column:
    """Return the measures missing from a vectorized row, comma-separated.

    After the repair step, all rows of a city are missing the same measures.
    """
    missing_exprs = (
        f"if(inputs[{HOURLY.features.index(name)}] is null, '{name}', null)"
        for name in HOURLY.measures
    )
    return expr(f"concat_ws(',', {', '.join(missing_exprs)})")


def _n_features() -> Column:
    return size(array_compact("inputs")).alias("n_features")


def group_model_name() -> Column:
    """Return a group model's registry name, e.g. ridge_without[so2,pressure]_6h. No other job serves such names."""
    return format_string("ridge_without[%s]_%dh", *GROUP_KEY)


def fit_groups(split_df: DataFrame) -> DataFrame:
    """Tune one model per `missing_measures` value and horizon, using only that group's examples and features.

    The moments of all groups are computed in one pass. Each group is then solved in a task from its moments alone.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))

    def tune_group(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        missing = key[0].as_py()
        moments = HorizonMoments(partials.drop_columns("missing_measures"))
        models = []
        excluded_features = HOURLY.derived_from(missing.split(","))
        feature_indices = [
            index
            for index, name in enumerate(HOURLY.features)
            if name not in excluded_features
        ]
        for horizon in HOURLY.horizons:
            train, val = (
                moments.of(horizon, f"{split}/{missing}") for split in ("train", "val")
            )
            if train and val:
                fit = RidgeSearch.run(
                    train, val, horizon, inputs=feature_indices
                ).as_fit()
                models.append(
                    {"missing_measures": missing, "horizon_h": horizon}
                    | fit.params
                    | fit.artifact
                )
        return pa.Table.from_pylist(models, arrow_schema)

    split_key = concat("data_split", lit("/"), "missing_measures")
    partials = partial_moments_by_horizon(
        split_df.where("data_split != 'test'"), split_key, lambda *blocks: blocks
    )
    groups = partials.withColumn(
        "missing_measures", substring_index("key", "/", -1)
    ).groupBy("missing_measures")
    return groups.applyInArrow(tune_group, _MODEL_SCHEMA)


def _with_predictions(
    df: DataFrame, models: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join vectorized rows to the already computed `models` on `join_keys`, adding `alpha` and `predicted_delta`."""
    terms_by_feature = map_from_arrays("terms.feature", "terms")
    aligned = transform(
        string_array_literal(HOURLY.features),
        lambda name: try_element_at(terms_by_feature, name),
    )
    dense_models = models.withColumn("terms", aligned).selectExpr(
        *join_keys,
        "alpha",
        "intercept",
        "terms.center as centers",
        "transform(terms, term -> term.weight / term.spread) as slopes",
    )
    # Unroll the sum so that Spark generates code for it. Higher-order array functions are interpreted per element.
    terms = (
        f"coalesce((inputs[{i}] - centers[{i}]) * slopes[{i}], 0D)"
        for i in range(len(HOURLY.features))
    )
    delta = expr(
        " + ".join(
            [
                "intercept",
                *(f"({' + '.join(chunk)})" for chunk in batched(terms, _TERMS_PER_SUM)),
            ]
        )
    )
    return join_summary(
        df, dense_models, join_keys, spread_by="city", how=how
    ).withColumn("predicted_delta", delta)


def score_groups(split_df: DataFrame, models: DataFrame) -> DataFrame:
    """Return every example whose group has a model for its horizon, with that model's `forecast`."""
    examples = explode_by_horizon(
        split_df,
        [*SERIES_KEY, "missing_measures", "data_split", "aqi", "inputs", _n_features()],
    )
    scored = _with_predictions(examples, models, GROUP_KEY)
    return scored.withColumn("forecast", clamp_aqi(col("aqi") + col("predicted_delta")))


def forecast_by_group(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return the guarded forecast for each vectorized row of `requests`, using the model matching its `model_name`.

    If `models` has no match, the model name and the forecast are null.
    """
    scored = _with_predictions(requests, models, ["model_name"], "left").withColumn(
        "current_aqi", current_aqi()
    )
    forecast = guarded_forecast(
        col("current_aqi"), col("predicted_delta"), col("horizon_h")
    )
    return scored.select(
        *("city", "horizon_h", "ts", "missing_measures", _n_features()),
        expr("if(intercept is null, null, model_name) as model_name"),
        *("alpha", "current_aqi", "predicted_delta"),
        forecast.alias("forecast"),
    ).withColumn("band", band(col("forecast")))

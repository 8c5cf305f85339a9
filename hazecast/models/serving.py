"""Generate guarded forecasts from each city's available features, imputing any that are missing."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    nanvl,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from hazecast.feature_sets import HOURLY
from hazecast.functions.aqi import band, guarded_forecast
from hazecast.functions.names import to_double_array, window_feature_names
from hazecast.functions.numbers import double_literal
from hazecast.functions.times import calendar_sql, timestamp_literal
from hazecast.models.registry import RegisteredModel
from hazecast.models.sequence import WindowModel
from hazecast.models.shards import with_predictions
from hazecast.operators.reshape import with_sql
from hazecast.runtime import create_small_df

# Typical values, used as defaults when a measure is null or zero.
DEFAULT_MEASURE_VALUES = {
    "aqi": 69.0,
    "pm25": 15.0,
    "pm10": 30.0,
    "no2": 10.0,
    "o3": 50.0,
    "co": 0.5,
    "so2": 5.0,
    "temperature": 29.0,
    "humidity": 60.0,
    "wind_speed": 10.0,
    "pressure": 1010.0,
    "cloud_cover": 20.0,
}

FORECAST_COLUMNS = {horizon: f"forecast_{horizon}h" for horizon in HOURLY.horizons}

_FEATURES = HOURLY.features


def pivot_features_by_city(features_df: DataFrame, as_of: datetime) -> DataFrame:
    """Pivot the long-format output of `get_current_features` to one column per training feature.

    The result also has `source`, `n_available` and `as_of` as `ts`. Unknown feature names are counted but not
    collected, so row size is bounded by the number of training features.
    """
    known_entry = when(
        col("feature").isin(*_FEATURES), struct("feature", "feature_value")
    )
    records_df = features_df.groupBy("city", "source").agg(
        count("*").alias("n_available"),
        map_from_entries(collect_list(known_entry)).alias("record"),
    )
    return records_df.withColumn("ts", timestamp_literal(as_of)).selectExpr(
        "* except (record)", *(f"record['{name}'] as {name}" for name in _FEATURES)
    )


def _default_value_sql(feature: str, measure_defaults: Mapping[str, float]) -> str:
    measure = feature.partition("_lag_")[0]
    return (
        f"if({measure} != 0, {measure}, {double_literal(measure_defaults[measure])})"
        if measure in measure_defaults
        else "0"
    )


def current_aqi() -> Column:
    """Return the baseline AQI for a forecast: the row's AQI, or the default if it is null or zero."""
    return expr(_default_value_sql("aqi", DEFAULT_MEASURE_VALUES))


def input_sql(
    measure_defaults: Mapping[str, float] = DEFAULT_MEASURE_VALUES,
) -> dict[str, str]:
    """Map each training feature, in order, to a SQL expression that imputes missing values.

    Missing calendar features are derived from `ts`. A missing measure or lag falls back to the row's measure or,
    if that is null or zero, to `measure_defaults`. All other missing features default to 0.
    """
    defaults = {
        name: _default_value_sql(name, measure_defaults) for name in _FEATURES
    } | calendar_sql("ts")
    return {name: f"coalesce({name}, {default})" for name, default in defaults.items()}


def with_model_inputs(
    df: DataFrame, measure_defaults: Mapping[str, float] = DEFAULT_MEASURE_VALUES
) -> DataFrame:
    """Add `current_aqi` and an `inputs` array of feature values imputed by `input_sql`."""
    padded_df = with_sql(
        df, {name: "double(null)" for name in _FEATURES if name not in df.columns}
    )
    inputs = f"array({', '.join(input_sql(measure_defaults).values())})"
    return with_sql(
        padded_df,
        {"inputs": inputs, "current_aqi": _default_value_sql("aqi", measure_defaults)},
    )


def input_vectors(df: DataFrame, served_models: Sequence[RegisteredModel]) -> DataFrame:
    """Return one row per input row, served model and feature position, with the value and whether it was imputed."""
    position_records = (
        {
            "horizon_h": entry.horizon_h,
            "pos": pos,
            "feature": name,
            "slot": _FEATURES.index(name),
        }
        for entry in served_models
        if entry.model
        for pos, name in enumerate(entry.model.features)
    )
    positions_df = create_small_df(
        df.sparkSession,
        position_records,
        "horizon_h int, pos int, feature string, slot int",
    )
    exploded_df = with_model_inputs(
        df.withColumn("given", to_double_array(_FEATURES))
    ).select("city", "given", posexplode_outer("inputs").alias("slot", "feature_value"))
    # Safe to broadcast: at most one row per horizon and training feature.
    return exploded_df.join(broadcast(positions_df), "slot").selectExpr(
        "city",
        "horizon_h",
        "pos",
        "feature",
        "feature_value",
        "given[slot] is null as is_default",
    )


def forecast(
    df: DataFrame,
    served_models: Sequence[RegisteredModel],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return one row per input row and served model, with `keep_cols`, model metadata and the guarded forecast.

    An entry without a model yields a null `predicted_delta` and `forecast`; other entries are unaffected.
    """
    return _score(with_model_inputs(df), _FEATURES, served_models, keep_cols)


def with_forecasts(
    df: DataFrame, served_models: Sequence[RegisteredModel]
) -> DataFrame:
    """Add `FORECAST_COLUMNS` with the guarded forecast for each horizon, or null if the horizon has no served model."""
    available = [entry for entry in served_models if entry.model]
    scored_df = with_predictions(
        with_model_inputs(df), [entry.model for entry in available], _FEATURES
    )
    forecasts = dict.fromkeys(FORECAST_COLUMNS, lit(None).cast("double")) | {
        entry.horizon_h: guarded_forecast(
            col("current_aqi"), col("outputs")[index], lit(entry.horizon_h)
        )
        for index, entry in enumerate(available)
    }
    return scored_df.select(
        *df.columns,
        *(forecasts[horizon].alias(name) for horizon, name in FORECAST_COLUMNS.items()),
    )


def _score(
    vectors_df: DataFrame,
    feature_names: Sequence[str],
    served_models: Sequence[RegisteredModel],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    entries = sorted(served_models, key=lambda entry: entry.model is None)
    metadata_records = (
        {
            **vars(entry),
            "slot": index,
            "n_features": len(entry.model.features) if entry.model else None,
        }
        for index, entry in enumerate(entries)
    )
    metadata_df = create_small_df(
        vectors_df.sparkSession,
        metadata_records,
        "slot int, horizon_h int, model_family string, model_name string, model_version int, n_features int, "
        "test_rmse double, test_r2 double",
    )
    model_indices = lit(list(range(len(entries)))).cast("array<int>")
    models = [entry.model for entry in entries if entry.model]
    # The metadata is safe to broadcast: it has one row per horizon.
    return (
        with_predictions(
            vectors_df.select(*keep_cols, "current_aqi", "inputs"),
            models,
            feature_names,
        )
        .drop("inputs")
        .withColumn("slot", explode(model_indices))
        .withColumn("predicted_delta", nanvl(get("outputs", "slot"), lit(None)))
        .join(broadcast(metadata_df), "slot")
        .withColumn(
            "forecast",
            guarded_forecast(
                col("current_aqi"), col("predicted_delta"), col("horizon_h")
            ),
        )
        .drop("slot", "outputs")
    )


def _format_forecasts(forecasts_df: DataFrame) -> DataFrame:
    rounded_df = forecasts_df.withColumn("forecast", F.round("forecast", 1))
    return rounded_df.withColumn("band", band(col("forecast")))


def build_published_forecast(
    df: DataFrame,
    served_models: Sequence[RegisteredModel],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return the output of `forecast` formatted for display: rounded to one decimal, with its AQI band."""
    return _format_forecasts(forecast(df, served_models, keep_cols))


def required_history_rows(served_models: Sequence[RegisteredModel]) -> int:
    """Return how many recent feature rows per city the served models need. Assumes at most one sequence model."""
    return max(
        (
            entry.model.window_length
            for entry in served_models
            if isinstance(entry.model, WindowModel)
        ),
        default=1,
    )


def forecast_from_windows(
    history_df: DataFrame, served_models: Sequence[RegisteredModel]
) -> DataFrame:
    """Like `build_published_forecast`, but forecast from each city's latest hour and support any model family.

    `history_df` holds up to `required_history_rows` feature rows per city. With fewer rows, a sequence model
    produces no forecast.
    """
    window_length = required_history_rows(served_models)
    steps = sort_array(collect_list(struct("ts", "current_aqi", "inputs"))).alias(
        "steps"
    )
    latest = element_at("steps", -1)
    null_window = array_repeat(lit(None).cast("double"), window_length * len(_FEATURES))
    window = when(size("steps") == window_length, flatten("steps.inputs")).otherwise(
        null_window
    )
    vectors_df = (
        with_model_inputs(history_df)
        .groupBy("city")
        .agg(steps)
        .select(
            "city",
            latest["ts"].alias("ts"),
            latest["current_aqi"].alias("current_aqi"),
            concat(latest["inputs"], window).alias("inputs"),
        )
    )
    flat_models = [
        (
            replace(entry, model=entry.model.flattened(entry.horizon_h))
            if isinstance(entry.model, WindowModel)
            else entry
        )
        for entry in served_models
    ]
    return _format_forecasts(
        _score(
            vectors_df,
            [*_FEATURES, *window_feature_names(_FEATURES, window_length)],
            flat_models,
            ["city", "ts"],
        )
    )

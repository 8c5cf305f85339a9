"""Naming conventions for models and features, and helpers for SQL literals and lookups."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    format_string,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from hazecast.domain import PARTICLES, SEQUENCE_MODEL, WEATHER


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column_name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal that is sent to the JVM as a single expression, regardless of length."""
    return expr(f"cast(array({', '.join(map(text_literal, values))}) as array<string>)")


def to_double_array(column_names: Iterable[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in column_names)
    return expr(
        f"array({elements_sql})" if elements_sql else "cast(array() as array<double>)"
    )


def lookup(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def model_name(family: Column, horizon: Column) -> Column:
    """Return the registry name for a model family and horizon. One sequence model covers all horizons."""
    return when(family == "sequence", SEQUENCE_MODEL).otherwise(
        format_string("%s_%dh", family, horizon)
    )


def window_feature_names(features: Sequence[str], steps: int) -> list[str]:
    """Return the feature names of a flattened window as FEATURE@STEP, oldest step first."""
    return [f"{feature}@{step}" for step in range(steps) for feature in features]


def base_measure(feature: Column) -> Column:
    """Return the measure that a lag, rolling or change feature derives from. Other names are unchanged."""
    return regexp_replace(feature, "_(lag|rolling|change)_.*", "")


def measure_group(measure: Column) -> Column:
    groups = {
        "aqi": "aqi",
        **dict.fromkeys(PARTICLES, "pm"),
        **dict.fromkeys(WEATHER, "weather"),
    }
    return coalesce(lookup(groups, measure), lit("other"))

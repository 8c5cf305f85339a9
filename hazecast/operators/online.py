"""Feature store: typed views of the offline features, and the online records used for serving.

An online record is a city's set of (`field_name`, `field_value`) rows. The `_timestamp` field holds its event time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from hazecast.domain import AQI_AND_POLLUTANTS, SERIES_KEY, WEATHER
from hazecast.errors import MissingInputError
from hazecast.feature_sets import CALENDAR, CALENDAR_FIELDS, HOURLY, LIVE
from hazecast.functions.numbers import parse_number
from hazecast.functions.times import (
    calendar_features,
    epoch_seconds,
    from_epoch_seconds,
    micros_between,
    timestamp_literal,
)
from hazecast.operators.dedup import keep_last, get_latest_writes
from hazecast.operators.features import latest_live_features
from hazecast.operators.reshape import melt, slot_name
from hazecast.sources.payloads import (
    FEEDS,
    measures_at,
    nearest_position,
    valid_time_positions,
    parse_hourly_payload,
)

RECORD_TIME = "_timestamp"
RECORD_KEY = ("city", "field_name")
FEATURE_TTL = timedelta(hours=2)
# A city with fewer populated features than this has too little history for reliable lag features.
COLD_START_FEATURES = 50


@dataclass(frozen=True)
class FeatureView:
    """A named group of features, each referenced as `view:feature`."""

    name: str
    features: tuple[str, ...]
    entity: str = "city"
    time_column: str = "ts"
    lifetime: timedelta = FEATURE_TTL

    @property
    def types(self) -> dict[str, str]:
        return {
            name: "int" if name in CALENDAR_FIELDS else "float"
            for name in self.features
        }


def _build_lag_view(subject: str) -> FeatureView:
    features = tuple(
        name
        for group in HOURLY.groups
        if group.subject == subject
        for name in group.members
    )
    return FeatureView(f"{subject}_lag_features", features)


FEATURE_VIEWS = (
    FeatureView("aqi_features", AQI_AND_POLLUTANTS),
    FeatureView("weather_features", WEATHER),
    FeatureView("time_features", CALENDAR),
    _build_lag_view("aqi"),
    _build_lag_view("pollutant"),
    _build_lag_view("weather"),
)
ALL_VIEW_FEATURES = tuple(
    f"{view.name}:{feature}" for view in FEATURE_VIEWS for feature in view.features
)


def resolve_features(
    feature_refs: Iterable[str] = ALL_VIEW_FEATURES,
) -> dict[str, FeatureView]:
    """Resolve `view:feature` references to a feature-to-view mapping. Raises `MissingInputError` for an unknown one."""
    features_by_ref = {
        f"{view.name}:{feature}": (feature, view)
        for view in FEATURE_VIEWS
        for feature in view.features
    }
    try:
        return dict(features_by_ref[ref] for ref in feature_refs)
    except KeyError as exc:
        raise MissingInputError(f"No feature view offers {exc}.") from None


def select_views(
    features: DataFrame,
    feature_refs: Iterable[str] = ALL_VIEW_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the series key, the referenced features cast to their view's types, and the `keep` columns."""
    cast_exprs = (
        f"{view.types[feature]}({feature}) as {feature}"
        for feature, view in resolve_features(feature_refs).items()
    )
    return features.selectExpr(*SERIES_KEY, *cast_exprs, *keep)


def within(df: DataFrame, end: datetime, lookback: timedelta) -> DataFrame:
    """Filter to rows with `ts` between `end - lookback` and `end`, inclusive."""
    return df.filter(
        col("ts").between(timestamp_literal(end - lookback), timestamp_literal(end))
    )


def merge_latest_fields(
    df: DataFrame, fields: Sequence[str], order_by: Sequence[str] = ("ts",)
) -> DataFrame:
    """Merge each city's rows into one record holding the latest non-null value of every field.

    Rows are ordered by the `order_by` columns, which must start with `ts`. They are returned with each field so that
    records can be merged again. `_timestamp` is the latest `ts` in epoch seconds.
    """
    field_names = [*fields, RECORD_TIME]

    def latest_value_sql(name: str) -> str:
        if len(order_by) > 1:
            return f"max(if({name} is null, null, struct({', '.join(order_by)}, double({name}) as value)))"
        # Primitive aggregation buffers update in place, whereas a struct would be copied for every row and field.
        non_null_ts_sql = f"if({name} is null, null, ts)"
        return f"struct(max({non_null_ts_sql}) as ts, double(max_by({name}, {non_null_ts_sql})) as value)"

    return (
        df.withColumn(RECORD_TIME, epoch_seconds(col("ts")))
        .groupBy("city")
        .agg(expr(f"array({', '.join(map(latest_value_sql, field_names))}) as record"))
        .select("city", posexplode("record").alias("slot", "field"))
        .filter("field.value is not null")
        .select(
            "city",
            slot_name(field_names).alias("field_name"),
            col("field.value").alias("field_value"),
            *(f"field.{name}" for name in order_by),
        )
    )


def record_health(
    locations: DataFrame, online_fields: DataFrame, as_of: datetime
) -> DataFrame:
    """Report whether each served city has an online record, along with its completeness and remaining TTL."""
    field_name = col("field_name")
    numeric_value = col("number")
    record_stats = (
        online_fields.withColumn("number", parse_number(col("field_value")))
        .groupBy("city")
        .agg(
            count(when(field_name != RECORD_TIME, numeric_value)).alias("n_populated"),
            count(when(field_name.isin(*HOURLY.features), numeric_value)).alias(
                "n_features"
            ),
            F.max(
                when(field_name == RECORD_TIME, from_epoch_seconds(numeric_value))
            ).alias("updated_at"),
        )
    )
    n_populated = coalesce("n_populated", lit(0))
    micros_to_expiry = micros_between(
        timestamp_literal(as_of - FEATURE_TTL), col("updated_at")
    )
    return locations.join(record_stats, "city", "left").select(
        "city",
        col("n_populated").isNotNull().alias("has_record"),
        n_populated.alias("n_populated"),
        (len(HOURLY.features) - coalesce("n_features", lit(0))).alias("n_missing"),
        (n_populated < COLD_START_FEATURES).alias("is_cold_start"),
        "updated_at",
        call_function("div", micros_to_expiry, lit(1_000_000)).alias(
            "seconds_to_expiry"
        ),
    )


def filter_fresh_records(online_fields: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the records still within their TTL at `as_of`. Records without a parseable timestamp count as expired."""
    updated_at = from_epoch_seconds(parse_number(col("field_value")))
    fresh = online_fields.filter(
        (col("field_name") == RECORD_TIME)
        & (updated_at >= timestamp_literal(as_of - FEATURE_TTL))
    )
    return online_fields.join(fresh.select("city"), "city", "left_semi")


def _melt_available_features(
    df: DataFrame, features: Sequence[str], source: str
) -> DataFrame:
    melted = melt(df, ["city"], features).filter("value is not null")
    return melted.select(
        "city",
        slot_name(features).alias("feature"),
        lit(source).alias("source"),
        "value",
    )


def _latest_poll_features(polls: DataFrame) -> DataFrame:
    """Return the air quality nearest the time of each city's latest parseable poll, plus that time's calendar fields."""
    variables = {
        measure: FEEDS["air_quality"][measure] for measure in AQI_AND_POLLUTANTS
    }
    hourly = col("hourly")
    nearest_pos = nearest_position(valid_time_positions(hourly), col("polled_at"))[
        "pos"
    ]
    parsed = (
        parse_hourly_payload(polls, "aq_payload", variables.values())
        .withColumn("pos", explode(array_compact(array(nearest_pos))))
        .select(
            "city", "polled_at", "poll_id", *measures_at(hourly, col("pos"), variables)
        )
    )
    latest = keep_last(parsed, ["city"], ["polled_at", "poll_id"])
    return latest.withColumns(calendar_features("polled_at", CALENDAR_FIELDS))


def get_current_features(
    online_fields: DataFrame, live_writes: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return each city's current features in long format, all taken from the first source available for that city.

    In priority order, the sources are 'online' (the online record, if its AQI is non-zero), 'live' (the latest live
    reading) and 'direct' (the latest poll). Fallbacks are computed only for the cities that need them.
    """
    parsed_fields = online_fields.select(
        "city", "field_name", parse_number(col("field_value")).alias("value")
    )
    online_cities = parsed_fields.filter("field_name = 'aqi' and value != 0").select(
        "city"
    )
    online = (
        parsed_fields.filter(
            col("value").isNotNull() & (col("field_name") != RECORD_TIME)
        )
        .join(online_cities, "city", "left_semi")
        .selectExpr("city", "field_name as feature", "'online' as source", "value")
    )
    # To limit skew, trim each city's live writes to the latest rows before joining on city. Polls are shuffled
    # again after their join, which allows AQE to split skewed partitions in that join.
    recent_writes = keep_last(
        get_latest_writes(live_writes), ["city"], ["ts"], LIVE.lookback + 1
    )
    live = latest_live_features(recent_writes.join(online_cities, "city", "left_anti"))
    covered_cities = online_cities.union(live_writes.select("city")).distinct()
    direct = _latest_poll_features(
        polls.join(covered_cities, "city", "left_anti").dropDuplicates(["poll_id"])
    )
    return (
        online.union(_melt_available_features(live, LIVE.features, "live"))
        .union(
            _melt_available_features(
                direct, (*AQI_AND_POLLUTANTS, *CALENDAR_FIELDS), "direct"
            )
        )
        .withColumnRenamed("value", "feature_value")
    )

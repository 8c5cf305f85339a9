"""Feature store jobs: point-in-time retrieval for training and online materialization for serving."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, map_from_entries, struct

from hazecast.domain import (
    AIR_MEASURES,
    DEFAULT_AS_OF_TIME,
    MEASURES,
    SERIES_KEY,
    WEATHER,
)
from hazecast.feature_sets import HOURLY, LIVE
from hazecast.functions.times import timestamp_literal
from hazecast.operators import asof, online
from hazecast.operators.dedup import (
    deduplicate_readings,
    keep_last,
    merge_history,
    union_history_and_live,
)
from hazecast.operators.features import hourly_features
from hazecast.operators.repair import repair
from hazecast.operators.reshape import melt, pack, slot_name, with_sql
from hazecast.plans.datasets import get_block_duration
from hazecast.plans.features import load_features, load_live_features
from hazecast.plans.ingest import load_history_and_writes, load_live_writes
from hazecast.runtime import run_concurrently, create_small_df
from hazecast.sources.online_store import OnlineStore
from hazecast.sources.warehouse import Warehouse


def _load_feature_requests(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("feature_requests").distinct()


def nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the nearest air-quality reading on the same day, before or after its timestamp."""
    warehouse = Warehouse(spark, data_dir)
    readings = deduplicate_readings(*warehouse.read_to_shuffle("readings"))
    return asof.join_nearest_in_day(
        _load_feature_requests(warehouse), readings, AIR_MEASURES, "reading_ts"
    )


def asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to the latest weather row at or before its hour."""
    warehouse = Warehouse(spark, data_dir)
    return asof.asof_join_by_hour(
        _load_feature_requests(warehouse),
        warehouse.read("readings"),
        WEATHER,
        "weather_ts",
        arrival=["reading_id"],
    )


def get_historical_features(
    requests: DataFrame,
    features: DataFrame,
    feature_refs: Sequence[str] = online.ALL_VIEW_FEATURES,
    block: timedelta | None = None,
) -> DataFrame:
    """Return the `view:feature` values as of each request's timestamp, with labels only on an exact timestamp match."""
    view_features = online.select_views(features, feature_refs, keep=HOURLY.labels)
    joined = asof.point_in_time(
        requests, view_features, online.FEATURE_TTL, "feature_ts", block
    )
    return with_sql(
        joined,
        {label: f"if(feature_ts = ts, {label}, null)" for label in HOURLY.labels},
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leakage-free training set by joining each request to features at most two hours old at that time."""
    warehouse = Warehouse(spark, data_dir)
    return pack(
        get_historical_features(
            _load_feature_requests(warehouse),
            load_features(warehouse),
            block=get_block_duration(warehouse),
        ),
        HOURLY,
    )


def _publish(
    output: Warehouse, records: DataFrame, starting_from: Warehouse | None = None
) -> DataFrame:
    """Upsert whole records into the online store and return the submitted records."""
    store = OnlineStore(output)
    store.start_from(starting_from or output)
    return store.replace(records)


def feature_store_setup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    end: datetime = DEFAULT_AS_OF_TIME,
    range_days: float = 730.0,
) -> DataFrame:
    """Register the six feature views and load each city's latest feature row within the range into the online store.

    Writes the view definitions to feature_views, the typed rows to online_features and their records to online_fields.
    Returns one row per loaded value.
    """
    output = Warehouse(spark, output_dir)
    view_definitions = create_small_df(
        spark,
        (
            {
                **vars(view),
                "fields": [
                    {"name": name, "type": dtype} for name, dtype in view.types.items()
                ],
            }
            for view in online.FEATURE_VIEWS
        ),
        "name string, entity string, time_column string, fields array<struct<name string, type string>>, "
        "lifetime interval day to second",
    )
    recent_features = load_features(
        Warehouse(spark, data_dir),
        lambda df: keep_last(
            df.filter(col("ts") <= timestamp_literal(end)),
            ["city"],
            ["ts"],
            HOURLY.lookback + 1,
        ),
    )
    latest_features = keep_last(
        online.select_views(
            online.within(recent_features, end, timedelta(days=range_days))
        ),
        ["city"],
        ["ts"],
    )
    _, upserted = run_concurrently(
        spark,
        [
            lambda: output.table("feature_views").overwrite(view_definitions),
            lambda: output.table("online_features").upsert(latest_features, ["city"]),
        ],
    )
    view_by_feature = online.resolve_features()
    _publish(output, online.merge_latest_fields(upserted, list(view_by_feature)))
    return melt(upserted, SERIES_KEY, list(view_by_feature)).select(
        "city",
        slot_name(list(view_by_feature)).alias("feature"),
        slot_name([view.name for view in view_by_feature.values()]).alias("view_name"),
        "ts",
        col("value").cast("float").alias("feature_value"),
    )


def latest_readings(
    warehouse: Warehouse, end: datetime, lookback: timedelta
) -> DataFrame:
    """Return each city's latest full reading row, historical or live, in the `lookback` window ending at `end`."""
    merged = merge_history(*load_history_and_writes(warehouse, since=end - lookback))
    return keep_last(online.within(merged, end, lookback), ["city"], ["ts"]).select(
        *SERIES_KEY, "source", *MEASURES
    )


def materialize_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    end: datetime = DEFAULT_AS_OF_TIME,
    range_hours: float = 4.0,
) -> DataFrame:
    """Upsert each city's latest full reading row in the range into the online store. Other cities are unchanged.

    Writes the rows to online_readings. In online_fields, only the measures and the timestamp are replaced, which
    preserves the lags and rolling means that serving needs.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    lookback = timedelta(hours=range_hours)
    upserted = output.table("online_readings").upsert(
        latest_readings(warehouse, end, lookback), ["city"]
    )
    store = OnlineStore(output)
    store.start_from(output)
    store.replace(online.merge_latest_fields(upserted, MEASURES), only=MEASURES)
    return upserted


def online_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every city's online record from its live features, using the last non-null value of each field.

    Writes one map of fields per city to online_records, and the same records to online_fields. Returns one row
    per field.
    """
    output = Warehouse(spark, output_dir)
    fields = online.merge_latest_fields(
        load_live_features(Warehouse(spark, data_dir)), LIVE.features
    )
    map_entry = struct("field_name", struct("field_value", col("ts").alias("value_ts")))
    records = fields.groupBy("city").agg(
        map_from_entries(collect_list(map_entry)).alias("fields")
    )
    stored_records = output.table("online_records").overwrite(records)
    exploded = stored_records.select(
        "city", explode("fields").alias("field_name", "field")
    )
    flattened = exploded.select("city", "field_name", "field.*")
    _publish(output, flattened.withColumnRenamed("value_ts", "ts"))
    return flattened


def latest_merged_features(warehouse: Warehouse, rows_per_city: int = 1) -> DataFrame:
    """Compute the training features for each city's most recent hours from historical and live readings combined."""
    repaired = repair(union_history_and_live(*load_history_and_writes(warehouse)))
    return hourly_features(
        keep_last(repaired, ["city"], ["ts"], HOURLY.lookback + rows_per_city)
    )


def publish_serving_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 96 training features for each city's latest hour to the online store. Writes online_fields.

    The live features lack 18 of them and use row-based instead of time-based windows, causing training-serving
    skew. This job applies the training logic to historical and live readings combined. Each record is replaced
    in full, unless the stored one is newer. Returns the submitted fields.
    """
    warehouse = Warehouse(spark, data_dir)
    records = online.merge_latest_fields(
        latest_merged_features(warehouse), HOURLY.features
    )
    return _publish(Warehouse(spark, output_dir), records, starting_from=warehouse)


def online_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = DEFAULT_AS_OF_TIME,
    expire: bool = False,
) -> DataFrame:
    """Get each city's current features from the online store, falling back to the live table, then its latest poll.

    Online records are returned regardless of age, unless `expire` is set to enforce the two-hour TTL as of `clock`.
    """
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.read_or_empty("online_fields")
    if expire:
        records = online.filter_fresh_records(records, clock)
    return online.get_current_features(
        records, load_live_writes(warehouse), warehouse.read_or_empty("live_polls")
    )


def online_health(
    spark: SparkSession, data_dir: str, *, clock: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Report online store health per served city: populated fields, missing features, age and cold-start status."""
    warehouse = Warehouse(spark, data_dir)
    return online.record_health(
        warehouse.read("locations"), warehouse.read_or_empty("online_fields"), clock
    )

"""Hourly serving loop that keeps the models' input features up to date and generates forecasts from them."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazecast.domain import HORIZONS, SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.functions.names import to_double_array
from hazecast.functions.times import floor_day, hours_interval
from hazecast.models.registry import Registry
from hazecast.models.serving import FORECAST_COLUMNS, with_forecasts
from hazecast.operators.clock_features import add_time_based_features
from hazecast.operators.dedup import WRITE_ORDER, keep_last
from hazecast.operators.repair import clip_negative_gases
from hazecast.operators.reshape import pack
from hazecast.runtime import materialize, run_concurrently, create_small_df
from hazecast.sources.online_store import OnlineStore
from hazecast.sources.schemas import SCHEMAS
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.event_state import with_recent_readings
from hazecast.streaming.runner import (
    Pace,
    run_foreach_batch,
    is_single_batch_initial_load,
)

log = logging.getLogger(__name__)

TABLE = "serving_features"

_READING_COLUMNS = ("ts", "city", *WRITE_ORDER, *HOURLY.measures)


class _BatchPublisher:
    """Writes each micro-batch of the stateful stream to the feature table, the online store and late_writes."""

    def __init__(self, data: Warehouse, output: Warehouse):
        self._spark = output.spark
        self._registry = Registry(data)
        self._features = output.table(TABLE)
        self._late = output.table("late_writes")
        self._write_columns = create_small_df(
            self._spark, [], SCHEMAS["live_readings"]
        ).columns
        self._store = OnlineStore(output)
        self._store.start_from(data)

    def handle(self, batch_df: DataFrame) -> None:
        # Evaluating the batch commits the state, so it must be evaluated exactly once.
        df = materialize(batch_df, self._spark)
        role_counts = dict(df.groupBy("role").count().collect())
        tasks = []
        if "new" in role_counts or not self._features.exists():
            tasks.append(
                lambda: self._publish(self._readings(df, role_counts.get("absent", 0)))
            )
        if "late" in role_counts or not self._late.exists():
            late_df = df.filter("role = 'late'").select(self._write_columns)
            tasks.append(lambda: self._late.upsert(late_df.distinct(), ["write_id"]))
        run_concurrently(self._spark, tasks)

    def _readings(self, batch_df: DataFrame, num_absent_days: int) -> DataFrame:
        """Return the batch's new and surrounding readings, falling back to the table for days missing from state."""
        readings_df = batch_df.filter("role in ('new', 'known')").selectExpr(
            *_READING_COLUMNS, "role = 'new' as is_new"
        )
        if not num_absent_days:
            return readings_df
        if self._features.exists():
            log.warning(
                "Writes came out of order or off the minute; reading %d days from %s.",
                num_absent_days,
                TABLE,
            )
            absent_df = batch_df.filter("role = 'absent'")
            day = floor_day(col("ts")).alias("day")
            stored_df = self._features.read_around(absent_df).select(
                *_READING_COLUMNS, day
            )
            fallback_df = stored_df.join(
                absent_df.select("city", day), ["city", "day"], "left_semi"
            )
            readings_df = readings_df.unionByName(
                fallback_df.selectExpr(*_READING_COLUMNS, "false as is_new")
            )
        return materialize(keep_last(readings_df, SERIES_KEY, [*WRITE_ORDER, "is_new"]))

    def _publish(self, readings_df: DataFrame) -> None:
        features_df = add_time_based_features(
            clip_negative_gases(readings_df), changed="is_new"
        ).drop("is_new")
        upserted_df = self._features.upsert(
            with_forecasts(features_df, self._registry.served()), SERIES_KEY
        )
        self._store.push(upserted_df, HOURLY.features, order=["ts"])


def stream_serving_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 2,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the 96 time-based model features, publish them to the online store and generate forecasts.

    Lags are measured in hours, not rows, so a missing hour does not shift them. The serving_features table has one
    column per feature and per horizon, and an accepted revision recomputes the subsequent rows. Each city's latest
    features are merged into online_fields, where nulls do not overwrite existing values. Writes that arrive more than
    `late_after_hours` after their `ts` go to late_writes instead. The model registry is read for every micro-batch,
    so a promotion takes effect in the next one.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    writes_df = data.stream("live_readings", pace.files_per_batch)
    is_late = col("written_at") > col("ts") + hours_interval(late_after_hours)
    lookback = timedelta(hours=HOURLY.lookback)
    lateness = timedelta(hours=late_after_hours)
    is_only_batch = is_single_batch_initial_load("live_readings", output, TABLE, pace)
    readings_df = with_recent_readings(
        writes_df.filter(~is_late), HOURLY.measures, lookback, lateness, is_only_batch
    )
    stream_df = readings_df.unionByName(
        writes_df.filter(is_late).withColumn("role", lit("late")),
        allowMissingColumns=True,
    )
    run_foreach_batch(
        stream_df,
        "live_readings",
        _BatchPublisher(data, output).handle,
        output,
        TABLE,
        pace,
    )

    forecasts_col = to_double_array(FORECAST_COLUMNS.values()).alias(
        f"forecast_{'_'.join(map(str, HORIZONS))}h"
    )
    packed_df = pack(output.table(TABLE).read(), replace(HOURLY, horizons=()))
    return packed_df.select("*", forecasts_col).drop(
        *WRITE_ORDER, *FORECAST_COLUMNS.values()
    )

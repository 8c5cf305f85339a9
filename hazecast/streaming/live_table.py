"""Incrementally maintain row-based lags and rolling means for new, revised and out-of-order readings.

State is stored in a table rather than managed by a per-key state function, which would process all of a hot city's
writes in one task and require a second, pandas implementation of the features. With a table, each batch is reduced
before the shuffle and the features use the same JVM window functions as the batch jobs.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import LIVE
from hazecast.operators.dedup import keep_last
from hazecast.operators.features import add_live_features
from hazecast.runtime import checkpoint, run_concurrently
from hazecast.sources.tables import Table
from hazecast.sources.warehouse import Warehouse

# Number of most recent rows per city that can be updated from the state alone.
OPEN_ROWS = 48
# Initial lookback window when searching for the rows that an older update depends on.
RECENT_LOOKBACK = timedelta(days=7)


class RecentReadingsState:
    """Streaming state with the latest `size` readings per city. Duplicate timestamps keep the greatest `order`."""

    def __init__(self, table: Table, size: int, order: Sequence[str]):
        self.table = table
        self.size = size
        self._order = order

    def before(self, readings_df: DataFrame) -> DataFrame | None:
        """Read the state buckets for the cities in `readings_df`.

        The result remains readable until the batch after next is stored.
        """
        return self.table.read_around(readings_df) if self.table.exists() else None

    def start(self, deduplicated_df: DataFrame) -> DataFrame:
        """Initialize the state from readings that are unique by city and timestamp."""
        return self.table.overwrite(
            keep_last(deduplicated_df, ["city"], ["ts"], self.size)
        )

    def advance(self, readings_df: DataFrame) -> DataFrame:
        """Merge `readings_df` into the state, rewriting and returning only the affected cities' buckets."""

        def get_latest_readings(df: DataFrame) -> DataFrame:
            return keep_last(
                keep_last(df, SERIES_KEY, self._order), ["city"], ["ts"], self.size
            )

        if not self.table.exists():
            return self.table.overwrite(get_latest_readings(readings_df))
        self.table.drop_own_superseded()
        return self.table.rewrite(
            readings_df,
            lambda state_df: get_latest_readings(state_df.unionByName(readings_df)),
        )


class LiveFeatureTable:
    """A table with one row per city and timestamp: the latest reading, its `order` columns and its live features."""

    def __init__(self, output: Warehouse, name: str, order: Sequence[str]):
        self._table = output.table(name)
        self._recent = RecentReadingsState(
            output.table(f"state/{name}"), LIVE.lookback + OPEN_ROWS, order
        )
        self._order = order
        self._reading = ["ts", "city", *order, *LIVE.measures]

    def exists(self) -> bool:
        return self._table.exists() and self._recent.table.exists()

    def features(self) -> DataFrame:
        return self._table.read().drop(*self._order)

    def apply(self, readings_df: DataFrame) -> DataFrame:
        """Upsert `readings_df`, recompute the later rows that depend on it, and return all rows written.

        The table and the state may be committed in either order. If a failure leaves one of them stale,
        replaying the same readings repairs it.
        """
        readings_df = readings_df.select(self._reading)
        state_df = self._recent.before(readings_df)
        if state_df is None:
            upserted_df = self._table.upsert(
                add_live_features(keep_last(readings_df, SERIES_KEY, self._order)),
                SERIES_KEY,
            )
            self._recent.start(upserted_df.select(self._reading))
            return upserted_df
        upserted_df, _ = run_concurrently(
            readings_df.sparkSession,
            [
                lambda: self._table.upsert(
                    self._changed_rows(state_df, readings_df), SERIES_KEY
                ),
                lambda: self._recent.advance(readings_df),
            ],
        )
        return upserted_df

    def _changed_rows(self, state_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        affected_cities_df = readings_df.groupBy("city").agg(
            F.min("ts").alias("changed_from")
        )
        union_df = self._history(state_df, affected_cities_df).unionByName(readings_df)
        series_df = keep_last(union_df, SERIES_KEY, self._order).join(
            affected_cities_df, "city"
        )
        return (
            add_live_features(series_df)
            .where("ts >= changed_from")
            .drop("changed_from")
        )

    def _history(self, state_df: DataFrame, affected_cities_df: DataFrame) -> DataFrame:
        """Return the affected cities' stored readings, scanning the table only if the state lacks enough history."""
        recent_df = state_df.join(affected_cities_df, "city")
        lacks_history = expr(
            f"count(*) = {self._recent.size} and count_if(ts < changed_from) < {LIVE.lookback}"
        )
        incomplete_cities_df = (
            recent_df.groupBy("city", "changed_from")
            .agg(lacks_history.alias("is_short"))
            .where("is_short")
        )
        earliest_change_ts = (
            incomplete_cities_df.agg(F.min("changed_from")).first()[0]
            if self._table.exists()
            else None
        )
        if earliest_change_ts is None:
            return recent_df.select(self._reading)

        # Scan older partitions only for cities with too few rows in the recent lookback window.
        lookback_df = self._table.read(since=earliest_change_ts - RECENT_LOOKBACK).join(
            incomplete_cities_df, "city"
        )
        covered_cities_df = (
            lookback_df.where("ts < changed_from")
            .groupBy("city")
            .count()
            .where(col("count") >= LIVE.lookback)
        )
        sparse_cities_df = checkpoint(
            incomplete_cities_df.join(covered_cities_df, "city", "left_anti")
        )
        full_history_dfs = (
            []
            if sparse_cities_df.isEmpty()
            else [self._table.read().join(sparse_cities_df, "city", "left_semi")]
        )
        return reduce(
            DataFrame.union,
            (
                df.select(self._reading)
                for df in (recent_df, lookback_df, *full_history_dfs)
            ),
        )

"""Deduplication and top-N selection per key.

Spark applies these limits and aggregates both before and after the shuffle, so even a hot key with a third of all
rows produces only a few output rows per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from hazecast.domain import MEASURES, SERIES_KEY

WRITE_ORDER = ("written_at", "write_id")
# The source of each merged history row and, for live rows, the write that produced it.
PROVENANCE_SCHEMA = "source string, written_at timestamp_ntz, write_id bigint"

_MAX_ARRIVAL_ID = 2**63 - 1


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group as `rank_col`. Groups must be small unless a rank limit follows."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, with a 1-based row number in `rank_col`."""
    return rank_in_group(df, keys, order, rank_col).filter(col(rank_col) <= count)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Keep the first `count` rows per key, sorted by `order`."""
    return top_n_per_group(df, keys, order, count, "_rank").drop("_rank")


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Keep the `count` rows per key with the highest values in the `order` columns. Nulls rank lowest."""
    return keep_first(df, keys, [desc(name) for name in order], count)


def deduplicate_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep the reading with the lowest `reading_id` per city and timestamp, with the group's size in `n_copies`.

    IDs are unique, so a per-column `min_by` takes every value from the same row while still allowing a hash
    aggregate. History written by this package's jobs has null IDs and no duplicates.
    """
    return readings.groupBy(*SERIES_KEY).agg(
        F.min("reading_id").alias("reading_id"),
        *(
            expr(f"min_by({name}, coalesce(reading_id, 0)) as {name}")
            for name in measures
        ),
        F.count("*").alias("n_copies"),
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest live write for each city and timestamp."""
    return keep_last(writes, SERIES_KEY, WRITE_ORDER)


def deduplicate_by_time(df: DataFrame) -> DataFrame:
    """Deduplicate on city and timestamp, choosing the rule from the schema. Tables without IDs have no duplicates."""
    if "reading_id" in df.columns:
        return keep_first(df, SERIES_KEY, ["reading_id"])
    return get_latest_writes(df) if set(WRITE_ORDER) <= set(df.columns) else df


def merge_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """Merge history and live writes into one row per city and timestamp, with the `PROVENANCE_SCHEMA` columns.

    The earliest history record takes precedence over any live write, because history comes from the service's
    finalized archive. Columns are matched by name, and those missing from one side are filled with nulls.
    """
    union_df = history.withColumn("source", lit("history")).unionByName(
        live.withColumn("source", lit("live")), allowMissingColumns=True
    )
    order = ["source", "reading_id", *map(desc, WRITE_ORDER)]
    value_cols = [
        name
        for name in union_df.columns
        if name not in (*SERIES_KEY, "source", "reading_id", *WRITE_ORDER)
    ]
    return keep_first(union_df, SERIES_KEY, order).select(
        "ts", "city", *value_cols, "source", *WRITE_ORDER
    )


def split_merged_history(
    merged: DataFrame, live: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `merged` by source, returning its history rows and the union of its live rows with `live`."""
    is_live = col("source").eqNullSafe("live")
    history = merged.filter(~is_live).drop("source", *WRITE_ORDER)
    return history, live.unionByName(merged.filter(is_live).select(live.columns))


def union_history_and_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union history and live writes into raw readings that `deduplicate_readings` reduces to the `merge_history` rows.

    This lets callers that need only recent hours filter the history before it is shuffled.
    """
    live_readings = get_latest_writes(live).withColumn(
        "reading_id", lit(_MAX_ARRIVAL_ID)
    )
    return history.unionByName(live_readings.select(history.columns))

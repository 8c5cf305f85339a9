"""As-of joins: backward, nearest and point-in-time.

A range join would pair every request with every earlier row for its city. These joins instead resolve each distinct
timestamp once and attach the result with an equi-join, whose skewed keys adaptive query execution can split.
Requests have `city` and `ts` columns; a request with a null in either is kept but left unmatched. The data side must
be unique per city and timestamp. All values come from the single matched row, including nulls.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, least, lit, sequence, struct

from hazecast.domain import SERIES_KEY
from hazecast.functions.times import (
    ceil_hour,
    floor_hour,
    hours_interval,
    time_bucket_index,
    whole_hours_between,
)
from hazecast.operators.dedup import keep_first
from hazecast.operators.long_series import BLOCK_DURATION, with_window_columns
from hazecast.operators.repair import BY_TIME
from hazecast.operators.scans import RunningAggregate, scan
from hazecast.operators.time_cells import MAX_CELL_ROWS, with_time_cells
from hazecast.runtime import checkpoint


def asof_join_by_hour(
    requests_df: DataFrame,
    data_df: DataFrame,
    value_cols: Sequence[str],
    matched_ts_col: str,
    arrival: Sequence[str] = (),
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Join each request to the latest `data_df` row at or before the start of its hour, with no age limit.

    Here `data_df` may have duplicate timestamps; the first row ordered by the `arrival` columns is used. Only the
    latest row of each hour can match, so a city's timeline is deduplicated to at most one reading and one request per
    hour. The timeline is scanned in time blocks of length `block`, so no task processes a city's entire history.
    """
    hourly_requests_df = requests_df.withColumn("_hour", floor_hour(col("ts")))
    hourly_data_df = data_df.withColumn("_hour", ceil_hour(col("ts")))
    candidates_df = keep_first(
        hourly_data_df, ["_hour", "city"], [desc("ts"), *arrival]
    )
    row_struct = struct(col("ts").alias(matched_ts_col), *value_cols)
    timeline_df = candidates_df.select(
        "city", "_hour", lit(False).alias("_wanted"), row_struct.alias("_row")
    ).unionByName(
        hourly_requests_df.select("city", "_hour")
        .dropna()
        .distinct()
        .withColumn("_wanted", lit(True)),
        allowMissingColumns=True,
    )
    bucketed_df = timeline_df.withColumns(
        {
            "_block": time_bucket_index(col("_hour"), block),
            "_at": struct("_hour", "_wanted"),
        }
    )
    scanned_df = scan(
        bucketed_df,
        ["city"],
        "_block",
        "_at",
        {"latest": RunningAggregate("max", "_row")},
    )
    matches_df = scanned_df.filter("_wanted").selectExpr(
        "city", "_hour", "latest as _row"
    )
    return hourly_requests_df.join(matches_df, ["city", "_hour"], "left").select(
        *requests_df.columns, "_row.*"
    )


def _find_nearest_times(timeline_df: DataFrame, max_cell_rows: int) -> DataFrame:
    """Return the nearest same-day data timestamp, as `_nearest`, for each timeline row flagged as `wanted`.

    Neighbours are found within time cells of bounded size. Neighbours in other cells come from a window over
    one summary row per cell.
    """
    cells_df = with_time_cells(timeline_df, timedelta(days=1), max_cell_rows)
    day_window = "partition by city, date(first_ts) order by cell"
    boundaries_df = (
        cells_df.groupBy("city", "cell")
        .agg(
            *map(
                expr,
                (
                    "min(ts) first_ts",
                    "min(usable) first",
                    "max(usable) last",
                    "max(given) latest",
                ),
            )
        )
        .selectExpr(
            "city",
            "cell",
            f"lag(last) ignore nulls over ({day_window}) as before_cell",
            f"lead(first) ignore nulls over ({day_window}) as after_cell",
            f"max(latest) over ({day_window} rows between unbounded preceding and unbounded following) as latest",
        )
    )
    cell_window = "partition by city, cell order by ts, wanted"
    neighbours_df = cells_df.join(boundaries_df, ["city", "cell"]).selectExpr(
        *SERIES_KEY,
        "wanted",
        "latest",
        f"coalesce(max(usable) over ({cell_window} rows unbounded preceding), before_cell) as earlier",
        f"coalesce(lead(usable) ignore nulls over ({cell_window}), after_cell) as later",
    )
    nearest_sql = (
        "if(later - ts < ts - earlier, later, coalesce(earlier, later, latest))"
    )
    return neighbours_df.filter("wanted").selectExpr(
        *SERIES_KEY, f"{nearest_sql} as _nearest"
    )


def join_nearest_in_day(
    requests_df: DataFrame,
    data_df: DataFrame,
    value_cols: Sequence[str],
    matched_ts_col: str,
    required_col: str = "aqi",
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Join each request to the nearest `data_df` row on the same date with a non-null `required_col`.

    Ties go to the earlier row. If `required_col` is null for the whole day, the day's latest row is used. Each window
    partition holds at most `max_cell_rows` timestamps for one city and day.
    """
    data_times_df = data_df.selectExpr(
        *SERIES_KEY,
        "false as wanted",
        "ts as given",
        f"if({required_col} is null, null, ts) as usable",
    )
    request_times_df = (
        requests_df.select(*SERIES_KEY)
        .dropna()
        .distinct()
        .withColumn("wanted", lit(True))
    )
    nearest_df = _find_nearest_times(
        checkpoint(
            data_times_df.unionByName(request_times_df, allowMissingColumns=True)
        ),
        max_cell_rows,
    )
    row_struct = struct(col("ts").alias(matched_ts_col), *value_cols).alias("_row")
    matches_df = nearest_df.join(
        data_df.select("city", col("ts").alias("_nearest"), row_struct),
        ["city", "_nearest"],
    )
    return requests_df.join(matches_df, list(SERIES_KEY), "left").select(
        *requests_df.columns, "_row.*"
    )


def point_in_time(
    requests_df: DataFrame,
    grid_df: DataFrame,
    ttl: timedelta,
    matched_ts_col: str,
    block: timedelta | None = None,
) -> DataFrame:
    """Join each request to the latest row of the hourly `grid_df` at or before it and at most `ttl` old.

    A row is valid until the next row's timestamp or until its TTL expires. It is exploded into the hourly buckets that
    this interval overlaps, so each request is compared with only the one or two rows in its bucket. Set `block` to
    split a grid that is too long for one task per city into time blocks; the result is the same.
    """
    packed_df = grid_df.selectExpr(*SERIES_KEY, "struct(* except (city, ts)) as _row")
    window_exprs = {
        "_replaced_at": f"lead(ts) over ({BY_TIME}) - interval 1 microsecond"
    }
    first_hour = floor_hour(col(matched_ts_col))
    bucketed_df = (
        with_window_columns(
            packed_df, window_exprs, block, ahead=math.ceil(ttl / timedelta(hours=1))
        )
        .withColumn("_current_until", least("_replaced_at", col("ts") + lit(ttl)))
        .withColumnsRenamed({"city": "_city", "ts": matched_ts_col})
        .withColumn(
            "_step",
            explode(
                sequence(lit(0), whole_hours_between(first_hour, col("_current_until")))
            ),
        )
        .withColumn("_hour", first_hour + hours_interval(col("_step")))
    )
    join_condition = (
        (col("city") == col("_city"))
        & (floor_hour(col("ts")) == col("_hour"))
        & col("ts").between(col(matched_ts_col), col("_current_until"))
    )
    return requests_df.join(bucketed_df, join_condition, "left").select(
        *requests_df.columns, matched_ts_col, "_row.*"
    )

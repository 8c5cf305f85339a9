"""Resample raw readings into a gap-free hourly series per city.

Raw readings are never partitioned by city alone. They are first filtered to the time window, aligned to the grid and
deduplicated, which leaves at most one row per city and hour (2,161 for 90 days) regardless of input size. All later
steps are window functions over that bounded series and share one shuffle. See `long_series` for the equivalent
operators on unbounded time windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, when

from hazecast.domain import GASES, MODEL_MEASURES
from hazecast.functions.times import (
    MICROS_PER_HOUR,
    hours_interval,
    micros_between,
    timestamp_literal,
    whole_hours_between,
)
from hazecast.operators.dedup import deduplicate_readings
from hazecast.operators.joins import join_summary, summarize_for_join
from hazecast.operators.reshape import aggregate_each, with_sql
from hazecast.runtime import checkpoint, partitions_for

DEFAULT_WINDOW_DAYS = 90
# Maximum number of missing hours to forward-fill. Anything longer is flagged as a long gap.
FORWARD_FILL_HOURS = 6

BY_TIME = "partition by city order by ts"


def trailing_spans(readings: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Return each city's `latest` timestamp and its `earliest` within `days` of that, or overall if `days` <= 0.

    Scans the input only once. Timestamps on the same day that are a whole number of hours apart are pre-aggregated
    into one hour bitmask, and both aggregations read that much smaller result.
    """
    if days <= 0:
        return readings.groupBy("city").agg(
            F.min("ts").alias("earliest"), F.max("ts").alias("latest")
        )
    hour_masks = (
        readings.filter("city is not null")
        .groupBy("city", (col("ts") - hours_interval(hour("ts"))).alias("hour_zero"))
        .agg(expr("bit_or(shiftleft(1, hour(ts))) as present"))
    )
    timestamps = (
        hour_masks.withColumn("hour", expr("explode(sequence(0, 23))"))
        .filter("bit_get(present, hour) = 1")
        .select("city", (col("hour_zero") + hours_interval(col("hour"))).alias("ts"))
    )
    ts_in_window = when(
        col("ts") >= col("latest") - hours_interval(24 * days), col("ts")
    )
    with_latest = timestamps.join(
        summarize_for_join(timestamps, "city", latest=F.max("ts")), "city"
    )
    return summarize_for_join(
        with_latest, "city", earliest=F.min(ts_in_window), latest=F.max("ts")
    )


def match_to_grid(
    readings: DataFrame, window_days: int, measures: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each city's `grid_start` and exclusive `grid_end`, and the first-arriving reading at each observed step."""
    grid_end = col("earliest") + hours_interval(
        whole_hours_between(col("earliest"), col("latest")) + 1
    )
    spans = trailing_spans(readings, window_days)
    spans = checkpoint(
        spans.select(
            "city", col("earliest").alias("grid_start"), grid_end.alias("grid_end")
        )
    )
    if min_grid_start := spans.agg(F.min("grid_start")).first()[0]:
        # A literal lower bound enables predicate pushdown, so the scan skips data older than every city's window.
        readings = readings.filter(col("ts") >= timestamp_literal(min_grid_start))

    offset_micros = micros_between(col("grid_start"), col("ts"))
    observed = join_summary(readings, spans, ["city"], spread_by="ts").filter(
        expr("ts >= grid_start") & (offset_micros % MICROS_PER_HOUR == 0)
    )
    if "reading_id" in readings.columns:
        observed = deduplicate_readings(observed, [*measures, "grid_end"])
    return spans, observed


def estimate_grid_partitions(spans: DataFrame) -> int:
    """Estimate the number of partitions for the grid covering `spans`.

    Spark would otherwise size partitions from the readings, before gap rows and feature columns are added.
    """
    n_hours = spans.agg(
        F.sum(whole_hours_between(col("grid_start"), col("grid_end")))
    ).first()[0]
    return partitions_for(spans.sparkSession, n_hours or 0)


def hourly_grid(
    readings: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
    measures: Sequence[str] = MODEL_MEASURES,
) -> DataFrame:
    """Resample to one row per city and hour, from the city's earliest timestamp in the trailing window to its latest.

    Each step takes the first-arriving reading with that exact timestamp, or nulls if there is none. Off-grid readings
    are dropped. Without a `reading_id` column, `readings` must already be unique by city and timestamp.
    """
    spans, observed = match_to_grid(readings, window_days, measures)
    if (
        n_partitions := estimate_grid_partitions(spans)
    ) > readings.sparkSession.sparkContext.defaultParallelism:
        observed = observed.repartition(n_partitions, "city")
    # Explode each observed row into the missing hours up to the next one, which avoids joining to a calendar table.
    hours_covered = whole_hours_between(
        col("ts"), expr(f"coalesce(lead(ts) over ({BY_TIME}), grid_end)")
    )
    return (
        observed.withColumn("hours_covered", hours_covered)
        .withColumn("step", expr("explode(sequence(0, hours_covered - 1))"))
        .selectExpr(
            "city",
            "ts + step * interval 1 hour as ts",
            *(f"if(step = 0, {m}, null) as {m}" for m in measures),
        )
    )


def flag_gaps(
    grid: DataFrame,
    measures: Sequence[str] = MODEL_MEASURES,
    limit: int = FORWARD_FILL_HOURS,
) -> DataFrame:
    """Add the flags `is_imputed`, set when any measure is null, and `is_long_gap`.

    A long gap is a run of more than `limit` imputed rows, plus the last complete row before it. A row is part of one
    if and only if `limit + 1` consecutive imputed rows end at that row or at one of the next `limit + 1` rows.
    """
    ends_long_run_sql = (
        f"sum(is_imputed) over ({BY_TIME} rows {limit} preceding) > {limit}"
    )
    is_long_gap_sql = f"max(ends_long_run) over ({BY_TIME} rows between current row and {limit + 1} following)"
    return (
        grid.selectExpr(
            "*", f"int({' or '.join(f'{m} is null' for m in measures)}) as is_imputed"
        )
        .selectExpr("*", f"int({ends_long_run_sql}) as ends_long_run")
        .selectExpr("* except (ends_long_run)", f"{is_long_gap_sql} as is_long_gap")
    )


def forward_fill(
    grid: DataFrame,
    measures: Sequence[str] = MODEL_MEASURES,
    limit: int | None = FORWARD_FILL_HOURS,
) -> DataFrame:
    """Fill nulls with the last non-null value in the preceding `limit` rows, or in all preceding rows if it is None."""
    window_spec = f"{BY_TIME} rows {'unbounded' if limit is None else limit} preceding"
    return with_sql(
        grid, {m: f"last({m}, true) over ({window_spec})" for m in measures}
    )


def median_fill(grid: DataFrame, measures: Sequence[str] = MODEL_MEASURES) -> DataFrame:
    """Fill nulls with the city's exact median. A measure that a city never reports stays null.

    The median is computed over the whole series, so it leaks a little validation and test data into the training
    rows. See `models.scaling` for imputation fitted on training rows only.
    """
    return with_sql(
        grid,
        {m: f"coalesce({m}, median({m}) over (partition by city))" for m in measures},
    )


def clip_negative_gases(df: DataFrame, gases: Sequence[str] = GASES) -> DataFrame:
    """Clip negative concentrations, which are sensor artefacts, to zero."""
    return with_sql(df, {gas: f"if({gas} < 0, 0, {gas})" for gas in gases})


def fill_gaps(readings: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Resample to an hourly grid, flag gaps, forward-fill, then fill the remaining nulls with medians."""
    return median_fill(forward_fill(flag_gaps(hourly_grid(readings, window_days))))


def repair(readings: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Fill gaps, then clip negative gas concentrations."""
    return clip_negative_gases(fill_gaps(readings, window_days))


def observed_flags(measures: Sequence[str] = MODEL_MEASURES) -> dict[str, str]:
    """Return SQL expressions for flag columns that record which values were non-null before filling."""
    return {f"{m}_observed": f"{m} is not null" for m in measures}


def _median_is_negative_sql(column: str) -> str:
    """Build a SQL aggregate that checks whether the median is negative without sorting.

    Compares the counts of negative and non-negative values. On a tie, it averages the values on either side of zero.
    """
    count_diff = f"2 * count_if({column} < 0) - count({column})"
    midpoint = f"max(if({column} < 0, {column}, null)) / 2 + min(if({column} >= 0, {column}, null)) / 2"
    return f"{count_diff} > 0 or ({count_diff} = 0 and {midpoint} < 0)"


def count_repairs(
    forward_filled: DataFrame, measures: Sequence[str] = MODEL_MEASURES
) -> DataFrame:
    """Compute `repair_account` from a flagged, forward-filled grid with `observed_flags`, under any partitioning."""

    def build_aggregates(measure: str) -> dict[str, str]:
        # Median imputation fills either all of a city's remaining nulls or none, so counts are enough to derive its effect.
        n_non_null = f"count({measure})"
        n_observed = f"count_if({measure}_observed)"
        n_clipped = f"count_if({measure} < 0) + if({_median_is_negative_sql(measure)}, count(*) - {n_non_null}, 0)"
        return {
            "n_rows": "count(*)",
            "n_observed": n_observed,
            "n_carried": f"{n_non_null} - {n_observed}",
            "n_median": f"if({n_non_null} > 0, count(*) - {n_non_null}, 0)",
            "n_left_null": f"if({n_non_null} > 0, 0, count(*))",
            "n_clipped": n_clipped if measure in GASES else "0L",
            "imputed_pct": "100D * sum(is_imputed) / count(*)",
            "long_gap_pct": "100D * sum(is_long_gap) / count(*)",
        }

    return aggregate_each(
        forward_filled, ["city"], measures, "measure", build_aggregates
    )


def repair_account(
    grid: DataFrame, measures: Sequence[str] = MODEL_MEASURES
) -> DataFrame:
    """Count the values in `grid` that each repair step fills or changes, per city and measure."""
    flagged = with_sql(flag_gaps(grid, measures), observed_flags(measures))
    return count_repairs(forward_fill(flagged, measures), measures)

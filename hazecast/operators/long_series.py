"""Gap repair, feature engineering and training examples for time series of unbounded length.

`repair` processes each city's grid in a single task, which is fine for the few months used in training but does not
scale to the full history. This module partitions each series into time blocks and uses `scans` to propagate fill
values, gap lengths and row positions across block boundaries. It produces the same rows with a few extra passes.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from hazecast.domain import GAP_FLAGS, MODEL_MEASURES, SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.functions.times import (
    floor_hour,
    hours_interval,
    time_bucket_index,
    whole_hours_between,
)
from hazecast.operators import examples
from hazecast.operators.features import add_features
from hazecast.operators.joins import join_summary
from hazecast.operators.repair import (
    FORWARD_FILL_HOURS,
    count_repairs,
    estimate_grid_partitions,
    match_to_grid,
    observed_flags,
)
from hazecast.operators.reshape import melt, with_sql
from hazecast.operators.scans import RunningAggregate, scan
from hazecast.operators.statistics import exact_quantiles, median_bounds
from hazecast.runtime import checkpoint, materialize

# Sized so that a block plus its feature lookback and lookahead fits in the 4,096-row in-memory window buffer.
BLOCK_DURATION = timedelta(days=150)
# Longest training window that can still be processed with one task per city.
MAX_UNBLOCKED_WINDOW_DAYS = 730

_HOUR = timedelta(hours=1)


def is_long_window(window_days: int) -> bool:
    """Return whether the window needs the block-partitioned operators. A value of 0 or less means the full history."""
    return not 0 < window_days <= MAX_UNBLOCKED_WINDOW_DAYS


def hourly_grid(
    readings: DataFrame, window_days: int = 0, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Build `repair.hourly_grid` partitioned by city and `block`, so even a single long gap is generated in parallel.

    Blocks are numbered backwards from the end of each city's grid. Each block starts with a placeholder row, and every
    row is exploded into the hours up to the next row, so assigning readings to blocks takes only one shuffle.
    """
    spans, observed = match_to_grid(
        readings.filter("city is not null"), window_days, MODEL_MEASURES
    )
    ts = col("ts")
    start = col("grid_start")
    end = col("grid_end")
    block_hours = block // _HOUR
    offsets = explode(
        sequence(
            lit(block_hours),
            whole_hours_between(start, end) + block_hours - 1,
            lit(block_hours),
        )
    )
    block_starts = spans.withColumn("reach", offsets).select(
        "city",
        greatest(end - hours_interval(col("reach")), start).alias("ts"),
        end,
        lit(False).alias("is_observed"),
    )
    # Keep the block non-nullable. Otherwise downstream joins push down a null filter that prevents shuffle reuse.
    block_index = coalesce(
        floor((block_hours - whole_hours_between(ts, end)) / block_hours), lit(0)
    )
    next_ts = expr("lead(ts) over (partition by city, block order by ts, is_observed)")
    measure_exprs = (f"if(step = 0, {m}, null) as {m}" for m in MODEL_MEASURES)
    return (
        observed.selectExpr(
            *SERIES_KEY, "grid_end", "true as is_observed", *MODEL_MEASURES
        )
        .unionByName(block_starts, allowMissingColumns=True)
        .withColumn("block", block_index)
        .repartition(estimate_grid_partitions(spans), "city", "block")
        .withColumn(
            "hours_covered",
            whole_hours_between(
                ts, coalesce(next_ts, end + hours_interval(col("block") * block_hours))
            ),
        )
        .filter("hours_covered > 0")
        .withColumn("step", expr("explode(sequence(0, hours_covered - 1))"))
        .selectExpr(
            "city", "ts + step * interval 1 hour as ts", *measure_exprs, "block"
        )
    )


def flag_gaps_and_forward_fill(
    grid: DataFrame, limit: int | None = FORWARD_FILL_HOURS, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `repair.flag_gaps` and `repair.forward_fill` to an `hourly_grid`, passing through the `keep` columns.

    Also adds `gap_hours`, the length of the run of imputed rows that contains or immediately follows each row.
    """
    complete_ts_sql = "if(is_imputed = 0, ts, null)"
    aggregates = {
        "first_ts": RunningAggregate("min", "ts", "all"),
        "last_ts": RunningAggregate("max", "ts", "all"),
        "whole_before": RunningAggregate("max", complete_ts_sql),
        "whole_after": RunningAggregate("min", complete_ts_sql, "ahead"),
        **{
            f"last_{m}": RunningAggregate(
                "max", f"if({m} is null, null, struct(ts, {m} as value))"
            )
            for m in MODEL_MEASURES
        },
    }
    flagged = grid.selectExpr(
        "*", f"int({' or '.join(f'{m} is null' for m in MODEL_MEASURES)}) as is_imputed"
    )
    gap_sql = "coalesce(whole_after, last_ts + interval 1 hour) - coalesce(whole_before, first_ts - interval 1 hour)"
    fill_cutoff_sql = "first_ts" if limit is None else f"ts - interval {limit} hour"
    return scan(flagged, ["city"], "block", "ts", aggregates, is_dealt=True).selectExpr(
        *SERIES_KEY,
        *keep,
        *(
            f"if(last_{m}.ts >= {fill_cutoff_sql}, last_{m}.value, null) as {m}"
            for m in MODEL_MEASURES
        ),
        "is_imputed",
        f"({gap_sql}) div interval 1 hour - 1 as gap_hours",
        f"int(gap_hours > {FORWARD_FILL_HOURS}) as is_long_gap",
    )


def _with_measure_summary(
    df: DataFrame, summary: DataFrame, value: Column
) -> DataFrame:
    """Add `by_slot`, a per-city map from measure slot to `value` evaluated on `summary`."""
    by_slot = map_from_entries(collect_list(struct("slot", value))).alias("by_slot")
    return join_summary(
        df,
        checkpoint(summary.groupBy("city").agg(by_slot)),
        ["city"],
        spread_by="ts",
        how="left",
    )


def median_fill(grid: DataFrame) -> DataFrame:
    """Apply `repair.median_fill` without collecting a city's values in one task. Reads `grid` three times.

    The distinct values of all cities would be larger than the input, so values are first clipped to bounds around
    the median.
    """
    keys = ["city", "slot"]
    bounds = median_bounds(melt(grid, ["city"], MODEL_MEASURES), keys)
    clipped = (
        melt(
            _with_measure_summary(grid, bounds, array("low", "high")),
            ["city", "by_slot"],
            MODEL_MEASURES,
        )
        .filter("value is not null")
        .selectExpr(
            *keys, "least(greatest(value, by_slot[slot][0]), by_slot[slot][1]) as value"
        )
    )
    with_medians = _with_measure_summary(
        grid, exact_quantiles(clipped, keys, {"median": 0.5}), col("median")
    )
    fill_exprs = {
        m: f"coalesce({m}, by_slot[{slot}])" for slot, m in enumerate(MODEL_MEASURES)
    }
    return with_sql(with_medians, fill_exprs).drop("by_slot")


def fill_gaps(
    readings: DataFrame, window_days: int = 0, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Block-partitioned version of `repair.fill_gaps` that also adds `gap_hours`."""
    return median_fill(
        materialize(
            flag_gaps_and_forward_fill(hourly_grid(readings, window_days, block))
        )
    )


def repair_account(grid: DataFrame) -> DataFrame:
    """Compute `repair.repair_account` for a block-partitioned grid."""
    flag_exprs = observed_flags()
    return count_repairs(
        flag_gaps_and_forward_fill(with_sql(grid, flag_exprs), keep=list(flag_exprs))
    )


def hourly_features(
    repaired: DataFrame, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Compute `features.hourly_features` per block, replicating the lookback and lookahead rows each block needs."""
    ts = col("ts")
    first_block, own_block, last_block = (
        time_bucket_index(ts + hours_interval(shift), block)
        for shift in (-max(HOURLY.horizons), 0, HOURLY.lookback)
    )
    partitioned = (
        repaired.select(
            "ts",
            "city",
            *HOURLY.measures,
            *GAP_FLAGS,
            explode(sequence(first_block, last_block)).alias("block"),
        )
        .repartition("city", "block")
        .selectExpr(
            "*", "row_number() over (partition by city, block order by ts) as row_no"
        )
    )
    features = add_features(partitioned, HOURLY, ("city", "block"))
    return features.filter(
        (col("row_no") > HOURLY.lookback) & (col("block") == own_block)
    ).drop("block", "row_no")


def _with_running_counts(
    df: DataFrame, counts: dict[str, RunningAggregate], block: timedelta
) -> DataFrame:
    """Add per-city running `counts` that accumulate across blocks. Reads `df` twice."""
    with_block = df.withColumn("block", time_bucket_index(col("ts"), block))
    return scan(with_block, ["city"], "block", "ts", counts).drop("block")


def with_positions(df: DataFrame, block: timedelta = BLOCK_DURATION) -> DataFrame:
    """Block-partitioned version of `examples.with_positions`.

    First checks whether every block holds consecutive hours, as on a grid. If so, positions are derived from the
    timestamps without shuffling the rows. Otherwise falls back to a scan, which gives the same result.
    """
    ts, first_ts = col("ts"), F.min("ts")
    with_block = df.withColumn("block", time_bucket_index(ts, block))
    offset_in_hour = ts - floor_hour(ts)
    is_grid = (F.min(offset_in_hour) == F.max(offset_in_hour)) & (
        whole_hours_between(first_ts, F.max(ts)) + 1 == count("*")
    )
    aggregates = (
        first_ts.alias("first_ts"),
        count("*").alias("size"),
        is_grid.alias("is_grid"),
    )
    block_stats = checkpoint(with_block.groupBy("city", "block").agg(*aggregates))
    if not block_stats.filter("not is_grid").isEmpty():
        counts = {
            "position": RunningAggregate("sum", "1"),
            "n_rows": RunningAggregate("sum", "1", "all"),
        }
        return _with_running_counts(df, counts, block).withColumn(
            "position", col("position") - 1
        )
    offsets = block_stats.selectExpr(
        "city",
        "block",
        "first_ts as _first_ts",
        "sum(size) over (partition by city order by block) - size as _earlier",
        "sum(size) over (partition by city) as n_rows",
    )
    position = (col("_earlier") + whole_hours_between(col("_first_ts"), ts)).alias(
        "position"
    )
    return join_summary(with_block, offsets, ["city", "block"], spread_by="ts").select(
        *df.columns, position, "n_rows"
    )


def chronological_split(df: DataFrame, block: timedelta = BLOCK_DURATION) -> DataFrame:
    """Block-partitioned version of `examples.chronological_split`."""
    return with_positions(df, block).selectExpr(
        *df.columns, f"{examples.split_sql()} as data_split"
    )


def split_labelled(
    df: DataFrame, train_fraction: float = 0.8, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Block-partitioned version of `examples.split_labelled`."""
    counts = {
        f"{prefix}_{horizon}h": RunningAggregate(
            "sum", f"int({HOURLY.delta(horizon)} is not null)", frame
        )
        for horizon in HOURLY.horizons
        for prefix, frame in (("n", "all"), ("seen", "so far"))
    }
    return examples.split_by_counts(
        _with_running_counts(df, counts, block), train_fraction
    )


def walk_forward_split(
    df: DataFrame, folds: int = examples.FOLDS, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Block-partitioned version of `examples.walk_forward_split`."""
    return with_positions(df, block).selectExpr(
        *df.columns, *examples.walk_forward_sql(folds)
    )


def add_recency_weights(
    split_df: DataFrame,
    half_life_fraction: float = examples.HALF_LIFE_SHARE,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Block-partitioned version of `examples.add_recency_weights`."""
    counts = {
        f"{prefix}_{horizon}h": RunningAggregate(
            "sum", f"int({examples.train_example_sql(horizon)})", frame
        )
        for horizon in HOURLY.horizons
        for prefix, frame in (("n", "all"), ("seen", "so far"))
    }
    return examples.recency_weights_from_counts(
        _with_running_counts(split_df, counts, block), half_life_fraction
    )


def apply_in_blocks(
    df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    back: int,
    block: timedelta = BLOCK_DURATION,
    ahead: int = 0,
) -> DataFrame:
    """Apply a per-city `operator` to each block independently.

    Each block is passed to the operator as a separate city, padded with `back` hours of lookback and `ahead` hours of
    lookahead. The padding rows are flagged with `is_copy`. In the result, `series` identifies the city and block.
    """
    first_block, own_block, last_block = (
        time_bucket_index(col("ts") + hours_interval(shift), block)
        for shift in (-ahead, 0, back)
    )
    replicated = df.withColumn("block", explode(sequence(first_block, last_block)))
    rekeyed = replicated.withColumns(
        {"city": struct("city", "block"), "is_copy": col("block") != own_block}
    )
    return operator(rekeyed.drop("block")).withColumns(
        {"series": col("city"), "city": col("city.city")}
    )


def with_window_columns(
    grid: DataFrame,
    columns: Mapping[str, str],
    block: timedelta | None,
    *,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add `columns`, given as per-city SQL window expressions spanning `back` hours before and `ahead` hours after.

    If `block` is None, each city is one window partition, which needs no shuffle if the grid is already partitioned
    by city.
    """
    if block is None:
        return with_sql(grid, columns)
    windowed = apply_in_blocks(
        grid, lambda df: with_sql(df, columns), back, block, ahead
    )
    return windowed.filter("not is_copy").drop("is_copy", "series")


def sliding_windows(
    split_df: DataFrame,
    *,
    length: int = examples.SEQUENCE_HOURS,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Block-partitioned version of `examples.sliding_windows` for consecutive hourly rows.

    The overlap between blocks is shorter than a full window, so it produces no duplicate windows.
    """
    windows = apply_in_blocks(
        split_df,
        lambda df: examples.sliding_windows(df, HOURLY, length),
        length - 1,
        block,
    )
    return windows.drop("series")

"""Lags, changes and rolling means measured by the clock, on series that have gaps and no grid."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit, pmod, sequence

from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import HOURLY, FeatureSet
from hazecast.functions.times import (
    MICROS_PER_HOUR,
    calendar_features,
    epoch_micros,
    hours_interval,
    time_bucket_index,
)
from hazecast.operators.scans import RunningAggregate, scan
from hazecast.operators.time_cells import MAX_CELL_ROWS, with_time_cells
from hazecast.runtime import checkpoint

BLOCK_DURATION = timedelta(days=30)

_FeatureSpecs = dict[str, tuple[str, str, int]]


def _add_range_frame_features(
    readings: DataFrame,
    members: _FeatureSpecs,
    lookback: int,
    block: timedelta,
    changed: str,
    by_phase: bool,
) -> DataFrame:
    """Add `members` and `_is_affected` from range frames. `by_phase` parts times that are not whole hours apart."""
    ts = col("ts")
    keys = ("city", "_block", "_phase")

    def frame(farthest: int, nearest: int = 0) -> str:
        series = f"partition by {', '.join(keys)} order by _micros"
        return f"over ({series} range between {farthest} preceding and {nearest} preceding)"

    def feature(kind: str, measure: str, step: int) -> str:
        earlier = (
            f"first({measure}) {frame(step * MICROS_PER_HOUR, step * MICROS_PER_HOUR)}"
        )
        mean = f"avg({measure}) {frame(step * MICROS_PER_HOUR - 1)}"
        return {"lag": earlier, "change": f"{measure} - {earlier}", "rolling": mean}[
            kind
        ]

    own_block, last_block = (
        time_bucket_index(time, block) for time in (ts, ts + hours_interval(lookback))
    )
    phase = pmod(epoch_micros(ts), lit(MICROS_PER_HOUR if by_phase else 1))
    windowed = [f"{feature(*member)} as {name}" for name, member in members.items()]
    # The shuffle is spelt out because rows that are already partitioned by city would satisfy a window, unsplit.
    return (
        readings.withColumns({"_micros": epoch_micros(ts), "_phase": phase})
        .withColumn("_block", explode(sequence(own_block, last_block)))
        .repartition(*keys)
        .selectExpr(
            "*",
            *windowed,
            f"max({changed}) {frame(lookback * MICROS_PER_HOUR)} as _is_affected",
        )
        .filter(col("_block") == own_block)
    )


def _rolling_means_from_running_totals(
    readings: DataFrame,
    means: _FeatureSpecs,
    lookback: int,
    changed: str,
    max_rows: int,
) -> DataFrame:
    """Per city and time, the rolling `means` and `_is_affected`, from running totals at both ends of each span."""
    ts = col("ts")
    back = hours_interval(col("back"))
    measures, steps = ({member[field] for member in means.values()} for field in (1, 2))
    asked = readings.withColumn("back", explode(lit(sorted({0, *steps})))).withColumn(
        "ts", ts - back
    )
    moments = asked.groupBy(*SERIES_KEY).agg(
        collect_list("back").alias("backs"),
        expr(f"max(if(back = 0 and {changed}, ts, null)) as changed_at"),
        # Totals of decimals can be subtracted without losing the small difference.
        *(
            expr(f"max(if(back = 0, try_cast({m} as decimal(27, 14)), null)) as {m}")
            for m in measures
        ),
    )
    totals = {"last_change": RunningAggregate("max", "changed_at")}
    for m in measures:
        totals |= {
            f"sum_{m}": RunningAggregate("sum", m),
            f"n_{m}": RunningAggregate("sum", f"int({m} is not null)"),
        }
    answers = scan(
        with_time_cells(checkpoint(moments), timedelta(days=1), max_rows),
        ["city"],
        "cell",
        "ts",
        totals,
    )

    def rise(total: str, step: int) -> str:
        return (
            f"double(sum(case back when 0 then {total} when {step} then -{total} end))"
        )

    ratios = (
        f"try_divide({rise(f'sum_{m}', n)}, {rise(f'n_{m}', n)}) as {name}"
        for name, (_, m, n) in means.items()
    )
    by_asker = (
        answers.withColumn("back", explode("backs"))
        .withColumn("ts", ts + back)
        .groupBy(*SERIES_KEY)
    )
    return by_asker.agg(
        (F.max("last_change") >= ts - hours_interval(lookback)).alias("_is_affected"),
        *map(expr, ratios),
    )


def add_time_based_features(
    readings: DataFrame,
    feature_set: FeatureSet = HOURLY,
    changed: str = "true",
    block: timedelta = BLOCK_DURATION,
    block_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Append the calendar and history features to `readings`, which hold each city and time once.

    A lag of N hours is the value exactly N hours earlier, or null, so a missed hour shifts nothing. A rolling mean
    covers the values after that moment, up to the row's own. Only the rows whose features can depend on a row for which
    the SQL condition `changed` holds are returned.

    A series is cut into spans of `block`, each with a copy of the hours that it looks back to. If one holds more than
    `block_rows`, its times lie far denser than hourly. Lags are then taken among the times that are whole hours apart,
    and means from running totals, so that even one hour spreads over tasks. The result is the same either way.
    """
    members = {
        name: (group.kind, *member)
        for group in feature_set.groups
        for name, member in group.members.items()
    }
    sizes = readings.groupBy("city", time_bucket_index(col("ts"), block)).count()
    lookback = feature_set.lookback
    if sizes.filter(col("count") > block_rows).isEmpty():
        featured = _add_range_frame_features(
            readings, members, lookback, block, changed, by_phase=False
        )
    else:
        means = {
            name: member for name, member in members.items() if member[0] == "rolling"
        }
        lags = {name: member for name, member in members.items() if name not in means}
        lagged = _add_range_frame_features(
            readings, lags, lookback, block, changed, by_phase=True
        ).drop("_is_affected")
        featured = lagged.join(
            _rolling_means_from_running_totals(
                readings, means, lookback, changed, block_rows
            ),
            list(SERIES_KEY),
        )
    dated = featured.filter("_is_affected").withColumns(
        calendar_features("ts", feature_set.calendar)
    )
    return dated.selectExpr(*readings.columns, *feature_set.calendar, *members)

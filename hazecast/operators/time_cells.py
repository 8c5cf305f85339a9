"""Split series into time buckets (cells) with a bounded row count, regardless of timestamp density."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, pmod, when

from hazecast.functions.times import EPOCH, micros_between, timestamp_literal
from hazecast.runtime import checkpoint

# Leaves room for context rows below the 4,096-row threshold at which Spark switches to a much slower window buffer.
MAX_CELL_ROWS = 3_000

_MICROSECOND = timedelta(microseconds=1)
# Each width evenly divides the previous one, and the smallest covers a single timestamp.
_CELL_WIDTHS = (
    timedelta(days=1),
    timedelta(hours=1),
    timedelta(seconds=1),
    timedelta(milliseconds=1),
    _MICROSECOND,
)


def span_start(width: timedelta) -> Column:
    """Return `ts` rounded down to a multiple of `width`, in microseconds since the epoch."""
    micros = micros_between(timestamp_literal(EPOCH), col("ts"))
    return micros - pmod(micros, lit(width // _MICROSECOND))


def with_time_cells(
    df: DataFrame, max_width: timedelta, max_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Add `cell`, the start of a time bucket in which the row's city has at most `max_rows` rows or one timestamp.

    Cells start at `max_width` (a day or an hour), and only oversized cells are subdivided.
    """
    bucketed_df = df.withColumn("cell", span_start(max_width))
    for width in _CELL_WIDTHS[_CELL_WIDTHS.index(max_width) + 1 :]:
        cell_sizes = bucketed_df.groupBy("city", "cell").agg(count("*").alias("_size"))
        oversized_cells = checkpoint(cell_sizes.filter(col("_size") > max_rows))
        if oversized_cells.isEmpty():
            break
        refined_cell = when(col("_size").isNull(), col("cell")).otherwise(
            span_start(width)
        )
        bucketed_df = bucketed_df.join(
            oversized_cells, ["city", "cell"], "left"
        ).select(*df.columns, refined_cell.alias("cell"))
    return bucketed_df

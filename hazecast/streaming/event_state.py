"""Keep each city's recent readings in Spark's keyed state store, with event-time expiry.

State is keyed by city and day. A new hour therefore updates only one key, a skewed city is spread across tasks, and
a whole day times out once it is outside the lookback of any on-time write. A write also sends lookup requests to the
neighboring days, which emit their readings without updating their state.

Event time is `written_at`. The watermark is advanced only by separate tick rows, because Spark would silently drop
writes behind the watermark. Such writes are emitted instead, with "absent" markers for the days missing from state.

Only minute-aligned timestamps are stored, which bounds the state per day regardless of the sensor's reporting rate.
Other writes bypass the state and leave a placeholder without measures, which also marks their day as "absent".
"""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazecast.functions.names import to_double_array
from hazecast.functions.times import (
    epoch_micros,
    floor_day,
    from_epoch_micros,
    time_bucket_index,
)

DAY = timedelta(days=1)

# Timestamps are passed to Python as epoch microseconds to avoid time zone conversion.
_WRITE_COLUMN_TYPES = {
    "ts": "long",
    "written_at": "long",
    "write_id": "long",
    "measures": "array<double>",
}
_WRITE_SCHEMA_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in _WRITE_COLUMN_TYPES.items()
)
_TIMESTAMP_COLUMNS = ("ts", "written_at")


def _is_minute_aligned() -> Column:
    return epoch_micros(col("ts")) % (timedelta(minutes=1) // timedelta.resolution) == 0


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest write per city and timestamp in each Arrow batch, to reduce hot keys before the shuffle.

    The `calls` column flags the one write per city and day that sends lookup requests to the neighboring days.
    """
    for batch in batches:
        writes = pa.table(batch).sort_by(
            [("written_at", "ascending"), ("write_id", "ascending")]
        )
        indexed_writes = writes.append_column("row", pa.array(np.arange(len(writes))))
        groups = (
            indexed_writes.group_by(["city", time_col]) for time_col in ("ts", "day")
        )
        latest_indices, lookup_indices = (
            group.aggregate([("row", "max")])["row_max"] for group in groups
        )
        yield from writes.take(latest_indices).append_column(
            "calls", pc.is_in(latest_indices, lookup_indices)
        ).to_batches()


def _messages(writes: DataFrame, measures: Sequence[str], reach_days: int) -> DataFrame:
    """Build the state function's input rows for each city and `day`.

    These are the day's writes or placeholders, plus lookup requests from neighboring days, which have null `measures`.
    """
    ts = col("ts")
    packed_df = writes.select(
        "city",
        time_bucket_index(ts, DAY).alias("day"),
        when(_is_minute_aligned(), epoch_micros(ts))
        .otherwise(epoch_micros(floor_day(ts)) + 1)
        .alias("ts"),
        epoch_micros(col("written_at")).alias("written_at"),
        "write_id",
        when(_is_minute_aligned(), to_double_array(measures))
        .otherwise(to_double_array([]))
        .alias("measures"),
    )
    day_offsets = expr(
        f"if(calls, array_append(sequence({-reach_days}, {reach_days}), null), array(0))"
    )
    return (
        packed_df.mapInArrow(
            _deduplicate_batches,
            f"city string, day long, {_WRITE_SCHEMA_DDL}, calls boolean",
        )
        .withColumn("shift", explode(day_offsets))
        .withColumn(
            "tick", expr("if(shift is null, timestamp_micros(written_at), null)")
        )
        .withWatermark("tick", "0 seconds")
        .where("tick is null")
        .withColumns(
            {
                "day": expr("day + shift"),
                "measures": expr("if(shift = 0, measures, null)"),
            }
        )
        .drop("calls", "shift")
    )


def with_recent_readings(
    writes: DataFrame,
    measures: Sequence[str],
    lookback: timedelta,
    lateness: timedelta,
    is_only_batch: bool = False,
) -> DataFrame:
    """For each micro-batch of `writes`, emit the readings within `lookback` before and after them.

    Writes must arrive no more than `lateness` after their `ts`. The result has the key, ordering and `measures`
    columns of the writes, plus a `role`: "new" for a write that became the latest for its city and timestamp, "known"
    for one that already was, or "absent". An "absent" row only signals that the state is incomplete for the day of its
    `ts`, so that day's "new" writes may not be the latest. This never happens if writes are in order and minute-aligned.

    Set `is_only_batch` only for a single-batch run with no prior state. Every day with readings then emits them for
    its own writes, so lookup requests are skipped. A later run can resume from the resulting state without the flag.
    """

    def update_state(
        key: tuple[str, int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        city, day = key
        latest_by_ts = {
            write[0]: tuple(write) for write in (state.get[0] if state.exists else ())
        }
        updated_timestamps = set()
        for pdf in pdf_iter:
            for ts, *order, values in zip(
                *(pdf[name].tolist() for name in _WRITE_COLUMN_TYPES)
            ):
                if values is not None and (ts, *order) > latest_by_ts.get(ts, ())[:-1]:
                    latest_by_ts[ts] = (ts, *order, values.tolist())
                    updated_timestamps.add(ts)

        roles = (
            (
                "absent"
                if not write[-1]
                else "new" if ts in updated_timestamps else "known"
            )
            for ts, write in latest_by_ts.items()
        )
        output_rows = [
            (city, role, *write) for role, write in zip(roles, latest_by_ts.values())
        ]
        expiry_ms = ((day + 1) * DAY + lookback + lateness) // timedelta(milliseconds=1)
        if expiry_ms <= state.getCurrentWatermarkMs():
            output_rows.append(
                (city, "absent", day * DAY // timedelta.resolution, 0, 0, None)
            )
            state.remove()
        elif updated_timestamps:
            # A day that only receives lookups keeps its stored timeout. Setting it again would rewrite its state.
            state.update((list(latest_by_ts.values()),))
            state.setTimeoutTimestamp(expiry_ms)
        if output_rows:
            yield pd.DataFrame(
                output_rows, columns=["city", "role", *_WRITE_COLUMN_TYPES]
            )

    stateful_df = (
        _messages(writes, measures, 0 if is_only_batch else math.ceil(lookback / DAY))
        .groupBy("city", "day")
        .applyInPandasWithState(
            update_state,
            outputStructType=f"city string, role string, {_WRITE_SCHEMA_DDL}",
            stateStructType=f"writes array<struct<{_WRITE_SCHEMA_DDL}>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    unpacked_df = stateful_df.select(
        "city",
        *(from_epoch_micros(col(name)).alias(name) for name in _TIMESTAMP_COLUMNS),
        "write_id",
        *(
            expr(f"nanvl(get(measures, {index}), null) as {name}")
            for index, name in enumerate(measures)
        ),
        "role",
    )
    return unpacked_df.unionByName(
        writes.where(~_is_minute_aligned())
        .withColumn("role", lit("new"))
        .select(unpacked_df.columns)
    )

"""Running sum, min and max over series of any length, implemented as a segmented scan (Blelloch, 1990).

A window function processes an entire series in one task. To avoid that, each series is split into blocks and each
block is aggregated to one row. A window over those rows computes each block's carry-in from the other blocks, after
which the blocks are processed in parallel.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a window frame.

    `over` selects the frame: "so far" (preceding rows and the current row), "ahead" (following rows) or "all".
    """

    function: Literal["sum", "min", "max"]
    value: str
    over: Literal["so far", "ahead", "all"] = "so far"


def _window_sql(
    aggregate: str, keys: Sequence[str], order_col: str, frame: str, with_own: bool
) -> str:
    direction = "desc" if frame == "ahead" else "asc"
    frame_end = (
        "unbounded following"
        if frame == "all"
        else "current row" if frame == "so far" and with_own else "1 preceding"
    )
    window_spec = f"partition by {', '.join(keys)} order by {order_col} {direction}"
    return f"{aggregate} over ({window_spec} rows between unbounded preceding and {frame_end})"


def scan(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    is_dealt: bool = False,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed per series identified by `keys`. Nulls are ignored, as in SQL.

    `order_col` must be unique within a series, and `block_col` must be non-decreasing in that order. The key, block
    and order columns must be non-null. `df` is read twice. The result is partitioned by keys and block, and does not
    depend on the block boundaries. Set `is_dealt` if `df` is already partitioned that way.
    """
    block_totals = df.groupBy(*keys, block_col).agg(
        *(
            expr(f"{function}({value}) as _{name}")
            for name, (function, value, _) in aggregates.items()
        )
    )
    carry_exprs, result_exprs = [], []
    for name, (function, value, frame) in aggregates.items():
        carry_exprs.append(
            f"{_window_sql(f'{function}(_{name})', keys, block_col, frame, with_own=False)} as _{name}"
        )
        within_block_sql = _window_sql(
            f"{function}({value})", [*keys, block_col], order_col, frame, with_own=True
        )
        result_exprs.append(
            f"{f'_{name}' if frame == 'all' else _COMBINE_SQL[function].format(f'_{name}', within_block_sql)} as {name}"
        )
    carry_df = block_totals.selectExpr(*keys, block_col, *carry_exprs)
    if is_dealt:
        # Spark underestimates the size of rows generated after a shuffle and would broadcast them into a single task.
        return df.join(carry_df.hint("shuffle_hash"), [*keys, block_col]).selectExpr(
            *df.columns, *result_exprs
        )
    # Repartition explicitly: input already partitioned by `keys` would satisfy the window without being split by block.
    return (
        df.repartition(*keys, block_col)
        .join(carry_df, [*keys, block_col])
        .selectExpr(*df.columns, *result_exprs)
    )

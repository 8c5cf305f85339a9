"""Exact grouped statistics that avoid loading an entire group into one task.

The operators take long-format input: the grouping keys and a double column `value`, or `x` and `y` for pairs.
An optional column `n` gives the frequency of each value.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    percentile,
    posexplode_outer,
    struct,
)

from hazecast.functions.names import quoted
from hazecast.operators.joins import join_summary
from hazecast.runtime import checkpoint

# Log-scale bucket ID, non-decreasing in the value, with a relative bucket width of 1 / {steps}. Adding 750 makes the
# logarithm of any double positive, so the value's sign alone determines the sign of the bucket ID.
_VALUE_BUCKET_SQL = (
    "coalesce(signum(value) * rint({steps} * (ln(abs(value)) + 750)), 0)"
)
# Each bucket has about two million slices, and each slice can hold about as many distinct doubles.
_BUCKET_STEPS, _SLICE_STEPS = 2**10, 2**31
# Coarse buckets have a relative width of 1/16, so a few dozen cover a sensor's full range.
_COARSE_STEPS = 2**4
# Maximum number of distinct values per group to process in a single task.
MAX_VALUES_PER_GROUP = 100_000


def _value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count = F.sum("n") if "n" in df.columns else F.count("*")
    return df.filter("value is not null").groupBy(*keys, "value").agg(count.alias("n"))


def _running_counts(counts: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count `up_to` for each value. The input column `below` counts values in earlier buckets."""
    sliced_df = counts.withColumn(
        "slice", expr(_VALUE_BUCKET_SQL.format(steps=_SLICE_STEPS))
    ).repartition(*bucket_keys, "slice")
    slice_sizes = sliced_df.groupBy(*bucket_keys, "slice").agg(F.sum("n").alias("size"))
    preceding_count = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("slice")
    ) - col("size")
    offsets = slice_sizes.select(
        *bucket_keys, "slice", preceding_count.alias("earlier")
    )
    within_slice_count = F.sum("n").over(
        Window.partitionBy(*bucket_keys, "slice").orderBy("value")
    )
    return sliced_df.join(offsets, [*bucket_keys, "slice"]).withColumn(
        "up_to", col("below") + col("earlier") + within_slice_count
    )


def _find_buckets_at_positions(
    buckets: DataFrame, keys: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return the buckets containing any of `positions`, with the preceding count `below` and group count `total`."""
    group_window = Window.partitionBy(*keys)
    return (
        buckets.withColumn(
            "below", F.sum("size").over(group_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(
            " or ".join(
                f"(below <= ceil({p}) and floor({p}) < below + size)" for p in positions
            )
        )
    )


def median_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return narrow bounds `low` and `high` on the middle values of each non-empty group. Rows are unweighted.

    Clipping values to these bounds preserves the median and leaves few distinct values to count.
    """
    bucket = expr(_VALUE_BUCKET_SQL.format(steps=_COARSE_STEPS)).alias("bucket")
    bucket_aggs = (
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    buckets = df.filter("value is not null").groupBy(*keys, bucket).agg(*bucket_aggs)
    median_buckets = _find_buckets_at_positions(buckets, keys, ["(0.5D * (total - 1))"])
    return median_buckets.groupBy(*keys).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each named quantile q per non-empty group, interpolating linearly at position q(n - 1).

    Spark's built-in `percentile` keeps all of a group's values in one buffer. This implementation counts values in
    narrow ordered buckets, uses cumulative counts to find the buckets containing the target positions, and sorts
    only those buckets, split into slices that run in parallel.
    """
    counts = _value_counts(df, keys).withColumn(
        "bucket", expr(_VALUE_BUCKET_SQL.format(steps=_BUCKET_STEPS))
    )
    positions = {name: f"({q!r}D * (total - 1))" for name, q in quantiles.items()}
    target_buckets = _find_buckets_at_positions(
        counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("size")),
        keys,
        positions.values(),
    )
    ranked_df = _running_counts(
        counts.join(target_buckets, [*keys, "bucket"]), [*keys, "bucket"]
    )

    def build_interpolation_sql(position: str) -> str:
        lower, upper = (
            f"min(if(up_to > {round_fn}({position}), value, null))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({position} - floor({position}))"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    return ranked_df.groupBy(*keys).agg(
        *(expr(build_interpolation_sql(p)).alias(name) for name, p in positions.items())
    )


def with_median(
    counts: DataFrame, keys: Sequence[str], max_values: int = MAX_VALUES_PER_GROUP
) -> DataFrame:
    """Add each group's exact `median` to `counts`, which must be materialized with one row per group and value.

    Sensor values repeat, so groups usually have low cardinality and a window function is by far the cheapest option.
    If any group has more than `max_values` distinct values, fall back to `exact_quantiles`, which gives the same result.
    """
    if counts.groupBy(*keys).count().filter(col("count") > max_values).isEmpty():
        return counts.withColumn(
            "median", percentile("value", 0.5, col("n")).over(Window.partitionBy(*keys))
        )
    return join_summary(
        counts,
        checkpoint(exact_quantiles(counts, keys, {"median": 0.5})),
        keys,
        "value",
        "left",
    )


def histogram(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Count each non-empty group's values in `bins` equal-width bins over its range, including empty bins.

    A value on a bin edge goes to the upper bin, and the maximum goes to the last bin. A constant group uses a range
    of width 1 centred on its value.
    """
    counts = _value_counts(df, keys)
    padding = "if(min(value) = max(value), 0.5D, 0)"
    ranges = counts.groupBy(*keys).agg(
        expr(f"min(value) - {padding} as low"), expr(f"max(value) + {padding} as high")
    )
    bin_index = expr(
        f"int(least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1}))"
    )
    bin_counts = (
        join_summary(counts, checkpoint(ranges), keys, spread_by="value")
        .groupBy(*keys, "low", "high", bin_index.alias("bin_no"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "n"))).alias("counts"))
    )
    return bin_counts.withColumn(
        "bin_no", expr(f"explode(sequence(0, {bins - 1}))")
    ).selectExpr(
        *keys,
        "bin_no",
        f"low + (high - low) * bin_no / {bins} as bin_low",
        f"low + (high - low) * (bin_no + 1) / {bins} as bin_high",
        "coalesce(counts[bin_no], 0) as n",
    )


def melt_column_pairs(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot column pairs into rows containing the `keys`, the pair index `slot`, `x` and `y`."""
    xs, ys = (
        ", ".join(f"double({quoted(name)})" for name in columns)
        for columns in zip(*pairs)
    )
    return (
        df.selectExpr(*keys, f"array({xs}) as xs", f"array({ys}) as ys")
        .select("*", posexplode_outer("xs").alias("slot", "x"))
        .selectExpr(*keys, "slot", "x", "ys[slot] as y")
    )


def linear_regression_stats(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` and the least-squares fit of y on x per group, over the `n_pairs` rows with both non-null.

    `r` is null if x or y is constant; `slope` and `intercept` are null if x is. Constant columns are detected by
    comparing min and max, because a variance merged across tasks may not be exactly zero.
    """
    masked_pairs = pairs.selectExpr(
        *keys, "if(y is null, null, x) as x", "if(x is null, null, y) as y"
    )
    slope = "if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), null)"
    r = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return masked_pairs.groupBy(*keys).agg(
        F.count("x").alias("n_pairs"),
        expr(f"{slope} as slope"),
        expr(f"avg(y) - {slope} * avg(x) as intercept"),
        expr(
            f"if(min(x) < max(x) and min(y) < max(y), if(abs({r}) > 1, signum({r}), {r}), null) as r"
        ),
    )

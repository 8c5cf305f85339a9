"""Per-city descriptive statistics for readings: distributions, bands, seasonality, trends and previews.

All rows are included, even duplicate hours. Aggregates use map-side partial aggregation and previews use per-group
top-k, so a skewed city with a third of all rows is no slower than the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hazecast.domain import BANDS, MEASURES
from hazecast.functions.aqi import band
from hazecast.functions.names import lookup
from hazecast.functions.numbers import percent
from hazecast.functions.times import calendar_features
from hazecast.operators.dedup import top_n_per_group
from hazecast.operators.features import daily_means
from hazecast.operators.reshape import aggregate_each, melt, slot_name
from hazecast.operators.statistics import exact_quantiles, with_median
from hazecast.runtime import checkpoint

HEALTH_THRESHOLDS = (100, 150, 200, 300)
SEASONAL_DIMENSIONS = ("hour", "day_of_week", "month")


def _summary(value: str) -> dict[str, str]:
    return {
        "n_valid": f"count({value})",
        "null_pct": f"100D * count_if({value} is null) / count(*)",
        "min_value": f"min({value})",
        "mean_value": f"avg({value})",
        "max_value": f"max({value})",
        "std_value": f"stddev_samp({value})",
    }


def _summary_columns(value: str) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in _summary(value).items()]


def overview(df: DataFrame) -> DataFrame:
    """Summarize each city: null count over the available measures, AQI range and mean, and earliest peak timestamp."""
    null_count_sql = " + ".join(
        ["0L", *(f"count_if({m} is null)" for m in MEASURES if m in df.columns)]
    )
    aqi = col("aqi") if "aqi" in df.columns else lit(None).cast("double")
    return df.groupBy("city").agg(
        expr(null_count_sql).alias("n_null_cells"),
        F.min(aqi).alias("aqi_min"),
        avg(aqi).alias("aqi_mean"),
        F.max(aqi).alias("aqi_max"),
        min_by("ts", when(aqi.isNotNull(), struct(-aqi, "ts"))).alias("worst_ts"),
    )


def aqi_statistics(readings: DataFrame) -> DataFrame:
    """Compute per-city AQI central tendency, dispersion, bias-corrected skewness and threshold exceedances."""
    counts = checkpoint(
        readings.groupBy("city", col("aqi").alias("value")).agg(F.count("*").alias("n"))
    )

    def count_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, n, 0))")

    n = count_where("value is not null")
    exceedances = {}
    for threshold in HEALTH_THRESHOLDS:
        n_exceeding = count_where(f"value >= {threshold}")
        exceedances |= {
            f"n_ge_{threshold}": n_exceeding,
            f"pct_ge_{threshold}": percent(n_exceeding, n),
        }
    # Take moments about the median for numerical stability: it is within one standard deviation of the mean.
    m1, m2, m3 = (
        try_divide(expr(f"sum(n * pow(value - median, {power}))"), n)
        for power in (1, 2, 3)
    )
    variance = m2 - m1 * m1
    third_moment = m3 - m1 * (3 * m2 - 2 * m1 * m1)
    skew = when(variance == 0, 0.0).otherwise(try_divide(third_moment, variance**1.5))
    columns = {
        "n_valid": n,
        "valid_pct": percent(n, F.sum("n")),
        "aqi_min": F.min("value"),
        "aqi_max": F.max("value"),
        "aqi_mean": try_divide(expr("sum(n * value)"), n),
        "aqi_median": F.max("median"),
        "aqi_std": when(n >= 2, sqrt(variance * n / (n - 1))),
        "aqi_skew": when(n >= 3, skew * sqrt(n * (n - 1.0)) / (n - 2)),
        **exceedances,
        "n_ge_500": count_where("value >= 500"),
    }
    return (
        with_median(counts, ["city"])
        .groupBy("city")
        .agg(*(column.alias(name) for name, column in columns.items()))
    )


def measure_statistics(
    readings: DataFrame, measures: Sequence[str] = MEASURES[1:]
) -> DataFrame:
    """Compute count, null percentage, range, exact median, mean and sample standard deviation per city and measure."""
    moments = aggregate_each(readings, ["city"], measures, "measure", _summary)
    medians = exact_quantiles(
        melt(readings, ["city"], measures), ["city", "slot"], {"median_value": 0.5}
    )
    measure_index = lookup(
        {measure: index for index, measure in enumerate(measures)}, col("measure")
    )
    return (
        moments.withColumn("slot", measure_index)
        .join(medians, ["city", "slot"], "left")
        .select(
            "city",
            "measure",
            "n_valid",
            "null_pct",
            "min_value",
            "median_value",
            "mean_value",
            "max_value",
            "std_value",
        )
    )


def label_statistics(examples: DataFrame) -> DataFrame:
    """Summarize the 'absolute' and 'delta' labels per horizon, with exact percentiles of `abs(delta)`."""
    labels = examples.selectExpr(
        "horizon_h",
        "stack(2, 'absolute', actual, 'delta', delta) as (label_kind, value)",
    )
    keys = ["horizon_h", "label_kind"]
    moments = labels.groupBy(*keys).agg(*_summary_columns("value"))
    abs_deltas = examples.selectExpr("horizon_h", "abs(delta) as value")
    quantiles = exact_quantiles(
        abs_deltas, ["horizon_h"], {"abs_median": 0.5, "abs_p95": 0.95}
    )
    return moments.join(
        quantiles.withColumn("label_kind", lit("delta")), keys, "left"
    ).selectExpr(
        *keys,
        "n_valid as n",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
        "abs_median",
        "abs_p95",
    )


def count_by_band(readings: DataFrame) -> DataFrame:
    """Count rows per city and AQI band under two banding schemes, including empty bands.

    Scheme 'six' excludes out-of-range values. Scheme 'four' groups all values above 150 into one band.
    """
    aqi = col("aqi")
    schemes = {"six": BANDS, "four": BANDS[:4]}
    banded = readings.withColumns(
        {
            "six": when((aqi > -1) & (aqi <= 501), band(aqi)),
            "four": band(aqi, BANDS[:4]),
        }
    )
    counts_sql = ", ".join(
        f"struct('{scheme}' as scheme, '{aqi_band.name}' as band, count_if({scheme} = '{aqi_band.name}') as n)"
        for scheme, bands in schemes.items()
        for aqi_band in bands
    )
    return (
        banded.groupBy("city")
        .agg(F.count("aqi").alias("n_valid"), expr(f"array({counts_sql}) as counts"))
        .select("city", "n_valid", inline("counts"))
        .select(
            "city",
            "scheme",
            "band",
            "n",
            percent(col("n"), col("n_valid")).alias("pct"),
        )
    )


def seasonal_statistics(readings: DataFrame) -> DataFrame:
    """Compute each city's AQI mean and sample standard deviation by hour of day, day of week and month."""
    buckets = array(*calendar_features("ts", SEASONAL_DIMENSIONS).values())
    return (
        readings.select("city", "aqi", posexplode(buckets).alias("slot", "bucket"))
        .groupBy("city", "slot", "bucket")
        .agg(
            F.count("aqi").alias("n"),
            avg("aqi").alias("aqi_mean"),
            stddev_samp("aqi").alias("aqi_std"),
        )
        .select(
            "city",
            slot_name(SEASONAL_DIMENSIONS).alias("dimension"),
            "bucket",
            "n",
            "aqi_mean",
            "aqi_std",
        )
    )


def daily_aqi_trend(readings: DataFrame, days: int = 30) -> DataFrame:
    """Compute each city's daily mean AQI, its band and a rolling mean over the last `days` dates with readings."""
    window = Window.partitionBy("city").orderBy("reading_date").rowsBetween(1 - days, 0)
    return daily_means(readings, ["aqi"]).select(
        "city",
        "reading_date",
        col("aqi").alias("aqi_mean"),
        band(col("aqi")).alias("band"),
        when(F.count("aqi").over(window) == days, avg("aqi").over(window)).alias(
            f"aqi_rolling_{days}"
        ),
    )


def head_and_tail_per_city(
    df: DataFrame, order: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each city's first and last `count` rows by `order`. `edge_no` counts from the end named in `edge`."""
    head_df = top_n_per_group(df, ["city"], order, count, "edge_no").withColumn(
        "edge", lit("first")
    )
    tail_df = top_n_per_group(
        df, ["city"], [desc(name) for name in order], count, "edge_no"
    )
    union_df = head_df.union(tail_df.withColumn("edge", lit("last")))
    return union_df.selectExpr(
        "city", "edge", "edge_no", "* except (city, edge, edge_no)"
    )


def sample_per_city(
    df: DataFrame, id_cols: Sequence[str], count: int = 5, seed: int = 0
) -> DataFrame:
    """Sample `count` random rows per city, without replacement.

    Each row's sort key is a hash of the seed and its `id_cols`, so it is deterministic and independent of file
    order, other rows and task retries.
    """
    sample_df = top_n_per_group(
        df, ["city"], [xxhash64(lit(seed), *id_cols), *id_cols], count, "sample_no"
    )
    return sample_df.selectExpr("city", "sample_no", "* except (city, sample_no)")


def top_aqi_rows(df: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` rows with the highest AQI per city, breaking ties by earliest timestamp."""
    top_df = top_n_per_group(
        df.filter("aqi is not null"), ["city"], [desc("aqi"), "ts"], count, "worst_rank"
    )
    return top_df.selectExpr("city", "worst_rank", "* except (city, worst_rank)")

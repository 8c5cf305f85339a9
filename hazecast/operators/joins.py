"""Skew-safe joins of rows to their per-group aggregates, without shuffling a whole group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

BROADCAST_LIMIT_SETTING = "spark.hazecast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 32


def summarize_for_join(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates per `key`, for joining to a DataFrame that may have hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for it, and a plain aggregate
    would already be partitioned by the join key. Grouping by a struct of the key avoids that.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupBy(struct(key).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join `df` to `summary`, which must have one row per key and already be materialized, e.g. by `checkpoint`.

    The summary grows with key cardinality, so its size determines the join strategy. A small summary is broadcast,
    which avoids shuffling `df`. A large one is joined on the keys plus a salt hashed from the `spread_by` column.
    Salting splits hot keys, and since no downstream step can reuse that partitioning, AQE is free to split them
    further.

    `repartition_fn` repartitions the result. It runs before a broadcast join to keep the summary out of that shuffle.
    """
    size_bytes = summary.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    ):
        return repartition_fn(df).join(broadcast(summary), list(keys), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    replicated_summary = summary.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return repartition_fn(
        salted_df.join(replicated_summary, [*keys, "_salt"], how).drop("_salt")
    )

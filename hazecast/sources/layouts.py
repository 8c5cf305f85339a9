"""Partitioning of the output tables that grow over time, defined as SQL expressions for each row's partition value."""

from pyspark.sql import SparkSession

# Set this so that rewriting one online store bucket is cheap. A table's bucket count is fixed at creation.
CITY_BUCKETS_SETTING = "spark.hazecast.cityBuckets"
DEFAULT_CITY_BUCKETS = 8


def _partition_by_period(column: str, date_format: str) -> str:
    return f"coalesce(left(string(date({column})), {len(date_format)}), 'undated')"


def partition_by_day(column: str) -> str:
    return _partition_by_period(column, "YYYY-MM-DD")


def partition_by_month(column: str) -> str:
    return _partition_by_period(column, "YYYY-MM")


_CITY_BUCKET_SQL = "string(pmod(xxhash64(city), {buckets}))"

# Partition history (grows daily) by month, live tables (grow hourly) by day, and current-state tables by city hash.
_PARTITION_EXPRESSIONS = {
    "readings": partition_by_month("ts"),
    "backfill_responses": partition_by_month("start_date"),
    "poll_attempts": partition_by_day("polled_at"),
    "poll_readings": partition_by_day("polled_at"),
    "skipped_polls": partition_by_day("polled_at"),
    "live": partition_by_day("ts"),
    "late_writes": partition_by_day("written_at"),
    "polled_features": partition_by_day("ts"),
    "streamed_features": partition_by_day("ts"),
    "serving_features": partition_by_day("ts"),
    "hourly_air": partition_by_day("ts"),
    "daily_means": partition_by_day("reading_date"),
    "online_fields": _CITY_BUCKET_SQL,
    "online_features": _CITY_BUCKET_SQL,
    "online_readings": _CITY_BUCKET_SQL,
    "current_forecasts": _CITY_BUCKET_SQL,
    "alerts": _CITY_BUCKET_SQL,
    "state": _CITY_BUCKET_SQL,
    "model_nodes": "md5(run_id)",
}


def partitioning(spark: SparkSession, table: str) -> str | None:
    """Return the partition expression for a table or its parent directory; None for small or overwrite-only tables."""
    partition_expr = _PARTITION_EXPRESSIONS.get(table.partition("/")[0])
    return partition_expr and partition_expr.format(
        buckets=int(spark.conf.get(CITY_BUCKETS_SETTING, str(DEFAULT_CITY_BUCKETS)))
    )

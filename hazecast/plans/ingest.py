"""Ingestion jobs: historical backfill, hourly polling, response decoding and live write merging."""

import logging
from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazecast.domain import (
    DEFAULT_BACKFILL_DATE,
    DEFAULT_AS_OF_TIME,
    MEASURES,
    SERIES_KEY,
)
from hazecast.functions.times import floor_hour, timestamp_literal
from hazecast.operators.dedup import (
    PROVENANCE_SCHEMA,
    WRITE_ORDER,
    deduplicate_readings,
    merge_history,
    get_latest_writes,
    split_merged_history,
)
from hazecast.operators.quality import null_rates
from hazecast.runtime import checkpoint, run_concurrently
from hazecast.sources import fetch, payloads
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_plan(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_BACKFILL_DATE
) -> DataFrame:
    """Split the last two years into 30-day backfill request ranges for each location."""
    return fetch.plan_ranges(Warehouse(spark, data_dir).read("locations"), run_date)


def fetch_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_BACKFILL_DATE,
    source: fetch.ResponseSource | None = None,
    ranges_per_commit: int | None = None,
) -> DataFrame:
    """Execute the planned backfill requests and return the status of each: done, failed or pending.

    Responses come from `source`, which defaults to the responses recorded in `data_dir`. Every attempt is stored in
    the backfill_responses table, with a reason for failures, so a rerun only requests what is still missing.
    Responses from a service are committed per range to limit the work lost on interruption; recorded responses are
    committed in a single batch. `ranges_per_commit` overrides this batch size.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    ranges_per_commit = ranges_per_commit or (1 if source else fetch.RANGES_PER_CITY)
    source = source or fetch.RecordedResponseSource(data.read("backfill_responses"))
    requests = fetch.plan_requests(fetch.plan_ranges(data.read("locations"), run_date))

    attempts_table = output.table("backfill_responses")
    if output.has("backfill_responses") and not output.is_settled("backfill_responses"):
        source_files = output.delivery("backfill_responses")
        existing_responses = output.read("backfill_responses")
        attempts_table.overwrite(
            payloads.validate_responses(existing_responses).drop("hourly"),
            sources=source_files,
        )
    pending_requests = requests
    if attempts_table.exists():
        successful_attempts = attempts_table.read().filter("problem is null")
        pending_requests = requests.join(
            successful_attempts.hint("merge"), list(fetch.REQUEST_KEY), "left_anti"
        )
    for first_chunk in range(1, fetch.RANGES_PER_CITY + 1, ranges_per_commit):
        responses = source(
            pending_requests.filter(
                col("chunk_no").between(
                    first_chunk, first_chunk + ranges_per_commit - 1
                )
            )
        )
        attempts_table.upsert(
            payloads.validate_responses(responses).drop("hourly"), ["response_id"]
        )
    return fetch.request_outcomes(requests, attempts_table.read())


def _append_new_polls(
    successful_polls: DataFrame, output: Warehouse, since: datetime
) -> None:
    """Append successful polls from `since` onward to the live_polls files, skipping those already present."""
    existing_polls = output.read_or_empty("live_polls")
    recent_polls = existing_polls.filter(
        col("polled_at") >= floor_hour(timestamp_literal(since))
    )
    incoming_polls = successful_polls.filter(
        col("polled_at") >= floor_hour(timestamp_literal(since))
    )
    new_polls = checkpoint(
        incoming_polls.join(recent_polls, "poll_id", "left_anti").select(
            existing_polls.columns
        )
    )
    if not (output.has("live_polls") and new_polls.isEmpty()):
        new_polls.write.parquet(output.path("live_polls.parquet"), mode="append")


def hourly_poll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime | None = None,
    source: fetch.ResponseSource | None = None,
) -> DataFrame:
    """Poll the day's air quality and weather for every served city and return the status of each hourly poll.

    `source` is polled at `clock`. Without a source, the polls recorded in `data_dir` are replayed for the hour of
    `clock`, or for all recorded hours if it is unset. Every attempt is stored in the poll_attempts table, and those with
    air quality data are appended to live_polls for `hourly_update` to read. A city that was polled successfully for an
    hour is not polled again, so the job is safe to rerun or resume.
    """
    if source and not clock:
        raise ValueError("Polling a service needs the clock time.")
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    recorded_polls = data.read_or_empty("live_polls").withColumn(
        "run_hour", floor_hour(col("polled_at"))
    )
    poll_times = (
        [clock]
        if clock
        else [
            row.run_hour
            for row in recorded_polls.select("run_hour").distinct().collect()
        ]
    )
    planned_polls = fetch.plan_polls(data.read("locations"), poll_times)
    since = min(poll_times, default=DEFAULT_AS_OF_TIME)

    attempts_table = output.table("poll_attempts")
    pending_polls = planned_polls
    join_keys = list(fetch.POLL_KEY)
    if attempts_table.exists():
        pending_polls = planned_polls.join(
            attempts_table.read(since).filter("has_air_quality"), join_keys, "left_anti"
        )
    polls = (
        fetch.fetch_poll_feeds(pending_polls, source, clock)
        if source
        else recorded_polls.join(pending_polls, join_keys, "left_semi")
    )
    attempts_table.upsert(payloads.validate_polls(polls), ["poll_id"])

    attempts = attempts_table.read(since)
    _append_new_polls(attempts.filter("has_air_quality"), output, since)
    return fetch.poll_outcomes(planned_polls, attempts)


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON response payloads into typed hourly rows, tolerating malformed bodies and elements."""
    return payloads.decode(Warehouse(spark, data_dir).read("backfill_responses"))


def null_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cities whose key measures are more than 30 percent null in a fresh backfill."""
    return null_rates(payloads.combine_feeds(decode_responses(spark, data_dir)))


def write_history(responses: DataFrame, output: Warehouse) -> DataFrame:
    """Decode `responses` into the readings table, and record the skipped responses and null rates."""
    decoded = payloads.decode(responses)
    history = payloads.combine_feeds(decoded)
    invalid_responses = payloads.validate_responses(responses).filter(
        "problem is not null"
    )
    skipped_responses = invalid_responses.select(
        "response_id", *fetch.REQUEST_KEY, "problem"
    )

    def log_skip_reasons(df: DataFrame) -> None:
        for problem, count in df.groupBy("problem").count().collect():
            log.warning("Skipped %d responses: %s.", count, problem)

    if decoded.filter("feed = 'air_quality'").isEmpty():
        log_skip_reasons(skipped_responses)
        log.error("No response holds an air-quality row; nothing was written.")
        return history

    readings, _ = run_concurrently(
        output.spark,
        [
            lambda: output.table("readings").overwrite(history),
            lambda: log_skip_reasons(
                output.table("skipped_responses").overwrite(skipped_responses)
            ),
        ],
    )
    summary_stats, _ = run_concurrently(
        output.spark,
        [
            readings.selectExpr("count(*)", "min(ts)", "max(ts)").first,
            lambda: output.table("null_quality").overwrite(null_rates(readings)),
        ],
    )
    log.info(
        "Wrote %d readings from %s to %s; see the table null_quality for their completeness.",
        *summary_stats,
    )
    return readings


def backfill_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly history from the raw air-quality and weather responses.

    Writes the readings, skipped_responses and null_quality tables, or nothing if there are no air-quality rows.
    """
    return write_history(
        Warehouse(spark, data_dir).read("backfill_responses"),
        Warehouse(spark, output_dir),
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by city and timestamp, keeping the first to arrive and counting its copies."""
    return deduplicate_readings(*Warehouse(spark, data_dir).read_to_shuffle("readings"))


def split_by_arrival_time(writes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a live write log into `batches` equal intervals of arrival time and yield them oldest first."""
    min_ts, max_ts = writes.agg(F.min("written_at"), F.max("written_at")).first()
    boundaries = (
        [min_ts + (max_ts - min_ts) * i / batches for i in range(1, batches)]
        if min_ts
        else []
    )
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        batch = (
            writes.filter(col("written_at") >= timestamp_literal(start))
            if start
            else writes
        )
        yield batch.filter(col("written_at") < timestamp_literal(end)) if end else batch


def upsert_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the live write log into the live table, keeping the latest write for each city and hour.

    The log is applied in `batches` equal intervals of arrival time. Each batch is committed separately, so an
    interrupted replay leaves the table readable and is safe to rerun.
    """
    table = Warehouse(spark, output_dir).table("live")
    for batch in split_by_arrival_time(
        Warehouse(spark, data_dir).read("live_readings"), batches
    ):
        table.upsert(get_latest_writes(batch), SERIES_KEY, WRITE_ORDER)
    return table.read().select(*SERIES_KEY, "write_id", "written_at", *MEASURES)


def load_live_writes(data: Warehouse, since: datetime | None = None) -> DataFrame:
    """Return the union of the live_readings log, if it exists, and the readings polled by `hourly_update`.

    Pass `since` to avoid scanning earlier days.
    """
    writes = data.read_or_empty("live_readings")
    polled_table = data.table("polled_features")
    if not polled_table.exists():
        return writes
    polled_writes = polled_table.read(since).selectExpr(
        "poll_id as write_id", *SERIES_KEY, "polled_at as written_at", *MEASURES
    )
    return writes.unionByName(polled_writes.filter("write_id is not null"))


def load_history_and_writes(
    data: Warehouse, since: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the archive readings and all live writes, including those already merged into the history."""
    return split_merged_history(
        data.read("readings", since, extra=PROVENANCE_SCHEMA),
        load_live_writes(data, since),
    )


def write_merged_history(data: Warehouse, output: Warehouse) -> DataFrame:
    """Merge the live readings into the history, write the result to the readings table and return it.

    Live rows keep their write provenance, so a newer write or an archive reading can still replace them, and
    incremental merges give the same result as a single merge of all inputs. When the output table is also the input,
    only the months that have live readings are rewritten.
    """
    table = output.table("readings")
    if (
        data.root == output.root
        and data.is_settled("readings")
        and set(WRITE_ORDER) <= set(table.read().columns)
    ):
        live_writes = load_live_writes(data)
        null_id = lit(None).cast("bigint")
        table.rewrite(
            live_writes,
            lambda df: merge_history(
                *split_merged_history(df.withColumn("reading_id", null_id), live_writes)
            ),
        )
    else:
        source_files = data.delivery("readings")
        table.overwrite(
            merge_history(*load_history_and_writes(data)), sources=source_files
        )
    return table.read().drop(*WRITE_ORDER)


def merge_history_live(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the live readings into the history so that retraining includes the latest hours. Writes the readings table."""
    return write_merged_history(
        Warehouse(spark, data_dir), Warehouse(spark, output_dir)
    )

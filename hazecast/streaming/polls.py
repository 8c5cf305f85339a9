"""Streaming jobs that process hourly polls of the air-quality and weather service."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazecast.feature_sets import LIVE
from hazecast.operators.dedup import get_latest_writes
from hazecast.operators.reshape import pack
from hazecast.runtime import checkpoint, run_concurrently
from hazecast.sources.online_store import OnlineStore
from hazecast.sources.payloads import poll_readings
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.live_table import LiveFeatureTable
from hazecast.streaming.runner import Pace, run_table_stream

log = logging.getLogger(__name__)

POLL_ORDER = ("polled_at", "poll_id")


def _parse_polls(polls_df: DataFrame) -> DataFrame:
    """Deduplicate a batch of polls and parse it into readings.

    The result is checkpointed so that parsing runs once. Plans that join it to stored tables would bypass a cache.
    """
    return checkpoint(poll_readings(polls_df.dropDuplicates(["poll_id"])))


def _record_skipped_polls(parsed_df: DataFrame, output: Warehouse) -> None:
    skipped_df = parsed_df.filter("ts is null").select("poll_id", "city", "polled_at")
    if count := output.table("skipped_polls").upsert(skipped_df, ["poll_id"]).count():
        log.warning(
            "Skipped %d polls without usable air quality; see the table skipped_polls.",
            count,
        )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse each poll's two raw payloads into one combined reading. Writes poll_readings and skipped_polls."""
    output = Warehouse(spark, output_dir)
    table = output.table("poll_readings")

    def process_batch(polls_df: DataFrame) -> None:
        parsed_df = _parse_polls(polls_df)
        readings_df = parsed_df.filter("ts is not null")
        run_concurrently(
            spark,
            [
                lambda: table.upsert(readings_df, ["poll_id"]),
                lambda: _record_skipped_polls(parsed_df, output),
            ],
        )

    run_table_stream(
        Warehouse(spark, data_dir),
        "live_polls",
        process_batch,
        output,
        "poll_readings",
        pace,
    )
    return table.read()


def hourly_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run the full hourly job: parse polls, compute live features, upsert them and publish them to the online store.

    The polled_features table is initialized from the log of earlier writes, and online_fields from the input's online
    store. Polls take precedence over initial rows, and later polls over earlier ones. A failed online push is logged
    and does not roll back the table; the city's next poll brings the store up to date. Returns the final live table.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    live_table = LiveFeatureTable(output, "polled_features", POLL_ORDER)
    online_store = OnlineStore(output)

    def initialize_live_table() -> None:
        if not live_table.exists():
            null_poll_cols = {
                "polled_at": lit(None).cast("timestamp_ntz"),
                "poll_id": lit(None).cast("bigint"),
            }
            live_table.apply(
                get_latest_writes(data.read_or_empty("live_readings")).withColumns(
                    null_poll_cols
                )
            )

    def process_batch(polls_df: DataFrame) -> None:
        parsed_df = _parse_polls(polls_df)
        readings_df = parsed_df.filter("ts is not null")
        upserted_df, _ = run_concurrently(
            spark,
            [
                lambda: live_table.apply(readings_df),
                lambda: _record_skipped_polls(parsed_df, output),
            ],
        )
        try:
            online_store.push(upserted_df, LIVE.features, order=["ts"])
        except Exception:
            log.exception(
                "The push to the online store failed; the live table is up to date."
            )

    run_concurrently(
        spark, [initialize_live_table, lambda: online_store.start_from(data)]
    )
    run_table_stream(data, "live_polls", process_batch, output, "polled_features", pace)
    return pack(live_table.features(), LIVE)

"""Plan backfill requests and live polls, and fetch their responses from recorded data or over HTTP."""

import itertools
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from hazecast.functions.names import string_array_literal
from hazecast.functions.times import as_utc, floor_hour, timestamp_literal
from hazecast.runtime import materialize
from hazecast.sources.payloads import FEEDS
from hazecast.sources.schemas import SCHEMAS

REQUEST_KEY = ("city", "feed", "start_date", "end_date")
POLL_KEY = ("city", "run_hour")
HISTORY_DAYS = 730
CHUNK_DAYS = 30
RANGES_PER_CITY = HISTORY_DAYS // CHUNK_DAYS + 1

# Takes planned requests and returns responses with the backfill_responses schema.
ResponseSource = Callable[[DataFrame], DataFrame]


def plan_ranges(
    locations: DataFrame,
    run_date: date,
    history_days: int = HISTORY_DAYS,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Return consecutive date ranges per location, covering `run_date` and the preceding `history_days` days."""
    chunk_no = explode(sequence(lit(1), lit(history_days // chunk_days + 1)))
    start = date_add(
        lit(run_date - timedelta(days=history_days)), (col("chunk_no") - 1) * chunk_days
    )
    end = least(date_add(start, chunk_days - 1), lit(run_date))
    return locations.withColumn("chunk_no", chunk_no).select(
        "city",
        "chunk_no",
        "latitude",
        "longitude",
        start.alias("start_date"),
        end.alias("end_date"),
    )


def plan_requests(ranges: DataFrame) -> DataFrame:
    """Return one request per planned date range and feed."""
    return ranges.withColumn("feed", explode(string_array_literal(FEEDS)))


def request_outcomes(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify each request as 'ok', 'failed' or 'pending', and attach its first successful response, if any."""
    successful_response_id = when(col("problem").isNull(), col("response_id"))
    attempt_stats = attempts.groupBy(*REQUEST_KEY).agg(
        count("*").alias("n_attempts"),
        F.min(successful_response_id).alias("response_id"),
        min_by("n_times", successful_response_id).alias("n_times"),
    )
    return requests.join(
        attempt_stats.hint("merge"), list(REQUEST_KEY), "left"
    ).selectExpr(
        "city",
        "chunk_no",
        "feed",
        "start_date",
        "end_date",
        "coalesce(n_attempts, 0) as n_attempts",
        "case when response_id is not null then 'ok' when n_attempts > 0 then 'failed' else 'pending' end as outcome",
        "response_id",
        "n_times",
    )


def plan_polls(locations: DataFrame, poll_times: Sequence[datetime]) -> DataFrame:
    """Return one poll per location and distinct `run_hour`, derived by truncating `poll_times` to the hour."""
    timestamps = string_array_literal(as_utc(ts).isoformat() for ts in poll_times).cast(
        "array<timestamp_ntz>"
    )
    return locations.withColumn(
        "run_hour", explode(array_distinct(transform(timestamps, floor_hour)))
    )


def fetch_poll_feeds(
    polls: DataFrame, source: ResponseSource, polled_at: datetime
) -> DataFrame:
    """Fetch the full day containing each poll's `run_hour` and return live_polls rows stamped with `polled_at`.

    A feed's payload is null unless it responds with HTTP 200.
    """
    poll_date = col("run_hour").cast("date")
    responses = source(
        plan_requests(
            polls.withColumns({"start_date": poll_date, "end_date": poll_date})
        )
    )

    def get_latest_payload(feed: str) -> Column:
        is_success = (col("feed") == feed) & (col("http_status") == 200)
        return max_by("payload", when(is_success, col("response_id")))

    return responses.groupBy("city").agg(
        F.max("response_id").alias("poll_id"),
        timestamp_literal(polled_at).alias("polled_at"),
        get_latest_payload("air_quality").alias("aq_payload"),
        get_latest_payload("weather").alias("wx_payload"),
    )


def poll_outcomes(polls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify each poll as 'ok', 'no_weather', 'failed' or 'unanswered', and attach its latest success, if any."""
    poll_struct = struct(
        "poll_id", "polled_at", "aq_payload", "wx_payload", "has_weather"
    )
    attempt_stats = attempts.groupBy(*POLL_KEY).agg(
        count("*").alias("n_attempts"),
        count_if(~col("has_air_quality")).alias("n_failed"),
        max_by(
            poll_struct, when(col("has_air_quality"), struct("polled_at", "poll_id"))
        ).alias("success"),
    )
    return polls.join(attempt_stats, list(POLL_KEY), "left").selectExpr(
        *POLL_KEY,
        "latitude",
        "longitude",
        "coalesce(n_attempts, 0) as n_attempts",
        "coalesce(n_failed, 0) as n_failed",
        "case when n_attempts is null then 'unanswered' when success is null then 'failed' "
        "when success.has_weather then 'ok' else 'no_weather' end as outcome",
        "success.* except (has_weather)",
    )


@dataclass(frozen=True)
class RecordedResponseSource:
    """Replays the recorded responses that match the given requests."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark underestimates the requests from the locations table and would broadcast them.
        return self.responses.join(
            requests.hint("merge"), list(REQUEST_KEY), "left_semi"
        )


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int, str]:
    """Send a GET request to `url` and return the status code and body, including for HTTP error responses."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpAnswers:
    """Fetches responses by calling the API from the executors.

    `endpoints` maps each feed to its URL. At most `connections` calls run concurrently, each followed by a pause,
    to stay within the API's rate limit. A call that raises is recorded as a response with a null status.
    """

    endpoints: Mapping[str, str]
    connections: int = 8
    pause_seconds: float = 0.3
    get: Callable[[str], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        # IDs start at the current time in nanoseconds, so later calls get higher IDs, as arrival ordering requires.
        fetch_partition = partial(self._answer_batches, time.time_ns())
        partitioned_requests = requests.repartition(self.connections, *REQUEST_KEY)
        # Materialize eagerly so that rereading the responses does not call the API again.
        return materialize(
            partitioned_requests.mapInPandas(
                fetch_partition, SCHEMAS["backfill_responses"]
            )
        )

    def _answer_batches(
        self, first_id: int, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        ids = itertools.count(
            first_id + TaskContext.get().partitionId(), self.connections
        )
        for batch in batches:
            for request in batch.to_dict("records"):
                status, body = self._answer(request)
                key_values = {key: request[key] for key in REQUEST_KEY}
                yield pd.DataFrame(
                    [
                        {
                            "response_id": next(ids),
                            **key_values,
                            "http_status": status,
                            "payload": body,
                        }
                    ]
                )
                time.sleep(self.pause_seconds)

    def _answer(self, request: Mapping) -> tuple[int | None, str | None]:
        query = {
            name: request[name]
            for name in ("latitude", "longitude", "start_date", "end_date")
        }
        query |= {
            "hourly": ",".join(FEEDS[request["feed"]].values()),
            "timezone": "UTC",
        }
        url = f"{self.endpoints[request['feed']]}?{urllib.parse.urlencode(query)}"
        try:
            return self.get(url)
        except Exception as error:
            return None, repr(error)

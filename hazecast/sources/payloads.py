"""Parse JSON payloads from the air-quality and weather API using only built-in Spark functions.

A payload contains parallel arrays, `{"hourly": {"time": [...], VARIABLE: [...]}}`. Elements are read as strings
and parsed individually, so one malformed value does not invalidate the rest of the array.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    format_string,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hazecast.domain import AIR_MEASURES, SERIES_KEY, WEATHER
from hazecast.functions.numbers import parse_number
from hazecast.functions.times import floor_hour, parse_wall_clock
from hazecast.runtime import tune

# For each feed, maps measure names to API variable names.
FEEDS = {
    "air_quality": {
        "aqi": "us_aqi",
        "pm25": "pm2_5",
        "pm10": "pm10",
        "no2": "nitrogen_dioxide",
        "o3": "ozone",
        "co": "carbon_monoxide",
        "so2": "sulphur_dioxide",
        "nh3": "ammonia",
    },
    "weather": {
        "temperature": "temperature_2m",
        "humidity": "relative_humidity_2m",
        "precipitation": "precipitation",
        "wind_speed": "wind_speed_10m",
        "pressure": "surface_pressure",
        "cloud_cover": "cloud_cover",
    },
}


def parse_hourly_payload(
    df: DataFrame,
    payload_col: str,
    variables: Iterable[str],
    output_col: str = "hourly",
) -> DataFrame:
    """Add a struct of the payload's `time` and `variables` arrays; null if the JSON is invalid or lacks `hourly`.

    Spark's parser stops after the first JSON value. To detect trailing text, the payload is wrapped in an array
    with its own hash as a sentinel second element. For duplicate keys, the last value wins. The single-row
    explode prevents the optimizer from duplicating the parse into downstream filters.
    """
    tune(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    fields_ddl = ", ".join(
        f"{variable} array<string>" for variable in ("time", *variables)
    )

    def extract_hourly(parsed: Column) -> Column:
        is_fully_parsed = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(
            payload_col
        )
        return when(
            is_fully_parsed,
            try_variant_get(parsed, "$[0].hourly", f"struct<{fields_ddl}>"),
        )

    wrapped = try_parse_json(
        concat(lit("["), payload_col, format_string(",%s]", xxhash64(payload_col)))
    )
    return df.withColumn(output_col, explode(transform(array(wrapped), extract_hourly)))


def valid_time_positions(hourly: Column) -> Column:
    """Return an array of (`pos`, `ts`) structs for the positions with a valid timestamp."""
    positions = transform(
        hourly["time"],
        lambda text, pos: struct(pos.alias("pos"), parse_wall_clock(text).alias("ts")),
    )
    return F.filter(positions, lambda position: position["ts"].isNotNull())


def nearest_position(candidates: Column, target: Column) -> Column:
    """Return the position whose timestamp is nearest `target`, before or after. Ties go to the lowest index."""
    with_distance = transform(
        candidates, lambda x: struct(F.abs(x["ts"] - target), x.alias("position"))
    )
    return array_min(with_distance)["position"]


def measures_at(
    hourly: Column, pos: Column, variables: Mapping[str, str]
) -> list[Column]:
    """Extract the measures at `pos`. A missing variable, out-of-range index or malformed value yields null."""
    return [
        parse_number(get(hourly[variable], pos)).alias(measure)
        for measure, variable in variables.items()
    ]


def validate_responses(
    responses: DataFrame, variables: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate responses and add the `hourly` arrays, their length `n_times` and any error reason as `problem`."""
    error_reason = (
        when(col("http_status").isNull(), "no answer")
        .when(col("http_status") != 200, format_string("HTTP status %d", "http_status"))
        .when(~col("feed").isin(*FEEDS), "unknown feed")
        .when(col("payload").isNull(), "no body")
        .when(col("hourly").isNull(), "body is not valid JSON with an hourly object")
        .when(coalesce("n_times", lit(0)) == 0, "no hourly times")
    )
    parsed = parse_hourly_payload(
        responses.dropDuplicates(["response_id"]), "payload", variables
    )
    return parsed.withColumn("n_times", array_size("hourly.time")).withColumn(
        "problem", error_reason
    )


def decode(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per position with a valid timestamp. The other feed's measures are null."""
    variables = [variable for feed in FEEDS.values() for variable in feed.values()]
    measure_cols = [
        measure_col
        for feed, feed_variables in FEEDS.items()
        for measure_col in measures_at(
            col("hourly"), when(col("feed") == feed, col("pos")), feed_variables
        )
    ]
    return (
        validate_responses(responses, variables)
        .filter("problem is null")
        .select(
            "response_id",
            "city",
            "feed",
            "hourly",
            posexplode("hourly.time").alias("pos", "time"),
        )
        .select(
            "response_id",
            "pos",
            "city",
            "feed",
            parse_wall_clock(col("time")).alias("ts"),
            *measure_cols,
        )
        .filter("ts is not null")
    )


def combine_feeds(decoded: DataFrame) -> DataFrame:
    """Combine the first-arriving record of each feed into one row per city and hour with air-quality data.

    A single aggregation deduplicates both feeds and left-joins them, so only one shuffle is needed.
    """

    def get_first_record(feed: str, measures: Iterable[str]) -> Column:
        arrival_order = when(col("feed") == feed, struct("response_id", "pos"))
        return min_by(struct(*measures), arrival_order).alias(feed)

    return (
        decoded.groupBy(*SERIES_KEY)
        .agg(
            get_first_record("air_quality", AIR_MEASURES),
            get_first_record("weather", WEATHER),
        )
        .filter("air_quality is not null")
        .select("ts", "city", "air_quality.*", "weather.*")
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and add `run_hour`, `has_air_quality` and `has_weather` (weather at or before `run_hour`)."""
    parsed = parse_hourly_payload(
        parse_hourly_payload(
            polls.dropDuplicates(["poll_id"]), "aq_payload", (), "air"
        ),
        "wx_payload",
        (),
    )
    run_hour = floor_hour(col("polled_at"))
    checks = {
        "has_air_quality": array_size(valid_time_positions(col("air"))) > 0,
        "has_weather": exists(
            valid_time_positions(col("hourly")),
            lambda position: position["ts"] <= run_hour,
        ),
    }
    derived_cols = {"run_hour": run_hour} | {
        name: coalesce(check, lit(False)) for name, check in checks.items()
    }
    return parsed.withColumns(derived_cols).drop("air", "hourly")


def poll_readings(polls: DataFrame) -> DataFrame:
    """Extract one reading per poll, with a null `ts` if its air-quality payload has no valid timestamp.

    Air quality comes from the position with a non-null AQI nearest the poll time, falling back to the last
    position. Weather comes from the last position at or before the poll's hour. The transformation is stateless
    and needs no shuffle, so it works on both streaming and batch DataFrames.
    """
    air = col("air")
    weather = col("weather")
    polled_at = col("polled_at")
    parsed = parse_hourly_payload(
        polls, "aq_payload", FEEDS["air_quality"].values(), "air"
    )
    parsed = parse_hourly_payload(
        parsed, "wx_payload", FEEDS["weather"].values(), "weather"
    )
    parsed = parsed.withColumn("air_positions", valid_time_positions(air))

    aqi_values = air[FEEDS["air_quality"]["aqi"]]
    aqi_positions = F.filter(
        "air_positions", lambda x: parse_number(get(aqi_values, x["pos"])).isNotNull()
    )
    past_weather_positions = F.filter(
        valid_time_positions(weather), lambda x: x["ts"] <= floor_hour(polled_at)
    )
    with_positions = parsed.withColumns(
        {
            "air_at": coalesce(
                nearest_position(aqi_positions, polled_at), array_max("air_positions")
            ),
            "weather_at": array_max(past_weather_positions),
        }
    )
    return with_positions.select(
        "poll_id",
        "city",
        "polled_at",
        "air_at.ts",
        *measures_at(air, col("air_at.pos"), FEEDS["air_quality"]),
        *measures_at(weather, col("weather_at.pos"), FEEDS["weather"]),
    )

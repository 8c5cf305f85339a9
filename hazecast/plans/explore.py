"""Per-city exploratory data analysis reports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.domain import AQI_AND_POLLUTANTS, GAP_FLAGS, MEASURES, SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.operators import correlation, describe, quality
from hazecast.operators.dedup import deduplicate_readings, deduplicate_by_time
from hazecast.operators.examples import explode_by_horizon, numeric_columns
from hazecast.operators.statistics import histogram
from hazecast.plans.datasets import get_block_duration
from hazecast.plans.features import load_features
from hazecast.runtime import run_concurrently
from hazecast.sources.warehouse import Warehouse, require_columns

log = logging.getLogger(__name__)

_PREVIEW_COLUMNS = ("aqi", "pm25", "pm10")
_ROW_ID_COLUMNS = ("reading_id", "write_id", "poll_id")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("readings")


def aqi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each city's AQI: central tendency, spread, skewness and how often it reaches the health thresholds."""
    return describe.aqi_statistics(_readings(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's readings per AQI band, including empty bands, for the six-band and four-band schemes."""
    return describe.count_by_band(_readings(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every pollutant and weather measure per city: count, nulls, range, median, mean and spread."""
    return describe.measure_statistics(_readings(spark, data_dir))


def aqi_histogram(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Count each city's AQI values in equal-width bins."""
    return histogram(
        _readings(spark, data_dir).selectExpr("city", "aqi as value"), ["city"], bins
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's AQI by hour of day, day of week and month."""
    return describe.seasonal_statistics(_readings(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean AQI with its band and a 30-day moving average."""
    return describe.daily_aqi_trend(_readings(spark, data_dir))


def edge_rows(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return each city's earliest and latest `count` readings."""
    preview_df = _readings(spark, data_dir).select(
        "city", "reading_id", "ts", *_PREVIEW_COLUMNS
    )
    return describe.head_and_tail_per_city(preview_df, ["ts", "reading_id"], count)


def sample_rows(
    spark: SparkSession, data_dir: str, *, count: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of readings per city."""
    preview_df = _readings(spark, data_dir).select(
        "city", "reading_id", "ts", *_PREVIEW_COLUMNS
    )
    return describe.sample_per_city(
        preview_df, [*SERIES_KEY, "reading_id"], count, seed
    )


def worst_hours(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """List each city's highest-AQI hours, deduplicated by keeping the first reading received for each hour."""
    readings = deduplicate_readings(
        *Warehouse(spark, data_dir).read_to_shuffle("readings")
    )
    return describe.top_aqi_rows(readings.select(*SERIES_KEY, *_PREVIEW_COLUMNS), count)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's Pearson correlation matrix of the AQI and the six pollutants."""
    return correlation.pairwise_correlations(
        _readings(spark, data_dir), AQI_AND_POLLUTANTS
    )


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-city trend lines of the AQI against PM2.5, each weather measure and the AQI lagged by one day."""
    warehouse = Warehouse(spark, data_dir)
    return correlation.fit_trend_lines(
        warehouse.read("readings"),
        load_features(warehouse),
        get_block_duration(warehouse),
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI autocorrelation at lags from one hour to one week."""
    warehouse = Warehouse(spark, data_dir)
    return correlation.autocorrelations(
        load_features(warehouse), block=get_block_duration(warehouse)
    )


def top_correlations(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """Find the feature table columns most strongly correlated with the AQI in each city."""
    candidate_columns = [
        name for name in (*HOURLY.features, *GAP_FLAGS, *HOURLY.labels) if name != "aqi"
    ]
    return correlation.top_aqi_correlations(
        load_features(Warehouse(spark, data_dir)), candidate_columns, count
    )


def _get_report_sections(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report section whose required columns are present in `df`."""
    available_columns = set(df.columns)
    id_columns = [name for name in _ROW_ID_COLUMNS if name in available_columns]
    preview_columns = [name for name in _PREVIEW_COLUMNS if name in available_columns]
    preview_df = df.select("city", *id_columns, "ts", *preview_columns)
    measures = [
        name for name in MEASURES if name in available_columns and name != "aqi"
    ]
    candidate_columns = [
        name for name in numeric_columns(df) if name not in ("aqi", *id_columns)
    ]
    has_aqi = "aqi" in available_columns
    has_labels = available_columns.issuperset(HOURLY.labels)
    sections = {
        "column_profile": (True, lambda: quality.profile_columns(df)),
        "measure_summary": (
            measures,
            lambda: describe.measure_statistics(df, measures),
        ),
        "aqi_correlations": (
            has_aqi and candidate_columns,
            lambda: correlation.top_aqi_correlations(df, candidate_columns),
        ),
        "overview": (True, lambda: describe.overview(df)),
        "time_coverage": (True, lambda: quality.summarize_time_coverage(df)),
        "aqi_distribution": (has_aqi, lambda: describe.aqi_statistics(df)),
        "category_breakdown": (has_aqi, lambda: describe.count_by_band(df)),
        "edge_rows": (
            True,
            lambda: describe.head_and_tail_per_city(preview_df, ["ts", *id_columns]),
        ),
        "sample_rows": (
            True,
            lambda: describe.sample_per_city(preview_df, [*SERIES_KEY, *id_columns]),
        ),
        "worst_hours": (
            has_aqi,
            lambda: describe.top_aqi_rows(
                deduplicate_by_time(df).select(*SERIES_KEY, *preview_columns)
            ),
        ),
        "label_summary": (
            has_labels,
            lambda: describe.label_statistics(explode_by_horizon(df, [])),
        ),
    }
    for name, (is_supported, _) in sections.items():
        if not is_supported:
            log.info("Skipping the section %s: the table lacks its columns.", name)
    return {
        name: builder
        for name, (is_supported, builder) in sections.items()
        if is_supported
    }


def explore_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "readings",
) -> DataFrame:
    """Profile a history, live or feature table by city, and return an overview with one row per city.

    Each section is written as a table under `explore/`. Sections whose required columns are missing are skipped.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    df = warehouse.read_as_stored(table)
    require_columns(df, SERIES_KEY, f"The table {table}")
    log.info(
        "%s has %d rows and %d columns, and takes %d bytes.",
        table,
        df.count(),
        len(df.columns),
        warehouse.size(table),
    )

    sections = _get_report_sections(df)

    def write_section(name: str) -> DataFrame:
        return output.table(f"explore/{name}").overwrite(sections[name]())

    section_dfs = dict(
        zip(
            sections,
            run_concurrently(
                spark, [partial(write_section, name) for name in sections]
            ),
        )
    )
    coverage_df = section_dfs["time_coverage"].selectExpr(
        "city", "n_rows", "n_rows - n_duplicates as n_times", "first_ts", "last_ts"
    )
    overview_df = coverage_df.join(section_dfs["overview"], "city")
    if "aqi_correlations" not in section_dfs:
        return overview_df.selectExpr(
            "*", "string(null) as top_measure", "double(null) as top_r"
        )
    top_correlation_df = section_dfs["aqi_correlations"].filter(col("corr_rank") == 1)
    return overview_df.join(
        top_correlation_df.selectExpr(
            "city", "column_name as top_measure", "r as top_r"
        ),
        "city",
        "left",
    )

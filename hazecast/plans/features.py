"""Build feature tables from readings."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.domain import GASES
from hazecast.errors import MissingInputError
from hazecast.feature_sets import HOURLY, LIVE
from hazecast.operators import long_series, repair
from hazecast.operators.dedup import keep_last, get_latest_writes
from hazecast.operators.examples import feature_columns
from hazecast.operators.features import (
    add_live_features,
    hourly_features,
    lag_window_features,
    roll_up_daily,
)
from hazecast.operators.repair import DEFAULT_WINDOW_DAYS
from hazecast.operators.reshape import pack
from hazecast.runtime import cached, run_concurrently
from hazecast.sources.warehouse import Warehouse, require_columns

log = logging.getLogger(__name__)


def _filled(warehouse: Warehouse, window_days: int) -> DataFrame:
    fill_gaps = (
        long_series.fill_gaps
        if long_series.is_long_window(window_days)
        else repair.fill_gaps
    )
    return fill_gaps(warehouse.read("readings"), window_days).drop("gap_hours")


def _features(repaired_df: DataFrame, window_days: int) -> DataFrame:
    return (
        long_series.hourly_features(repaired_df)
        if long_series.is_long_window(window_days)
        else hourly_features(repaired_df)
    )


def derive_features(
    warehouse: Warehouse, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Compute the hourly training table from the warehouse's readings, with one column per feature and label."""
    return _features(
        repair.clip_negative_gases(_filled(warehouse, window_days)), window_days
    )


def _get_source_versions(warehouse: Warehouse) -> dict[str, str]:
    features_table = warehouse.table("features")
    return features_table.sources() if features_table.exists() else {}


def has_long_series(warehouse: Warehouse) -> bool:
    """Return whether the window covered by `load_features` is too long to process in one task per city."""
    return long_series.is_long_window(
        int(_get_source_versions(warehouse).get("window_days", DEFAULT_WINDOW_DAYS))
    )


def load_features(
    warehouse: Warehouse, trim_series: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Load the hourly training table written by `batch_features`, or compute it if the warehouse has none.

    If the readings have changed since the table was written, log a warning and recompute the features.

    `trim_series` can restrict each city to a contiguous range of hours before features are computed. It must keep
    a 72-hour lookback before the required hours. Labels that fall beyond the end of the range are null.
    """
    source_versions = _get_source_versions(warehouse)
    if any(
        source_versions.get(source, version) != version
        for source, version in warehouse.version("readings").items()
    ):
        log.warning(
            "The readings in %s have changed since batch_features ran; deriving the features anew.",
            warehouse.root,
        )
    elif warehouse.has("features"):
        require_columns(
            warehouse.read_as_stored("features"),
            HOURLY.labels,
            f"The feature table in {warehouse.root}",
        )
        return trim_series(warehouse.read("features"))
    if not warehouse.has("readings"):
        raise MissingInputError(
            f"{warehouse.root} has no feature table, and no readings to build one from."
        )
    window_days = int(source_versions.get("window_days", DEFAULT_WINDOW_DAYS))
    return _features(
        trim_series(repair.clip_negative_gases(_filled(warehouse, window_days))),
        window_days,
    )


def latest_features(warehouse: Warehouse) -> DataFrame:
    """Load feature rows for only each city's latest hour and the lookback period it depends on."""
    return load_features(
        warehouse, lambda df: keep_last(df, ["city"], ["ts"], HOURLY.lookback + 1)
    )


def load_live_features(warehouse: Warehouse) -> DataFrame:
    """Compute live features from the latest write for each city and timestamp, with one column per feature."""
    return add_live_features(
        get_latest_writes(warehouse.read("live_readings")).select(
            "ts", "city", *LIVE.measures
        )
    )


def write_features(
    warehouse: Warehouse, output: Warehouse, window_days: int, tag: str = "run"
) -> None:
    """Write the `features` table without its all-null columns, and log the imputation and clipping counts."""
    source_versions = warehouse.version("readings") | {"window_days": str(window_days)}
    with cached(_filled(warehouse, window_days)) as filled_df:
        features = _features(repair.clip_negative_gases(filled_df), window_days)
        negative_count_sql = " + ".join(f"count_if({gas} < 0)" for gas in GASES)
        repair_counts, non_null_counts = run_concurrently(
            output.spark,
            [
                filled_df.selectExpr(
                    "count_if(is_imputed = 1)", "count(*)", negative_count_sql
                ).first,
                features.selectExpr(
                    *(f"count({measure}) as {measure}" for measure in HOURLY.measures)
                ).first,
            ],
        )
        # After imputation, a measure and its derived features are either fully populated or all null for each city.
        all_null_columns = HOURLY.derived_from(
            [measure for measure in HOURLY.measures if non_null_counts[measure] == 0]
        )
        stored_df = output.table("features").overwrite(
            features.drop(*all_null_columns), tag, source_versions
        )
    if all_null_columns:
        log.warning(
            "Left out %d features that are null throughout: %s.",
            len(all_null_columns),
            ", ".join(all_null_columns),
        )
    log.info("Imputed %d of %d rows and clipped %d values.", *repair_counts)
    log.info("The feature table has %d features.", len(feature_columns(stored_df)))


def batch_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Build the gap-free hourly training table: 96 features, two gap flags and twelve labels.

    Keeps the last `window_days` days per city, or the full history if `window_days` is 0 or less. The `features`
    table is written with one column per feature and label; the returned DataFrame packs each group into an array.
    """
    output = Warehouse(spark, output_dir)
    write_features(Warehouse(spark, data_dir), output, window_days)
    return pack(output.read("features"), HOURLY)


def repair_series(
    spark: SparkSession, data_dir: str, *, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Resample each city's recent history to a gap-free hourly series, with imputation flags."""
    return repair.clip_negative_gases(_filled(Warehouse(spark, data_dir), window_days))


def repair_whole_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each city's full history, regardless of length, and add each hour's gap length and split.

    `gap_hours` is the length of the outage that an hour falls in or immediately precedes, so analyses can exclude
    values imputed across long outages. No city is processed in a single task.
    """
    filled_df = long_series.fill_gaps(Warehouse(spark, data_dir).read("readings"))
    return long_series.chronological_split(repair.clip_negative_gases(filled_df))


def imputation_report(
    spark: SparkSession, data_dir: str, *, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Count the observed, forward-filled, median-imputed and clipped values per city and measure."""
    repair_ops = long_series if long_series.is_long_window(window_days) else repair
    return repair_ops.repair_account(
        repair_ops.hourly_grid(Warehouse(spark, data_dir).read("readings"), window_days)
    )


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 115 live features for all live readings in one batch, without resampling or imputation."""
    return pack(load_live_features(Warehouse(spark, data_dir)), LIVE)


def daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the hourly table by day, with 18 features and labels one to three days ahead. Writes `daily_features`."""
    daily_df = roll_up_daily(load_features(Warehouse(spark, data_dir)))
    return Warehouse(spark, output_dir).table("daily_features").overwrite(daily_df)


def lag_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recursive model's inputs: the last 24 AQI values with short-window rolling means and spreads."""
    return lag_window_features(repair_series(spark, data_dir))

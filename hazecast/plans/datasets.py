"""Training data preparation and related reports: examples, splits, folds, weights, scaling and windows."""

from datetime import timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.models.scaling import fit_scaling, standardize
from hazecast.operators import examples, long_series
from hazecast.operators.describe import label_statistics
from hazecast.operators.reshape import melt
from hazecast.operators.statistics import histogram
from hazecast.plans.features import has_long_series, load_features
from hazecast.runtime import cached, materialize, run_concurrently, create_small_df
from hazecast.sources.warehouse import Warehouse


def get_series_operators(warehouse: Warehouse) -> ModuleType:
    """Return the module of split, weight and window operators suited to the series length. Both give the same rows."""
    return long_series if has_long_series(warehouse) else examples


def get_block_duration(warehouse: Warehouse) -> timedelta | None:
    """Return the block duration used to partition long series, or None if each series fits in one task."""
    return long_series.BLOCK_DURATION if has_long_series(warehouse) else None


def load_split_features(warehouse: Warehouse) -> DataFrame:
    """Load the input for the per-horizon trainers: vectorized feature rows with their labels and `data_split`.

    All six horizons share each row, which avoids storing six copies of its 96 features.
    """
    return get_series_operators(warehouse).chronological_split(
        examples.vectorize(load_features(warehouse))
    )


def load_weighted_features(
    warehouse: Warehouse, half_life_share: float = examples.HALF_LIFE_SHARE
) -> DataFrame:
    """Return the output of `load_split_features` with recency weights for each horizon."""
    return get_series_operators(warehouse).add_recency_weights(
        load_split_features(warehouse), half_life_share
    )


def load_walk_forward_rows(warehouse: Warehouse) -> DataFrame:
    """Load the input for the sequence trainer: fully labelled feature rows with their split and fold segment."""
    return get_series_operators(warehouse).walk_forward_split(
        examples.filter_fully_labelled(examples.vectorize(load_features(warehouse)))
    )


def _load_labels(warehouse: Warehouse) -> DataFrame:
    """Load the labels of all examples, materialized because the reports scan them twice."""
    return examples.explode_by_horizon(
        materialize(load_features(warehouse).select(*HOURLY.labels)), []
    )


def training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each city's feature rows 80/10/10 chronologically and return the labelled examples for every horizon.

    Writes the `examples` table and the `feature_list` and `split_sizes` reports. To get an example's features,
    join to `load_split_features` on city and timestamp.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    features = load_features(warehouse)
    split_df = get_series_operators(warehouse).chronological_split(
        examples.vectorize(features)
    )
    feature_names = examples.feature_columns(features)
    feature_records = (
        {"position": position, "feature": name}
        for position, name in enumerate(feature_names)
    )
    examples_df, _ = run_concurrently(
        spark,
        [
            lambda: output.table("examples").overwrite(
                examples.labelled_examples(split_df)
            ),
            lambda: output.report("feature_list").write(
                create_small_df(spark, feature_records, "position int, feature string")
            ),
        ],
    )
    split_sizes = examples.summarize_splits(examples_df, ["horizon_h", "data_split"])
    output.report("split_sizes").write(split_sizes, order=["horizon_h", "first_ts"])
    return examples_df


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, time range and label spread of every city's train, val and test sets at each horizon."""
    examples_df = examples.labelled_examples(
        load_split_features(Warehouse(spark, data_dir))
    )
    return examples.summarize_splits(examples_df, ["city", "horizon_h", "data_split"])


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the absolute and delta labels of each horizon, with exact percentiles of the delta's magnitude."""
    return label_statistics(_load_labels(Warehouse(spark, data_dir)))


def delta_histogram(spark: SparkSession, data_dir: str, *, bins: int = 60) -> DataFrame:
    """Compute an equal-width histogram of the AQI delta labels at each horizon."""
    return histogram(
        _load_labels(Warehouse(spark, data_dir)).withColumnRenamed("delta", "value"),
        ["horizon_h"],
        bins,
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's series into five expanding-window validation folds and a final fit with an unseen holdout."""
    return examples.summarize_folds(load_walk_forward_rows(Warehouse(spark, data_dir)))


def recency_weights(
    spark: SparkSession, data_dir: str, *, half_life_share: float = 0.4
) -> DataFrame:
    """Compute sample weights that favour recent training examples."""
    train_df = load_weighted_features(
        Warehouse(spark, data_dir), half_life_share
    ).filter("data_split = 'train'")
    return examples.explode_by_horizon(
        train_df, SERIES_KEY, age="age_{h}h", weight="weight_{h}h"
    ).drop("actual", "delta")


def fitted_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit median imputation and standardization on the training split, and report drift in the val and test splits.

    Writes the `scaling` and `standardized` tables. Use `models.scaling.standardize` to apply `scaling` to new rows.
    """
    output = Warehouse(spark, output_dir)
    feature_names = HOURLY.features
    with cached(
        load_split_features(Warehouse(spark, data_dir)).drop(*HOURLY.labels)
    ) as split_df:
        scaling = output.table("scaling").overwrite(
            fit_scaling(split_df.filter("data_split = 'train'"), feature_names)
        )
        wide_df = examples.unvectorize(split_df, keep=["data_split"])
        standardized_df = output.table("standardized").overwrite(
            standardize(wide_df, scaling)
        )
    drift_df = (
        melt(
            standardized_df.filter("data_split != 'train'"),
            ["data_split"],
            feature_names,
        )
        .groupBy(col("slot").alias("position"))
        .agg(
            *(
                expr(f"avg(if(data_split = '{split}', value, null)) as {split}_mean")
                for split in ("val", "test")
            )
        )
    )
    return scaling.join(drift_df, "position", "left").drop("position")


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = examples.SEQUENCE_HOURS,
    with_steps: bool = False,
) -> DataFrame:
    """Build labelled sliding windows over each city's features for sequence models.

    `with_steps` includes each window's full value matrix, indexed by time step and then feature, for use in training.
    """
    warehouse = Warehouse(spark, data_dir)
    windows = get_series_operators(warehouse).sliding_windows(
        load_walk_forward_rows(warehouse), length=length
    )
    return windows if with_steps else windows.drop("steps")

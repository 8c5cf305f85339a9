"""Hyperparameter tuning for random forests and boosted trees, per label and horizon."""

import logging
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, exists, expr, isnull, when

from hazecast.buckets import bucketed, repartition_compressed
from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import CALENDAR_CARDINALITIES, HOURLY
from hazecast.functions.numbers import double_literal
from hazecast.models.boosting import boost
from hazecast.models.category_codes import CodedInputs, codes_by_time
from hazecast.models.ensembles import Trial, train_forest
from hazecast.models.families import Candidate, Effort, TreeFamily
from hazecast.models.scaling import input_medians
from hazecast.models.shards import load_trees
from hazecast.models.stored import FitResult
from hazecast.operators.joins import join_summary
from hazecast.runtime import (
    PersistStrategy,
    cached,
    materialized,
    partitions_for,
    run_concurrently,
)

log = logging.getLogger(__name__)

MISSING_VALUE_SENTINEL = -1e9

# MLlib samples per partition, so training is reproducible as long as the partition count stays the same.
# The default is the number of cores, or a multiple of it for large tables.
PARTITIONS_SETTING = "spark.hazecast.trainingPartitions"
# A fit is a long sequence of short jobs, so several run concurrently. Each caches its own binned copy of the data.
CONCURRENT_FITS_SETTING = "spark.hazecast.concurrentFits"
DEFAULT_CONCURRENT_FITS = 6
# Row budget across all binned copies. On a larger table, a single fit already saturates the cores.
BINNED_ROWS = 32_000_000
# Maximum number of examples to cache, at about 1 KB each. Larger datasets are read from compressed files,
# which produces the same model.
CACHED_ROWS_SETTING = "spark.hazecast.cachedExamples"
DEFAULT_CACHED_ROWS = 1_000_000


def max_fits_for_rows(n_rows: int) -> int:
    """Return how many concurrent fits on `n_rows` rows stay within `BINNED_ROWS`, with a minimum of one."""
    return max(1, BINNED_ROWS // max(n_rows, 1))


def _compute_fill_values(
    train: DataFrame, width: int, labels: Sequence[str], family: TreeFamily
) -> dict[str, list[float]]:
    if family.nulls_apart:
        return dict.fromkeys(labels, [MISSING_VALUE_SENTINEL] * width)
    return input_medians(train, width, labels)


def _feature_vector(
    features: Sequence[str],
    fill_values: Sequence[float],
    family: TreeFamily,
    precomputed_col: str = "",
    encoding: CodedInputs | None = None,
) -> Column:
    """Build an MLlib vector from the imputed `inputs`, reusing `precomputed_col` where it is not null.

    The column metadata marks the categorical features.
    """
    attributes = defaultdict(list)
    for index, name in enumerate(features):
        if family.calendar_categories and name in CALENDAR_CARDINALITIES:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": CALENDAR_CARDINALITIES[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    exprs = [
        f"coalesce(inputs[{index}], {double_literal(fill)})"
        for index, fill in enumerate(fill_values)
    ]
    if encoding:
        exprs = [
            encoding.input_sql(name, sql) if name in encoding.final else sql
            for name, sql in zip(features, exprs)
        ]
    imputed = expr(f"array({', '.join(exprs)})")
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(features)}}
    vector = (
        coalesce(precomputed_col, array_to_vector(imputed))
        if precomputed_col
        else array_to_vector(imputed)
    )
    return vector.alias("features", metadata=metadata)


class TreeTrainer:
    """Fits a model family on the 'train' split and tunes it on 'val', for any label. Create with `open_trainer`."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        fill_values: Mapping[str, list[float]],
        family: TreeFamily,
        encodings: Mapping[str, CodedInputs],
        persist_residuals: PersistStrategy,
    ):
        self._rows = df
        self._features = features
        self._fills = fill_values
        self._family = family
        self._codes = encodings
        self._keep_residuals = persist_residuals
        counts_df = df.groupBy("data_split").agg(
            count("*").alias("n"), *(count(name).alias(name) for name in fill_values)
        )
        self._sizes = {split.data_split: split for split in counts_df.collect()}
        max_fits = min(
            DEFAULT_CONCURRENT_FITS,
            max_fits_for_rows(sum(split.n for split in self._sizes.values())),
        )
        self._running_fits = threading.Semaphore(
            int(df.sparkSession.conf.get(CONCURRENT_FITS_SETTING, str(max_fits)))
        )

    def can_tune(self, label: str) -> bool:
        """Return whether `label` has both training and validation examples."""
        return sum(split[label] > 0 for split in self._sizes.values()) == 2

    def tune(
        self, label: str, candidates: Sequence[Candidate], weight: str | None = None
    ) -> FitResult:
        """Fit every candidate and return the one with the lowest validation RMSE. Ties go to the first candidate."""
        examples_df = self._examples(label, weight)

        def fit_candidate(candidate: Candidate) -> Trial:
            with self._running_fits:
                if candidate.rate is None:
                    return train_forest(
                        examples_df,
                        self._features,
                        candidate,
                        self._sizes["train"][label],
                    )
                return boost(
                    examples_df,
                    self._features,
                    candidate,
                    self._family.patience,
                    self._keep_residuals,
                )

        trials = run_concurrently(
            examples_df.sparkSession,
            [partial(fit_candidate, candidate) for candidate in candidates],
        )
        for trial in trials:
            log.info(
                "%s on %s with %s: val RMSE %.4f",
                self._family.name,
                label,
                trial.params,
                trial.val_rmse,
            )
        best = min(trials, key=lambda trial: trial.val_rmse)
        features = list(self._features)
        nodes = self._codes[label].decode(best.nodes) if self._codes else best.nodes
        artifact = {
            "intercept": best.intercept,
            "features": features,
            "terms": [],
            "nodes": [],
        }
        artifact["fills"] = self._fills[label]
        model = load_trees(artifact, nodes, best.n_nodes, models_held=len(self._fills))
        return FitResult(
            model,
            artifact,
            best.params,
            [(trial.params, trial.val_rmse) for trial in trials],
            nodes,
        )

    def _examples(self, label: str, weight: str | None) -> DataFrame:
        """Return the rows with a non-null `label` in the schema `Booster` expects. Validation rows have weight 1."""
        labeled_df = self._rows.filter(f"{label} is not null")
        vector = col("features")
        if "inputs" in labeled_df.columns:
            precomputed_col = "features" if "features" in labeled_df.columns else ""
            vector = _feature_vector(
                self._features,
                self._fills[label],
                self._family,
                precomputed_col,
                self._codes.get(label),
            )
        return labeled_df.select(
            *SERIES_KEY,
            vector,
            col(label).alias("label"),
            expr(f"if(data_split = 'val', 1D, {weight or '1D'}) as weight"),
            expr("data_split = 'val' as is_val"),
        )


def get_training_partitions(spark: SparkSession, n_rows: int = 0) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING, str(partitions_for(spark, n_rows))))


def repartition_for_training(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hash-partition `df` by series key and sort within partitions, giving an even and deterministic layout."""
    n_partitions = get_training_partitions(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    return df.repartition(n_partitions, *SERIES_KEY).sortWithinPartitions(*SERIES_KEY)


def _shared_vector_columns(
    features: Sequence[str], fill_values: Mapping[str, list[float]], family: TreeFamily
) -> list[Column]:
    """Return the feature columns to persist for all labels.

    Vectors are precomputed once where possible. Rows whose imputation or encoding depends on the label keep their
    raw `inputs` and are vectorized later.
    """
    inputs, (first_fills, *other_fills) = col("inputs"), fill_values.values()
    if family.ordered_codes:
        return [inputs]
    if all(fills == first_fills for fills in other_fills):
        return [_feature_vector(features, first_fills, family)]
    has_nulls = exists("inputs", isnull)
    return [
        when(~has_nulls, array_to_vector(inputs)).alias("features"),
        when(has_nulls, inputs).alias("inputs"),
    ]


@contextmanager
def open_trainer(
    split_rows: DataFrame,
    features: Sequence[str],
    family: TreeFamily,
    labels: Sequence[str],
    weights: Sequence[str] = (),
) -> Iterator[TreeTrainer]:
    """Persist the training and validation rows in deterministic key order and yield a `TreeTrainer` for them.

    The `inputs` array of `split_rows` holds `features`. Prefer passing rows from `stored_by_feature`: a fit runs
    hundreds of small queries, and each one replans the input's lineage.
    """
    fill_values = _compute_fill_values(
        split_rows.filter("data_split = 'train'"), len(features), labels, family
    )
    encodings = {}
    examples_df = split_rows.filter("data_split != 'test'").select(
        *SERIES_KEY, "data_split", *labels, *weights, "inputs"
    )
    spark = examples_df.sparkSession
    n_examples = examples_df.count()
    is_large = n_examples > int(
        spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS))
    )
    partitioning = {
        "keys": SERIES_KEY,
        "partitions": get_training_partitions(spark, n_examples),
    }

    def repartition_if_large(df: DataFrame) -> DataFrame:
        return repartition_compressed(df, **partitioning) if is_large else df

    if family.ordered_codes:
        codes_df, encodings_by_horizon = codes_by_time(split_rows)
        encodings = {
            HOURLY.delta(horizon): encoding
            for horizon, encoding in encodings_by_horizon.items()
        }
        examples_df = join_summary(
            examples_df, codes_df, ["ts"], "city", "left", repartition_if_large
        )
    else:
        examples_df = repartition_if_large(examples_df)
    vectors_df = examples_df.select(
        *examples_df.drop("inputs").columns,
        *_shared_vector_columns(features, fill_values, family),
    )
    persist_to_disk = partial(bucketed, **partitioning) if is_large else materialized
    # A forest reads the training and validation splits separately. Boosting scans both together, in key order.
    partition_cols = ["data_split"] if family.is_forest else []
    with (
        persist_to_disk(vectors_df, apart=partition_cols)
        if is_large
        else cached(repartition_for_training(vectors_df, n_examples))
    ) as df:
        yield TreeTrainer(df, features, fill_values, family, encodings, persist_to_disk)


def fit_horizons(
    split_rows: DataFrame, family: TreeFamily, effort: Effort
) -> dict[int, FitResult]:
    """Tune one model for each horizon that has training and validation examples.

    Failed horizons are logged and skipped; if all fail, the first error is raised. A recency-weighted family
    requires the columns added by `add_recency_weights`.
    """
    get_label = HOURLY.delta if family.label_kind == "delta" else HOURLY.actual
    weights = {
        horizon: f"weight_{horizon}h"
        for horizon in HOURLY.horizons
        if family.recency_weighted
    }
    candidates = {
        horizon: family.candidates(horizon, effort) for horizon in HOURLY.horizons
    }

    def try_tune(trainer: TreeTrainer, horizon: int) -> FitResult | Exception:
        try:
            return trainer.tune(
                get_label(horizon), candidates[horizon], weights.get(horizon)
            )
        except Exception as exc:
            log.exception(
                "Training %s for %d hours failed; going on with the other horizons.",
                family.name,
                horizon,
            )
            return exc

    labels = [get_label(horizon) for horizon in HOURLY.horizons]
    with open_trainer(
        split_rows, HOURLY.features, family, labels, list(weights.values())
    ) as trainer:
        horizons = [
            horizon
            for horizon in HOURLY.horizons
            if trainer.can_tune(get_label(horizon))
        ]
        results = run_concurrently(
            split_rows.sparkSession,
            [partial(try_tune, trainer, horizon) for horizon in horizons],
        )
    fits = {
        horizon: result
        for horizon, result in zip(horizons, results)
        if isinstance(result, FitResult)
    }
    if results and not fits:
        raise results[0]
    return fits

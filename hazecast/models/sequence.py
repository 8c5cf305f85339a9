"""A sequence model that predicts the AQI delta at every horizon from a window of feature rows.

It is a distributed-lag regression (Almon, 1965): each feature has a weight at every step of the window, and
those weights are a linear combination of a few smooth basis functions. That keeps the fit small and stable,
and lets one pass over the data train all horizons and all cross-validation folds exactly.

Windows are never materialized. Each task builds a sliding window view over its sorted rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import cycle, product
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import FeatureSet
from hazecast.functions.aqi import clamp_aqi
from hazecast.functions.names import to_double_array, window_feature_names
from hazecast.models.arrays import from_matrix, to_matrix, to_vector
from hazecast.models.moments import (
    Moments,
    merge_moments,
    reduce_moments,
    moments_by_key,
)
from hazecast.models.network import SequenceNetwork
from hazecast.models.ridge import CONSTANT_RANGE_TOLERANCE, RidgeSolver
from hazecast.models.stored import LinearModel
from hazecast.operators.examples import mark_windows
from hazecast.operators.long_series import apply_in_blocks
from hazecast.runtime import cached

# Ridge penalties per training window. Adjacent windows are near duplicates, so alpha must scale with the window count.
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
DEFAULT_PENALTY = 0.1

_SCORED_SCHEMA = "city string, ts timestamp_ntz, stretch string, aqi double, actuals array<double>, deltas array<double>"


def lag_profiles(length: int) -> np.ndarray:
    """Return the lag basis, oldest step first: last value, exponential decay, mean, and one period of sine and cosine."""
    lag = np.arange(length)[::-1]
    decay = 0.5 ** (lag / 2)
    phase = 2 * np.pi * lag / length
    fourier_terms = 2 * np.stack([np.sin(phase), np.cos(phase)]) / length
    return np.stack(
        [lag == 0, decay / decay.sum(), np.full(length, 1 / length), *fourier_terms]
    )


@dataclass(frozen=True)
class SequenceModel:
    """A fitted distributed-lag model.

    `weights` is indexed by horizon, step and feature, and applies to standardized values. The tuned `penalties`
    are set only on a freshly fitted model, not on one loaded from an artifact.
    """

    features: tuple[str, ...]
    horizons: tuple[int, ...]
    center: np.ndarray
    spread: np.ndarray
    intercepts: np.ndarray
    weights: np.ndarray
    penalties: np.ndarray | None = None

    TABLE = "sequence_artifacts"

    @property
    def params(self) -> dict[str, list[float]]:
        return {"penalties": self.penalties.tolist()}

    @property
    def window_length(self) -> int:
        return self.weights.shape[1]

    def predict(
        self, windows: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Predict each horizon's delta for `windows[indices]`. `windows` is indexed by window, step and feature."""
        slopes = self.weights / self.spread
        step_contributions = (
            (windows[indices, step] - self.center) @ slopes[:, step].T
            for step in range(self.window_length)
        )
        return self.intercepts + sum(step_contributions)

    def flattened(self, horizon: int) -> LinearModel:
        """Convert one horizon to a plain linear model over the `window_feature_names` columns."""
        horizon_index = self.horizons.index(horizon)
        names = window_feature_names(self.features, self.window_length)
        term_values = zip(
            names,
            cycle(self.center),
            cycle(self.spread),
            self.weights[horizon_index].ravel(),
        )
        terms = [
            dict(zip(("feature", "center", "spread", "weight"), term))
            for term in term_values
        ]
        return LinearModel(
            {
                "intercept": self.intercepts[horizon_index],
                "features": names,
                "terms": terms,
            }
        )

    def as_artifact(self, hours_per_step: int = 1) -> dict[str, Any]:
        """Serialize the model as a sequence_artifacts row, with horizons in hours and 1-based steps."""
        horizons = [horizon * hours_per_step for horizon in self.horizons]
        term_keys = product(horizons, range(1, self.window_length + 1), self.features)
        return {
            "scaling": list(zip(self.features, self.center, self.spread)),
            "intercepts": list(zip(horizons, self.intercepts)),
            "terms": [
                (*key, weight) for key, weight in zip(term_keys, self.weights.ravel())
            ],
        }

    @staticmethod
    def from_artifact(artifact: Mapping[str, Any]) -> "SequenceModel":
        features, center, spread = zip(
            *map(itemgetter("feature", "center", "spread"), artifact["scaling"])
        )
        horizons, intercepts = zip(
            *map(itemgetter("horizon_h", "intercept"), artifact["intercepts"])
        )
        weight_by_key = {
            (term["horizon_h"], term["step"], term["feature"]): term["weight"]
            for term in artifact["terms"]
        }
        steps = range(1, max(step for _, step, _ in weight_by_key) + 1)
        weights = np.array(
            [weight_by_key[key] for key in product(horizons, steps, features)], float
        )
        arrays = (np.array(values, float) for values in (center, spread, intercepts))
        return SequenceModel(
            features,
            horizons,
            *arrays,
            weights.reshape(len(horizons), len(steps), len(features)),
        )


WindowModel = SequenceModel | SequenceNetwork


def _iter_sliding_windows(
    batches: Iterator[pa.RecordBatch], length: int, n_features: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a view of the window ending at each row, including invalid windows."""
    overlap = np.zeros((length - 1, n_features))
    for batch in batches:
        if batch.num_rows:
            rows = np.vstack([overlap, to_matrix(batch["inputs"])])
            overlap = rows[batch.num_rows :]
            yield batch, sliding_window_view(rows, (length, n_features))[:, 0]


class SequenceData:
    """A sliding window dataset for fitting and scoring. Create one with `open_windows`."""

    def __init__(self, sorted_df: DataFrame, feature_set: FeatureSet, length: int):
        self.rows = sorted_df
        self.feature_set = feature_set
        self.length = length
        self._moments = self._summarize()

    def window_count(self, *segments: str | int) -> int:
        """Count the windows within `segments`, which must be consecutive and in order."""
        moments = self._windows(*segments)
        return moments.n if moments else 0

    def scaling(
        self, train_segments: Sequence[str | int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and population standard deviation (1 if constant) over complete training rows."""
        moments = merge_moments(
            self._moments.get(f"row/{segment}") for segment in train_segments
        )
        return moments.mean, np.where(
            moments.high - moments.low > CONSTANT_RANGE_TOLERANCE, moments.spread, 1.0
        )

    def label_size(self, train_segments: Sequence[str | int]) -> float:
        """Return the root mean square of all labels in the training windows, or 1 if they are all 0."""
        moments = self._windows(*train_segments)
        return (
            float(
                np.mean(
                    (moments.mean**2 + moments.spread**2)[
                        -len(self.feature_set.horizons) :
                    ]
                )
            )
            ** 0.5
            or 1.0
        )

    def fit(
        self, train_segments: list[str | int], val_segment: str | int
    ) -> SequenceModel:
        """Fit scaling and weights on `train_segments`. `val_segment` is used only to tune each horizon's penalty."""
        features = self.feature_set.features
        horizons = self.feature_set.horizons
        train = self._windows(*train_segments)
        val = self._windows(val_segment)
        center, spread = self.scaling(train_segments)

        basis = lag_profiles(self.length)
        n_inputs = len(basis) * len(features)
        solver = RidgeSolver(train, range(n_inputs), np.tile(spread, len(basis)))
        fits = []
        for label in range(n_inputs, n_inputs + len(horizons)):
            candidates = [
                solver.fit(label, penalty * train.n)
                for penalty in (PENALTIES if val else [DEFAULT_PENALTY])
            ]
            fits.append(min(candidates, key=lambda fit: fit.mse(val or train)))

        projected_center = np.outer(basis.sum(axis=1), center).ravel()
        return SequenceModel(
            features,
            horizons,
            center,
            spread,
            penalties=np.array([fit.alpha / train.n for fit in fits]),
            intercepts=np.array([fit.predict(projected_center) for fit in fits]),
            weights=np.stack(
                [basis.T @ fit.weight.reshape(len(basis), -1) for fit in fits]
            ),
        )

    def forecasts(self, models: Mapping[str | int, SequenceModel]) -> DataFrame:
        """Score each segment's windows with that segment's model, returning one row per window and `horizon`.

        Each row has the key and `aqi` of the window's last row, the segment ID in `stretch`, and the `actual` and
        `forecast` AQI.
        """
        feature_set = self.feature_set
        length = self.length
        models_by_segment = {str(segment): model for segment, model in models.items()}

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, windows in _iter_sliding_windows(
                batches, length, len(feature_set.features)
            ):
                segments = to_vector(batch["stretch"])
                for segment, model in models_by_segment.items():
                    indices = np.flatnonzero(segments == segment)
                    deltas = from_matrix(model.predict(windows, indices))
                    yield batch.drop_columns("inputs").take(indices).append_column(
                        "deltas", deltas
                    )

        scored_df = (
            self.rows.filter(col("stretch").isin(*models_by_segment))
            .select(
                *SERIES_KEY,
                "inputs",
                expr("if(ends_window and within_stretch, stretch, null) as stretch"),
                "aqi",
                to_double_array(map(feature_set.actual, feature_set.horizons)).alias(
                    "actuals"
                ),
            )
            .mapInArrow(score_partition, _SCORED_SCHEMA)
        )
        return scored_df.select(
            "*", posexplode("deltas").alias("slot", "delta")
        ).select(
            *SERIES_KEY,
            "stretch",
            get(lit(list(feature_set.horizons)), "slot").alias("horizon"),
            "aqi",
            get("actuals", "slot").alias("actual"),
            clamp_aqi(col("aqi") + col("delta")).alias("forecast"),
        )

    def _summarize(self) -> dict[str, Moments]:
        feature_set = self.feature_set
        length = self.length

        def compute_partition_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, Moments]]:
            for batch, windows in _iter_sliding_windows(
                batches, length, len(feature_set.features)
            ):
                projected = (lag_profiles(length) @ windows).reshape(len(windows), -1)
                yield from moments_by_key(batch["row_key"], windows[:, -1])
                yield from moments_by_key(
                    batch["window_key"],
                    np.hstack([projected, to_matrix(batch["labels"])]),
                )

        keyed_df = self.rows.select(
            "inputs",
            expr("if(is_complete and not is_copy, 'row/' || stretch, null) as row_key"),
            expr(
                "if(ends_window, if(within_stretch, 'within/', 'entering/') || stretch, null) as window_key"
            ),
            to_double_array(map(feature_set.delta, feature_set.horizons)).alias(
                "labels"
            ),
        )
        return reduce_moments(keyed_df, compute_partition_moments)

    def _windows(
        self, first_segment: str | int, *later_segments: str | int
    ) -> Moments | None:
        keys = [
            f"within/{first_segment}",
            *(
                f"{prefix}/{segment}"
                for segment in later_segments
                for prefix in ("entering", "within")
            ),
        ]
        return merge_moments(self._moments.get(key) for key in keys)


@contextmanager
def open_windows(
    rows: DataFrame,
    feature_set: FeatureSet,
    length: int,
    stretch: str = "data_split",
    block: timedelta | None = None,
) -> Iterator[SequenceData]:
    """Cache fully labelled, vectorized rows and compute the window moments needed by all fits in a single pass.

    `stretch` names the column that divides each city into consecutive segments: data splits or cross-validation
    segments. If `block` is set, hourly rows are partitioned into `series` of that duration, so no task holds a whole
    city. The resulting windows are the same.
    """

    def mark_and_sort(df: DataFrame) -> DataFrame:
        marked_df = mark_windows(df, length, stretch).withColumn(
            "stretch", col(stretch).cast("string")
        )
        # Sliding windows need each series sorted within a single partition. mark_windows already leaves it that
        # way, so Spark optimizes away the redundant sort.
        return marked_df.sortWithinPartitions(*SERIES_KEY)

    if block:
        sorted_df = apply_in_blocks(rows, mark_and_sort, length - 1, block)
    else:
        sorted_df = mark_and_sort(rows).selectExpr(
            "*", "false as is_copy", "city as series"
        )
    with cached(sorted_df):
        yield SequenceData(sorted_df, feature_set, length)

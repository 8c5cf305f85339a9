"""Ridge regression fitted from sample moments, either pooled across cities or per city."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.domain import AQI_MAX, AQI_MIN, SPLITS
from hazecast.feature_sets import HOURLY
from hazecast.functions.names import string_array_literal, to_double_array
from hazecast.models.arrays import to_matrix, to_vector
from hazecast.models.moments import HorizonMoments, Moments
from hazecast.models.stored import FitResult, LinearModel

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
# A column whose range is below this is constant up to floating-point noise.
CONSTANT_RANGE_TOLERANCE = 1e-9

_COLUMNS = (*HOURLY.features, *HOURLY.labels)
_INPUT_INDICES = range(len(HOURLY.features))


@dataclass(frozen=True)
class RidgeFit:
    """A fitted ridge model that predicts the `label` column from the standardized `inputs` columns."""

    inputs: np.ndarray
    label: int
    alpha: float
    center: np.ndarray
    spread: np.ndarray
    weight: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + (x[..., self.inputs] - self.center) @ (
            self.weight / self.spread
        )

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error on a dataset from its moments alone."""
        residual_coefs = np.zeros(len(moments.mean))
        residual_coefs[self.inputs] = self.weight / self.spread
        residual_coefs[self.label] = -1.0
        bias = self.predict(moments.mean) - moments.mean[self.label]
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0.0) / moments.n
            + bias**2
        )

    def rmse(self, moments: Moments) -> float:
        return self.mse(moments) ** 0.5

    def artifact(self, column_names: Sequence[str]) -> dict[str, Any]:
        """Serialize the model as a model_artifacts row. `column_names` must match the moments' column order."""
        features = [column_names[column] for column in self.inputs]
        terms = [
            {"feature": feature, "center": center, "spread": spread, "weight": weight}
            for feature, center, spread, weight in zip(
                features, self.center, self.spread, self.weight
            )
        ]
        return {
            "intercept": self.intercept,
            "features": features,
            "terms": terms,
            "nodes": [],
        }


class RidgeSolver:
    """Minimizes the sum of squared errors plus alpha times the sum of squared weights. The intercept is unpenalized.

    Inputs are centered on their training mean and scaled by their population standard deviation, or by `spread` if
    given. Constant inputs get zero weight. One eigendecomposition is reused for every label and alpha.
    """

    def __init__(
        self, train: Moments, inputs: Sequence[int], spread: np.ndarray | None = None
    ):
        self._train = train
        self._inputs = np.array(inputs, dtype=np.intp)
        non_constant = (train.high - train.low)[self._inputs] > CONSTANT_RANGE_TOLERANCE
        self._spread = np.where(
            non_constant, train.spread[self._inputs] if spread is None else spread, 1.0
        )
        self._scale = non_constant / self._spread
        gram = train.scatter[np.ix_(self._inputs, self._inputs)] * np.outer(
            self._scale, self._scale
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        # A change feature is a measure minus its lag, so the inputs are collinear. Drop the near-zero eigenvalues:
        # their directions hold only numerical noise, which a small alpha would amplify.
        above_tolerance = (
            eigenvalues
            > eigenvalues.max(initial=0.0) * len(eigenvalues) * np.finfo(float).eps
        )
        self._values = eigenvalues[above_tolerance]
        self._vectors = eigenvectors[:, above_tolerance] * non_constant[:, np.newaxis]

    def fit(self, label: int, alpha: float) -> RidgeFit:
        projection = self._vectors.T @ (
            self._train.scatter[self._inputs, label] * self._scale
        )
        weight = self._vectors @ (projection / (self._values + alpha))
        mean = self._train.mean
        return RidgeFit(
            self._inputs,
            label,
            alpha,
            mean[self._inputs],
            self._spread,
            weight,
            float(mean[label]),
        )


@dataclass(frozen=True)
class RidgeSearch:
    """A grid search over alpha for one horizon. Candidates are fitted on `train` only and evaluated on `val`."""

    candidates: list[RidgeFit]
    train: Moments
    val: Moments

    @staticmethod
    def run(
        train: Moments,
        val: Moments,
        horizon: int,
        alphas: Sequence[float] = ALPHAS,
        inputs: Sequence[int] = _INPUT_INDICES,
    ) -> "RidgeSearch":
        solver = RidgeSolver(train, inputs)
        label = _COLUMNS.index(HOURLY.delta(horizon))
        return RidgeSearch([solver.fit(label, alpha) for alpha in alphas], train, val)

    @property
    def best(self) -> RidgeFit:
        """The candidate with the lowest validation RMSE. Ties resolve to the first candidate."""
        return min(self.candidates, key=lambda candidate: candidate.rmse(self.val))

    def as_fit(self) -> FitResult:
        trials = [
            ({"alpha": candidate.alpha}, candidate.rmse(self.val))
            for candidate in self.candidates
        ]
        artifact = self.best.artifact(_COLUMNS)
        return FitResult(
            LinearModel(artifact), artifact, {"alpha": self.best.alpha}, trials
        )


def search_ridge(
    split_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> dict[int, RidgeSearch]:
    """Tune one ridge model per horizon that has complete train and validation examples, in a single pass."""
    train_val_df = split_df.where("is_complete and data_split != 'test'")
    moments = HorizonMoments.gather(
        train_val_df, col("data_split"), lambda inputs, labels: (inputs, labels)
    )
    searches = {}
    for horizon in HOURLY.horizons:
        train, val = (moments.of(horizon, split) for split in ("train", "val"))
        if train and val:
            searches[horizon] = RidgeSearch.run(train, val, horizon, alphas)
    return searches


def _fit_city_models(
    x: np.ndarray, split_no: np.ndarray, alphas: Sequence[float]
) -> Iterator[dict[str, Any]]:
    for horizon in HOURLY.horizons:
        label = _COLUMNS.index(HOURLY.delta(horizon))
        train, val, test = (
            x[(split_no == number) & ~np.isnan(x[:, label])] for number in (1, 2, 3)
        )
        if not (len(train) and len(val) and len(test)):
            continue
        search = RidgeSearch.run(Moments.of(train), Moments.of(val), horizon, alphas)
        best = search.best
        aqi = test[:, _COLUMNS.index("aqi")]
        delta = test[:, label]
        error = np.clip(aqi + best.predict(test), AQI_MIN, AQI_MAX) - (aqi + delta)
        yield {
            "horizon_h": horizon,
            "n_train": len(train),
            "n_val": len(val),
            "n_test": len(test),
            "alpha": best.alpha,
            "val_rmse": best.rmse(search.val),
            "test_rmse": np.sqrt(np.mean(error**2)),
            "test_mae": np.mean(np.abs(error)),
            "no_change_rmse": np.sqrt(np.mean(delta**2)),
            **best.artifact(_COLUMNS),
        }


def fit_ridge_by_city(
    split_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Tune, fit and test a separate model per city and horizon that has complete examples in all three splits.

    Each group is one city's resampled time series, which the training window limits to a few thousand rows.
    """
    schema = StructType.fromDDL(
        "city string, horizon_h int, n_train bigint, n_val bigint, n_test bigint, alpha double, val_rmse double, "
        "test_rmse double, test_mae double, no_change_rmse double, intercept double, features array<string>, "
        "terms array<struct<feature string, center double, spread double, weight double>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_city(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        x = np.hstack([to_matrix(rows["inputs"]), to_matrix(rows["labels"])])
        models = _fit_city_models(x, to_vector(rows["split_no"]), alphas)
        return pa.Table.from_pylist(
            [{"city": key[0].as_py(), **model} for model in models], arrow_schema
        )

    split_no = array_position(string_array_literal(SPLITS), col("data_split"))
    return (
        split_df.where("is_complete")
        .select(
            "city",
            split_no.alias("split_no"),
            "inputs",
            to_double_array(HOURLY.labels).alias("labels"),
        )
        .groupBy("city")
        .applyInArrow(fit_city, schema)
    )

"""Fast screening of candidate features and label types with linear models, in one pass over the feature table."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.domain import GAP_FLAGS, SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.functions.names import to_double_array
from hazecast.models.moments import HorizonMoments, Moments, merge_moments
from hazecast.models.ridge import RidgeSolver
from hazecast.operators import examples, long_series

SCREENING_ALPHA = 100.0
# The features to screen, in feature table column order.
CANDIDATE_FEATURES = (
    *HOURLY.measures,
    *GAP_FLAGS,
    *HOURLY.features[len(HOURLY.measures) :],
)

# Column indices into the moments. With the null indicators and squared labels, the moments after any constant
# imputation, and those of only the rows where a candidate is non-null, can be derived without another pass.
_VALUES, _IS_NULL, _LABELS, _SQUARED_LABELS = np.split(
    np.arange(2 * len(CANDIDATE_FEATURES) + 2 * len(HOURLY.labels)),
    np.cumsum([len(CANDIDATE_FEATURES), len(CANDIDATE_FEATURES), len(HOURLY.labels)]),
)


class HorizonScreening:
    """Screens one horizon's labelled rows, using a chronological 80/20 split per city and mean imputation."""

    def __init__(self, horizon: int, train: Moments | None, test: Moments | None):
        self.horizon = horizon
        delta, actual = (
            HOURLY.labels.index(name)
            for name in (HOURLY.delta(horizon), HOURLY.actual(horizon))
        )
        self._delta = _LABELS[delta]
        self._squared_delta = _SQUARED_LABELS[delta]
        self._actual = _LABELS[actual]
        combined = merge_moments([train, test])
        self._n_present = np.rint(combined.n * (1 - combined.mean[_IS_NULL]))
        self._fills = (
            combined.n * combined.mean[_VALUES] / np.maximum(self._n_present, 1)
        )
        self._all, self.train, self.test = (
            self._filled(moments) for moments in (combined, train, test)
        )

    def ranked_candidates(self) -> dict[str, float]:
        """Return each candidate's absolute correlation with the AQI delta over its non-null rows, highest first.

        Candidates with an undefined correlation are omitted. Ties at nine decimal places are broken by name.
        """
        moments = self._all
        delta = self._delta
        squared_delta = self._squared_delta
        n = np.maximum(self._n_present, 1)
        label_sum, label_sum_sq = (
            n * moments.mean[column] - moments.scatter[_IS_NULL, column]
            for column in (delta, squared_delta)
        )
        label_scatter = label_sum_sq - label_sum**2 / n
        label_varies = (moments.low[delta] < moments.high[delta]) & (
            label_scatter > 1e-13 * moments.n * moments.mean[squared_delta]
        )
        value_scatter = np.diag(moments.scatter)[_VALUES]
        valid_indices = np.flatnonzero(
            label_varies
            & (moments.low[_VALUES] < moments.high[_VALUES])
            & (value_scatter > 0)
        )
        correlations = moments.scatter[valid_indices, delta] / np.sqrt(
            value_scatter[valid_indices] * label_scatter[valid_indices]
        )
        abs_correlations = {
            CANDIDATE_FEATURES[column]: min(abs(r), 1.0)
            for column, r in zip(valid_indices, correlations.tolist())
        }
        return dict(
            sorted(
                abs_correlations.items(),
                key=lambda entry: (-round(entry[1], 9), entry[0]),
            )
        )

    def change_r2(self, inputs: Sequence[str]) -> float | None:
        """Return the test R2 of a model that predicts the AQI delta, scored against the delta."""
        return self._test_r2(inputs, self._delta, truth=self._delta)

    def level_r2(self, inputs: Sequence[str], via_delta: bool) -> float | None:
        """Return the test R2 for the future AQI, predicted directly or as the current AQI plus a predicted delta."""
        return self._test_r2(
            inputs, self._delta if via_delta else self._actual, truth=self._actual
        )

    def _test_r2(self, inputs: Sequence[str], label: int, truth: int) -> float | None:
        if self.test is None or self.test.low[truth] == self.test.high[truth]:
            return None
        fit = RidgeSolver(
            self.train, [CANDIDATE_FEATURES.index(name) for name in inputs]
        ).fit(label, SCREENING_ALPHA)
        return 1 - fit.mse(self.test) / self.test.spread[truth] ** 2

    def _filled(self, moments: Moments | None) -> Moments | None:
        if moments is None:
            return None
        imputation = np.identity(len(moments.mean))
        imputation[_VALUES, _IS_NULL] = self._fills
        return Moments(
            moments.n,
            imputation @ moments.mean,
            imputation @ moments.scatter @ imputation.T,
            *self._filled_extremes(moments)
        )

    def _filled_extremes(self, moments: Moments) -> tuple[np.ndarray, np.ndarray]:
        """Return column minima and maxima after imputation. Rounding error does not widen a constant column's range."""
        imputed_values = np.full(len(moments.mean), np.nan)
        may_extend_range = (moments.high[_IS_NULL] > 0) & ~np.isclose(
            self._fills, moments.low[_VALUES], rtol=1e-12, atol=0
        )
        imputed_values[_VALUES] = np.where(may_extend_range, self._fills, np.nan)
        return np.fmin(moments.low, imputed_values), np.fmax(
            moments.high, imputed_values
        )


def build_horizon_screenings(
    features: DataFrame, block: timedelta | None = None
) -> list[HorizonScreening]:
    """Build a screening per horizon with labelled rows. Set `block` to partition series too long for one task."""
    df = features.select(
        *SERIES_KEY, to_double_array(CANDIDATE_FEATURES).alias("inputs"), *HOURLY.labels
    )
    df = (
        long_series.split_labelled(df, block=block)
        if block
        else examples.split_labelled(df)
    )
    moments = HorizonMoments.gather(
        df, col("splits"), lambda x, labels: (x, np.isnan(x), labels, labels**2)
    )
    splits = {
        h: [moments.of(h, split) for split in ("train", "test")]
        for h in HOURLY.horizons
    }
    return [
        HorizonScreening(horizon, train, test)
        for horizon, (train, test) in splits.items()
        if train or test
    ]

"""Recursive multi-step forecasting: feed a one-hour model's predictions back in as lag features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hazecast.domain import AQI_MAX, AQI_MIN
from hazecast.feature_sets import (
    RECURSIVE_FEATURES,
    RECURSIVE_LAGS,
    RECURSIVE_WINDOW_SIZES,
)
from hazecast.models.arrays import from_matrix, to_matrix
from hazecast.models.stored import TabularModel

ROLLOUT_HOURS = 72


def _advance_features(features: np.ndarray, forecast: np.ndarray) -> np.ndarray:
    """Return the next hour's features, treating `forecast` as the observed value."""
    lags = features[:, : len(RECURSIVE_LAGS)]
    rolling_means = [
        lags[:, :window_size].mean(axis=1) for window_size in RECURSIVE_WINDOW_SIZES
    ]
    rolling_stds = [
        lags[:, :window_size].std(axis=1) for window_size in RECURSIVE_WINDOW_SIZES
    ]
    return np.column_stack([forecast, lags, *rolling_means, *rolling_stds])


def rollout(model: TabularModel, inputs: Column, steps: int = ROLLOUT_HOURS) -> Column:
    """Return an array column of forecasts 1 to `steps` hours ahead, given the recursive feature array `inputs`.

    Steps are sequential but forecast origins are independent, so each step is vectorized over a batch of origins.
    """
    model = model.whole()

    @arrow_udf("array<double>")
    def forecast_batch(origin_features: pa.Array) -> pa.Array:
        features = to_matrix(origin_features)
        forecasts = np.empty((len(features), steps))
        for step in range(steps):
            delta = model.predict(model.own_inputs(features, RECURSIVE_FEATURES))
            forecasts[:, step] = np.clip(features[:, 0] + delta, AQI_MIN, AQI_MAX)
            features = _advance_features(features, forecasts[:, step])
        return from_matrix(forecasts)

    return forecast_batch(inputs)

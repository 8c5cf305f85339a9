"""Tests for the sequence network: gradients, distributed training and model registration."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from hazecast.feature_sets import FeatureSet
from hazecast.models.network import Architecture
from hazecast.models.serving import forecast_from_windows
from hazecast.operators.examples import chronological_split, vectorize
from tests.support import hour

SYNTHETIC_FEATURE_SET = FeatureSet(
    measures=("aqi", "wind_speed"), calendar=(), groups=(), horizons=(1,)
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic data with a target no linear model can fit: 10 * |wind speed lagged 2 hours * centered AQI|."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(12_000, 2)), columns=["aqi", "wind_speed"])
    aqi_delta = 10 * (pdf.wind_speed.shift(2, fill_value=0) * pdf.aqi).abs()
    pdf = pdf.assign(
        city=(pdf.index // 4000).astype(str),
        step=pdf.index,
        aqi=pdf.aqi + 100,
        aqi_delta_1h=aqi_delta,
    )
    df = spark.createDataFrame(pdf.assign(aqi_t_plus_1h=pdf.aqi + aqi_delta))
    timestamped_df = df.withColumn(
        "ts", expr(f"timestamp_ntz'{hour(0)}' + step * interval 1 hour")
    )
    return chronological_split(vectorize(timestamped_df, SYNTHETIC_FEATURE_SET))


def compute_mse(windows, split: str, model) -> float:
    return (
        windows.forecasts({split: model})
        .selectExpr("avg(pow(forecast - actual, 2))")
        .first()[0]
    )


def test_gradient_matches_finite_differences():
    network = Architecture(steps=3, inputs=4, outputs=2, step_units=2, hidden_units=5)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(0)))
    batch = (
        rng.normal(size=(7, 3, 4)),
        rng.normal(size=(7, 2)),
        rng.choice([0, 1.25], (7, 5)),
    )
    perturbations = 1e-6 * np.identity(len(weights))
    loss_diffs = [
        network.gradient(weights + eps, *batch)[0]
        - network.gradient(weights - eps, *batch)[0]
        for eps in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(weights, *batch)[1], np.divide(loss_diffs, 2e-6), atol=1e-5
    )

"""Tests for tree-based models: export from MLlib, early stopping, and accuracy on held-out hours."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from hazecast.cli import discover_jobs
from hazecast.models import ensembles, trees
from hazecast.plans.datasets import load_split_features
from tests import brute_force as slow

INPUT_FEATURES = ["hour", "wind_speed"]


@pytest.fixture(scope="module")
def rush_hours() -> pd.DataFrame:
    """Return data with label spikes at non-adjacent hours, separable in one split only if hour is categorical."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"hour": rng.integers(0, 23, 900), "wind_speed": rng.uniform(0, 30, 900)}
    )
    pdf["label"] = 20.0 * pdf.hour.isin([2, 8, 17, 21]) + rng.normal(size=900)
    pdf.loc[::7, "wind_speed"] = None
    return pdf.assign(
        city="A", ts=pdf.index, data_split=["train"] * 700 + ["val"] * 200
    )


def compute_validation_curve(fit_result, pdf: pd.DataFrame) -> np.ndarray:
    """Return the stored model's validation RMSE after each successive tree."""
    val_pdf = pdf[pdf.data_split == "val"]
    staged_predictions = fit_result.model.parts(
        fit_result.model.own_inputs(
            val_pdf[INPUT_FEATURES].to_numpy(float), INPUT_FEATURES
        )
    ).cumsum(axis=0)
    return np.array(
        [
            slow.rmse(val_pdf.label, fit_result.model.intercept + predictions)
            for predictions in staged_predictions
        ]
    )


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([3, 2, 1], (3, False)),
        ([3, 1, 2, 2], (2, True)),
        ([3, 1, 1, 2, 0], (2, True)),
        ([2, 3, 1, 4], (3, False)),
    ],
)
def test_early_stop_selects_best_iteration_within_patience(errors, expected):
    assert ensembles.early_stop(errors, patience=2) == expected


def test_jobs_default_to_full_hyperparameter_grid():
    effort_params = [
        inspect.signature(job).parameters.get("effort")
        for job in discover_jobs().values()
    ]
    assert [param.default for param in effort_params if param] == ["full"] * 8

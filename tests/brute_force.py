"""Brute-force reference implementations used to verify the distributed model computations."""

from collections.abc import Callable, Mapping
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from hazecast.feature_sets import HOURLY
from tests.support import run_sql_definition, read_records

FEATURES = list(HOURLY.features)
ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


@cache
def feature_rows(data_dir: str) -> pd.DataFrame:
    """Build the feature table from SQL, sorted by city and time, with each row's position, split and completeness."""
    features, splits = (
        run_sql_definition(name, data_dir).to_pandas()
        for name in ("feature_table", "split_rows")
    )
    return features.merge(splits, on=["city", "ts"]).sort_values(
        ["city", "ts"], ignore_index=True
    )


def examples(data_dir: str, horizon: int) -> pd.DataFrame:
    df = feature_rows(data_dir).dropna(subset=[HOURLY.delta(horizon)])
    return df.assign(
        horizon_h=horizon,
        delta=df[HOURLY.delta(horizon)],
        actual=df[HOURLY.actual(horizon)],
    )


def splits(df: pd.DataFrame) -> list[pd.DataFrame]:
    return [df[df.data_split == split] for split in ("train", "val", "test")]


def rmse(y_true, y_pred) -> float:
    return float(np.sqrt(np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2)))


def r2(y_true, y_pred) -> float:
    return 1 - rmse(y_true, y_pred) ** 2 / np.var(np.asarray(y_true))


def ridge(
    train: pd.DataFrame, feature_cols: list[str], label_col: str, alpha: float
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit ridge regression as least squares on standardized features augmented with a scaled identity matrix."""
    feature_cols = [name for name in feature_cols if np.ptp(train[name]) > 1e-9]
    x = train[feature_cols].to_numpy(float)
    y = train[label_col].to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    design = np.vstack(
        [(x - mean) / std, np.sqrt(alpha) * np.identity(len(feature_cols))]
    )
    weights = np.linalg.lstsq(
        design, np.concatenate([y - y.mean(), np.zeros(len(feature_cols))])
    )[0]
    return (
        lambda df: y.mean() + (df[feature_cols].to_numpy(float) - mean) / std @ weights
    )


def tune_ridge(
    train: pd.DataFrame, val: pd.DataFrame, feature_cols: list[str] = FEATURES
) -> tuple[float, Callable[[pd.DataFrame], np.ndarray]]:
    fits = ((alpha, ridge(train, feature_cols, "delta", alpha)) for alpha in ALPHAS)
    return min(fits, key=lambda fit: rmse(val.delta, fit[1](val)))


def artifacts(data_dir: str) -> dict[str, dict]:
    return {
        artifact["run_id"]: artifact
        for artifact in read_records(data_dir, "model_artifacts")
    }


def compute_coalition_value(artifact: Mapping, coalition: Mapping[str, float]) -> float:
    """Evaluate a stored model on the `coalition` features, using a cover-weighted average at all other splits."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in artifact["nodes"]}

    def evaluate_node(tree_no: int, node_no: int) -> float:
        node = nodes[tree_no, node_no]
        if node.get("feature") is None:
            return node["leaf_value"]
        if node["feature"] not in coalition:
            children = (node["left_no"], node["right_no"])
            return (
                sum(
                    nodes[tree_no, child]["cover"] * evaluate_node(tree_no, child)
                    for child in children
                )
                / node["cover"]
            )
        value = coalition[node["feature"]]
        go_left = (
            value in node["left_values"]
            if node.get("left_values")
            else value <= node["threshold"]
        )
        return evaluate_node(tree_no, node["left_no" if go_left else "right_no"])

    terms = (
        term["weight"] * (coalition[term["feature"]] - term["center"]) / term["spread"]
        for term in artifact["terms"]
    )
    return (
        artifact["intercept"]
        + sum(terms)
        + sum(evaluate_node(*key) for key in nodes if key[1] == 0)
    )


def compute_shapley_values(
    artifact: Mapping, row: Mapping[str, float]
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of the model's features."""
    features = artifact["features"]

    @cache
    def evaluate_subset(subset: frozenset) -> float:
        return compute_coalition_value(artifact, {name: row[name] for name in subset})

    return {
        feature: sum(
            (
                evaluate_subset(frozenset(others) | {feature})
                - evaluate_subset(frozenset(others))
            )
            / comb(len(features) - 1, size)
            for size in range(len(features))
            for others in combinations(set(features) - {feature}, size)
        )
        / len(features)
        for feature in features
    }


def forecast_recursively(
    artifact: Mapping, history: list[float], steps: int = 72
) -> list[float]:
    """Forecast recursively from `history`, which holds the current AQI and its 24 lags, newest first."""
    for _ in range(steps):
        row = {"aqi": history[0]} | {
            f"aqi_lag_{lag}": history[lag] for lag in range(1, 25)
        }
        for window in (3, 6, 12, 24):
            row[f"aqi_roll_mean_{window}"], row[f"aqi_roll_std_{window}"] = (
                f(history[1 : window + 1]) for f in (np.mean, np.std)
            )
        history = [
            min(max(history[0] + compute_coalition_value(artifact, row), 0.0), 500.0),
            *history,
        ]
    return history[:steps][::-1]

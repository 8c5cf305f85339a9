"""Tests for the sequence models and the recursive model."""

import numpy as np
import pandas as pd
import pytest
from hazecast.feature_sets import HOURLY, RECURSIVE_LAGS
from hazecast.models.sequence import lag_profiles, open_windows
from hazecast.plans import datasets, recursion
from hazecast.sources.warehouse import Warehouse
from tests import brute_force as slow
from tests.support import run_sql_definition, hour


@pytest.fixture
def tiny_arrow_batches(spark):
    """Set the Arrow batch size below the window length so that every window spans multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def load_fold_windows(
    data_dir: str, fold: int, split: str
) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Return a fold's rows for one split, the last row of each complete window, and the windows' feature values."""
    fold_rows = (
        run_sql_definition("fold_rows", data_dir)
        .to_pandas()
        .query("fold == @fold and data_split == @split")
    )
    rows = slow.feature_rows(data_dir).merge(fold_rows[["city", "ts"]])
    end_indices = np.flatnonzero(
        rows.groupby("city").is_complete.transform(
            lambda flags: flags.rolling(24).sum()
        )
        == 24
    )
    values = rows[slow.FEATURES].to_numpy(float)
    return (
        rows,
        rows.iloc[end_indices],
        np.array([values[end - 23 : end + 1] for end in end_indices]),
    )


def test_window_values_are_indexed_by_time_step_and_feature(spark, odd_dir):
    window = (
        datasets.sequence_windows(spark, odd_dir, length=5, with_steps=True)
        .where("city = 'Gappy'")
        .first()
    )
    rows = slow.feature_rows(odd_dir).query(
        "city == 'Gappy' and @window.start_ts <= ts <= @window.end_ts"
    )
    np.testing.assert_allclose(
        window.steps, rows[slow.FEATURES].to_numpy(float), rtol=1e-6, atol=1e-9
    )


def test_fold_model_matches_ridge_regression_on_windows(
    spark, odd_dir, tiny_arrow_batches
):
    with open_windows(
        datasets.load_walk_forward_rows(Warehouse(spark, odd_dir)),
        HOURLY,
        24,
        "segment",
    ) as dataset:
        model = dataset.fit([0, 1, 2], 3)
        forecasts = (
            dataset.forecasts({3: model})
            .where("horizon = 6")
            .toPandas()
            .sort_values(["city", "ts"])
        )
    rows, label_rows, windows = load_fold_windows(odd_dir, 3, "train")
    complete = rows.query("is_complete")[slow.FEATURES].to_numpy(float)
    assert dataset.window_count(0, 1, 2) == len(windows)
    np.testing.assert_allclose(
        [model.center, model.spread],
        [complete.mean(axis=0), complete.std(axis=0)],
        atol=1e-9,
    )
    assert (np.abs(model.weights).sum(axis=(0, 2)) > 0).all()

    def project_windows(batch: np.ndarray) -> np.ndarray:
        return (lag_profiles(24) @ ((batch - model.center) / model.spread)).reshape(
            len(batch), -1
        )

    x = project_windows(windows) - project_windows(windows).mean(axis=0)
    y = label_rows.aqi_delta_6h.to_numpy()
    weights = np.linalg.solve(
        x.T @ x + model.penalties[1] * len(x) * np.identity(x.shape[1]), x.T @ y
    )
    _, val, val_windows = load_fold_windows(odd_dir, 3, "val")
    expected = np.clip(
        val.aqi
        + y.mean()
        + (project_windows(val_windows) - project_windows(windows).mean(axis=0))
        @ weights,
        0,
        500,
    )
    np.testing.assert_allclose(forecasts.forecast, expected, atol=1e-6)


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_rollout_uses_previous_forecasts_as_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rollout = (
        recursion.recursive_rollout(spark, data_dir).toPandas().sort_values("step")
    )
    rows = (
        run_sql_definition("lag_window_stats", data_dir)
        .to_pandas()
        .sort_values(["city", "ts"])
    )
    origins = rows[
        rows.groupby("city").cumcount()
        >= rows.groupby("city").ts.transform("size") * 9 // 10
    ]
    assert len(rollout) == 72 * len(origins)
    versions_df = Warehouse(spark, data_dir).read("model_versions")
    artifact = slow.artifacts(data_dir)[
        versions_df.where(
            "model_name = 'recursive_1h' and current_stage = 'Production'"
        )
        .first()
        .run_id
    ]
    for _, origin in origins.sample(12, random_state=0).iterrows():
        steps = rollout[
            (rollout.city == origin.city) & (rollout.origin_ts == origin.ts)
        ]
        np.testing.assert_allclose(
            steps.forecast,
            slow.forecast_recursively(artifact, list(origin[["aqi", *RECURSIVE_LAGS]])),
            atol=1e-9,
        )
        future_aqi = list(rows[(rows.city == origin.city) & (rows.ts > origin.ts)].aqi)
        np.testing.assert_array_equal(steps.actual, (future_aqi + [np.nan] * 72)[:72])


def test_recursive_model_forecasts_from_latest_hour_per_city(
    spark, small_dir, tmp_path
):
    rollout = (
        recursion.train_recursive_model(spark, small_dir, tmp_path, effort="quick")
        .toPandas()
        .sort_values("step")
    )
    rows = (
        run_sql_definition("lag_window_stats", small_dir)
        .to_pandas()
        .sort_values(["city", "ts"])
    )
    assert len(rollout) == 72 * rows.city.nunique()
    artifact = (
        Warehouse(spark, tmp_path)
        .read("model_artifacts")
        .first()
        .asDict(recursive=True)
    )
    artifact["nodes"] = (
        Warehouse(spark, tmp_path).read("model_nodes").toArrow().to_pylist()
    )
    origin = rows.iloc[-1]
    steps = rollout[rollout.city == origin.city]
    assert list(steps.valid_at) == [hour(step, origin.ts) for step in range(1, 73)]
    np.testing.assert_allclose(
        steps.forecast,
        slow.forecast_recursively(artifact, list(origin[["aqi", *RECURSIVE_LAGS]])),
        atol=1e-9,
    )
    test = rows[
        rows.groupby("city").cumcount()
        >= rows.groupby("city").ts.transform("size") * 9 // 10
    ].dropna()
    assert (
        rollout.test_rmse.max()
        == rollout.test_rmse.min()
        < slow.rmse(test.next_delta, 0)
    )


def test_rollout_errors_are_aggregated_by_step(spark, odd_dir):
    rollout = (
        recursion.recursive_rollout(spark, odd_dir, steps=5)
        .toPandas()
        .dropna()
        .query("step == 5")
    )
    origins = (
        run_sql_definition("repair_series", odd_dir)
        .to_pandas()
        .rename(columns={"ts": "origin_ts"})
    )
    rollout = rollout.merge(origins, on=["city", "origin_ts"])
    errors = recursion.rollout_errors(spark, odd_dir, steps=5).where("step = 5").first()
    expected = [
        len(rollout),
        slow.rmse(rollout.actual, rollout.forecast),
        slow.rmse(rollout.actual, rollout.aqi),
    ]
    assert [errors.n, errors.rmse, errors.no_change_rmse] == pytest.approx(expected)

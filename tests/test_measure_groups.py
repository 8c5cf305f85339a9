"""Tests that cities with missing measures are served by their measure group's registered models."""

import numpy as np
import pytest

from hazecast.domain import HORIZONS, MODEL_MEASURES
from hazecast.functions.aqi import DELTA_LIMITS
from hazecast.plans import measure_groups
from hazecast.plans.measure_groups import serve_measure_groups
from hazecast.sources.warehouse import Warehouse
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    write_input_table,
    read_records,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("groups")
    return output_dir, serve_measure_groups(spark, odd_dir, output_dir).toArrow()


def test_each_city_uses_its_group_model_or_gets_null_forecast(odd_dir, served):
    latest = slow.feature_rows(odd_dir).groupby("city").tail(1).set_index("city")
    missing = (
        latest[list(MODEL_MEASURES)]
        .isna()
        .apply(lambda is_null: ",".join(is_null.index[is_null]), axis=1)
    )
    rows = served[1].to_pylist()
    assert sorted((row["city"], row["horizon_h"]) for row in rows) == [
        (c, h) for c in latest.index for h in HORIZONS
    ]
    for row in rows:
        city, horizon = row["city"], row["horizon_h"]
        feature_cols = list(latest.loc[city, slow.FEATURES].dropna().index)
        assert (row["ts"], row["missing_measures"], row["n_features"]) == (
            latest.ts[city],
            missing[city],
            len(feature_cols),
        )
        assert row["current_aqi"] == (np.nan_to_num(latest.aqi[city]) or 69)
        examples = slow.examples(odd_dir, horizon)
        train, val, _ = slow.splits(
            examples[examples.city.map(missing) == missing[city]]
        )
        if train.empty or val.empty:
            assert {
                row[name]
                for name in ("model_name", "alpha", "predicted_delta", "forecast")
            } == {None}
            assert row["band"] == "Unknown"
            continue
        alpha, predict = slow.tune_ridge(train, val, feature_cols)
        delta = predict(latest.loc[[city]])[0]
        limit = DELTA_LIMITS[horizon]
        forecast = (
            np.clip(row["current_aqi"] + np.clip(delta, -limit, limit), 0, 500)
            if abs(delta) <= 130
            else None
        )
        assert (row["predicted_delta"], row["forecast"]) == pytest.approx(
            (delta, forecast), abs=1e-5
        )
        assert row["alpha"] == alpha
    models = {
        (row["missing_measures"], row["horizon_h"], row["model_name"])
        for row in rows
        if row["model_name"]
    }
    assert (
        len(models)
        == len({model[:2] for model in models})
        == len({model[2] for model in models})
        > len(HORIZONS)
    )


def test_serving_with_training_disabled_fits_no_models(
    spark, odd_dir, served, monkeypatch, caplog
):
    monkeypatch.delattr(measure_groups, "fit_groups")
    assert_same_rows(
        serve_measure_groups(spark, odd_dir, served[0], train=False), served[1]
    )
    assert "have no model" in caplog.text


def test_new_version_archives_only_previous_version_of_same_model(
    spark, odd_dir, served, tmp_path
):
    output_dir = served[0]
    forecasts = served[1].to_pandas().dropna(subset="model_name")
    complete_group = forecasts[forecasts.missing_measures == ""]
    cities = set(complete_group.city)
    retrained = set(complete_group.model_name)
    write_input_table(
        tmp_path,
        "readings",
        (row for row in read_records(odd_dir, "readings") if row["city"] in cities),
    )
    serve_measure_groups(spark, tmp_path, output_dir)
    expected = [
        (name, 1, "Archived" if name in retrained else "Production")
        for name in set(forecasts.model_name)
    ]
    versions = collect_sorted_rows(
        Warehouse(spark, output_dir).read("model_versions"),
        "model_name",
        "model_version",
        "current_stage",
    )
    assert versions == sorted(
        [*expected, *((name, 2, "Production") for name in retrained)]
    )

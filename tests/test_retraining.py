"""Tests for model promotion and the end-to-end jobs: registry stage transitions and restart behavior."""

from datetime import date
from functools import partial

import pytest

from hazecast.errors import MissingInputError
from hazecast.models.registry import Registry
from hazecast.plans import promotion, retraining
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_input_table,
    read_records,
    collect_sorted_rows,
)


def stop(*_):
    raise OSError("simulated stop")


def get_executed_stages(warehouse: Warehouse) -> list[str]:
    return [
        row.stage
        for row in warehouse.report("stages").read().where("ran = 'true'").collect()
    ]


def test_promotion_is_idempotent_after_failure_or_rerun(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    for name in ("metric_files", "model_versions"):
        write_input_table(tmp_path, name, read_records(odd_dir, name))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Registry, "apply", stop)
        promotion.promote_champions(spark, tmp_path, tmp_path)

    expected = run_sql_definition("promote_champions", odd_dir)
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        assert_same_rows(
            promotion.promote_champions(spark, tmp_path, tmp_path), expected
        )
        stages_df = warehouse.read("model_versions").selectExpr(
            "run_id", "current_stage as new_stage"
        )
        assert_same_rows(stages_df, expected.select(["run_id", "new_stage"]))
    assert "boost_48h wins at 48 hours but has no version" in caplog.text
    assert warehouse.report("winners").read().count() == 5


def test_promotes_newly_added_version_but_not_older_versions(spark, odd_dir, tmp_path):
    def make_version_record(name: str, version: int) -> dict:
        identifiers = {
            "run_id": f"{name}/{version}",
            "model_name": name,
            "model_version": version,
        }
        return identifiers | {"current_stage": "None", "creation_timestamp": version}

    def promote_and_get_production_runs() -> list[tuple]:
        transitions_df = promotion.promote_champions(spark, tmp_path, tmp_path)
        versions_df = Warehouse(spark, tmp_path).read("model_versions")
        assert collect_sorted_rows(
            transitions_df, "run_id", "new_stage"
        ) == collect_sorted_rows(versions_df, "run_id", "current_stage")
        return collect_sorted_rows(
            versions_df.where("current_stage = 'Production'"), "run_id"
        )

    write_input_table(tmp_path, "metric_files", read_records(odd_dir, "metric_files"))
    write_input_table(
        tmp_path,
        "model_versions",
        [make_version_record("ridge_1h", 1), make_version_record("ridge_1h", 2)],
        part=0,
    )
    assert promote_and_get_production_runs() == [("ridge_1h/2",)]
    write_input_table(
        tmp_path, "model_versions", [make_version_record("boost_48h", 1)], part=1
    )
    assert promote_and_get_production_runs() == [("boost_48h/1",), ("ridge_1h/2",)]


@pytest.mark.parametrize("job", [promotion.union_metrics, promotion.promote_champions])
def test_raises_when_no_metric_reports_exist(spark, tmp_path, job):
    write_input_table(tmp_path, "metric_files", [])
    write_input_table(tmp_path, "model_versions", [])
    with pytest.raises(MissingInputError, match="no metric report"):
        job(spark, tmp_path)


def test_restarted_daily_retrain_registers_no_duplicate_versions(
    spark, tiny_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Registry, "apply", stop)
        retraining.daily_retrain(spark, tiny_dir, tmp_path, effort="quick")
    leaderboard = retraining.daily_retrain(
        spark, tiny_dir, tmp_path, effort="quick"
    ).toPandas()
    warehouse = Warehouse(spark, tmp_path)
    assert get_executed_stages(warehouse) == ["promotion"]

    before, after = (
        source.read("model_versions").toPandas()
        for source in (Warehouse(spark, tiny_dir), warehouse)
    )
    assert after[~after.run_id.isin(before.run_id)].model_name.is_unique
    assert set(leaderboard.model_family) == {"ridge", "forest", "boost", "boostcat"}
    for horizon, candidates in leaderboard.groupby("horizon_h"):
        candidates = candidates.sort_values(["test_rmse", "model_family"])
        model_names = candidates.model_family + f"_{horizon}h"
        assert list(candidates.new_stage) == ["Production"] + ["None"] * (
            len(candidates) - 1
        )
        assert list(candidates.model_version) == [
            before[before.model_name == name].model_version.max() + 1
            for name in model_names
        ]
        production_versions = after[
            after.model_name.isin(model_names) & (after.current_stage == "Production")
        ]
        assert list(
            zip(production_versions.model_name, production_versions.model_version)
        ) == [(model_names.iloc[0], candidates.model_version.iloc[0])]
    merged_df = warehouse.table("readings").read()
    assert_same_rows(
        merged_df.drop("written_at", "write_id"),
        run_sql_definition("merge_history_live", tiny_dir),
    )
    assert merged_df.where("(source = 'live') != (write_id is not null)").isEmpty()


def test_rebuild_reruns_only_changed_and_downstream_stages(spark, tiny_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    downstream_stages = [
        "features",
        "train ridge",
        "train forest",
        "train boostcat",
        "promotion",
    ]
    rebuild = partial(
        retraining.staged_rebuild, spark, tiny_dir, tmp_path, effort="quick"
    )
    first_run_df = rebuild()
    assert get_executed_stages(warehouse) == ["history", *downstream_stages]
    assert collect_sorted_rows(
        first_run_df.groupBy("model_version", "new_stage").count()
    ) == [(1, "None", 12), (1, "Production", 6)]

    assert collect_sorted_rows(rebuild()) == collect_sorted_rows(first_run_df)
    assert get_executed_stages(warehouse) == []

    short_window_df = rebuild(window_days=20)
    assert get_executed_stages(warehouse) == downstream_stages
    assert collect_sorted_rows(short_window_df.select("model_version").distinct()) == [
        (2,)
    ]

"""Tests for job disk usage and per-task data volume."""

import re
import time
from datetime import timedelta
from pathlib import Path

import pytest

from hazecast import runtime
from hazecast.feature_sets import HOURLY
from hazecast.models import measure_groups, trees
from hazecast.operators import examples, long_series
from hazecast.operators.statistics import median_bounds
from hazecast.plans import datasets, recursion, retraining
from hazecast.sources.warehouse import Warehouse
from tests.support import assert_same_rows

LABEL = HOURLY.delta(1)


@pytest.fixture(scope="module")
def split_rows(spark, odd_dir):
    return runtime.materialize(datasets.load_split_features(Warehouse(spark, odd_dir)))


@pytest.fixture
def held(spark, monkeypatch):
    """Spy on `checkpoint` (which is uncompressed) and `persist`, recording the DataFrame columns each one stores."""
    df_class = type(spark.range(0))
    columns_by_method = {"checkpoint": set(), "persist": set()}

    def make_spy(method: str):
        original = getattr(df_class, method)
        return lambda df: columns_by_method[method].update(df.columns) or original(df)

    for method in columns_by_method:
        monkeypatch.setattr(df_class, method, make_spy(method))
    return columns_by_method


@pytest.fixture(autouse=True)
def own_shared_folder(spark, tmp_path, monkeypatch):
    """Isolate each test's tables in a temporary directory, as other applications may use the session's shared folder."""
    runtime.shared_folder(spark)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))


def list_shared_tables(spark) -> set[Path]:
    return set(Path(runtime.shared_folder(spark)).glob("hazecast-*/rows"))


def test_stored_by_feature_round_trips_and_cleans_up(spark, split_rows):
    tables_before = list_shared_tables(spark)
    with examples.stored_by_feature(split_rows) as stored_df:
        assert_same_rows(stored_df, split_rows, tolerance=0)
        assert list_shared_tables(spark) > tables_before
    assert list_shared_tables(spark) == tables_before


def test_training_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(25 * cores).selectExpr("'A' as city", "id as ts")
    assert trees.repartition_for_training(df).rdd.getNumPartitions() == 3 * cores


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_chronological_split_avoids_repartition_on_full_grid_and_handles_gaps(
    split_rows,
):
    df = split_rows.drop("data_split")
    block = timedelta(hours=17)
    split_df = long_series.chronological_split(df, block)
    assert "REPARTITION" not in get_executed_plan(split_df)
    assert_same_rows(split_df, split_rows)
    with_gaps_df = df.filter("hour(ts) % 5 > 0")
    assert_same_rows(
        long_series.chronological_split(with_gaps_df, block),
        examples.chronological_split(with_gaps_df),
    )


def test_model_families_train_sequentially_without_caching_large_table(
    spark, split_rows, held, monkeypatch
):
    events = []

    def fake_train_family(_, family, *__):
        events.append(family)
        time.sleep(0.2)
        events.append(family)

    monkeypatch.setattr(trees, "BINNED_ROWS", split_rows.count())
    monkeypatch.setattr(retraining, "train_family", fake_train_family)
    retraining._train(
        split_rows, {"forest": "one", "boost": "two"}, Warehouse(spark), "quick"
    )
    assert events == ["forest", "forest", "boost", "boost"] and not held["persist"]


def test_full_history_grid_and_forward_fill_use_one_shuffle_and_no_temp_table(
    spark, tiny_dir
):
    readings_df = Warehouse(spark, tiny_dir).read("readings")
    tables_before = list_shared_tables(spark)
    plan = get_executed_plan(
        long_series.flag_gaps_and_forward_fill(long_series.hourly_grid(readings_df))
    )
    assert (
        len(re.findall(r"- Exchange .*REPARTITION", plan)) == 1
        and plan.count("FileScan") == 1
    )
    assert list_shared_tables(spark) == tables_before


def test_median_bounds_are_tight_and_contain_both_middle_values(spark):
    groups = {
        "many": [n / 7 for n in range(-500, 3500)],
        "apart": [-9.0, -3.0, 50.0, 900.0],
        "one": [None, 0.0],
    }
    rows = [
        (name, value)
        for name, values in (groups | {"none": [None]}).items()
        for value in values
    ]
    bounds_df = median_bounds(
        spark.createDataFrame(rows, "name string, value double"), ["name"]
    )
    bounds = {name: (low, high) for name, low, high in bounds_df.collect()}
    low, high = bounds.pop("many")
    assert low <= 1499 / 7 < 1500 / 7 <= high < low + 200 / 7
    assert bounds == {"apart": (-3.0, 50.0), "one": (0.0, 0.0)}


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower `ROWS_PER_TASK` so the tiny tables need more partitions than the session default, and return that default."""
    default_partitions = max(
        spark.sparkContext.defaultParallelism, runtime.get_shuffle_partitions(spark)
    )
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 3000 // default_partitions)
    return default_partitions


@pytest.fixture
def first_cached(spark, monkeypatch):
    """Provide a function that runs a job until its first `persist` call and returns the DataFrame being cached."""

    def interrupt_on_persist(df):
        raise InterruptedError(df)

    def run_until_persist(job, data_dir):
        with pytest.raises(InterruptedError) as exc_info:
            job(spark, data_dir)
        return exc_info.value.args[0]

    monkeypatch.setattr(type(spark.range(0)), "persist", interrupt_on_persist)
    return run_until_persist


@pytest.mark.parametrize(
    "job",
    [
        datasets.fitted_scaling,
    ],
)
def test_cached_features_are_repartitioned_by_row_count_before_adding_columns(
    tiny_dir, small_tasks, first_cached, job
):
    cached_df = first_cached(job, tiny_dir)
    assert get_executed_plan(cached_df).count("REPARTITION") == 1
    assert cached_df.rdd.getNumPartitions() > small_tasks


def test_recursive_model_caches_only_examples_in_bounded_partitions(
    spark, tiny_dir, small_tasks, monkeypatch
):
    def interrupt_on_persist(df):
        raise InterruptedError(
            "features" in df.columns and df.rdd.getNumPartitions() > small_tasks
        )

    monkeypatch.setattr(type(spark.range(0)), "persist", interrupt_on_persist)
    with pytest.raises(InterruptedError, match="True"):
        recursion.train_recursive_model(spark, tiny_dir)


def test_score_groups_avoids_interpreted_array_functions(split_rows):
    df = split_rows.withColumn("missing_measures", measure_groups.missing_measures())
    scored_df = measure_groups.score_groups(
        df, runtime.materialize(measure_groups.fit_groups(df))
    ).select("forecast")
    assert not re.search(r"zip_with|aggregate\(", get_executed_plan(scored_df))
    assert scored_df.count() == scored_df.dropna().count() > 0


def test_warehouse_limits_scan_and_shuffle_partition_sizes_unless_configured(
    spark, tiny_dir
):
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_keys[0], "1g")
    for session, expected in (
        (default_session, ["16m", "16m"]),
        (configured_session, ["1g", "16m"]),
    ):
        Warehouse(session, tiny_dir)
        assert [session.conf.get(key) for key in config_keys] == expected

"""Tests that jobs with full-table shuffles scale their partition count with input size."""

import math

import pytest

from hazecast import runtime
from hazecast.plans import evaluation, ingest
from hazecast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_TASK", 2000)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    return isolated_session


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.dedup_readings, ["readings"]),
        (evaluation.metrics_by_category, ["readings", "forecast_log"]),
    ],
)
def test_shuffle_partitions_scale_with_table_size(session, odd_dir, job, tables):
    expected_partitions = math.ceil(
        sum(map(Warehouse(session, odd_dir).size, tables))
        / runtime.STORED_BYTES_PER_TASK
    )
    result = job(session, odd_dir)
    assert (
        expected_partitions > 2
        and int(session.conf.get(runtime.INITIAL_PARTITIONS_SETTING))
        == expected_partitions
    )
    assert_same_rows(result, run_sql_definition(job.__name__, odd_dir))


def test_small_table_never_reduces_partition_count(session):
    runtime.scale_shuffle_partitions(session, 100)
    assert session.conf.get(runtime.INITIAL_PARTITIONS_SETTING, None) is None
    for size_bytes in (20_000, 10_000):
        runtime.scale_shuffle_partitions(session, size_bytes)
        assert session.conf.get(runtime.INITIAL_PARTITIONS_SETTING) == "10"

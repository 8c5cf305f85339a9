"""Tests for compressed bucketed tables, which tree training reads instead of a cached DataFrame."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from hazecast import buckets, runtime
from hazecast.domain import SERIES_KEY
from hazecast.feature_sets import HOURLY
from hazecast.models import trees
from hazecast.plans.datasets import load_split_features
from hazecast.sources.warehouse import Warehouse
from tests.support import setting

LABELS = [HOURLY.delta(1), HOURLY.delta(72)]


@pytest.fixture(scope="module")
def split_rows(spark, odd_dir):
    return runtime.materialize(load_split_features(Warehouse(spark, odd_dir)))


def test_bucketed_table_preserves_partitioning_and_sort_order_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(buckets, "PARCELLED_BYTES", 3000)
    df = spark.range(0, 900, 1, 2).selectExpr(
        "string(id % 7) as city", "-id as ts", "array(id / 3, null) as inputs"
    )
    expected_df = df.repartition(5, *SERIES_KEY).sortWithinPartitions(*SERIES_KEY)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 40),
        buckets.bucketed(
            buckets.repartition_compressed(df, SERIES_KEY, 5), SERIES_KEY, 5
        ) as bucketed_df,
    ):
        actual_rows, expected_rows = (
            result_df.select("*", spark_partition_id()).collect()
            for result_df in (bucketed_df, expected_df)
        )
        rows_without_keys = bucketed_df.select("inputs", spark_partition_id()).collect()
        joined_df = bucketed_df.join(
            bucketed_df.select(*SERIES_KEY).hint("merge"), list(SERIES_KEY)
        )
        assert (
            "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
    assert actual_rows == expected_rows and rows_without_keys == [
        row[2:] for row in expected_rows
    ]
    assert not list(tmp_path.iterdir()) and not spark.catalog.listTables(
        pattern="hazecast_*"
    )

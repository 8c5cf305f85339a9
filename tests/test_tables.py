"""Tests for stored tables and reports: atomic writes, upserts and lookup by name."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from hazecast.errors import MissingInputError
from hazecast.runtime import materialize, shared_folder, create_small_df
from hazecast.sources.tables import content_digest
from hazecast.sources.warehouse import Warehouse
from tests.support import write_input_table, hour, collect_sorted_rows

LIVE_SCHEMA = "city string, ts timestamp_ntz, aqi double"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a folder")


def make_single_partition_df(
    spark, *rows, schema="key string, version int, value double"
):
    return spark.createDataFrame(list(rows), schema).coalesce(1)


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, warehouse):
    table = warehouse.table("t")
    table.overwrite(make_single_partition_df(spark, ("a", 1, 1.0)))
    failing_df = make_single_partition_df(spark, ("a", 2, 2.0)).selectExpr(
        "key", "version", "double(raise_error('lost')) as value"
    )
    for write in (table.overwrite, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [("a", 1, 1.0)]
    table.upsert(make_single_partition_df(spark, ("a", 2, 2.0)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 2, 2.0)]


def test_files_without_commit_marker_are_ignored(spark, warehouse):
    table = warehouse.table("t")
    make_single_partition_df(spark, ("half written", 1, 1.0)).write.parquet(
        f"{table.path}/write=00000001.run"
    )
    assert not table.exists()
    table.upsert(make_single_partition_df(spark, ("a", 1, 1.0)), ["key"])
    assert collect_sorted_rows(table.read(), "key") == [("a",)]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    table = warehouse.table("t")
    snapshot_df = table.overwrite(
        make_single_partition_df(spark, ("a", 1, 1.0)), "first"
    )
    table.overwrite(snapshot_df.selectExpr("key", "version + 1 as version"), "second")
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(table.read()),
        table.tags(),
    ) == ([("a", 1, 1.0)], [("a", 2)], ["first", "second"])


def test_upsert_keeps_entire_highest_version_row_and_prefers_incoming_on_tie(
    spark, warehouse
):
    table = warehouse.table("t")
    table.upsert(
        make_single_partition_df(
            spark, ("older", 5, 1.0), ("newer", 1, 1.0), ("tied", 1, 1.0)
        ),
        ["key"],
        ["version"],
    )
    table.upsert(
        make_single_partition_df(
            spark, ("older", 4, 2.0), ("newer", 2, None), ("tied", 1, 2.0)
        ),
        ["key"],
        ["version"],
    )
    assert collect_sorted_rows(table.read()) == [
        ("newer", 2, None),
        ("older", 5, 1.0),
        ("tied", 1, 2.0),
    ]


def test_upsert_adds_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("t")
    table.upsert(make_single_partition_df(spark, ("a", 1, 1.0)), ["key"])
    table.upsert(
        make_single_partition_df(spark, ("b", "x"), schema="key string, note string"),
        ["key"],
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 1.0, None),
        ("b", None, None, "x"),
    ]
    with pytest.raises(ValueError, match="cannot change its type"):
        table.upsert(
            make_single_partition_df(
                spark, ("c", "x"), schema="key string, value string"
            ),
            ["key"],
        )


def test_upserts_rewrite_only_affected_partitions_and_keep_one_folder_per_day(
    spark, warehouse
):
    def make_readings_df(*readings):
        return create_small_df(
            spark,
            ({"city": "A", "ts": hour(offset), "aqi": aqi} for offset, aqi in readings),
            LIVE_SCHEMA,
        )

    table = warehouse.table("live")
    table.overwrite(make_readings_df(*((offset, -1.0) for offset in range(240))))
    unaffected_folders = table.folders()[:9]
    for i in range(50):
        table.upsert(make_readings_df((230 + i % 20, float(i))), ["city", "ts"])
    assert (table.folders()[:9], len(table.folders())) == (unaffected_folders, 11)
    assert [aqi for _, aqi in collect_sorted_rows(table.read(), "ts", "aqi")] == [
        -1
    ] * 230 + [*range(40, 50), *range(30, 40)]
    assert table.read(since=hour(239)).count() == 24 + 10
    assert len(table.superseded_folders()) == 49 and not set(
        table.superseded_folders()
    ) & set(table.folders())


def test_failed_rewrite_leaves_all_partitions_unchanged(spark, warehouse):
    table = warehouse.table("live")
    df = create_small_df(
        spark,
        ({"city": "A", "ts": hour(offset), "aqi": 1.0} for offset in (0, 30, 60)),
        LIVE_SCHEMA,
    )
    table.overwrite(df)
    with pytest.raises(PySparkException):
        table.rewrite(
            df.limit(2),
            lambda existing_df: existing_df.withColumn(
                "aqi", expr("double(raise_error('lost'))")
            ),
        )
    with pytest.raises(ValueError, match="partitions that are not rewritten"):
        table.rewrite(df.limit(1), lambda _: df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_replace_with_empty_df_deletes_matching_groups(spark, warehouse):
    table = warehouse.table("alerts")
    df = make_single_partition_df(
        spark, ("A", 1), ("A", 6), ("B", 1), schema="city string, h int"
    )
    table.overwrite(df)
    table.replace(df.filter("city = 'A'").select("city"), df.limit(0))
    assert collect_sorted_rows(table.read()) == [("B", 1)]
    table.replace(df.select("city"), df.limit(0))
    assert (table.read().columns, table.read().count()) == (["city", "h"], 0)


def test_cleanup_removes_only_superseded_writes_from_current_run(spark, warehouse):
    earlier_run = Warehouse(spark, warehouse.root)
    earlier_run.table("t").overwrite(
        make_single_partition_df(spark, ("a", 1, 1.0)), "earlier"
    )
    table = warehouse.table("t")
    for tag in ("own", "current"):
        table.overwrite(make_single_partition_df(spark, ("a", 2, 2.0)), tag)
    table.drop_own_superseded()
    assert table.tags() == ["earlier", "current"]


def test_report_round_trip_preserves_values(spark, warehouse):
    df = make_single_partition_df(
        spark, ('say "hi",\n twice ', 2, 0.1 + 0.2), ("", 1, None), (None, 3, 1e-300)
    )
    warehouse.report("r").write(df, order=["version"])
    assert (
        warehouse.report("r").read(df.schema).collect()
        == df.orderBy("version").collect()
    )


def test_written_table_supersedes_input_table_only_if_derived_from_it(spark, warehouse):
    write_input_table(
        warehouse.root,
        "readings",
        [{"reading_id": 1, "city": "A", "ts": hour(0), "aqi": float("nan")}],
    )
    assert collect_sorted_rows(warehouse.read("readings"), "city", "aqi") == [
        ("A", None)
    ]
    declared_dtypes = warehouse.read("readings").dtypes
    written_df = make_single_partition_df(
        spark,
        (7.0, "B", hour(0), "x"),
        schema="aqi double, city string, ts timestamp_ntz, other string",
    )
    warehouse.table("readings").overwrite(written_df)
    assert collect_sorted_rows(warehouse.read("readings"), "city", "aqi") == [
        ("A", None),
        ("B", 7.0),
    ]
    warehouse.table("readings").overwrite(
        written_df, sources=warehouse.delivery("readings")
    )
    assert warehouse.read("readings").dtypes == declared_dtypes
    assert collect_sorted_rows(warehouse.read("readings"), "city", "aqi", "pm25") == [
        ("B", 7.0, None)
    ]


def test_missing_table_raises_unless_using_read_or_empty(warehouse):
    with pytest.raises(MissingInputError, match="no table 'readings'"):
        warehouse.read("readings")
    assert warehouse.read_or_empty("live_readings").isEmpty()


def test_content_digest_ignores_row_order_but_not_values_or_duplicates(spark):
    row_a, row_b = ("a", 1, 1.0), ("b", 2, None)
    digests = [
        content_digest(make_single_partition_df(spark, *rows))
        for rows in (
            [row_a, row_b],
            [row_b, row_a],
            [row_a, row_b, row_b],
            [row_a, ("b", 2, 0.0)],
        )
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 3
    left_df, right_df = (
        make_single_partition_df(spark, row, schema="a double, b double")
        for row in ((1.0, None), (None, 1.0))
    )
    assert content_digest(left_df) != content_digest(right_df)


def test_materialize_writes_to_shared_folder(spark):
    file_uri = materialize(spark.range(3)).inputFiles()[0]
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        shared_folder(spark).removeprefix("file:")
    )


def test_upsert_shuffles_once_and_splits_large_partition_across_files(
    spark, warehouse, monkeypatch
):
    def make_readings(cities: range, offset: int, aqi: float) -> list[dict]:
        return [{"city": str(city), "ts": hour(offset), "aqi": aqi} for city in cities]

    existing_rows = make_readings(range(200), 0, 1.0) + make_readings(range(5), 30, 1.0)
    incoming_rows = make_readings(range(150, 250), 0, 2.0)
    table = warehouse.table("live")
    dataframe_cls = type(spark.range(0))
    plans = []
    table.overwrite(create_small_df(spark, existing_rows, LIVE_SCHEMA))
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr("hazecast.sources.tables.SLICE_ROWS", 10)
    monkeypatch.setattr("hazecast.runtime.ROWS_PER_TASK", 50)
    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    table.upsert(create_small_df(spark, incoming_rows, LIVE_SCHEMA), ["city", "ts"])
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert (
        len(
            table.read_around(
                create_small_df(spark, incoming_rows, LIVE_SCHEMA)
            ).inputFiles()
        )
        > 1
    )
    expected_by_key = {
        (row["city"], row["ts"]): tuple(row.values())
        for row in existing_rows + incoming_rows
    }
    assert collect_sorted_rows(table.read()) == sorted(expected_by_key.values())

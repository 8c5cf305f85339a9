"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.sources.schemas import SCHEMAS
from hazecast.sql_definitions import load_statement

START = datetime(2025, 1, 6)


def hour(offset: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=offset)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config option. On exit it is unset; any previous value is not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def write_input_table(
    data_dir: Path | str, name: str, records: Iterable[Mapping], part: int | None = None
) -> None:
    """Write an input table as Parquet, or a single part file if `part` is given. Missing fields are null."""
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part:03d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def read_records(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_merged_history(source_dir: str, output_dir: Path) -> str:
    """Merge the historical and live readings in `source_dir` using the SQL definition and write them as `readings`."""
    merged = run_sql_definition("merge_history_live", source_dir).to_pylist()
    write_input_table(
        output_dir,
        "readings",
        ({"reading_id": index, **row} for index, row in enumerate(merged)),
    )
    return str(output_dir)


def run_sql_definition(name: str, data_dir: Path | str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(load_statement(name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas with one column per array element, sorted by the non-float columns. Allow null but not NaN."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            lengths = set(pc.list_value_length(column).to_pylist()) or {0}
            assert (
                len(lengths) == 1 and None not in lengths
            ), f"{name} has null or uneven arrays"
            columns |= {
                f"{name}[{index}]": pc.list_element(column, index)
                for index in range(lengths.pop())
            }
        else:
            columns[name] = column
    float_columns = [
        name for name, column in columns.items() if pa.types.is_floating(column.type)
    ]
    assert not [
        name for name in float_columns if pc.any(pc.is_nan(columns[name])).as_py()
    ], "NaN instead of null"
    sort_keys = [(name, "ascending") for name in columns if name not in float_columns]
    return pa.table(columns).sort_by(sort_keys).to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    left, right = (
        _normalize_for_comparison(
            table.toArrow() if isinstance(table, DataFrame) else table
        )
        for table in (actual, expected)
    )
    assert list(left.columns) == list(right.columns)
    assert len(left) == len(right)
    for name in sorted(left.columns, key=lambda name: left[name].dtype.kind == "f"):
        if left[name].dtype.kind == "f":
            rtol = max(tolerance, 2 * float(np.finfo(left[name].dtype).eps))
            np.testing.assert_allclose(
                left[name], right[name].astype(float), rtol, tolerance, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(left[name], right[name], check_dtype=False)

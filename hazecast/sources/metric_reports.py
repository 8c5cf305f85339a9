"""Write the training jobs' CSV metric reports and parse them, each with its own header, into one typed table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from hazecast.domain import SPLITS
from hazecast.functions.numbers import parse_number
from hazecast.runtime import create_small_df
from hazecast.sources.warehouse import Warehouse

METRIC_COLUMNS = {
    "model": "string",
    "horizon_h": "int",
    "best_params": "string",
    **{
        f"{split}_{metric}": "double"
        for split in SPLITS
        for metric in ("rmse", "mae", "r2")
    },
    **{f"n_{split}": "bigint" for split in SPLITS},
    "test_rmse_delta": "double",
    "test_r2_delta": "double",
}

_CSV_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def write_metric_report(
    output: Warehouse, family: str, metrics: DataFrame, horizon_col: str = "horizon_h"
) -> None:
    """Write the `<family>_metrics` report, with one record per horizon and the available metric columns."""
    known_cols = dict.fromkeys(["model", horizon_col, *METRIC_COLUMNS])
    available_cols = [name for name in known_cols if name in metrics.columns]
    output.report(f"{family}_metrics").write(
        metrics.select(available_cols), order=[horizon_col]
    )


def archive_metric_reports(
    output: Warehouse, families: Sequence[str], run_date: date
) -> None:
    """Upsert each model family's latest report into metric_files under the training date `run_date`."""
    reports = (
        {"model_family": family, "csv_text": output.report(f"{family}_metrics").text()}
        for family in families
    )
    files = create_small_df(
        output.spark, reports, "model_family string, csv_text string"
    )
    dated_files = files.select(lit(run_date).alias("run_date"), "*")
    output.table("metric_files").upsert(dated_files, ["run_date", "model_family"])


def _split_csv_line(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL_PATTERN), 1), unquote
    )


def _parse_cell(name: str, dtype: str) -> Column:
    cell = expr(f"nullif(get(cells, int(array_position(header, '{name}')) - 1), '')")
    return (parse_number(cell) if dtype == "double" else cell.try_cast(dtype)).alias(
        name
    )


def parse_metric_files(files: DataFrame) -> DataFrame:
    """Parse the CSV reports into one row per data record.

    Columns are matched by header name, case-insensitively, because model families may reorder or omit them.
    Missing columns, empty cells and values that cannot be cast all become null.
    """
    lines = F.filter(F.split("csv_text", r"\r?\n"), lambda line: line.rlike(r"\S"))
    records = (
        files.withColumn("lines", lines)
        .withColumn("header", _split_csv_line(lower(get("lines", 0))))
        .select(
            "run_date",
            "model_family",
            "header",
            posexplode("lines").alias("record_no", "line"),
        )
        .filter("record_no > 0")
        .withColumn("cells", explode(array(_split_csv_line(col("line")))))
    )
    typed_cols = [_parse_cell(name, dtype) for name, dtype in METRIC_COLUMNS.items()]
    return records.select("run_date", "model_family", "record_no", *typed_cols)

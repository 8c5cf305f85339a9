"""A directory of named tables. Each job has an input and an output warehouse, which may be the same."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hazecast.errors import MissingInputError
from hazecast.functions.names import quoted
from hazecast.functions.times import timestamp_literal
from hazecast.runtime import (
    create_scratch_dir,
    scale_shuffle_partitions,
    create_small_df,
    tune,
)
from hazecast.sources.files import FileSystemClient
from hazecast.sources.layouts import partitioning
from hazecast.sources.schemas import DELIVERY_KEYS, SCHEMAS
from hazecast.sources.tables import Report, Table


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it as a value and sort it above all numbers."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, null) as {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"{dataset_name} lacks the columns {', '.join(missing)}."
        )


class Warehouse:
    """The tables under `root`, which defaults to a scratch directory that lasts as long as the application.

    A table NAME is either a managed `Table` written by a job to `root/NAME`, or an external delivery: a plain Parquet
    file or directory at `root/NAME.parquet`. If both exist, they are merged on read, unless the managed table was
    built from the current version of the delivery. This ensures that a later delivery is never lost.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        tune(spark)
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self._files = FileSystemClient(spark, self.root)
        self._tables: dict[str, Table] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the `Table` for `name`. The instance is cached so that it can track this run's writes."""
        return self._tables.setdefault(
            name, Table(self.spark, self.path(name), partitioning(self.spark, name))
        )

    def opened_tables(self) -> list[Table]:
        return list(self._tables.values())

    def report(self, name: str) -> Report:
        return Report(self.spark, self.path(f"reports/{name}"))

    def has(self, name: str) -> bool:
        return (
            self._files.exists(self.path(f"{name}.parquet"))
            or self.table(name).exists()
        )

    def delivery(self, name: str) -> dict[str, str]:
        """Return the path and signature of a table's delivery, if any, in the `sources` format of `Table.overwrite`."""
        path = self.path(f"{name}.parquet")
        return (
            {self._files.qualified(path): self._files.signature(path)}
            if self._files.exists(path)
            else {}
        )

    def version(self, name: str) -> dict[str, str]:
        """Like `delivery`, but covers all the data that `read` returns. Uses only file listings."""
        version_parts = (self.table(name).latest_write(), *self.delivery(name).values())
        return {
            self._files.qualified(self.path(name)): "; ".join(
                filter(None, version_parts)
            )
        }

    def is_settled(self, name: str) -> bool:
        """Return whether the managed table exists and already includes any delivered data."""
        table = self.table(name)
        return table.exists() and self.delivery(name).items() <= table.sources().items()

    def read(
        self, name: str, since: datetime | None = None, extra: str | None = None
    ) -> DataFrame:
        """Read a table with its declared schema plus any `extra` columns, replacing NaN with null.

        With `since`, return only rows with `ts >= since` and prune older partitions. Raises `MissingInputError` if
        the table does not exist.
        """
        df = self._rows(name, SCHEMAS[name], since)
        schema = f"{SCHEMAS[name]}, {extra}" if extra else SCHEMAS[name]
        if df.schema != StructType.fromDDL(schema):
            empty_df = create_small_df(self.spark, [], schema)
            df = empty_df.unionByName(df, allowMissingColumns=True).select(
                empty_df.columns
            )
        return nan_to_null(
            df.filter(col("ts") >= timestamp_literal(since)) if since else df
        )

    def read_to_shuffle(self, *names: str) -> list[DataFrame]:
        """Read tables for a full aggregation or join, scaling shuffle partitions to bound the data per task."""
        dfs = [self.read(name) for name in names]
        scale_shuffle_partitions(self.spark, sum(map(self.size, names)))
        return dfs

    def read_or_empty(self, name: str) -> DataFrame:
        return (
            self.read(name)
            if self.has(name)
            else create_small_df(self.spark, [], SCHEMAS[name])
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table without enforcing its declared schema, for jobs that profile arbitrary input."""
        return nan_to_null(self._rows(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a delivered table as a file stream with its declared schema, oldest files first."""
        self._delivered(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return nan_to_null(reader.parquet(self.path(f"{name}.{{parquet}}")))

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes."""
        table = self.table(name)
        folders = table.folders() if table.exists() else []
        return sum(
            map(
                self._files.size,
                folders if self.is_settled(name) else [*folders, self._delivered(name)],
            )
        )

    def _rows(
        self, name: str, schema: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        table = self.table(name)
        if self.is_settled(name):
            return table.read(since)
        delivered_df = (
            self.spark.read.schema(schema) if schema else self.spark.read
        ).parquet(self._delivered(name))
        if not table.exists():
            return delivered_df
        # Managed rows take precedence, except for live readings, which are provisional until historical data arrives.
        managed_df = table.read(since)
        keys = list(DELIVERY_KEYS[name])
        finalized_df = (
            managed_df.filter("source is distinct from 'live'")
            if "source" in managed_df.columns
            else managed_df
        )
        new_df = delivered_df.join(finalized_df, keys, "left_anti")
        return managed_df.join(new_df, keys, "left_anti").unionByName(
            new_df, allowMissingColumns=True
        )

    def _delivered(self, name: str) -> str:
        path = self.path(f"{name}.parquet")
        if not self._files.exists(path):
            raise MissingInputError(f"There is no table '{name}' in {self.root}.")
        return path

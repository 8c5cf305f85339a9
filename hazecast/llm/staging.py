"""Staging tables in the cluster's shared storage. They truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hazecast.runtime import create_scratch_dir
from hazecast.sources.files import FileSystemClient

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(rows: DataFrame, staging_dir: str) -> DataFrame:
    """Write `rows` to Parquet and read them back. Cleans up shuffle files, which can be as large as the corpus."""
    spark = rows.sparkSession
    path = f"{staging_dir}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a staging table that is kept until the application ends."""
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` to a staging table that is deleted when the context exits."""
    staging_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield _write_and_reload(rows, staging_dir)
    finally:
        FileSystemClient(rows.sparkSession, staging_dir).remove_folder(staging_dir)

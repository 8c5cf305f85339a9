"""Session setup, fault-tolerant intermediate results and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.errors import HazecastError
from hazecast.sources.files import FileSystemClient

MAX_CONCURRENT_ACTIONS = 12
# A row with all features and labels is about 1 KB.
ROWS_PER_TASK = 250_000
# Approximate Parquet size of ROWS_PER_TASK readings.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A context manager factory that persists a DataFrame within a `with` block, such as `cached` or `materialized`.
PersistStrategy = Callable[[DataFrame], AbstractContextManager[DataFrame]]

# These settings only affect performance, never results.
SPARK_TUNING_CONF = {
    # The JVM never JIT-compiles larger methods, so whole-stage codegen for a hundred columns would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Rows get ten times wider after the last shuffle, so input and shuffle sizes underestimate a task's work.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Readings take 10-20x their compressed size in a hash table or sort. Keep partitions small enough for task memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Allow adaptive query execution (AQE) to also resize the partitions of cached training examples.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "hazecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, sizing and checkpoint directory come from the cluster or `settings`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # One job generates several hundred classes. Evicted classes are recompiled and initially run interpreted.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Streams and caches run in cloned sessions, which only share compiled code if they use the same class loader.
        "spark.sql.artifact.isolation.enabled": "false",
        # Every query and AQE update sends a plan description to the listeners, which is slow for wide plans.
        "spark.sql.ui.explainMode": "simple",
        # Recording the call site of every column expression takes several round trips to the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def tune(spark: SparkSession, settings: Mapping[str, str] = SPARK_TUNING_CONF) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the initial shuffle partition count to suit `stored_bytes` of input files. Never lowers it.

    AQE coalesces small partitions, but cannot split large ones in an aggregation or a window.
    """
    required_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_TASK)
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, required_partitions)


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that averages at most `ROWS_PER_TASK` rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK)))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from `spark.checkpoint.dir`.

    The setting is only optional in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise HazecastError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{shared_folder(spark).rstrip('/')}/hazecast-{uuid.uuid4().hex}"
    FileSystemClient(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that later passes survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _round_trip_parquet(
    rows: DataFrame, directory: str, session: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{directory}/rows", compression="zstd")
    return session.read.schema(rows.schema).parquet(f"{directory}/rows")


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Like `checkpoint`, but writes Parquet. Intended for wide tables where each later pass reads only a subset.

    Pass `session` to read the result in a different session, since a stateful stream's session has AQE disabled.
    """
    return _round_trip_parquet(
        rows, create_scratch_dir(rows.sparkSession), session or rows.sparkSession
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but deletes the files when the `with` block exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield _round_trip_parquet(rows, scratch_dir, rows.sparkSession)
    finally:
        FileSystemClient(rows.sparkSession, scratch_dir).remove_folder(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors until the `with` block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted parameters. Missing fields become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )

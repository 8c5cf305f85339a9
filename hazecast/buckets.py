"""Compressed shuffles and bucketed, sorted storage for wide DataFrames.

Caching takes eight bytes per numeric value, and a row-based shuffle nearly as much. Measurements are repetitive, so a
compressed columnar format needs only a fraction of that.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from hazecast.runtime import create_scratch_dir, tune
from hazecast.sources.files import FileSystemClient

# Bytes a task buffers before splitting the rows into one block per target partition. Larger blocks compress better.
PARCELLED_BYTES = 128 * 1024 * 1024

# Without these settings, Spark disables the bucketed scan for queries without a join and re-sorts for those with one.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def _bucket(keys: Sequence[str], partitions: int) -> Column:
    return pmod(F.hash(*keys), lit(partitions))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def repartition_compressed(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Hash-partition `rows` by `keys` as `repartition` would, but shuffle them as compressed Arrow blocks."""
    limit = PARCELLED_BYTES

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, limit):
            partition_ids = chunk["_target"].to_numpy()
            payload = chunk.drop_columns("_target")
            order = np.argsort(partition_ids, kind="stable")
            unique_ids, starts = np.unique(partition_ids[order], return_index=True)
            for partition_id, indices in zip(unique_ids, np.split(order, starts[1:])):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    payload.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as out:
                    out.write_batch(payload.take(indices))
                yield pa.record_batch(
                    {"target": [partition_id], "parcel": [sink.getvalue().to_pybytes()]}
                )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["parcel"]:
                yield from pa.ipc.open_stream(block.as_py())

    with_target_df = rows.withColumn("_target", _bucket(keys, partitions))
    compressed_df = with_target_df.mapInArrow(compress, "target int, parcel binary")
    return compressed_df.repartitionById(partitions, "target").mapInArrow(
        decompress, rows.schema
    )


@contextmanager
def bucketed(
    rows: DataFrame, keys: Sequence[str], partitions: int, apart: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialized`, but bucketed and sorted by `keys`.

    `rows` must already be hash-partitioned by `keys` into `partitions` partitions; the result keeps that partitioning.
    Two such DataFrames join on their keys without a shuffle. Spark reads bucket metadata only from its catalog, so the
    files are registered as a uniquely named table for the duration of the block.

    The files are also partitioned by the `apart` columns, so filtering on those prunes all other partitions. The sort
    order then holds only within each partition value.
    """
    spark = rows.sparkSession
    table_name = f"hazecast_{uuid.uuid4().hex}"
    tune(spark, _BUCKETED_SCAN_CONF)
    scratch_dir = create_scratch_dir(spark)
    with ExitStack() as cleanup:
        cleanup.callback(
            FileSystemClient(spark, scratch_dir).remove_folder, scratch_dir
        )
        writer = (
            rows.write.partitionBy(*apart).bucketBy(partitions, *keys).sortBy(*keys)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=f"{scratch_dir}/rows", compression="zstd"
        )
        cleanup.callback(spark.sql, f"drop table {table_name}")
        # Spark ignores bucketing when the key columns are pruned. This always-true filter keeps them in the scan.
        yield spark.table(table_name).filter(_bucket(keys, partitions) >= 0)

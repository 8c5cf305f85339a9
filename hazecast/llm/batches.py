"""Helpers for running NumPy kernels on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from hazecast.llm.corpus import text_or_empty

# Kernels need up to 100 bytes of memory per byte of text, and run fastest when the data fits in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]


def _chunk_starts(texts: pa.Array, chunk_bytes: int) -> np.ndarray:
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    )


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise([*_chunk_starts(texts, chunk_bytes), len(texts)])
    )


def map_texts(
    text: Column, kernel: Callable[[pa.Array], Any], result_type: str
) -> Column:
    """Apply a vectorized kernel that returns one value per text. Nulls are passed to it as empty strings."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(texts[chunk_slice]), arrow_type)
            for chunk_slice in _chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)(make_valid_utf8(text_or_empty(text)))


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    size_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel`, which returns columns by name, to chunks with about `chunk_bytes` bytes in `size_col`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in _chunk_slices(batch[size_col], chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    kernel(batch[chunk_slice]), arrow_schema
                )

    return df.mapInArrow(process_chunks, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, size_col: str
) -> DataFrame:
    """Like `map_chunks`, but rows with the same integer `key` are contiguous and never split across chunks.

    Many small groups share a chunk to amortize the per-call overhead. The caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for input_batch in batches:
            batch = pa.concat_batches([*carryover, input_batch])
            keys = batch[key].to_numpy()
            starts = np.unique(
                np.searchsorted(keys, keys[_chunk_starts(batch[size_col], CHUNK_BYTES)])
            )
            for start, end in pairwise(starts):
                yield pa.RecordBatch.from_pydict(kernel(batch[start:end]), arrow_schema)
            carryover = [batch[start:] for start in starts[-1:]]
        for batch in carryover:
            yield pa.RecordBatch.from_pydict(kernel(batch), arrow_schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_groups, schema)
    )

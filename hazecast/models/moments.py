"""Means and scatter matrices of wide tables, computed in one distributed pass.

These are sufficient statistics for least squares, so every horizon, penalty and feature subset can be fitted and
evaluated without rescanning the data. Their size depends only on the number of columns, not the number of rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, spark_partition_id

from hazecast.feature_sets import HOURLY
from hazecast.functions.names import to_double_array
from hazecast.models.arrays import from_matrix, to_matrix, to_vector

# Partial results are merged into at most this many partitions per key before collection, regardless of the task count.
_MERGE_PARTITIONS = 4
_PARTIAL_SCHEMA = "key string, width int, packed array<double>"


@dataclass(frozen=True)
class Moments:
    """Row count, column means, centred cross-products and column minima and maxima of a matrix."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(x: np.ndarray) -> "Moments":
        """Compute the moments of a non-empty matrix. NaN is treated as zero, but ignored for the minima and maxima."""
        col_min = np.fmin.reduce(x, axis=0)
        col_max = np.fmax.reduce(x, axis=0)
        centred = np.where(np.isnan(x), 0.0, x)
        mean = centred.mean(axis=0)
        centred -= mean
        return Moments(len(x), mean, centred.T @ centred, col_min, col_max)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta * (self.n * other.n / n))
        )
        mean = self.mean + delta * (other.n / n)
        return Moments(
            n,
            mean,
            scatter,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )

    @property
    def spread(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.sqrt(np.maximum(np.diag(self.scatter), 0) / self.n)

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.n], self.mean, self.low, self.high, self.scatter.ravel()]
        )

    @staticmethod
    def unpack(packed: np.ndarray, width: int) -> "Moments":
        stats = packed[1:].reshape(width + 3, width)
        return Moments(
            int(packed[0]),
            mean=stats[0],
            low=stats[1],
            high=stats[2],
            scatter=stats[3:],
        )


def merge_moments(partials: Iterable[Moments | None]) -> Moments | None:
    """Merge the moments of several groups. Return None if all groups are empty."""
    non_empty = [partial for partial in partials if partial is not None]
    return reduce(add, non_empty) if non_empty else None


def moments_by_key(keys: pa.Array, x: np.ndarray) -> Iterator[tuple[str, Moments]]:
    """Group the rows of `x` by key and yield the moments for each non-null key."""
    encoded = keys.dictionary_encode()
    codes = to_vector(encoded.indices.fill_null(-1))
    for code, key in enumerate(encoded.dictionary.to_pylist()):
        yield key, Moments.of(x[codes == code])


def _merge_by_key(partials: Iterable[tuple[str, Moments]]) -> dict[str, Moments]:
    totals: dict[str, Moments] = {}
    for key, partial in partials:
        totals[key] = totals[key] + partial if key in totals else partial
    return totals


def _serialize_moments(totals: dict[str, Moments]) -> Iterator[pa.RecordBatch]:
    for key, total in totals.items():
        width = pa.array([len(total.mean)], pa.int32())
        yield pa.record_batch(
            {
                "key": [key],
                "width": width,
                "packed": from_matrix(total.pack()[np.newaxis]),
            }
        )


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Moments]]:
    for batch in batches:
        for key, width, packed in zip(*batch.columns):
            yield key.as_py(), Moments.unpack(to_vector(packed.values), width.as_py())


SummarizeFn = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, Moments]]]
# Builds the column blocks to summarize from a batch's `inputs` and labels.
ColumnsFn = Callable[[np.ndarray, np.ndarray], tuple]


def _compute_partial_moments(df: DataFrame, summarize: SummarizeFn) -> DataFrame:
    partials = df.mapInArrow(
        lambda batches: _serialize_moments(_merge_by_key(summarize(batches))),
        _PARTIAL_SCHEMA,
    )
    salted = partials.repartition("key", spark_partition_id() % _MERGE_PARTITIONS)
    return salted.mapInArrow(
        lambda batches: _serialize_moments(
            _merge_by_key(_deserialize_moments(batches))
        ),
        _PARTIAL_SCHEMA,
    )


def reduce_moments(df: DataFrame, summarize: SummarizeFn) -> dict[str, Moments]:
    """Aggregate by key the moments that `summarize` computes for each partition. Key cardinality must be low."""
    return _merge_by_key(
        _deserialize_moments(
            _compute_partial_moments(df, summarize).toArrow().to_batches()
        )
    )


def partial_moments_by_horizon(
    df: DataFrame, split: Column, columns_fn: ColumnsFn
) -> DataFrame:
    """Compute a few partial moments per `key` as input for `HorizonMoments`. Each key ends with the rows' `split`."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Moments]]:
        for batch in batches:
            blocks = columns_fn(to_matrix(batch["inputs"]), to_matrix(batch["labels"]))
            yield from moments_by_key(batch["key"], np.hstack(blocks))

    has_label = (
        expr(f"if({HOURLY.delta(horizon)} is null, '0', '1')")
        for horizon in HOURLY.horizons
    )
    key = concat(*has_label, split).alias("key")
    labels = to_double_array(HOURLY.labels).alias("labels")
    return _compute_partial_moments(df.select(key, "inputs", labels), summarize)


class HorizonMoments:
    """Moments per horizon and split, computed in one pass over the vectorized rows that have that horizon's label.

    Rows are grouped by which labels are non-null, so each row's cross-products are computed once rather than once per
    horizon. A row's split is either a single name or a space-separated list with one name per horizon.
    """

    def __init__(self, partials: pa.Table):
        self._groups = _merge_by_key(_deserialize_moments(partials.to_batches()))

    @staticmethod
    def gather(df: DataFrame, split: Column, columns_fn: ColumnsFn) -> "HorizonMoments":
        return HorizonMoments(
            partial_moments_by_horizon(df, split, columns_fn).toArrow()
        )

    def of(self, horizon: int, split: str) -> Moments | None:
        horizon_index = HOURLY.horizons.index(horizon)
        n_horizons = len(HOURLY.horizons)

        def is_matching_key(key: str) -> bool:
            split_names = key[n_horizons:].split(" ")
            return (
                key[horizon_index] == "1"
                and split_names[horizon_index % len(split_names)] == split
            )

        return merge_moments(
            self._groups[key] for key in sorted(filter(is_matching_key, self._groups))
        )

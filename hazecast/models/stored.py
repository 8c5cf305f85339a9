"""Stored model representations and DataFrame scoring.

Every tabular model, regardless of how it was trained, is stored as one row of the model_artifacts table: an intercept,
either linear terms or tree nodes, and its feature names. Nodes may instead be stored in the model_nodes table.
This is all that is needed to score or explain a model.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf

from hazecast.models.arrays import from_matrix, to_matrix, to_vector

# A loaded node takes about 60 bytes on the driver and in every Python worker. The limit applies to all models of
# a job combined; models that exceed it are scored in shards (see `shards`).
MAX_NODES_SETTING = "spark.hazecast.maxModelNodes"
DEFAULT_MAX_NODES = 10_000_000

# Rows are scored in slices of about this many cells (rows x terms or trees), so that each slice fits in the CPU cache.
_CELLS_PER_SLICE = 32_768


def get_node_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))


class TabularModel(ABC):
    """Base class for models that predict from a single row of `features`, whether in memory or sharded."""

    def __init__(self, artifact: Mapping[str, Any]):
        self.features: tuple[str, ...] = tuple(artifact["features"])
        self.intercept: float = artifact["intercept"]

    @abstractmethod
    def shards(self) -> Iterator["StoredModel"]:
        """Lazily load and yield submodels whose outputs sum to this model's output."""

    @abstractmethod
    def whole(self) -> "StoredModel":
        """Return the full in-memory model, for the few operations that are not additive over trees."""


class StoredModel(TabularModel):
    """An in-memory additive model: an intercept plus a sum of parts (linear terms or trees).

    Input matrices have one row per example, with columns in the model's feature order.
    """

    def __init__(self, artifact: Mapping[str, Any], n_parts: int):
        super().__init__(artifact)
        self.n_parts = n_parts
        self._fills = (
            np.array(artifact["fills"], dtype=float) if artifact.get("fills") else None
        )
        self._column_of = {name: index for index, name in enumerate(self.features)}

    def shards(self) -> Iterator["StoredModel"]:
        yield self

    def whole(self) -> "StoredModel":
        return self

    @staticmethod
    def from_artifact(
        artifact: Mapping[str, Any], nodes: pa.Table | None = None
    ) -> "StoredModel":
        """Build a model from a model_artifacts row, using the row's inline nodes unless `nodes` is provided."""
        nodes = pa.Table.from_pylist(artifact["nodes"]) if nodes is None else nodes
        if not (nodes.num_rows or artifact["terms"]):
            raise ValueError("The model has neither terms nor nodes.")
        return (
            TreeEnsemble(artifact, nodes) if nodes.num_rows else LinearModel(artifact)
        )

    @abstractmethod
    def parts(
        self, x: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the outputs of the terms or trees selected by `indices`, one row per part."""

    @abstractmethod
    def parts_using(self, columns: Sequence[int]) -> np.ndarray:
        """Return the indices of the parts that use any of `columns`."""

    def columns_of(self, feature_names: Sequence[str]) -> list[int]:
        """Return the column indices of `feature_names`, skipping any that are not model features."""
        return [
            self._column_of[name] for name in feature_names if name in self._column_of
        ]

    def own_inputs(self, x: np.ndarray, feature_names: Sequence[str]) -> np.ndarray:
        """Select the model's features from a matrix with columns `feature_names`, and impute nulls as in training."""
        index_by_name = {name: index for index, name in enumerate(feature_names)}
        inputs = x.take([index_by_name[name] for name in self.features], axis=1)
        return (
            inputs
            if self._fills is None
            else np.where(np.isnan(inputs), self._fills, inputs)
        )

    def row_slices(self, n_rows: int) -> Iterator[slice]:
        step = max(64, _CELLS_PER_SLICE // max(self.n_parts, 1))
        return (slice(start, start + step) for start in range(0, n_rows, step))

    def predict(self, x: np.ndarray) -> np.ndarray:
        output = np.full(len(x), self.intercept, dtype=float)
        for row_slice in self.row_slices(len(x)):
            output[row_slice] += self.parts(x[row_slice]).sum(axis=0)
        return output


class LinearModel(StoredModel):
    """A linear model in which each term contributes weight * (value - center) / spread."""

    def __init__(self, artifact: Mapping[str, Any]):
        terms = artifact["terms"]
        super().__init__(artifact, len(terms))
        self.column = np.array(
            [self._column_of[term["feature"]] for term in terms], dtype=np.intp
        )
        self.center = np.array([term["center"] for term in terms], dtype=float)
        self.slope = np.array(
            [term["weight"] / term["spread"] for term in terms], dtype=float
        )

    def parts(
        self, x: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return (
            (x[:, self.column[indices]] - self.center[indices]) * self.slope[indices]
        ).T

    def parts_using(self, columns: Sequence[int]) -> np.ndarray:
        return np.flatnonzero(np.isin(self.column, columns))


class TreeEnsemble(StoredModel):
    """An ensemble in which each tree contributes one leaf value.

    The nodes of all trees are stored in flat arrays. A leaf's child pointers refer to the leaf itself.
    """

    def __init__(self, artifact: Mapping[str, Any], nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_numbers, self.tree = np.unique(
            to_vector(nodes["tree_no"]), return_inverse=True
        )
        super().__init__(artifact, len(tree_numbers))
        self._tree_numbers = tree_numbers
        self._node_numbers = to_vector(nodes["node_no"])
        keys = (self.tree << 32) | self._node_numbers

        def find_node_indices(
            tree: np.ndarray, node_no: np.ndarray | int
        ) -> np.ndarray:
            indices = np.searchsorted(keys, (tree << 32) | node_no)
            if (keys.take(indices, mode="clip") != (tree << 32) | node_no).any():
                raise ValueError("A tree lacks some of its nodes.")
            return indices

        def read_floats(name: str) -> np.ndarray:
            return to_vector(nodes[name].cast(pa.float64()))

        self.roots = find_node_indices(np.arange(len(tree_numbers)), 0)
        self.is_leaf = to_vector(nodes["left_no"].is_null())
        child_numbers = (
            np.where(self.is_leaf, read_floats("node_no"), read_floats(side))
            for side in ("left_no", "right_no")
        )
        self.children = np.column_stack(
            [
                find_node_indices(self.tree, child.astype(np.int64))
                for child in child_numbers
            ]
        )
        columns = pc.index_in(
            nodes["feature"].cast(pa.string()), pa.array(self.features, pa.string())
        )
        if (to_vector(columns.is_null()) & ~self.is_leaf).any():
            raise ValueError("A split uses a feature that the model does not list.")
        self.column = to_vector(columns.fill_null(0)).astype(np.intp)
        self.value, self.cover, self.threshold = map(
            read_floats, ("leaf_value", "cover", "threshold")
        )

        # Bit v is set if category v goes left. Calendar categories are all below 32.
        masks = np.zeros(len(keys), np.int64)
        if "left_values" in nodes.column_names:
            left_values = (
                nodes["left_values"].cast(pa.list_(pa.int64())).combine_chunks()
            )
            np.bitwise_or.at(
                masks,
                to_vector(left_values.value_parent_indices()),
                1 << to_vector(left_values.flatten()),
            )
        self.left_masks = masks if masks.any() else None
        self._depth = sum(1 for _ in self.split_levels())

    def goes_left(self, node: np.ndarray | int, value: np.ndarray) -> np.ndarray:
        """Return whether `value` takes the left branch at `node`. Categories not listed in the split go right."""
        is_left = value <= self.threshold[node]
        if self.left_masks is not None:
            category = np.where((value >= 0) & (value < 63), value, 63).astype(np.int64)
            is_left |= (self.left_masks[node] >> category & 1).astype(bool)
        return is_left

    def leaves(
        self, x: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the index of the leaf that each example reaches, one row per tree selected by `indices`."""
        flat_x = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        node = np.repeat(self.roots[indices, np.newaxis], len(x), axis=1)
        for _ in range(self._depth):
            is_left = self.goes_left(
                node, flat_x.take(row_offsets + self.column.take(node))
            )
            node = self.children.take(2 * node + ~is_left)
        return node

    def parts(
        self, x: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return self.value.take(self.leaves(x, indices))

    def parts_using(self, columns: Sequence[int]) -> np.ndarray:
        return np.unique(self.tree[np.isin(self.column, columns) & ~self.is_leaf])

    def node_keys(self) -> dict[str, np.ndarray]:
        """Return the stored `tree_no` and `node_no` for each node index."""
        return {"tree_no": self._tree_numbers[self.tree], "node_no": self._node_numbers}

    def split_levels(self) -> Iterator[np.ndarray]:
        """Yield the indices of the split nodes at each depth, starting from the roots."""
        level = self.roots
        for _ in range(len(self.is_leaf) + 1):
            splits = level[~self.is_leaf[level]]
            if not splits.size:
                return
            yield splits
            level = np.unique(self.children[splits])
        raise ValueError("The nodes do not form trees.")


@dataclass(frozen=True)
class FitResult:
    """A tuning result: the best model, its model_artifacts row and any `nodes`, and each trial's validation RMSE."""

    model: TabularModel
    artifact: dict[str, Any]
    params: dict[str, Any]
    trials: list[tuple[dict[str, Any], float]]
    nodes: DataFrame | None = None

    @property
    def trial_records(self) -> list[dict[str, Any]]:
        return [params | {"val_rmse": rmse} for params, rmse in self.trials]


def predict_batch(
    models: Sequence[StoredModel], inputs: pa.Array, feature_names: Sequence[str]
) -> pa.Array:
    """Score an Arrow batch of feature arrays, returning an array of each model's prediction per row."""
    x = to_matrix(inputs)
    return from_matrix(
        np.column_stack(
            [model.predict(model.own_inputs(x, feature_names)) for model in models]
        )
    )


def predict_column(
    models: Sequence[StoredModel], inputs_col: str, feature_names: Sequence[str]
) -> Column:
    """Return an array column of each model's prediction for `inputs_col`, an array ordered by `feature_names`.

    All models run in a single Arrow UDF as vectorized lookups and products, because SQL for hundreds of terms
    or thousands of nodes exceeds the JVM's code generation limits.
    """
    if not models:
        return array().cast("array<double>")

    @arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        return predict_batch(models, batch, feature_names)

    return predict(inputs_col)

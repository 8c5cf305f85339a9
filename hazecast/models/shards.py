"""Sharded scoring for large tree ensembles, whose nodes stay in a DataFrame and are loaded a few trees at a time.

Predictions and Shapley values are additive over trees, so each shard makes its own pass over the data and produces
a narrow partial result. Summing these gives the same result as the full model, without any process loading all of it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zip_with,
)

from hazecast.errors import ModelTooLargeError
from hazecast.models.stored import (
    MAX_NODES_SETTING,
    TabularModel,
    TreeEnsemble,
    get_node_limit,
    predict_batch,
    predict_column,
)
from hazecast.runtime import materialize


class ShardedEnsemble(TabularModel):
    """An ensemble built from a model_artifacts row and its `nodes`, split into tree ranges within the node limit."""

    def __init__(self, artifact: Mapping[str, Any], nodes: DataFrame):
        super().__init__(artifact)
        self._artifact = artifact
        self._nodes = nodes
        self._tree_ranges = []
        limit = get_node_limit(nodes.sparkSession)
        remaining = 0
        for tree_no, n_nodes in sorted(nodes.groupBy("tree_no").count().collect()):
            if n_nodes > limit:
                raise ModelTooLargeError(
                    f"One tree's {n_nodes} nodes exceed {MAX_NODES_SETTING}."
                )
            if n_nodes > remaining:
                self._tree_ranges.append([tree_no, tree_no])
                remaining = limit
            self._tree_ranges[-1][1], remaining = tree_no, remaining - n_nodes

    def shards(self) -> Iterator[TreeEnsemble]:
        for shard_index, tree_range in enumerate(self._tree_ranges):
            artifact = {
                **self._artifact,
                "intercept": 0.0 if shard_index else self.intercept,
            }
            yield TreeEnsemble(
                artifact,
                self._nodes.filter(col("tree_no").between(*tree_range)).toArrow(),
            )

    def whole(self) -> TreeEnsemble:
        if len(self._tree_ranges) > 1:
            raise ModelTooLargeError(
                f"This needs the model in one piece, which exceeds {MAX_NODES_SETTING}."
            )
        return next(self.shards())


TreeModel = TreeEnsemble | ShardedEnsemble


def load_trees(
    artifact: Mapping[str, Any], nodes: DataFrame, n_nodes: int, models_held: int = 1
) -> TreeModel:
    """Load an ensemble of at most `n_nodes` nodes, or shard it if `models_held` such models exceed the node limit."""
    if n_nodes * models_held <= get_node_limit(nodes.sparkSession):
        return TreeEnsemble(artifact, nodes.toArrow())
    return ShardedEnsemble(artifact, nodes)


def materialize_and_union_shards(partial_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `partial_dfs`, adding each one's index as `shard`. Each is materialized before the next is planned."""
    materialized_dfs = (
        materialize(df).withColumn("shard", lit(index))
        for index, df in enumerate(partial_dfs)
    )
    return reduce(DataFrame.union, materialized_dfs)


def sum_shard_arrays(array_col: str) -> Column:
    """Return an aggregate that sums `array_col` element-wise, in shard order, over `materialize_and_union_shards`."""
    shard_arrays = sort_array(collect_list(struct("shard", array_col)))[array_col]
    zeros = array_repeat(lit(0.0), F.max(size(array_col)))
    return aggregate(
        shard_arrays, zeros, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    ).alias(array_col)


def with_predictions(
    df: DataFrame,
    models: Sequence[TabularModel],
    feature_names: Sequence[str],
    keep_inputs: bool = True,
) -> DataFrame:
    """Add an `outputs` array with each model's prediction for the `inputs` array, which is ordered by `feature_names`.

    If `keep_inputs` is False, `outputs` replaces `inputs`, so Spark need not buffer each row's features while it
    waits for the predictions.
    """

    def replace_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("inputs").append_column(
                "outputs", predict_batch(models, batch["inputs"], feature_names)
            )

    if any(isinstance(model, ShardedEnsemble) for model in models):
        scored_df = _with_sharded_predictions(df, models, feature_names)
    else:
        scored_df = df.withColumn(
            "outputs", predict_column(models, "inputs", feature_names)
        )
        if models and not keep_inputs:
            return df.mapInArrow(replace_inputs, scored_df.drop("inputs").schema)
    return scored_df if keep_inputs else scored_df.drop("inputs")


def _with_sharded_predictions(
    df: DataFrame, models: Sequence[TabularModel], feature_names: Sequence[str]
) -> DataFrame:
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))

    def score_shard(model_index: int, shard: TreeEnsemble) -> DataFrame:
        left_pad, right_pad = (
            array_repeat(lit(0.0), count)
            for count in (model_index, len(models) - model_index - 1)
        )
        return indexed_df.select(
            "_row",
            concat(
                left_pad, predict_column([shard], "inputs", feature_names), right_pad
            ).alias("outputs"),
        )

    partials_df = materialize_and_union_shards(
        score_shard(i, shard)
        for i, model in enumerate(models)
        for shard in model.shards()
    )
    return indexed_df.join(
        partials_df.groupBy("_row").agg(sum_shard_arrays("outputs")), "_row"
    ).drop("_row")

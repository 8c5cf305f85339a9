"""Training of arbitrarily large random forests with MLlib, plus helpers shared with `boosting`."""

import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, when

from hazecast.domain import SEED, SERIES_KEY
from hazecast.functions.names import string_array_literal
from hazecast.models.families import Candidate
from hazecast.runtime import materialize, create_scratch_dir

# MLlib keeps all trees of a fit in the driver JVM, at a few hundred bytes per node.
FIT_NODES_SETTING = "spark.hazecast.nodesPerFit"
DEFAULT_FIT_NODES = 1_000_000

# MLlib adds the partition index to the seed, so the seeds of two fits must differ by more than any partition index.
_SEED_STRIDE = 1_000_003


class Trial(NamedTuple):
    """A trained candidate: an intercept and `trees_used` trees, stored as `n_nodes` rows with one row per node."""

    candidate: Candidate
    intercept: float
    nodes: DataFrame
    n_nodes: int
    trees_used: int
    val_rmse: float

    @property
    def params(self) -> dict[str, Any]:
        hyperparams = {
            name: value for name, value in asdict(self.candidate).items() if value
        }
        return {**hyperparams, "trees_used": self.trees_used}


def early_stop(errors: Sequence[float], patience: int) -> tuple[int, bool]:
    """Given the validation error after each tree, return how many trees to keep and whether to stop early."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return best_index + 1, True
    return best_index + 1, False


def seed_for_fit(fit_index: int) -> int:
    return SEED + _SEED_STRIDE * fit_index


def tree_params(candidate: Candidate, seed: int) -> dict[str, Any]:
    return {
        "maxDepth": candidate.depth,
        "minInstancesPerNode": candidate.min_leaf_rows,
        "featureSubsetStrategy": (
            "all" if candidate.sampling == 1 else str(candidate.sampling)
        ),
        "weightCol": "weight",
        "seed": seed,
    }


def _export_tree_nodes(
    spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str]
) -> DataFrame:
    """Return one row per tree node, read on the executors from MLlib's saved model files."""
    model_path = f"{create_scratch_dir(spark)}/model"
    model.save(model_path)
    is_split = col("leftChild") >= 0
    is_categorical = col("split.numCategories") >= 0
    split_values = col("split.leftCategoriesOrThreshold")
    return (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .select(
            col("treeID").alias("tree_no"),
            col("id").alias("node_no"),
            when(
                is_split, get(string_array_literal(features), col("split.featureIndex"))
            ).alias("feature"),
            when(is_split & ~is_categorical, get(split_values, 0)).alias("threshold"),
            when(is_split, col("leftChild")).alias("left_no"),
            when(is_split, col("rightChild")).alias("right_no"),
            when(~is_split, col("prediction")).alias("leaf_value"),
            col("rawCount").alias("cover"),
            when(is_split, col("gain") * get("impurityStats", 0)).alias("gain"),
            when(is_split & is_categorical, split_values).alias("left_values"),
        )
    )


def plan_forest(
    candidate: Candidate, n_train: int, max_nodes: int
) -> tuple[Candidate, int]:
    """Return the adjusted candidate and the number of trees per fit that is guaranteed to stay within `max_nodes`.

    If a single tree could exceed the limit, the minimum leaf size is raised. All training rows are still used.
    """
    max_leaves = (max_nodes + 1) // 2
    if 2**candidate.depth > max_leaves:
        candidate = replace(
            candidate,
            min_leaf_rows=max(candidate.min_leaf_rows, math.ceil(n_train / max_leaves)),
        )
    n_leaves = min(2**candidate.depth, max(1, n_train // candidate.min_leaf_rows))
    return candidate, max_nodes // (2 * n_leaves - 1)


def train_forest(
    examples: DataFrame, features: Sequence[str], candidate: Candidate, n_train: int
) -> Trial:
    """Train a random forest in batches of trees.

    Each batch writes its nodes and validation predictions to shared storage, and its MLlib model is then discarded.
    """
    spark = examples.sparkSession
    train = examples.filter("not is_val")
    val = examples.filter("is_val")
    candidate, batch_size = plan_forest(
        candidate,
        n_train,
        int(spark.conf.get(FIT_NODES_SETTING, str(DEFAULT_FIT_NODES))),
    )

    def fit_batch(first_tree: int) -> tuple[DataFrame, int, DataFrame]:
        n_trees = min(batch_size, candidate.trees - first_tree)
        model = RandomForestRegressor(
            numTrees=n_trees, **tree_params(candidate, seed_for_fit(first_tree))
        ).fit(train)
        forest_cols = {
            "tree_no": col("tree_no") + first_tree,
            "leaf_value": col("leaf_value") / candidate.trees,
        }
        contribution = (col("prediction") * n_trees / candidate.trees).alias("share")
        contribution_df = materialize(
            model.transform(val).select(*SERIES_KEY, "label", contribution)
        )
        return (
            _export_tree_nodes(spark, model, features).withColumns(forest_cols),
            model.totalNumNodes,
            contribution_df,
        )

    node_dfs, node_counts, contribution_dfs = zip(
        *map(fit_batch, range(0, candidate.trees, batch_size))
    )
    if len(contribution_dfs) == 1:
        errors = contribution_dfs[0].selectExpr("label - share as error")
    else:
        errors = (
            reduce(DataFrame.union, contribution_dfs)
            .groupBy(*SERIES_KEY)
            .agg(expr("max(label) - sum(share) as error"))
        )
    val_rmse = errors.selectExpr("sqrt(avg(error * error))").first()[0]
    return Trial(
        candidate,
        0.0,
        reduce(DataFrame.union, node_dfs),
        sum(node_counts),
        candidate.trees,
        val_rmse,
    )

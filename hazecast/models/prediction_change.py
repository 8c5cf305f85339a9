"""Tree feature importance based on the weighted change in predicted value at each split."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.models.arrays import to_matrix, to_vector
from hazecast.models.shards import TreeModel
from hazecast.models.stored import TreeEnsemble
from hazecast.models.sums import sum_arrays


def _compute_leaf_weights(
    examples: DataFrame,
    model: TreeEnsemble,
    feature_names: Sequence[str],
    fill_values: np.ndarray,
) -> np.ndarray:
    """Return the total sample weight in each leaf, indexed by node. Internal nodes get zero."""

    def sum_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        leaf_weights = np.zeros(len(model.is_leaf))
        for batch in batches:
            x = to_matrix(batch["inputs"])
            sample_weight = to_vector(batch["weight"])
            inputs = model.own_inputs(
                np.where(np.isnan(x), fill_values, x), feature_names
            )
            for row_slice in model.row_slices(len(x)):
                np.add.at(
                    leaf_weights,
                    model.leaves(inputs[row_slice]).ravel(),
                    np.tile(sample_weight[row_slice], model.n_parts),
                )
        yield "mass", leaf_weights

    return sum_arrays(examples.select("inputs", "weight"), sum_partition_weights)[
        "mass"
    ]


def compute_split_importances(
    model: TreeEnsemble, leaf_weights: np.ndarray
) -> np.ndarray:
    """Sum, per feature, the weighted squared differences between each split's child means and its parent mean."""
    node_weights = leaf_weights.copy()
    node_means = np.nan_to_num(model.value)
    importances = np.zeros(len(model.features))
    for splits in reversed(list(model.split_levels())):
        children = model.children[splits]
        node_weights[splits] = node_weights[children].sum(axis=1)
        fractions = (
            node_weights[children]
            / np.where(node_weights[splits] > 0, node_weights[splits], 1)[:, np.newaxis]
        )
        mean_diff = node_means[children[:, 1]] - node_means[children[:, 0]]
        node_means[splits] = np.where(
            fractions[:, 0] > 0,
            node_means[children[:, 0]] + fractions[:, 1] * mean_diff,
            node_means[children[:, 1]],
        )
        np.add.at(
            importances,
            model.column[splits],
            node_weights[splits] * fractions.prod(axis=1) * mean_diff**2,
        )
    return importances


def compute_feature_importances(
    examples: DataFrame,
    model: TreeModel,
    feature_names: Sequence[str],
    fill_values: np.ndarray,
) -> np.ndarray:
    """Return each model feature's importance as a percentage, or all zeros if the output is constant over `examples`.

    `examples` needs a `weight` column and an `inputs` array ordered like `feature_names`. Nulls are imputed with
    `fill_values`. Unlike split gain, this needs only the trained trees, and it reflects the leaf values after
    regularization or a refit.
    """
    importances = sum(
        compute_split_importances(
            shard, _compute_leaf_weights(examples, shard, feature_names, fill_values)
        )
        for shard in model.shards()
    )
    return 100 * importances / (importances.sum() or 1)

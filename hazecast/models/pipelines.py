"""Conversion of stored models to Spark ML pipelines, which score inside the JVM.

Pipelines use only built-in stages, so any Spark application can load one, in any language and without this package,
and apply it to a table or a stream. MLlib can only create models by fitting or loading them, so a stored model is
written in MLlib's persistence format and then loaded back.
"""

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazecast.feature_sets import HOURLY
from hazecast.models.registry import RegisteredModel
from hazecast.models.serving import input_sql
from hazecast.models.stored import LinearModel, StoredModel, TreeEnsemble
from hazecast.runtime import run_concurrently, create_scratch_dir, create_small_df
from hazecast.sources.files import FileSystemClient

VECTOR_COLUMN = "model_inputs"

# MLlib routes unlisted categories to the right child only if at most half of all categories are listed.
_NUM_CATEGORIES = 128


def _build_metadata(
    spark: SparkSession, model_cls: type, params: dict[str, Any], **sizes: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.regression.{model_cls.__name__}",
        "sparkVersion": spark.version,
    }
    uid = f"{model_cls.__name__}_{params.get('predictionCol', 'part')}"
    return json.dumps(
        header
        | {
            "timestamp": 0,
            "uid": uid,
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )


def _load_mllib_model(
    spark: SparkSession, model_cls: type, metadata: str, **tables: DataFrame
) -> Transformer:
    model_path = create_scratch_dir(spark)
    FileSystemClient(spark, model_path).create_text(
        f"{model_path}/metadata/part-00000", metadata
    )
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{model_path}/{name}")
    return model_cls.load(model_path)


def _linear(
    spark: SparkSession, model: LinearModel, slots: np.ndarray, width: int, params: dict
) -> Transformer:
    record = {
        "intercept": model.intercept - model.slope @ model.center,
        "coefficients": np.bincount(slots[model.column], model.slope, width),
        "scale": 1.0,
    }
    data = create_small_df(
        spark, [record], "intercept double, coefficients array<double>, scale double"
    )
    data = data.withColumn("coefficients", array_to_vector(col("coefficients")))
    return _load_mllib_model(
        spark,
        LinearRegressionModel,
        _build_metadata(spark, LinearRegressionModel, params),
        data=data,
    )


def _trees(
    spark: SparkSession,
    model: TreeEnsemble,
    slots: np.ndarray,
    width: int,
    params: dict,
) -> Transformer:
    """Build a GBT model that sums the trees, with the intercept folded into the first tree.

    Nodes are renumbered because MLlib expects a parent's id to be lower than its children's.
    """
    depth = np.zeros(len(model.tree), np.int64)
    for splits in model.split_levels():
        depth[model.children[splits]] = depth[splits, np.newaxis] + 1
    node_ids = np.argsort(np.lexsort((depth, model.tree))) - np.searchsorted(
        model.tree, model.tree
    )
    left, right = np.where(model.is_leaf, -1, node_ids[model.children].T)
    nodes = {
        "tree": model.tree,
        "id": node_ids,
        "prediction": np.nan_to_num(model.value) + model.intercept * (model.tree == 0),
        "leftChild": left,
        "rightChild": right,
        "slot": slots[model.column],
        "threshold": np.where(np.isnan(model.threshold), -np.inf, model.threshold),
        "mask": (
            np.zeros(len(depth), np.int64)
            if model.left_masks is None
            else model.left_masks
        ),
    }
    categories = "cast(filter(sequence(0, 62), value -> bit_get(mask, value) = 1) as array<double>)"
    data = spark.createDataFrame(pa.table(nodes)).selectExpr(
        "int(tree) as treeID",
        f"""struct(
            int(id) as id, prediction, 0D as impurity, array(1D, 0D, 0D) as impurityStats, 1L as rawCount, 0D as gain,
            int(leftChild) as leftChild, int(rightChild) as rightChild,
            struct(
                int(slot) as featureIndex, if(mask = 0, array(threshold), {categories}) as leftCategoriesOrThreshold,
                if(mask = 0, -1, {_NUM_CATEGORIES}) as numCategories
            ) as split
        ) as nodeData""",
    )
    tree_metadata = lit(_build_metadata(spark, DecisionTreeRegressionModel, {}))
    trees = spark.range(model.n_parts).select(
        col("id").cast("int"), tree_metadata, lit(1.0)
    )
    params = params | {"impurity": "variance"}
    metadata = _build_metadata(
        spark, GBTRegressionModel, params, numFeatures=width, numTrees=model.n_parts
    )
    return _load_mllib_model(
        spark,
        GBTRegressionModel,
        metadata,
        data=data,
        treesMetadata=trees.toDF("_1", "_2", "_3"),
    )


def as_regression_model(
    spark: SparkSession, model: StoredModel, features: Sequence[str], output_col: str
) -> Transformer:
    """Convert `model` to an MLlib model that predicts `output_col` from `VECTOR_COLUMN`, a vector of `features`."""
    slots = np.array([features.index(name) for name in model.features])
    build_model = _linear if isinstance(model, LinearModel) else _trees
    return build_model(
        spark,
        model,
        slots,
        len(features),
        {"featuresCol": VECTOR_COLUMN, "predictionCol": output_col},
    )


def serving_pipeline(
    spark: SparkSession, models: Sequence[RegisteredModel]
) -> PipelineModel:
    """Build a pipeline that reads `ts` and the feature columns and adds each model's predicted change.

    Each output column is named after the model's registry name. Null features are filled with the serving defaults.
    A pipeline holds its models fully in memory, so each must be within the node limit.
    """
    input_exprs = {f"input_{name}": sql for name, sql in input_sql().items()}
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in input_exprs.items())
    imputer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=list(input_exprs), outputCol=VECTOR_COLUMN, handleInvalid="keep"
    )

    def build_stage(entry: RegisteredModel) -> Transformer:
        return as_regression_model(
            spark, entry.model.whole(), HOURLY.features, entry.model_name
        )

    return PipelineModel(
        [
            imputer,
            assembler,
            *run_concurrently(spark, [partial(build_stage, entry) for entry in models]),
        ]
    )

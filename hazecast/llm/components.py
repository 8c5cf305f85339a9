"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from hazecast.llm.staging import stage
from hazecast.operators.joins import summarize_for_join


def _min_neighbors(edges_df: DataFrame, node_col: str) -> DataFrame:
    return summarize_for_join(edges_df, "high", lowest=F.min("low")).withColumnRenamed(
        "high", node_col
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(_min_neighbors(edges_df, "low"), "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(_min_neighbors(edges_df, "high"), "high")
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(child.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) as (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Compute the connected components of the graph with edges between the ids `left` and `right`.

    Returns each non-root `node` with its `root`, the smallest id in its component. The number of iterations is
    logarithmic in the length of the longest path.
    """
    edges_df = pairs_df.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges_df = stage(edges_df.filter("high != low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def relabel(df: DataFrame, id_col: str, components_df: DataFrame) -> DataFrame:
    """Replace each id in `id_col` with the root of its component."""
    joined_df = df.join(components_df.withColumnRenamed("node", id_col), id_col, "left")
    return joined_df.withColumn(id_col, coalesce("root", id_col)).select(*df.columns)

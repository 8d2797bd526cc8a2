"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import stage_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration sets a node's parent to its smallest neighbour,
    redirects its other edges to the parents of their endpoints, and shortcuts it to its grandparent
    (Liu and Tarjan, "Simple concurrent connected components algorithms"). Path lengths halve with each
    iteration, and no step collects a node's neighbours, so one component can safely span most of the graph.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stage_as_parquet(edges.filter(col("node") > col("root")).distinct())
    while True:
        parents = stage_as_parquet(edges.groupBy("node").agg(F.min("root")))
        joined_df = lookup_join(
            edges, parents.toDF("node", "node_parent"), "node", ["root"]
        )
        joined_df = lookup_join(
            joined_df,
            parents.toDF("root", "root_parent"),
            "root",
            ["node"],
            "left",
            counted_in=edges,
        )
        new_src = when(col("root") == col("node_parent"), col("node")).otherwise(
            col("node_parent")
        )
        new_dst = coalesce("root_parent", "root")
        has_changed = (new_src != col("node")) | (new_dst != col("root"))
        updated_edges = stage_as_parquet(
            joined_df.groupBy(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
            ).agg(bool_or(has_changed).alias("moved"))
        )
        edges = updated_edges.filter(col("node") > col("root")).drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges

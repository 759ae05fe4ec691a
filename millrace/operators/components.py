"""Connected components of a graph whose nodes are whole numbers.

The graph is contracted by lot, after Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). Each pass removes a constant share of the nodes in expectation, so long chains
take logarithmically many passes, and no pass has more edges than the one before. A node looks two
steps far, which folds a star of any size in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_on_keys
from millrace.scratch import materialize


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each `node` that has an edge to another node with a representative `component` node."""
    graph = _simplify(
        edges.select(F.col(source_col).alias("a"), F.col(target_col).alias("b"))
    )
    merges = []
    while not graph.isEmpty():
        merges.append(_sample_merges(graph, seed=len(merges)))
        graph = _simplify(relabel(relabel(graph, "a", merges[-1]), "b", merges[-1]))

    labels = merges.pop() if merges else graph.toDF("node", "component")
    for merge in reversed(merges):
        labels = materialize(relabel(merge, "component", labels))
    return labels


def least_node_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Run `connected_components` and label each component with its minimum node id."""
    labels = connected_components(edges, source_col, target_col)
    min_labels = (
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return relabel(labels, "component", min_labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each `node` in `column` with its `component`, leaving unmatched nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled_df = join_on_keys(df, lookup_df, [column], "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _simplify(graph: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialize the result."""
    a = F.col("a").cast("bigint")
    b = F.col("b").cast("bigint")
    edges = graph.filter(a != b).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    )
    return materialize(edges.distinct())


def _sample_merges(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, taking a second hop if that lowers the hash."""

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("lot"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = graph.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    first_hops = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed))).alias("component")
    )
    second_hops = first_hops.withColumn(
        "component", F.least(hash_priority("node"), hash_priority("component"))["node"]
    )
    return materialize(relabel(first_hops, "component", second_hops))

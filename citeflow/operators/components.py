"""Connected components of nodes that are transitively linked by shared values.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). The number of iterations is logarithmic in the length of the longest
path, and a component that has contracted to a single node is excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from citeflow.operators.hot_keys import HotKeys
from citeflow.operators.joins import skew_safe_join
from citeflow.sources.workspace import materialize, materialize_and_measure


def connected_components(links: DataFrame) -> DataFrame:
    """Return one row per node with its ``component`` (the component's minimum node) and component ``size``.

    ``links`` has the columns ``node`` (non-null) and ``link``. Nodes that share a link value are
    connected; null links create no edges.
    """
    links = materialize(links.select("node", "link"))
    nodes = links.select("node").distinct()
    labels = _contract_graph(_build_edges(links))
    if labels is None:
        return nodes.withColumns(
            {"component": col("node"), "size": lit(1).cast("long")}
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    connected_nodes = skew_safe_join(labels, components, "label")
    return nodes.join(connected_nodes, "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Connect the nodes of each shared link to its minimum node, giving one edge per node instead of per pair."""
    links = links.where(isnotnull("link"))
    min_nodes = (
        links.groupBy("link")
        .agg(F.min("node").alias("other"), F.max("node").alias("highest"))
        .where(col("other") != col("highest"))
        .select("link", "other")
    )
    return _deduplicate_edges(skew_safe_join(links, min_nodes, "link"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Return a component ``label`` for each ``node`` that has an edge, or None if there are no edges."""
    label_maps = []
    while True:
        edges, metrics = materialize_and_measure(edges, edges=count("*"))
        if not metrics["edges"]:
            break
        symmetric_edges = edges.union(edges.select("other", "node"))
        hot_nodes = HotKeys(symmetric_edges, "node")
        label_map = materialize(
            _choose_labels(symmetric_edges, hot_nodes, seed=len(label_maps))
        )
        label_maps.append(label_map)
        for endpoint in ("node", "other"):
            edges = _relabel(edges, endpoint, label_map, hot_nodes)
        edges = _deduplicate_edges(edges)

    labels = label_maps.pop() if label_maps else None
    for label_map in reversed(label_maps):
        labels = _relabel(
            label_map, "label", labels, HotKeys(label_map, "label"), how="left"
        )
    return labels


def _choose_labels(
    symmetric_edges: DataFrame, hot_nodes: HotKeys, seed: int
) -> DataFrame:
    """Label each node with its minimum neighbour in a random order, or that neighbour's minimum if lower.

    The second hop contracts a star graph of any size in a single iteration.
    """

    def random_rank(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("lot"), col(column).alias("name")
        )

    first_hop = symmetric_edges.groupBy("node").agg(
        F.min(random_rank("other"))["name"].alias("first")
    )
    second_hop = first_hop.select(
        col("node").alias("first"), col("first").alias("second")
    )
    label = least(random_rank("first"), random_rank("second"))["name"]
    return skew_safe_join(first_hop, second_hop, "first", left_hot=hot_nodes).select(
        "node", label.alias("label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Replace the nodes in a column with their labels."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    relabelled = skew_safe_join(df, lookup, column, how, left_hot=hot_keys)
    return relabelled.withColumn(column, coalesce("_label", column)).select(df.columns)

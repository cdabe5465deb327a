"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct, when

from kinscore.llm.frames import stored, stores_only_its_result, with_group_totals


@stores_only_its_result
def label_components(nodes: DataFrame, links: DataFrame, label: str) -> DataFrame:
    """Add ``component_id`` to ``nodes``, set to the minimum ``label`` in each node's connected component.

    ``nodes`` has a unique ``node`` column, and ``links`` is a two-column edge list. The number of iterations is at
    most polylogarithmic in the component size, and a node's neighbors never need to fit in a single task.
    """
    links = stored(_canonicalize_edges(links))
    while not _is_star_forest(links):
        links = stored(_small_star(_large_star(links)))
    roots = links.toDF("node", "root")
    nodes_with_roots = stored(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    labeled_nodes = with_group_totals(
        nodes_with_roots.select("root", struct(*nodes.columns).alias("own")),
        ["root"],
        [F.min(col("own")[label]).alias("component_id")],
    )
    return labeled_nodes.select("own.*", "component_id")


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, computed in memory within a single task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger ``node`` to the smaller ``other``, and deduplicate."""
    edges = links.toDF("a", "b").filter("a != b")
    return edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    ).distinct()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(links), ["node"], [F.min("other").alias("smallest")]
    )
    return _canonicalize_edges(
        edges_with_min.filter("other > node").select("other", least("node", "smallest"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    edges_with_min = with_group_totals(
        links, ["node"], [F.min("other").alias("smallest")]
    )
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return _canonicalize_edges(edges_with_min.select(source_node, "smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()

"""Export gradient-boosted trees as a rules table for auditing and scoring without MLlib."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, posexplode

from kinscore.functions.measures import coalesce_zero
from kinscore.operators.boosting import with_feature_vectors
from kinscore.sources.files import ScratchFolder
from kinscore.sources.parameters import parameter_frame
from kinscore.sources.scratch import shared_folder

NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, gain double, value double"
)
RULE_SCHEMA = f"{NODE_SCHEMA}, customers bigint, positives bigint"


def model_rules(
    model: GBTClassificationModel, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per ``tree`` (1-based) and ``node``, with ``customers`` and ``positives`` counts from ``df``.

    Node 1 is the root. Split node n routes rows with ``feature`` <= ``threshold`` to node 2n and the rest to
    2n + 1; its ``gain`` is the reduction in residual variance. Only leaves have a ``value``, and a row's leaf
    values sum to its log odds of label 1.

    The input is scanned once and partially aggregated by leaf in each task. Later steps scale only with model size.
    """
    spark = df.sparkSession
    node_rows = list(_extract_nodes(spark, model, features))
    nodes = parameter_frame(spark, node_rows, f"{NODE_SCHEMA}, leaves array<int>")
    predictions = model.transform(
        with_feature_vectors(df, features), {model.leafCol: "leaves"}
    )
    leaf_assignments = predictions.select(
        "label", posexplode(vector_to_array("leaves")).alias("position", "leaf")
    )
    leaf_counts = leaf_assignments.groupBy(
        (col("position") + 1).alias("tree"), col("leaf").cast("int").alias("leaf")
    ).agg(count("*").alias("customers"), count_if(col("label") == 1).alias("positives"))
    node_leaf_counts = nodes.withColumn("leaf", explode("leaves")).join(
        leaf_counts, ["tree", "leaf"], "left"
    )
    agg_exprs = (
        coalesce_zero(F.sum(name)).alias(name) for name in ("customers", "positives")
    )
    return node_leaf_counts.groupBy(*nodes.drop("leaves").columns).agg(*agg_exprs)


def _extract_nodes(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> Iterator[tuple]:
    """Yield each node with its subtree's MLlib leaf indices (left to right). MLlib margins are half the log odds."""
    for tree_number, (tree, weight) in enumerate(
        zip(_load_tree_nodes(spark, model), model.treeWeights, strict=True), 1
    ):
        nodes = dict(_traverse_depth_first(tree))
        leaves = [node_number for node_number, node in nodes.items() if _is_leaf(node)]
        for node_number, node in nodes.items():
            leaf_indices = [
                index
                for index, leaf in enumerate(leaves)
                if f"{leaf:b}".startswith(f"{node_number:b}")
            ]
            if _is_leaf(node):
                yield tree_number, node_number, None, None, None, 2 * weight * node.prediction, leaf_indices
            else:
                (threshold,) = node.split.leftCategoriesOrThreshold
                yield tree_number, node_number, features[
                    node.split.featureIndex
                ], threshold, node.gain, None, leaf_indices


def _load_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[dict[int, Row]]:
    """Load each tree's nodes, keyed by id, from the saved model's Parquet data, as PySpark has no accessor for them."""
    folder = ScratchFolder(spark, shared_folder(spark))
    try:
        model.save(f"{folder.path}/model")
        node_rows = spark.read.parquet(f"{folder.path}/model/data").collect()
    finally:
        folder.remove()
    trees = [{} for _ in model.treeWeights]
    for row in node_rows:
        trees[row.treeID][row.nodeData.id] = row.nodeData
    return trees


def _traverse_depth_first(
    tree: Mapping[int, Row], node_id: int = 0, node_number: int = 1
) -> Iterator[tuple[int, Row]]:
    node = tree[node_id]
    yield node_number, node
    if not _is_leaf(node):
        yield from _traverse_depth_first(tree, node.leftChild, 2 * node_number)
        yield from _traverse_depth_first(tree, node.rightChild, 2 * node_number + 1)


def _is_leaf(node: Row) -> bool:
    return node.leftChild < 0

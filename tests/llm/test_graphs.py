"""Tests for the connected components, tiling and salted joins shared by the similarity operators."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, count, lit, spark_partition_id

from kinscore.llm.components import label_components, find_local_components
from kinscore.llm.frames import with_group_totals
from kinscore.llm.neighbourhoods import compare_across_clusters, split_tile_sides
from kinscore.sources.parameters import parameter_frame
from tests.llm.corpora import find_connected_components
from tests.support import collect_sorted_rows


def test_labels_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 900)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    nodes = spark.range(1_000).selectExpr("id AS node", "-id AS label")
    actual = label_components(
        nodes, parameter_frame(spark, edges, "a long, b long"), "label"
    )
    assert collect_sorted_rows(actual) == [
        (node, -node, -max(component))
        for node, component in find_connected_components(range(1_000), edges).items()
    ]


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_components(20, left, right).tolist() == [
        min(component)
        for component in find_connected_components(range(20), edges).values()
    ]


def test_tiles_are_bounded_and_cover_each_cross_cluster_pair_once(spark):
    def list_pairs(tile):
        left, right, pair_mask = split_tile_sides(tile)
        rows, columns = np.nonzero(pair_mask)
        left_nodes = tile["node"].take(left[rows])
        right_nodes = tile["node"].take(right[columns])
        return {
            "one": left_nodes,
            "other": right_nodes,
            "tile_rows": np.full(len(rows), tile.num_rows),
        }

    cluster_by_node = {node: 0 if node < 400 else node // 3 for node in range(430)}
    clusters = parameter_frame(spark, cluster_by_node.items(), "node long, team long")
    clusters = clusters.withColumns({"leaders": array(lit(0)), "weight": lit(1)})
    schema = "one long, other long, tile_rows long"
    pairs = collect_sorted_rows(
        compare_across_clusters(
            clusters, clusters.select("node"), list_pairs, schema, block_weight=20
        )
    )
    expected = [
        pair
        for pair in combinations(cluster_by_node, 2)
        if cluster_by_node[pair[0]] != cluster_by_node[pair[1]]
    ]
    assert (
        sorted((min(left, right), max(left, right)) for left, right, _ in pairs)
        == expected
    )
    assert max(tile_rows for *_, tile_rows in pairs) < 60


def test_group_totals_distribute_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(9_000).selectExpr("id", "if(id < 6000, 0, id DIV 2) AS key")
    totals_df = with_group_totals(df, ["key"], [count("*").alias("rows")])
    actual = collect_sorted_rows(
        totals_df.withColumn("task", spark_partition_id()), "id", "rows", "task"
    )
    assert [row[:2] for row in actual] == [
        (row_id, 6_000 if row_id < 6_000 else 2) for row_id in range(9_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2_500

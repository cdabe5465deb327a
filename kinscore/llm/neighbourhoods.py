"""Co-locate similarity join candidates without materialising the candidate pairs.

Nodes are candidates if they share a key. Each key selects one of its nodes as its *leader*, and all nodes with the
same leader form that leader's *neighbourhood*. Candidates therefore always share a neighbourhood, while
near-duplicates with hundreds of keys in common share only a few neighbourhoods.

A node that is similar enough to a leader joins that leader's cluster (the ``team`` column). Members of a cluster need
not be compared with each other, so a large group of near-duplicates costs one comparison per member. For the remaining
comparisons, a neighbourhood is split into blocks of bounded weight. Each pair of blocks is a *tile*, run by one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kinscore.llm.batches import Columns, map_groups
from kinscore.llm.frames import (
    compute_salt,
    salted_join,
    collect_salt_bitmask,
    stored,
    stores_only_its_result,
)

TILE_KEYS = ["leader", "low", "high"]


def select_leader(rank_col: str) -> Column:
    """Return an aggregate expression that selects a key's lowest-ranked node as its ``leader``."""
    return F.min(struct(rank_col, "node"))["node"].alias("leader")


@stores_only_its_result
def form_teams(
    postings: DataFrame, nodes: DataFrame, is_close: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the ``weight``, ``leaders`` and cluster id (``team``) of each node in ``postings``.

    ``postings`` maps nodes to leaders. ``is_close`` receives the node's and the leader's rows of ``nodes`` as structs.
    The cluster id is the smallest id among the matching leaders, or the node's own id if none match.
    """
    members = stored(postings.select("node", "leader").distinct())
    node_structs = nodes.select("node", struct("*").alias("own"))
    salt = compute_salt("node")
    leaders = (
        members.groupBy("leader")
        .agg(collect_salt_bitmask(salt))
        .join(node_structs.toDF("leader", "lead"), "leader")
    )
    is_match = (col("node") == col("leader")) | is_close(col("own"), col("lead"))
    return (
        salted_join(members, salt, leaders, ["leader"])
        .join(node_structs, "node")
        .select(
            "node", "own.weight", "leader", when(is_match, col("leader")).alias("team")
        )
        .groupBy("node", "weight")
        .agg(
            collect_list("leader").alias("leaders"),
            coalesce(F.min("team"), "node").alias("team"),
        )
    )


def compare_across_clusters(
    clusters: DataFrame,
    nodes: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles that cover each cross-cluster node pair in a neighbourhood exactly once.

    A tile has the columns of ``clusters``, ``nodes`` and ``TILE_KEYS``, plus each node's ``block``; see
    :func:`split_tile_sides`. A neighbourhood's largest cluster by weight gets dedicated blocks, which are not paired
    with each other.
    """
    members = clusters.withColumn("leader", explode("leaders"))
    salt = compute_salt("node")
    neighbourhood_stats = (
        members.groupBy("leader", "team")
        .agg(F.sum("weight").alias("weight"), collect_salt_bitmask(salt))
        .groupBy("leader")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "team")).alias("heaviest"),
            bit_or("salts").alias("salts"),
        )
        .filter("total > heaviest.weight")
    )
    isolated_weight = when(
        col("total") > block_weight, col("heaviest.weight")
    ).otherwise(0)
    num_mixed_blocks = ceil((col("total") - isolated_weight) / block_weight)
    num_isolated_blocks = ceil(isolated_weight / block_weight)
    is_isolated = (isolated_weight > 0) & (col("team") == col("heaviest.team"))
    member_hash = xxhash64("leader", "node")
    block = when(
        is_isolated, num_mixed_blocks + pmod(member_hash, num_isolated_blocks)
    ).otherwise(pmod(member_hash, num_mixed_blocks))
    max_paired_block = (
        when(is_isolated, num_mixed_blocks).otherwise(
            num_mixed_blocks + num_isolated_blocks
        )
        - 1
    )
    tiles = (
        salted_join(members, salt, neighbourhood_stats, ["leader"])
        .select(
            "node",
            "team",
            "leaders",
            "leader",
            block.alias("block"),
            max_paired_block.alias("last_partner"),
        )
        .join(nodes, "node")
        .withColumn("partner", explode(sequence(lit(0), "last_partner")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return map_groups(
        tiles.drop("partner", "last_partner"), TILE_KEYS, compare_fn, schema
    )


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a boolean matrix marking the pairs to compare."""
    block_ids = tile["block"].to_numpy()
    cluster_ids = tile["team"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    pair_mask = cluster_ids[left, None] != cluster_ids[right]
    return left, right, np.triu(pair_mask) if low == high else pair_mask

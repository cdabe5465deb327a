"""Embedding near-duplicate detection: join on spherical-cap filters, then verify cosines in double precision.

Identical vectors are collapsed into one node. Candidates are nodes that pass the same filter from
:mod:`kinscore.llm.cap_filters`, as described in :mod:`kinscore.llm.neighbourhoods`. A cluster (the ``team`` column)
holds the nodes within half the threshold angle of a leader. Any two of its members are within the threshold, so
intra-cluster edges are counted without comparing or enumerating the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    first,
    hypot,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zip_with,
)

from kinscore.llm.arrays import from_list_array, get_parent_indices
from kinscore.llm.batches import Columns, map_partitions
from kinscore.llm.cap_filters import product_code
from kinscore.llm.components import label_components, find_local_components
from kinscore.llm.frames import (
    materialize_with_row_ids,
    compute_salt,
    salted_join,
    collect_salt_bitmask,
    stored,
    stores_only_its_result,
    with_group_totals,
)
from kinscore.llm.neighbourhoods import (
    compare_across_clusters,
    form_teams,
    select_leader,
    split_tile_sides,
)

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSpec:
    """Configuration for matching vectors with a cosine similarity of at least ``threshold``.

    Each vector passes at least ``filters`` filters. More filters improve recall, and lower thresholds need more.
    The product code has ``directions_per_vector`` filters per vector, so random collisions stay equally rare as the
    table grows. Each side of a tile holds about ``block_vectors`` vectors.
    """

    threshold: float = 0.98
    filters: int = 16
    directions_per_vector: int = 1024
    block_vectors: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.filters, self.directions_per_vector, self.block_vectors) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the sizes must be positive and the threshold above 0 and at most 1"
            )


@stores_only_its_result
def near_duplicate_vectors(
    vectors: DataFrame, within: Sequence[str] = (), spec: CosineSpec = CosineSpec()
) -> DataFrame:
    """Find rows with a similar ``embedding`` and equal, non-null values in the ``within`` columns.

    Every match is at or above the threshold, but a pair that shares no filter can be missed. An embedding that is
    null, empty or zero, or has a null or non-finite element, matches nothing. Embeddings of different lengths never
    match. Duplicate rows match like any other identical vectors. Returns one row per input row: ``vec_id``,
    ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that id is the row's own).

    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    gives an empty result.
    """
    rows = materialize_with_row_ids(_prepare_vectors(vectors, within))
    nodes = stored(
        rows.filter(col("vector").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            collect_salt_bitmask(compute_salt("row")),
            *(first(name).alias(name) for name in ("space", "vector", "norm")),
        )
        .withColumn("weight", lit(1))
    )
    node_vectors = nodes.select("node", "weight", "copies", "vector", "norm")
    clusters = form_teams(
        _build_postings(nodes, spec),
        node_vectors,
        partial(_within_half_angle, spec=spec),
    )
    verify_tile = partial(_verify_tile, threshold=spec.threshold)
    schema = "node long, other long, links long"
    verified_edges = stored(
        compare_across_clusters(
            clusters, node_vectors, verify_tile, schema, spec.block_vectors
        )
    )

    nodes_with_degree = _count_edges(
        nodes.select("node", "digest", "first_id", "copies", "salts"),
        clusters,
        verified_edges,
    )
    edges = clusters.select("node", "team").union(
        verified_edges.select("node", "other")
    )
    components = label_components(nodes_with_degree, edges, "first_id")
    row_keys = rows.select(
        "row",
        "vec_id",
        coalesce("digest", col("row").cast("string").cast("binary")).alias("digest"),
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return salted_join(
        row_keys, compute_salt("row"), components, ["digest"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute each valid row's ``vector``, ``norm``, blocking key ``space``, and a ``digest`` of key and vector."""
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    blocking_key = unhex(md5(to_json(struct(F.size("embedding"), struct(*within)))))
    has_blocking_key = reduce(
        and_, (col(name).isNotNull() for name in within), lit(True)
    )
    with_norms = vectors.select(
        "vec_id",
        "embedding",
        norm.alias("norm"),
        when(has_blocking_key, blocking_key).alias("space"),
    )
    is_valid = (col("norm") > 0) & (col("norm") < math.inf) & col("space").isNotNull()
    digest = unhex(sha2(to_json(struct("space", "embedding")), 256))
    return with_norms.select(
        "vec_id",
        "space",
        "norm",
        when(is_valid, col("embedding")).alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _build_postings(nodes: DataFrame, spec: CosineSpec) -> DataFrame:
    """Pair each node with the leader of every filter it shares with another node in the same ``space``."""
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    postings = map_partitions(
        nodes.select("node", "space", F.hash("digest").alias("rank"), "vector", "norm"),
        partial(
            _apply_cap_filters,
            size=max_space_size * spec.directions_per_vector,
            spec=spec,
        ),
        "node long, space binary, rank int, filter long",
    )
    return with_group_totals(
        stored(postings), ["filter", "space"], [select_leader("rank")], min_rows=2
    )


def _apply_cap_filters(
    batches: Iterator[pa.RecordBatch], size: int, spec: CosineSpec
) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            sub_batch = batch.filter(lengths == dimensions)
            row_indices, filter_ids = product_code(
                dimensions, size, spec.filters, spec.seed
            ).decode(_normalize_vectors(sub_batch))
            yield {
                "filter": filter_ids,
                **{
                    name: sub_batch[name].take(row_indices)
                    for name in ("node", "space", "rank")
                },
            }


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        from_list_array(batch["vector"])[0].reshape(batch.num_rows, -1)
        / batch["norm"].to_numpy()[:, None]
    )


def _within_half_angle(own: Column, lead: Column, spec: CosineSpec) -> Column:
    products = zip_with(
        own["vector"],
        lead["vector"],
        lambda x, y: (x / own["norm"]) * (y / lead["norm"]),
    )
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return cosine >= math.sqrt((1 + spec.threshold) / 2) + _ROUNDING_MARGIN


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Return each matched node's edge count in the tile and, as ``other``, the smallest node in its local component.

    Two nodes may share several leaders. To avoid double counting, their edge counts only under the smallest one.
    """
    tile = tile.sort_by("node")
    left, right, candidate_mask = split_tile_sides(tile)
    unit_vectors = _normalize_vectors(tile)
    adjacency = candidate_mask & (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    if adjacency.any():
        leaders, offsets = from_list_array(tile["leaders"])
        is_smaller = leaders < tile["leader"][0].as_py()
        smaller_leaders, leader_indices = np.unique(
            leaders[is_smaller], return_inverse=True
        )
        membership = np.zeros((tile.num_rows, len(smaller_leaders)), np.float32)
        membership[get_parent_indices(offsets)[is_smaller], leader_indices] = 1
        adjacency &= membership[left] @ membership[right].T == 0
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    edge_counts = np.zeros(tile.num_rows, np.int64)
    edge_counts[left] += adjacency @ copy_counts[right]
    edge_counts[right] += copy_counts[left] @ adjacency
    row_indices, col_indices = np.nonzero(adjacency)
    roots = find_local_components(tile.num_rows, left[row_indices], right[col_indices])
    return {
        "node": nodes[edge_counts > 0],
        "other": nodes[roots[edge_counts > 0]],
        "links": edge_counts[edge_counts > 0],
    }


def _count_edges(
    nodes: DataFrame, clusters: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Add ``n_links``: the other rows in a node's cluster, including its duplicates, plus matches verified in tiles."""
    members = stored(
        clusters.select("node", "team").join(nodes.select("node", "copies"), "node")
    )
    with_cluster_size = with_group_totals(
        members, ["team"], [F.sum("copies").alias("team_rows")]
    )
    intra_cluster_counts = with_cluster_size.select(
        "node", (col("team_rows") - col("copies")).alias("links")
    )
    edge_counts = (
        intra_cluster_counts.union(verified_edges.select("node", "links"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    degree = col("copies") - 1 + coalesce("links", lit(0))
    return nodes.join(edge_counts, "node", "left").select(
        *nodes.columns, degree.alias("n_links")
    )

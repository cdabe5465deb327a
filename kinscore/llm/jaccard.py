"""Exact Jaccard similarity join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted from rare to common, two sets that must overlap in ``o`` shingles share ``m`` of them within
their first ``size - o + m``. ``m`` is chosen per document: a longer prefix costs more index lookups but leaves fewer
candidates to verify. A pair is verified only if its prefixes share at least as many shingles as the smaller of its
two ``m`` values. Nothing is sampled or capped, so there are no false negatives.

Documents with identical sets are collapsed into one node. Candidates are generated from prefix shingles as described
in :mod:`kinscore.llm.neighbourhoods`, which avoids enumerating all pairs in large groups of near duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    first,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
)
from xxhash import xxh3_128_digest

from kinscore.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    get_parent_indices,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from kinscore.llm.batches import Columns
from kinscore.llm.components import label_components
from kinscore.llm.frames import (
    replicate_documents,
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
from kinscore.llm.shingles import SharedShingles, map_shared_shingles

Numbers = TypeVar("Numbers", Column, np.ndarray)

_SET_COLUMNS = ["size", "tokens", "matches", "prefix"]
_TOKENS_PER_NODE = 100
_PROFILE_SCHEMA = """
    row long, doc_id long, text_hash long, digest binary, size long, tokens array<long>, matches int, prefix int,
    rarity double
"""


@dataclass(frozen=True)
class JaccardSpec:
    """Configuration for matching documents by the Jaccard similarity of their ``width``-word shingle sets.

    Documents match at a similarity of at least ``threshold``. ``max_matches`` limits how far a prefix is extended,
    and ``block_tokens`` limits the number of shingles on each side of a tile. Neither limit affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 16
    block_tokens: int = 250_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.max_matches, self.block_tokens) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the sizes must be positive and the threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of the given size needs to match any other set."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator


@stores_only_its_result
def near_duplicates(docs: DataFrame, spec: JaccardSpec = JaccardSpec()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id, null
    only if all are null), ``kept`` (true for exactly one row per component, which has that id) and ``text_hash``. A
    text that is null or has no words has no shingles and matches nothing. Duplicate rows match like any other
    identical texts.

    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    profiles, nodes = _build_profiles_and_nodes(docs, spec)
    clusters = form_teams(
        _build_postings(nodes, spec),
        nodes.select("node", "weight", *_SET_COLUMNS),
        partial(_is_verified_match, spec=spec),
    )
    edges = clusters.select("node", "team").union(
        _find_tile_edges(clusters, nodes, spec, spanning=True).select("node", "other")
    )
    components = label_components(
        nodes.select("node", "digest", "first", "salts"), edges, "first"
    )
    canonical_doc = coalesce("component_id", _canonical_sort_key())
    return salted_join(
        profiles, compute_salt("row"), components, ["digest"], "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc["row"] == col("row")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, spec: JaccardSpec = JaccardSpec()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as kept, with all their columns."""
    return replicate_documents(
        docs, near_duplicates(docs, spec), col("kept").cast("int")
    )


def find_similar_pairs(
    docs: DataFrame, spec: JaccardSpec = JaccardSpec()
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity join as the edges between equivalence classes and the members of those classes.

    A class holds documents with identical shingle sets and is identified by its smallest id. The edges have
    ``class_id``, ``other_class_id`` and ``jaccard``. The members have one row per input row, with ``doc_id`` and
    ``class_id``.
    """
    profiles, nodes = _build_profiles_and_nodes(docs, spec)
    singleton_clusters = form_teams(
        _build_postings(nodes, spec),
        nodes.select("node", "weight"),
        lambda own, lead: lit(False),
    )
    class_ids = nodes.select("node", "first.doc_id")
    edges = (
        _find_tile_edges(singleton_clusters, nodes, spec, spanning=False)
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
            "jaccard",
        )
        .distinct()
        .join(class_ids.toDF("node", "a"), "node")
        .join(class_ids.toDF("other", "b"), "other")
    )
    endpoints = array_sort(array("a", "b"))
    members = salted_join(
        profiles,
        compute_salt("row"),
        nodes.select("digest", "first", "salts"),
        ["digest"],
        "left",
    )
    return (
        edges.select(
            endpoints[0].alias("class_id"),
            endpoints[1].alias("other_class_id"),
            "jaccard",
        ),
        members.select("doc_id", coalesce("first.doc_id", "doc_id").alias("class_id")),
    )


def choose_prefix_scheme(
    frequencies: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, spec: JaccardSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's lowest-cost number of required matches and its prefix length over its shared shingles.

    Probing a prefix scans the postings of every other document containing its shingles. At most
    ``postings / matches`` documents occur often enough to be candidates, and the cost of verifying one is roughly
    the probing document's size.
    """
    min_overlap = spec.least_overlap(sizes)[:, None]
    required_matches = np.minimum(
        np.arange(1, spec.max_matches + 1), np.maximum(min_overlap, 1)
    )
    prefix_lengths = np.clip(
        np.diff(offsets)[:, None] - min_overlap + required_matches,
        0,
        np.diff(offsets)[:, None],
    )
    cumulative_postings = lengths_to_offsets(frequencies - 1)
    num_postings = (
        cumulative_postings[offsets[:-1, None] + prefix_lengths]
        - cumulative_postings[offsets[:-1, None]]
    )
    min_cost_index = np.arange(len(sizes)), (
        num_postings + num_postings // required_matches * sizes[:, None]
    ).argmin(axis=1)
    return required_matches[min_cost_index], prefix_lengths[min_cost_index]


def _canonical_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")


def _build_profiles_and_nodes(
    docs: DataFrame, spec: JaccardSpec
) -> tuple[DataFrame, DataFrame]:
    """Build one profile per document and one node per distinct set with enough shared shingles for a match."""
    profiles = stored(
        map_shared_shingles(
            docs, spec.width, partial(_profile_documents, spec=spec), _PROFILE_SCHEMA
        )
    )
    nodes = (
        profiles.filter("prefix > 0")
        .groupBy("digest")
        .agg(
            F.min(_canonical_sort_key()).alias("first"),
            collect_salt_bitmask(compute_salt("row")),
            *(first(name).alias(name) for name in [*_SET_COLUMNS, "rarity"]),
        )
        .withColumn("node", col("first.row"))
        .withColumn(
            "weight", least(F.size("tokens") + _TOKENS_PER_NODE, lit(spec.block_tokens))
        )
    )
    return profiles.select("row", "doc_id", "text_hash", "digest", "size"), stored(
        nodes
    )


def _profile_documents(block: SharedShingles, spec: JaccardSpec) -> Columns:
    """Compute document profiles. A set with a unique shingle cannot equal another, so its ``digest`` is its row id."""
    row_ids = block.documents["row"].to_numpy()
    sizes = block.documents["size"].to_numpy()
    shared_counts = np.diff(block.bounds)
    can_match = (shared_counts >= spec.least_overlap(sizes)) & (sizes > 0)
    required_matches, prefix_lengths = choose_prefix_scheme(
        block.frequencies, block.bounds, sizes, spec
    )
    digests = [
        (
            xxh3_128_digest(block.tokens[start:stop].tobytes())
            if stop - start == size > 0
            else row_id.tobytes()
        )
        for row_id, size, (start, stop) in zip(row_ids, sizes, pairwise(block.bounds))
    ]
    return {
        **dict(zip(block.documents.column_names, block.documents.columns)),
        "digest": digests,
        "tokens": to_list_array(
            block.tokens[np.repeat(can_match, shared_counts)],
            lengths_to_offsets(shared_counts * can_match),
        ),
        "matches": required_matches,
        "prefix": prefix_lengths * can_match,
        "rarity": -segment_sums(np.log(block.frequencies), block.bounds)
        / np.maximum(sizes, 1),
    }


def _build_postings(nodes: DataFrame, spec: JaccardSpec) -> DataFrame:
    """Pair each node with the leader of every shingle that could be the first it shares with a matching set.

    A shingle's leader is the lowest-``rarity`` node containing it, which in a group of near duplicates is the
    original. A positional filter drops a posting if too few shingles remain from its position onwards to match even
    the smallest set containing that shingle.
    """
    single_match_prefix = F.slice("tokens", 1, col("prefix") - col("matches") + 1)
    postings = (
        nodes.withColumn("shared", F.size("tokens"))
        .select(
            "node",
            "size",
            "rarity",
            "shared",
            posexplode(single_match_prefix).alias("position", "token"),
        )
        .select(
            "node",
            "size",
            "rarity",
            "token",
            (col("shared") - col("position")).cast("long").alias("rest"),
        )
    )
    with_leaders = with_group_totals(
        postings,
        ["token"],
        [select_leader("rarity"), F.min("size").alias("smallest")],
        min_rows=2,
    )
    return with_leaders.filter(spec.links(col("rest"), col("size"), col("smallest")))


def _is_verified_match(own: Column, lead: Column, spec: JaccardSpec) -> Column:
    """Check whether two sets pass the prefix filter and their full overlap meets the Jaccard threshold."""
    node_prefix, leader_prefix = (
        F.slice(side["tokens"], 1, side["prefix"]) for side in (own, lead)
    )
    is_candidate = F.size(array_intersect(node_prefix, leader_prefix)) >= least(
        own["matches"], lead["matches"]
    )
    overlap = F.size(array_intersect(own["tokens"], lead["tokens"])).cast("long")
    return is_candidate & spec.links(overlap, own["size"], lead["size"])


def _find_tile_edges(
    clusters: DataFrame, nodes: DataFrame, spec: JaccardSpec, spanning: bool
) -> DataFrame:
    """Find the edges between clusters. They are materialized because a tile's spanning edges depend on row order."""
    join_tile = partial(_join_tile, spec=spec, spanning=spanning)
    schema = "node long, other long, jaccard double"
    return stored(
        compare_across_clusters(
            clusters,
            nodes.select("node", *_SET_COLUMNS),
            join_tile,
            schema,
            spec.block_tokens,
        )
    )


def _join_tile(tile: pa.RecordBatch, spec: JaccardSpec, spanning: bool) -> Columns:
    """Probe the right side's prefix index with each left set. If ``spanning``, connect any two clusters only once."""
    left, right, candidate_mask = split_tile_sides(tile)
    nodes, sizes, required_matches = (
        tile[name].to_numpy() for name in ("node", "size", "matches")
    )
    index = _PrefixIndex(tile, right)
    cluster_ids = tile["team"].to_numpy().copy()
    edges = {"node": [], "other": [], "jaccard": []}
    for probe, is_candidate in zip(left, candidate_mask):
        candidates = right[is_candidate & (cluster_ids[right] != cluster_ids[probe])]
        if not len(candidates):
            continue
        candidates = candidates[
            index.shared_prefix_tokens(probe)[candidates]
            >= np.minimum(required_matches[candidates], required_matches[probe])
        ]
        max_overlap = np.minimum(index.lengths[candidates], index.lengths[probe])
        candidates = candidates[
            spec.links(max_overlap, sizes[candidates], sizes[probe])
        ]
        overlaps = index.overlaps(probe, candidates)
        match_indices = np.flatnonzero(
            spec.links(overlaps, sizes[candidates], sizes[probe])
        )
        if spanning:
            matched_clusters, first_indices = np.unique(
                cluster_ids[candidates[match_indices]], return_index=True
            )
            cluster_ids[np.isin(cluster_ids, matched_clusters)], match_indices = (
                cluster_ids[probe],
                match_indices[first_indices],
            )
        edges["node"].extend([nodes[probe]] * len(match_indices))
        edges["other"].extend(nodes[candidates[match_indices]])
        edges["jaccard"].extend(
            (overlaps / (sizes[candidates] + sizes[probe] - overlaps))[match_indices]
        )
    return edges


class _PrefixIndex:
    """A tile's shingle sets, with an inverted index from prefix tokens to the ``indexed_rows`` containing them."""

    def __init__(self, tile: pa.RecordBatch, indexed_rows: np.ndarray) -> None:
        tokens, offsets = from_list_array(tile["tokens"])
        vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._prefixes = tile["prefix"].to_numpy()
        prefix_codes = self._codes[
            concat_ranges(self._starts[indexed_rows], self._prefixes[indexed_rows])
        ]
        self._holders = indexed_rows[
            get_parent_indices(lengths_to_offsets(self._prefixes[indexed_rows]))
        ][np.argsort(prefix_codes)]
        self._list_lengths = np.bincount(prefix_codes, minlength=len(vocabulary))
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def shared_prefix_tokens(self, probe: int) -> np.ndarray:
        """Count the tokens that each indexed set's prefix shares with the probe's prefix."""
        prefix = self._codes[self._starts[probe] :][: self._prefixes[probe]]
        postings = self._holders[
            concat_ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        return np.bincount(postings, minlength=len(self.lengths))

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._list_lengths), bool)
        in_probe[self._codes[self._starts[probe] :][: self.lengths[probe]]] = True
        candidate_codes = self._codes[
            concat_ranges(self._starts[candidates], self.lengths[candidates])
        ]
        return segment_sums(
            in_probe[candidate_codes], lengths_to_offsets(self.lengths[candidates])
        )

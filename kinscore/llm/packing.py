"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing (Ding et
al., 2024). Nearly full bins are closed. Open bins become the items of the next level, where ``fan_in`` groups are
merged and packed again, until a single group remains. Only lengths are passed between levels.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from kinscore.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_binary_array,
)
from kinscore.llm.batches import Columns, map_batches, map_groups
from kinscore.llm.frames import stored
from kinscore.llm.tokens import Encoder

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, open_length long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split only documents longer than ``capacity``.

    Null text is treated as empty, and duplicate rows are chunked independently. Returns ``doc_id``, the zero-based
    chunk index ``piece``, the chunk's ``start`` in the document, its ``length``, and its token ``ids`` as
    little-endian unsigned 32-bit integers.

    Document ids may be null, other columns are ignored, and empty input produces no chunks.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path, eos_id))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", "text"),
        partial(_chunk_batch, encoder=encoder, capacity=capacity),
        schema,
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    group_size: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, forming contiguous sequences of at most ``capacity`` tokens.

    Only ``length`` is read; null counts as 0 and a value above the capacity fails the job. Duplicate rows are packed
    independently, and existing ``sequence_id`` and ``offset`` columns are overwritten. A task packs about
    ``group_size`` items at any level, because each group passes at most ``group_size // fan_in`` of its least-filled
    bins to the next level and closes the rest.

    Ties in length are broken by row order. Empty input produces an empty result.
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError(
            "packing needs a fan-in of at least 2 and groups of at least that size"
        )
    items = stored(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            greatest("length", lit(0)).cast("long").alias("length"),
            struct("*").alias("piece"),
        )
    )
    num_groups = max(1, -(-items.count() // group_size))
    pack_fn = partial(
        _pack_group,
        capacity=capacity,
        nearly_full=nearly_full,
        max_open=group_size // fan_in,
    )
    grouped_items = items.select(
        pmod(xxhash64("item"), lit(num_groups)).alias("group"), "item", "length"
    )
    levels = [stored(map_groups(grouped_items, ["group"], pack_fn, _PLACEMENT_SCHEMA))]
    while num_groups > 1:
        num_groups = -(-num_groups // fan_in)
        open_bins = (
            levels[-1]
            .select("group", "item", col("open_length").alias("length"))
            .dropna()
        )
        merged = open_bins.withColumn("group", col("group") % num_groups)
        levels.append(stored(map_groups(merged, ["group"], pack_fn, _PLACEMENT_SCHEMA)))
    return items.join(_resolve_placements(levels), "item").select(
        "piece.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids",
                lit(b""),
                lambda acc, chunk_tokens: concat(acc, chunk_tokens),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset under best-fit decreasing. A bin's id is the index of its first item."""
    if lengths.max(initial=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    longest_first = np.argsort(-lengths, kind="stable")
    for item, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _chunk_batch(
    batch: pa.RecordBatch, encoder: Broadcast[Encoder], capacity: int
) -> Columns:
    token_ids, doc_offsets = encoder.value.encode(batch["text"])
    chunk_counts = -(-np.diff(doc_offsets) // capacity)
    doc_idx = get_parent_indices(lengths_to_offsets(chunk_counts))
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_offsets = np.append(
        doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
    )
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": chunk_idx,
        "start": chunk_idx * capacity,
        "length": np.diff(chunk_offsets),
        "ids": to_binary_array(token_ids, chunk_offsets),
    }


def _pack_group(
    group: pa.RecordBatch, capacity: int, nearly_full: float, max_open: int
) -> Columns:
    """Pack one group. ``open_length`` is set on the first item of each bin that stays open for the next level."""
    group = group.sort_by("item")
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull_bins = np.flatnonzero(
        (bins == np.arange(len(items))) & (bin_lengths < nearly_full * capacity)
    )
    is_closed = np.ones(len(items), bool)
    is_closed[
        underfull_bins[
            np.argsort(bin_lengths[underfull_bins], kind="stable")[:max_open]
        ]
    ] = False
    open_length = pa.array(bin_lengths, mask=is_closed)
    return {
        "group": group["group"],
        "item": items,
        "bin": items[bins],
        "offset": offsets,
        "open_length": open_length,
    }


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin by joining the levels and summing their offsets."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
        )
    return placements

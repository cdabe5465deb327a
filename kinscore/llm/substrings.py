"""Exact substring deduplication using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for every window of ``min_words`` words:
the ``anchor_words``-gram with the minimum hash. Identical windows have the same anchor at the same offset, so joining
documents on anchors finds every duplicate. A seed is one occurrence of an anchor, and its context is the union of the
windows that selected it.

*Extend.* Seeds that share an anchor are compared word by word in both directions, and a match of at least
``min_words`` words is a duplicate. Two cases skip the pairwise comparison. If all seeds of an anchor have the same
context, as in copied text, the entire context matches. Seeds of a high-frequency anchor are matched by grouping on
each possible extension, which Spark can distribute across any number of tasks.

Overlapping or adjacent matches are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64

from kinscore.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    to_list_array,
)
from kinscore.llm.batches import Columns, map_batches, map_groups, map_partitions
from kinscore.llm.frames import (
    compute_num_partitions,
    stored,
    stores_only_its_result,
    text_hash,
    with_group_totals,
)
from kinscore.llm.words import WordBatch

SEEDS_PER_CHUNK = 20_000

_DOCUMENT_KEYS = ["id", "text_hash"]
_SPAN_SCHEMA = "id long, text_hash long, start int, stop int"


@dataclass(frozen=True)
class SubstringDedupSpec:
    """Deduplication settings. A duplicate is a span of at least ``min_words`` words that also occurs at another position.

    Shorter anchors produce fewer seeds but more chance matches. An anchor with more than ``crowd`` seeds is treated
    as high-frequency. Neither ``anchor_words`` nor ``crowd`` affects the result.
    """

    min_words: int = 35
    anchor_words: int = 8
    crowd: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("an anchor needs between one and min_words words")


def remove_duplicate_substrings(
    docs_df: DataFrame, spec: SubstringDedupSpec = SubstringDedupSpec()
) -> DataFrame:
    """Remove all occurrences of substrings that are duplicated in the input, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the removed spans, as ``start``
    and ``stop`` word offsets) and ``text`` (the remaining words, joined by single spaces). Null text is treated as
    empty. Repeated rows count as duplicates of each other, regardless of their ids.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    texts = docs_df.select(
        "doc_id", xxhash64("doc_id").alias("id"), text_hash(), "text"
    )
    matches_df = _find_matches(texts.drop("doc_id"), spec)
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, stop: long>>, text string"
    return map_batches(
        texts.join(matches_df, _DOCUMENT_KEYS, "left").select(
            "doc_id", "text", "spans"
        ),
        _remove_spans,
        schema,
    )


def winnow(
    words: WordBatch, spec: SubstringDedupSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's word offset in the batch and its context's start and stop. Ties go to the leftmost n-gram."""
    ngram_starts = np.arange(len(words.codes) - spec.anchor_words + 1)
    min_hashes = (
        words.fingerprints(ngram_starts, ngram_starts + spec.anchor_words) << 32
    ) | ngram_starts.astype(np.uint64)
    covered = 1
    ngrams_per_window = spec.min_words - spec.anchor_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - spec.min_words + 1, 0)
    )
    anchor_positions = (min_hashes[window_starts] & (2**32 - 1)).astype(np.int64)
    run_offsets = find_run_offsets(anchor_positions)
    return (
        anchor_positions[run_offsets[:-1]],
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + spec.min_words,
    )


@stores_only_its_result
def _find_matches(texts: DataFrame, spec: SubstringDedupSpec) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    seeds_df = _find_shared_seeds(texts, spec)
    to_extend_df = _collect_per_document(
        seeds_df.filter(~col("alike")),
        struct("at", "start", "stop", "crowded"),
        "seeds",
    )
    contexts_df = stored(
        map_partitions(
            texts.join(to_extend_df, _DOCUMENT_KEYS),
            partial(_read_contexts, spec=spec),
            "id long, text_hash long, anchor long, at int, start int, crowded boolean, context string",
        )
    )
    low_freq_df = contexts_df.filter(~col("crowded"))
    high_freq_df = contexts_df.filter("crowded")
    partitioned_df = low_freq_df.withColumn(
        "part",
        pmod(
            xxhash64("anchor"),
            lit(
                compute_num_partitions(
                    low_freq_df, low_freq_df.count(), SEEDS_PER_CHUNK
                )
            ),
        ),
    )
    extended_df = map_groups(
        partitioned_df, ["part"], partial(_extend_seeds, spec=spec), _SPAN_SCHEMA
    )
    fingerprints_df = stored(
        map_batches(
            high_freq_df,
            partial(_fingerprint_extensions, spec=spec),
            f"{_SPAN_SCHEMA}, extension long",
        )
    )
    grouped_df = with_group_totals(fingerprints_df, ["extension"], [], min_rows=2)
    spans_df = extended_df.union(grouped_df.select(*extended_df.columns)).union(
        seeds_df.filter("alike").select(*extended_df.columns)
    )
    return _collect_per_document(spans_df, struct("start", "stop"), "spans")


@stores_only_its_result
def _find_shared_seeds(texts: DataFrame, spec: SubstringDedupSpec) -> DataFrame:
    """Return seeds of repeated anchors, flagged ``alike`` (all contexts identical) and ``crowded`` (high-frequency)."""
    seeds_df = stored(
        map_batches(
            texts,
            partial(_extract_seeds, spec=spec),
            f"{_SPAN_SCHEMA}, at int, anchor long, context long",
        )
    )
    anchor_flags = [
        (F.min("context") == F.max("context")).alias("alike"),
        (count("*") > spec.crowd).alias("crowded"),
    ]
    return with_group_totals(seeds_df, ["anchor"], anchor_flags, min_rows=2).drop(
        "anchor", "context"
    )


def _collect_per_document(df: DataFrame, item: Column, output_col: str) -> DataFrame:
    """Collect distinct items per document. A set stays bounded by the document's length even with duplicate rows."""
    return df.groupBy(*_DOCUMENT_KEYS).agg(collect_set(item).alias(output_col))


def _keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> Columns:
    return {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}


def _flatten_struct_fields(
    list_array: pa.ListArray, *field_names: str
) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices, followed by one array per requested field."""
    structs = list_array.flatten()
    row_indices = get_parent_indices(
        lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
    )
    return [
        row_indices,
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in field_names),
    ]


def _extract_seeds(batch: pa.RecordBatch, spec: SubstringDedupSpec) -> Columns:
    words = WordBatch.of(batch["text"])
    positions, start, stop = winnow(words, spec)
    row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    return {
        **_keys(batch, row_indices),
        "at": positions - words.bounds[row_indices],
        "start": start - words.bounds[row_indices],
        "stop": stop - words.bounds[row_indices],
        "anchor": words.fingerprints(positions, positions + spec.anchor_words).view(
            np.int64
        ),
        "context": words.fingerprints(start, stop).view(np.int64),
    }


def _read_contexts(
    batches: Iterator[pa.RecordBatch], spec: SubstringDedupSpec
) -> Iterator[Columns]:
    """Yield seeds with their context text in chunks, since overlapping contexts can be far larger than the input."""
    for batch in batches:
        words, seeds = WordBatch.of(batch["text"]), _flatten_struct_fields(
            batch["seeds"], "at", "start", "stop", "crowded"
        )
        for chunk_start in range(0, len(seeds[0]), SEEDS_PER_CHUNK):
            row_indices, positions, start, stop, is_high_freq = (
                field[chunk_start : chunk_start + SEEDS_PER_CHUNK] for field in seeds
            )
            doc_starts = words.bounds[row_indices]
            yield {
                **_keys(batch, row_indices),
                "anchor": words.fingerprints(
                    doc_starts + positions, doc_starts + positions + spec.anchor_words
                ).view(np.int64),
                "at": positions,
                "start": start,
                "crowded": is_high_freq,
                "context": words.joined(
                    concat_ranges(doc_starts + start, stop - start),
                    lengths_to_offsets(stop - start),
                ),
            }


def _extend_seeds(seeds: pa.RecordBatch, spec: SubstringDedupSpec) -> Columns:
    """Extend each pair of seeds that share an anchor in both directions and return each seed's maximal duplicate span."""
    seeds = seeds.sort_by("anchor")
    words = WordBatch.of(seeds["context"])
    anchors = seeds["anchor"].to_numpy()
    positions = seeds["at"].to_numpy()
    # One row per seed, with anchors aligned at ``anchor_offset``. Padding is unique to each row, so it never matches.
    anchor_offset = spec.min_words - spec.anchor_words + 1
    aligned = np.repeat(
        -1 - np.arange(len(positions), dtype=np.int32)[:, None],
        anchor_offset + spec.min_words + 1,
        axis=1,
    )
    aligned[
        get_parent_indices(words.bounds),
        concat_ranges(
            anchor_offset - positions + seeds["start"].to_numpy(), words.counts
        ),
    ] = words.codes

    max_extent = np.zeros((len(positions), 2), np.int64)
    for distance in range(1, np.diff(find_run_offsets(anchors)).max()):
        left_indices = np.flatnonzero(anchors[:-distance] == anchors[distance:])
        is_equal = aligned[left_indices] == aligned[left_indices + distance]
        extent = np.column_stack(
            [
                is_equal[:, anchor_offset - 1 :: -1].argmin(axis=1),
                is_equal[:, anchor_offset:].argmin(axis=1),
            ]
        )
        extent[extent.sum(axis=1) < spec.min_words] = 0
        for indices in (left_indices, left_indices + distance):
            max_extent[indices] = np.maximum(max_extent[indices], extent)
    row_indices = np.flatnonzero(max_extent[:, 1])
    return {
        **_keys(seeds, row_indices),
        "start": positions[row_indices] - max_extent[row_indices, 0],
        "stop": positions[row_indices] + max_extent[row_indices, 1],
    }


def _fingerprint_extensions(seeds: pa.RecordBatch, spec: SubstringDedupSpec) -> Columns:
    """Fingerprint every window of ``min_words`` words in each seed's context."""
    words = WordBatch.of(seeds["context"])
    window_counts = words.counts - spec.min_words + 1
    batch_offsets = concat_ranges(words.bounds[:-1], window_counts)
    doc_offsets = concat_ranges(seeds["start"].to_numpy(), window_counts)
    return {
        **_keys(seeds, get_parent_indices(lengths_to_offsets(window_counts))),
        "start": doc_offsets,
        "stop": doc_offsets + spec.min_words,
        "extension": words.fingerprints(
            batch_offsets, batch_offsets + spec.min_words
        ).view(np.int64),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = WordBatch.of(batch["text"])
    row_indices, start, stop = _flatten_struct_fields(batch["spans"], "start", "stop")
    start_counts, stop_counts = (
        np.bincount(
            words.bounds[row_indices] + endpoint, minlength=len(words.codes) + 1
        )
        for endpoint in (start, stop)
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    n_removed = segment_sums(is_removed, words.bounds)

    removed_positions = np.flatnonzero(is_removed)
    row_indices = get_parent_indices(lengths_to_offsets(n_removed))
    run_offsets = find_run_offsets(
        removed_positions + row_indices - np.arange(len(removed_positions))
    )
    row_indices = row_indices[run_offsets[:-1]]
    start = removed_positions[run_offsets[:-1]] - words.bounds[row_indices]
    merged_spans = pa.StructArray.from_arrays(
        [start, start + np.diff(run_offsets)], ["start", "stop"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "repeats": to_list_array(
            merged_spans,
            lengths_to_offsets(np.bincount(row_indices, minlength=batch.num_rows)),
        ),
        "text": words.joined(
            np.flatnonzero(~is_removed), lengths_to_offsets(words.counts - n_removed)
        ),
    }

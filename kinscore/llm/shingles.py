"""Find the shingles each document shares with other documents, sorted by ascending document frequency.

A shingle unique to one document counts towards that document's set size but never towards an intersection, so it is
dropped as soon as its frequency is known. Frequencies are exact and computed in a single pass over the texts:

1. Each block of documents sorts and packs its postings, which are shuffled into buckets by shingle hash. A shingle
   that repeats within a block is pre-aggregated into a count, so even a hot key yields only one entry per block.
2. Each bucket sums the counts per shingle and emits the postings of shared shingles, keyed by source block.
3. Each block joins these results to its own block record, which is passed through the shuffles unchanged.

A posting is one 64-bit word: a 48-bit shingle hash, and either the document's index in its block or a count. Hash
collisions only matter within a compared pair of documents; for two of 10,000 words, the chance is one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from kinscore.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from kinscore.llm.batches import Columns, map_groups, map_partitions
from kinscore.llm.frames import compute_num_partitions, text_hash
from kinscore.llm.words import WordBatch

TEXT_BYTES_PER_BUCKET = 12 * 2**20

_HASH_BITS, _PLACE_BITS = 48, 16
_COUNT_FLAG = 2 ** (_PLACE_BITS - 1)
_MAX_FREQUENCY = _COUNT_FLAG - 1
_MESSAGE_SCHEMA = """
    bucket long, block long, postings binary, frequencies binary,
    documents array<struct<doc_id: long, text_hash: long, size: long>>
"""


@dataclass(frozen=True)
class SharedShingles:
    """A block's ``documents`` (``row``, ``doc_id``, ``text_hash``, ``size``) and each document's sorted ``tokens``.

    A token stores a shingle's document frequency in its high bits and its hash in its low bits, which gives a global
    sort order from rarest to most common.
    """

    documents: pa.RecordBatch
    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def frequencies(self) -> np.ndarray:
        return self.tokens >> _HASH_BITS


def map_shared_shingles(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[SharedShingles], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the shared shingles of each block of documents.

    A shingle is ``width`` consecutive ASCII-lowercased words. A shorter text yields one shingle, and a text with no
    words yields none. Partitions are sorted first so that task retries produce the same blocks.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    indexed_docs = (
        docs.select(col("doc_id").cast("long"), text_hash(), "text")
        .sortWithinPartitions("text_hash", "doc_id")
        .withColumn("row", monotonically_increasing_id())
    )
    emit_fn = partial(
        _emit_postings,
        width=width,
        buckets=compute_num_partitions(docs, text_bytes, TEXT_BYTES_PER_BUCKET),
    )
    bucket_results = map_groups(
        map_partitions(indexed_docs, emit_fn, _MESSAGE_SCHEMA),
        ["bucket"],
        _filter_shared_postings,
        _MESSAGE_SCHEMA,
    )
    return map_groups(
        bucket_results,
        ["block"],
        lambda messages: map_fn(_assemble_shared_shingles(messages)),
        schema,
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[Columns]:
    for batch in batches:
        block_id = batch["row"][0].as_py()
        postings = _build_sorted_postings(batch["text"], width)
        run_offsets = find_run_offsets(postings >> _PLACE_BITS)
        doc_counts = np.diff(run_offsets)
        first_postings = postings[run_offsets[:-1]]
        count_postings = (first_postings >> _PLACE_BITS << _PLACE_BITS) | (
            _COUNT_FLAG + doc_counts
        ).astype(np.uint64)
        bucket_ids = (
            (first_postings >> _PLACE_BITS) // (2**_HASH_BITS // buckets + 1)
        ).astype(np.int64)
        bucket_offsets = find_run_offsets(bucket_ids)
        packed_postings = to_binary_array(
            np.where(doc_counts > 1, count_postings, first_postings), bucket_offsets
        )
        yield {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "block": np.full(len(packed_postings), block_id),
            "postings": packed_postings,
        }

        shingle_counts = np.bincount(
            _extract_doc_indices(postings), minlength=batch.num_rows
        )
        documents = (
            batch.select(["doc_id", "text_hash"])
            .append_column("size", pa.array(shingle_counts))
            .to_struct_array()
        )
        yield {
            "bucket": [-1 - block_id],
            "block": [block_id],
            "postings": [postings[np.repeat(doc_counts > 1, doc_counts)].tobytes()],
            "documents": to_list_array(documents, [0, len(documents)]),
        }


def _build_sorted_postings(texts: pa.Array, width: int) -> np.ndarray:
    words = WordBatch.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_idx = get_parent_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    hashes = words.fingerprints(
        starts, np.minimum(starts + width, words.bounds[doc_idx + 1])
    )
    postings = np.sort(
        (hashes >> _PLACE_BITS << _PLACE_BITS) | doc_idx.astype(np.uint64)
    )
    return postings[find_run_offsets(postings)[:-1]]


def _extract_doc_indices(postings: np.ndarray) -> np.ndarray:
    return (postings & (2**_PLACE_BITS - 1)).astype(np.int64)


def _filter_shared_postings(messages: pa.RecordBatch) -> Columns:
    """Return a bucket's postings of shared shingles, with their frequencies. Block records pass through unchanged."""
    if messages["bucket"][0].as_py() < 0:
        return dict(zip(messages.column_names, messages.columns))
    postings, offsets = from_binary_array(messages["postings"], np.uint64)
    sort_order = np.argsort(postings)
    sorted_postings = postings[sort_order]
    run_offsets = find_run_offsets(sorted_postings >> _PLACE_BITS)
    doc_counts = segment_sums(
        np.maximum(_extract_doc_indices(sorted_postings) - _COUNT_FLAG, 1), run_offsets
    )
    frequencies = np.empty(len(postings), np.uint16)
    frequencies[sort_order] = np.repeat(
        np.minimum(doc_counts, _MAX_FREQUENCY), np.diff(run_offsets)
    )
    shared_idx = np.flatnonzero(frequencies > 1)
    shared_counts = np.diff(np.searchsorted(shared_idx, offsets))
    shared_offsets = lengths_to_offsets(shared_counts[shared_counts > 0])
    return {
        "block": messages["block"].filter(shared_counts > 0),
        "postings": to_binary_array(postings[shared_idx], shared_offsets),
        "frequencies": to_binary_array(frequencies[shared_idx], shared_offsets),
    }


def _assemble_shared_shingles(messages: pa.RecordBatch) -> SharedShingles:
    is_block_record = messages["documents"].is_valid()
    block_record = messages.filter(is_block_record)
    bucket_results = messages.filter(pc.invert(is_block_record))
    documents = pa.RecordBatch.from_struct_array(block_record["documents"].flatten())
    row_ids = block_record["block"][0].as_py() + np.arange(documents.num_rows)

    shared_postings = from_binary_array(bucket_results["postings"], np.uint64)[0]
    sort_order = np.argsort(shared_postings)
    postings = np.concatenate(
        [
            shared_postings[_extract_doc_indices(shared_postings) < _COUNT_FLAG],
            from_binary_array(block_record["postings"], np.uint64)[0],
        ]
    )
    hashes = postings >> _PLACE_BITS
    doc_idx = _extract_doc_indices(postings)
    match_idx = sort_order[
        np.searchsorted(shared_postings[sort_order] >> _PLACE_BITS, hashes)
    ]
    frequencies = from_binary_array(bucket_results["frequencies"], np.uint16)[0][
        match_idx
    ]
    tokens = (frequencies.astype(np.int64) << _HASH_BITS) | hashes.astype(np.int64)
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=documents.num_rows))
    return SharedShingles(
        documents.append_column("row", pa.array(row_ids)),
        tokens[np.lexsort((tokens, doc_idx))],
        offsets,
    )

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinscore.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_sequences,
)
from kinscore.llm.queries import TOKENIZER_FILENAME
from kinscore.llm.tokens import ID_TYPE, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_frame, sort_rows
from tests.support import collect_sorted_rows


def check_sequence_lengths(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = []
    for _, chunks in groupby(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*chunks)
        *starts, total_length = accumulate(
            (length or 0 for length in lengths), initial=0
        )
        assert list(offsets) == starts and total_length <= capacity
        sequence_lengths.append(total_length)
    return sequence_lengths


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_linear_scan_reference(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 20]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    bins, _ = pack_best_fit(np.array(lengths, np.int64), 20)
    assert sorted(load for load in np.bincount(bins, lengths) if load) == sorted(
        bin_loads
    )


def test_merging_underfull_bins_reclaims_space_wasted_by_small_groups(spark):
    lengths = [
        *(random.Random(seed).randint(1, 30) for seed in range(400)),
        1_000,
        0,
        None,
    ]
    packed = pack_sequences(
        make_frame(spark, enumerate(lengths), "doc_id long, length long"),
        1_000,
        group_size=24,
        fan_in=4,
    )
    assert collect_sorted_rows(packed, "doc_id", "length") == list(enumerate(lengths))
    sequence_lengths = check_sequence_lengths(packed, 1_000)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 1_000 + 2


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark):
    path = get_tokenizer_path(TOKENIZER_FILENAME)
    capacity = 256
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a " * 255), (2, "a " * 256)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start:][:capacity]),
                    ids[start:][:capacity].tobytes(),
                )
            )
    packed = pack_sequences(
        chunk_documents(make_frame(spark, rows), path, 1, capacity), capacity
    )
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    assert [len(ids) // 4 for ids in sequences.values()] == check_sequence_lengths(
        packed, capacity
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_best_fit(np.array([3, 11]), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack_sequences(
                chunk_documents(
                    make_frame(spark, []), get_tokenizer_path(TOKENIZER_FILENAME), 1, 8
                ),
                8,
            )
        )
        == []
    )

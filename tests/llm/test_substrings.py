import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscore.llm.substrings import (
    SubstringDedupSpec,
    remove_duplicate_substrings,
    winnow,
)
from kinscore.llm.words import WordBatch
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_frame,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_sorted_rows


def brute_force_deduplicate(rows, min_words):
    tokenized_docs = [tokenize(text) for _, text in rows]
    windows = [
        [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(min_words)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), [
            (span[0], span[-1] + 1) for span in spans
        ], deduplicated_text


def test_removes_duplicate_passages_only_at_or_above_min_length(spark):
    passage = tokenize(generate_text(1, 90))
    texts = [
        *(
            f"{generate_text(seed, seed % 7)} {' '.join(passage[seed % 9 : 40 + seed])} end{seed}"
            for seed in range(10, 60)
        ),
        *(
            f"start{seed} {generate_text(length, length)} end{seed}"
            for length in (34, 35, 36)
            for seed in (1, 2)
        ),
        *(replace_random_words(generate_text(2, 200), seed, 4) for seed in range(6)),
        f"{generate_text(3, 40)} between {generate_text(3, 40)}",
        "x " * 36,
        "y " * 35,
        *(
            f"{generate_text(seed, 9)} {'z ' * 12_000} {generate_text(seed, 5)}"
            for seed in range(70, 74)
        ),
        "a b c " * 13,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    assert collect_sorted_rows(
        remove_duplicate_substrings(make_frame(spark, rows))
    ) == sort_rows(brute_force_deduplicate(rows, 35))


@pytest.mark.parametrize(
    "crowd", [1, 10_000], ids=["all grouped", "all extended in pairs"]
)
def test_grouped_and_pairwise_extension_match_brute_force_on_small_vocabulary(
    spark, crowd
):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 90))))
        for doc_id in range(100)
    ]
    spec = SubstringDedupSpec(min_words=9, anchor_words=4, crowd=crowd)
    assert collect_sorted_rows(
        remove_duplicate_substrings(make_frame(spark, rows), spec)
    ) == sort_rows(brute_force_deduplicate(rows, 9))


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=4),
    st.integers(1, 3),
    st.integers(0, 5),
)
def test_winnow_selects_one_anchor_per_window_at_same_offset_for_equal_windows(
    texts, anchor_words, max_offset
):
    spec = SubstringDedupSpec(anchor_words + max_offset, anchor_words)
    words = WordBatch.of(pa.array(texts))
    flat_words = [word for text in texts for word in tokenize(text)]
    offset_by_window = {}
    num_windows = 0
    for anchor_start, start, stop in zip(*winnow(words, spec)):
        for window_start in range(start, stop - spec.min_words + 1):
            offset = offset_by_window.setdefault(
                tuple(flat_words[window_start : window_start + spec.min_words]),
                anchor_start - window_start,
            )
            assert 0 <= offset == anchor_start - window_start <= max_offset
            num_windows += 1
    assert num_windows == sum(
        max(count - spec.min_words + 1, 0) for count in words.counts
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_duplicate_substrings(make_frame(spark, []))) == []

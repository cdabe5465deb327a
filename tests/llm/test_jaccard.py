import random
from itertools import combinations

import numpy as np
import pytest

from kinscore.llm.jaccard import (
    JaccardSpec,
    choose_prefix_scheme,
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_frame,
    find_connected_components,
    sort_rows,
    generate_text,
    smallest,
    tokenize,
)
from tests.support import collect_sorted_rows

SMALL_TILES = 3_000


def make_corpus():
    """Build a corpus with borderline near-duplicates, a chain, a shared passage, and pairs at and just below 0.8."""
    numbered_words = [f"w{index}" for index in range(400)]
    passage = generate_text(1, 80)
    texts = [
        *(
            replace_random_words(generate_text(2, 120), seed, seed % 5)
            for seed in range(60)
        ),
        *(
            replace_random_words(
                replace_random_words(generate_text(3, 150), seed % 4, 3),
                100 + seed,
                seed % 3,
            )
            for seed in range(40)
        ),
        *(
            " ".join(tokenize(generate_text(4, 400))[start : start + 100])
            for start in range(0, 200, 8)
        ),
        *(f"{passage} {generate_text(200 + seed, seed)}" for seed in range(40)),
        *(generate_text(300 + seed, 60) for seed in range(20)),
        *(
            " ".join(numbered_words[start:stop])
            for start, stop in [(0, 104), (0, 84), (200, 304), (200, 283)]
        ),
        "x " * 50,
        "X " * 7,
        "x x x x",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def shingles(text, width):
    words = [word.encode().lower() for word in tokenize(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if overlap and 100 * overlap >= threshold_percent * union:
            yield left, right, overlap / union


@pytest.mark.parametrize(
    "spec",
    [JaccardSpec(block_tokens=SMALL_TILES), JaccardSpec(width=2, threshold=0.55)],
    ids=["tiled", "loose"],
)
def test_components_match_brute_force(spark, spec):
    rows = make_corpus()
    shingle_sets = [shingles(text, spec.width) for _, text in rows]
    components = find_connected_components(
        range(len(rows)),
        (
            edge[:2]
            for edge in brute_force_similar_pairs(
                shingle_sets, round(100 * spec.threshold)
            )
        ),
    )
    component_ids = {
        row: smallest(rows[member][0] for member in component)
        for row, component in components.items()
    }
    actual = near_duplicates(make_frame(spark, rows), spec)
    assert collect_sorted_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(
        (doc_id, len(shingle_sets[row]), component_ids[row])
        for row, (doc_id, _) in enumerate(rows)
    )
    assert collect_sorted_rows(actual.filter("kept"), "doc_id") == sort_rows(
        (component_ids[row],) for row in component_ids if row == min(components[row])
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = [
        (doc_id, text) for doc_id, text in make_corpus() if doc_id not in (None, -9)
    ]
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    canonical_id_by_doc = {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    canonical_ids = sorted(set(canonical_id_by_doc.values()))
    edges, members = find_similar_pairs(
        make_frame(spark, rows), JaccardSpec(block_tokens=SMALL_TILES)
    )
    assert collect_sorted_rows(members) == sorted(canonical_id_by_doc.items())
    assert collect_sorted_rows(edges) == [
        (canonical_ids[a], canonical_ids[b], similarity)
        for a, b, similarity in brute_force_similar_pairs(
            [shingle_sets[doc_id] for doc_id in canonical_ids], 80
        )
    ]


def test_prefix_extension_stops_before_frequent_shingle():
    frequencies = np.concatenate(
        [[2] * num_rare + [30_000] * (100 - num_rare) for num_rare in (21, 24, 100)]
    )
    required_matches, prefix_lengths = choose_prefix_scheme(
        frequencies, np.array([0, 100, 200, 300]), np.array([100] * 3), JaccardSpec()
    )
    assert required_matches[:2].tolist() == [1, 4] and required_matches[2] > 4
    assert (prefix_lengths == 20 + required_matches).all()


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_frame(spark, []))) == []

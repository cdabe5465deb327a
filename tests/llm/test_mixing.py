import random
from collections import Counter

import pytest

from kinscore.llm.mixing import round_robin_weights, mix_sources, weights_by_source
from tests.llm.corpora import make_frame, sort_rows, tokenize
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["Z"] * 5 + ["a"] * 300 + ["b"] * 100 + ["é"] * 40 + [None] * 120
MAX_WORDS = 30
ROWS = [
    *(
        (doc_id, "w " * random.Random(doc_id).randint(1, MAX_WORDS), source)
        for doc_id, source in enumerate(SOURCES)
    ),
    (1, "a repeated row", "Z"),
    (1, "a repeated row", "Z"),
    (1, "a repeated row", "é"),
    (None, "no id", "Z"),
    (-1, None, "Z"),
    (-2, " ", "ü"),
]


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    return sizes


def reference_budget_allocation(sizes, weights, budget):
    """Allocate the budget by weight, repeatedly capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * budget_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                **capped,
                **{source: weights[source] * budget_per_weight for source in uncapped},
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_frame(spark, ROWS, SCHEMA), round_robin_weights([5, 2, 1]))


@pytest.fixture(scope="module")
def targets():
    sizes = source_sizes(ROWS)
    return reference_budget_allocation(
        sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, "ü": 2, None: 1}, sizes.total()
    )


def test_mix_meets_capped_and_redistributed_targets(mix, targets):
    sizes = source_sizes(ROWS)
    actual = mix.documents.toPandas()
    assert collect_sorted_rows(
        mix.documents, "doc_id", "size", "source_size"
    ) == sort_rows(
        (doc_id, len(tokenize(text)), sizes[source]) for doc_id, text, source in ROWS
    )
    assert targets["Z"] == 3 * sizes["Z"] and targets["é"] == 3 * sizes["é"]
    assert sizes.total() - MAX_WORDS < actual.taken.sum() <= sizes.total()
    for source, target in targets.items():
        source_docs = actual[actual.source_size == sizes[source]]
        assert source_docs.target.tolist() == pytest.approx([target] * len(source_docs))
        assert abs(source_docs.taken.sum() - target) <= MAX_WORDS
        assert (
            source_docs.taken == source_docs.copies * source_docs["size"]
        ).all() and source_docs.copies.max() <= 3
        assert source_docs[source_docs["size"] > 0].copies.nunique() <= 2


def test_every_schedule_prefix_is_contiguous_and_proportional(mix, targets):
    scheduled = Counter()
    budget = sum(targets.values())
    for start, source, size in collect_sorted_rows(
        mix.schedule, "start", "source", "size"
    ):
        assert start == scheduled.total()
        scheduled[source] += size
        assert all(
            abs(scheduled[name] - scheduled.total() * targets[name] / budget)
            <= 2 * MAX_WORDS
            for name in targets
        )


def test_mixed_corpus_matches_schedule_regardless_of_partitioning(spark, mix):
    docs = make_frame(spark, ROWS[::-1], SCHEMA).repartition(3)
    mixed = mix_sources(docs, round_robin_weights([5, 2, 1])).apply_to(docs)
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed, "doc_id", "source") == collect_sorted_rows(
        mix.schedule, "doc_id", "source"
    )


def test_oversized_budget_caps_weighted_sources_at_three_copies(spark):
    rows = [(1, "w " * 100_000, "a"), (2, "w w", "b"), (3, "w", None)]
    mix = mix_sources(
        make_frame(spark, rows, SCHEMA),
        weights_by_source({"a": 1, "b": 0.5}),
        budget_share=10,
    )
    assert collect_sorted_rows(mix.documents, "doc_id", "target", "copies") == [
        (1, 300_000, 3),
        (2, 6, 3),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_frame(spark, [], SCHEMA)
    assert (
        collect_sorted_rows(mix_sources(docs, round_robin_weights([1])).apply_to(docs))
        == []
    )

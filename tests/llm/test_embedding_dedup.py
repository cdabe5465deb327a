from itertools import product

import numpy as np
import pytest

from kinscore.llm.cap_filters import ProductCode
from kinscore.llm.embedding_dedup import CosineSpec, near_duplicate_vectors
from tests.llm.corpora import make_frame, find_connected_components, sort_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(vectors, cosines, rng):
    """Return unit vectors in random directions with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_above_cap_height():
    code = ProductCode(dimensions=24, size=270_000, filters=8, seed=1)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(30, 24)))
    directions = (
        np.array([np.concatenate(codewords) for codewords in product(*code.books)])
        @ code.rotation
    )
    rows, filters = code.decode(vectors)
    for row, scores in enumerate(vectors @ directions.T):
        expected = np.flatnonzero(scores >= min(code.height, np.sort(scores)[-8]))
        assert sorted(filters[rows == row]) == expected.tolist()
    assert len(code.books) == 3 and len(rows) > 8 * len(vectors)


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(3, 1_000), (64, 10_000), (64, 10**10), (768, 10**7)]
)
def test_filter_recall_at_threshold_is_at_least_90_percent(dimensions, vectors):
    rng, spec = np.random.default_rng(0), CosineSpec()
    code = ProductCode(
        dimensions, vectors * spec.directions_per_vector, spec.filters, spec.seed
    )
    originals = l2_normalize(rng.normal(size=(500, dimensions)))
    filter_hits = [
        set(zip(*code.decode(side)))
        for side in (originals, rotate_to_cosines(originals, spec.threshold, rng))
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 0.9 * len(
        originals
    )


def test_edges_and_components_approximate_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(200, 64)))
    dense_cluster = rotate_to_cosines(
        np.repeat(centres[:1], 300, axis=0), rng.uniform(0.98, 1, (300, 1)), rng
    )
    neighbours = rotate_to_cosines(centres, rng.uniform(0.97, 1, (200, 1)), rng)
    vectors = np.concatenate(
        [centres, dense_cluster, neighbours, dense_cluster[:40], 3 * centres[:10]]
    ).astype(np.float32)
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    df = make_frame(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = (
        near_duplicate_vectors(df, ["label"], CosineSpec(block_vectors=50))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        actual.n_links <= adjacency.sum(axis=1)
    ).all() and actual.n_links.sum() >= 0.99 * adjacency.sum()
    assert all(
        component_id in components[vec_id]
        for vec_id, component_id in zip(actual.vec_id, actual.component_id)
    )
    assert (
        np.mean(
            actual.component_id == [min(component) for component in components.values()]
        )
        >= 0.99
    )
    assert actual.kept.equals(actual.vec_id == actual.component_id)


def test_edge_case_vectors_are_matched_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    cases = [
        *(
            (100 + index, vector, 1, 0, 100 + index)
            for index, vector in enumerate(invalid_vectors * 2)
        ),
        (1, [1.0, 0.0], 1, 4, 1),
        (2, [3e38, 1e37], 1, 4, 1),
        (3, [1e-40, 0.0], 1, 4, 1),
        (3, [1e-40, 0.0], 1, 4, 1),
        (None, [1.0, 0.0], 1, 4, 1),
        (4, [1.0, 0.0], 2, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0, 0.0, 0.0], 1, 0, 7),
        (8, [-1.0, 0.0], 1, 0, 8),
    ]
    actual = near_duplicate_vectors(
        make_frame(spark, [case[:3] for case in cases], SCHEMA), ["label"]
    )
    assert collect_sorted_rows(actual) == sort_rows(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, _, n_links, component_id in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(near_duplicate_vectors(make_frame(spark, [], SCHEMA))) == []
    )

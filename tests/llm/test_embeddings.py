"""Test embedding similarity search against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shopledger.llm.embeddings import find_similar_embeddings
from tests.comparing import assert_same_rows
from tests.llm.corpora import find_connected_components, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows):
    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    unit_vectors = {
        vec_id: np.divide(vector, math.hypot(*vector))
        for vec_id, vector in rows
        if is_valid(vec_id, vector)
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in permutations(unit_vectors.items(), 2)
        if len(x) == len(y) and x @ y >= 0.9
    ]
    component_ids = find_connected_components(edges)
    degrees = Counter(a for a, _ in edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, _ in rows
    ]


def vectors():
    """Generate an anisotropic point cloud, a cluster straddling the threshold, duplicates, a ring and edge cases."""
    rng = np.random.default_rng(10)
    centroid = rng.normal(size=24)
    angles = np.arange(0, 5, 0.4)
    point_cloud = rng.normal(size=(450, 24)) * np.r_[5, np.ones(23)]
    cluster = centroid + rng.normal(size=(150, 24)) * rng.uniform(0.1, 0.6, (150, 1))
    ring = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    boundary_angles = 0, math.acos(0.9 + 1e-9), -math.acos(0.9 - 1e-9)
    near_threshold = [
        [math.cos(angle), math.sin(angle), 0.0] for angle in boundary_angles
    ]
    embeddings = [
        *point_cloud.tolist(),
        *cluster.tolist(),
        *[centroid.tolist()] * 60,
        *ring.tolist(),
        *near_threshold,
    ]
    embeddings += [(centroid * scale).tolist() for scale in (1e200, 1e-200, -1, 0)]
    embeddings += [
        None,
        [],
        *(
            [invalid, *centroid[1:]]
            for invalid in (None, math.nan, math.inf, -math.inf)
            for _ in range(2)
        ),
    ]
    rows = list(zip((rng.permutation(len(embeddings)) - 20).tolist(), embeddings))
    return [*rows, *rows[448:452], (None, centroid.tolist())]


@pytest.mark.parametrize("block_size, as_if_huge", [(8192, False), (60, True)])
def test_similar_embeddings_match_brute_force(
    block_size, as_if_huge, session, with_other_cases
):
    def check(block_size, as_if_huge):
        result = find_similar_embeddings(
            table(session(as_if_huge), vectors(), VECTOR_SCHEMA), block_size=block_size
        )
        assert_same_rows(result.collect(), brute_force(vectors()))

    with_other_cases(check)


def test_vectors_with_same_id_share_a_component(session):
    rows = [(1, [1.0, 0.0]), (5, [2.0, 0.0]), (5, [0.0, 1.0]), (3, [0.0, 1.0])]
    result = find_similar_embeddings(table(session(), rows, VECTOR_SCHEMA))
    assert_same_rows(
        result.collect(),
        [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 1, False), (3, 1, 1, False)],
    )

"""Test embedding deduplication with binary codes against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm.embedding_dedup import (
    Quantiser,
    SearchSettings,
    _LshSearch,
    group_vectors,
)
from tests.llm.corpus import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import values


def generate_test_vectors():
    """Generate isolated vectors, a near-threshold cluster, exact duplicates (a third of rows) and a chain on an arc."""
    rng = np.random.default_rng(0)
    isolated = rng.standard_normal((200, 48))
    cluster = isolated[0] + 0.23 * rng.standard_normal((120, 48))
    arc = [
        math.cos(angle) * isolated[1] + math.sin(angle) * isolated[2]
        for angle in np.arange(0.2, 3, 0.2)
    ]
    return rng.permutation(
        np.vstack(
            [isolated, cluster, arc, np.tile(cluster[0], (170, 1)), 3 * isolated[3]]
        )
    ).astype("f4")


@pytest.mark.parametrize(
    "layout", [{}, {"bucket_rows": 32, "slice_rows": 40}], ids=["whole", "tiled"]
)
def test_edge_counts_and_components_match_brute_force(spark, layout):
    vectors = generate_test_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = with_conflicting_columns(
        embeddings(spark, list(enumerate(vectors.tolist())))
    )
    result_df = group_vectors(
        embeddings_df, 0.95, SearchSettings(miss_chance=1e-7, **layout)
    )
    assert values(result_df, "*") == [
        (i, adjacency[i].sum(), min_id, min_id == i) for i, min_id in components.items()
    ]


def test_quantised_similarity_estimates_are_unbiased():
    rng = np.random.default_rng(1)
    first = np.eye(16)[:1]
    second = np.array([[0.6, 0.8] + [0] * 14])

    def quantise_and_decode(unit_vector):
        quantiser = Quantiser(16, rng)
        codes, factors = quantiser.encode(unit_vector)
        return quantiser.decode(codes, factors[:, 0])[0]

    assert np.mean(
        [quantise_and_decode(first) @ quantise_and_decode(second) for _ in range(500)]
    ) == pytest.approx(0.6, abs=0.015)


def test_similarity_bounds_prune_nearly_all_unrelated_pairs():
    search = _LshSearch(500, 64, 0.95, SearchSettings())
    vectors = np.random.default_rng(2).standard_normal((500, 64))
    tile = dict.fromkeys(("slice", "left_slice", "right_slice"), [0] * 500)
    encoded_batches = search.encode(
        [pa.record_batch({**tile, "node": range(500), "vector": vectors.tolist()})]
    )
    left, _ = search.doubtful_pairs(pa.Table.from_batches(encoded_batches))
    assert len(left) < 0.001 * math.comb(500, 2)


def test_handles_edge_case_vectors(spark, either_plan):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 0.0]),
        (21, [1e-40]),
        (22, [3e38, 1.0, 1.0]),
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    result_df = group_vectors(
        embeddings(
            spark, [*enumerate(invalid_vectors), *similar_rows, (None, [1.0, 0.0])]
        )
    )
    assert values(result_df, "*") == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(12)),
        *((i, 2, 20, i == 20) for i in (20, 21, 22)),
        *[(23, 1, 23, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert group_vectors(embeddings(spark, [])).count() == 0

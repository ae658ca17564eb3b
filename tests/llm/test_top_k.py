"""Tests that the top-k threshold algorithm matches a full scan and terminates early when possible."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from barwright.llm.top_k import SortedLists, find_top_k
from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.rows import values


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        i: [math.floor(256 * float(np.float32(x))) for x in vector]
        for i, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip_longest(quantized[query_id], v, fillvalue=0))
            for i, v in quantized.items()
        }
        top_ids = sorted(
            (i for i in quantized if i != query_id), key=lambda i: (-scores[i], i)
        )[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [1.0, 0.004], ids=["distinct", "tied"])
def test_blockwise_search_matches_brute_force(spark, spread):
    rows = list(
        enumerate(
            (np.random.default_rng(0).standard_normal((300, 5)) * spread).tolist()
        )
    )
    vectors = with_conflicting_columns(embeddings(spark, rows))
    actual = find_top_k(vectors, vectors.filter("vec_id % 2 = 0"), 5, block_rows=64)
    assert values(actual, "*") == brute_force_top_k(rows, range(0, 300, 2), 5)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [0.5, -0.25]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.5]),
        (5, [0.5, -0.25]),
        (6, [1e13, 0.01, 3.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = embeddings(spark, [*valid_rows, *invalid_rows, valid_rows[0]])
    assert values(find_top_k(vectors, vectors, 9), "*") == brute_force_top_k(
        valid_rows, range(1, 7), 9
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors = embeddings(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assert values(
        find_top_k(vectors, vectors.filter("vec_id = 1"), 2), "vec_id", "score"
    ) == [(2, 2**63 - 2), (3, 2 - 2**63)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert [
        find_top_k(*inputs, 5).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
            (empty_df, empty_df),
        )
    ] == [0] * 4


def test_search_terminates_early_with_exact_results():
    vectors = np.floor(np.random.default_rng(1).standard_normal((4000, 3)) * 256)
    index = SortedLists(np.arange(4000), vectors)
    for query in (vectors[0], np.zeros(3)):
        scores, rows, n_scored = index.search(np.array([-1]), query[None], 5)
        assert (
            rows[0].tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
        assert scores[0].tolist() == (vectors[rows[0]] @ query).tolist()
        assert n_scored[0] < 1000


def test_repeated_id_is_deduplicated_to_its_smallest_vector(spark):
    distinct_rows = [(1, [0.5, 1.0]), (2, [1.0, 0.0]), (3, [0.0, -1.0])]
    vectors = embeddings(
        spark, [*[(1, [0.5, 2.0 + i]) for i in range(500)], *distinct_rows]
    )
    assert values(
        find_top_k(vectors, vectors, 2, block_rows=128), "*"
    ) == brute_force_top_k(distinct_rows, [1, 2, 3], 2)

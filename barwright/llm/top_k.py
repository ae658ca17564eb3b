"""Exact top-k inner product search using the threshold algorithm.

Candidates are partitioned into blocks, each indexed as one sorted list per dimension. A query scans each list
from its highest-scoring end and scores every row it encounters. The inner product of the query and the last values
read is an upper bound for all unseen rows, so the query stops once that bound can't beat its kth result.
See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001.

Early termination depends on the data: a query stops quickly if a few dimensions or high-norm vectors dominate,
but scans nearly all rows if directions are uniformly distributed over many dimensions.
"""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from barwright.llm.vectors import is_finite, to_matrix
from barwright.scale.hot_keys import task_count

_MAX_SCORE = 2**63 - 2
_NO_SCORE = -_MAX_SCORE - 1
_EXACT_DOUBLE_LIMIT = 2.0**52
_QUERIES_PER_SCAN = 256
_TILE_KEY = ("candidate_block", "query_block")


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued vectors, using ints for the rare ones beyond double precision."""
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    )
    is_exact = norm_products < _EXACT_DOUBLE_LIMIT
    scores = np.where(is_exact, queries @ vectors.T, 0).astype(np.int64)
    for query, row in np.argwhere(~is_exact):
        score = sum(map(mul, map(int, queries[query]), map(int, vectors[row])))
        scores[query, row] = max(-_MAX_SCORE, min(score, _MAX_SCORE))
    return scores


def _select_top_scores(
    scores: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores in descending order with their rows, breaking ties by lower row index."""
    query, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    order = np.lexsort((rows[query, column], -scores[query, column], query))
    top_indices = column[order][
        np.searchsorted(query, np.arange(len(scores)))[:, None] + np.arange(k)
    ]
    return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
        rows, top_indices, 1
    )


class SortedLists:
    """An index over a block of candidates ordered by id, with one sorted list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, 0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top k scores, their row indices, and the number of rows scored.

        All queries share one scan, whose depth doubles at each step. Each query terminates independently.
        """
        n_rows = len(self.ids)
        scores = np.full((len(queries), k), _NO_SCORE)
        rows = np.full((len(queries), k), n_rows)
        n_scored = np.zeros(len(queries), np.int64)
        seen = np.zeros(n_rows, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            prev_depth = depth
            depth = min(n_rows, 2 * depth + 1)
            scanned_rows = self._sorted_access(queries[active], prev_depth, depth)
            new_rows = scanned_rows[~seen[scanned_rows]]
            seen[new_rows] = True
            n_scored[active] += len(new_rows)

            new_scores = _compute_inner_products(
                queries[active], self.vectors[new_rows]
            )
            new_scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            candidate_rows = np.hstack(
                [rows[active], np.broadcast_to(new_rows, new_scores.shape)]
            )
            scores[active], rows[active] = _select_top_scores(
                np.hstack([scores[active], new_scores]), candidate_rows, k
            )

            # An unseen row that ties the kth score still ranks higher if its id is smaller.
            threshold = self._bound(queries[active], depth) + (
                rows[active, -1] > seen.argmin()
            )
            active = active[~(scores[active, -1] >= threshold)]
        return scores, rows, n_scored

    def _sorted_access(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the rows at depths `start` to `end` from the list ends the queries use. Ids act as an extra list."""
        highest = self.rows[::-1][start:end, (queries > 0).any(axis=0)]
        lowest = self.rows[start:end, (queries < 0).any(axis=0)]
        return np.unique(
            np.concatenate([highest.ravel(), lowest.ravel(), np.arange(start, end)])
        )

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return a score upper bound for rows beyond `depth` in every list, with a rounding margin for large values."""
        terms = queries * np.where(
            queries > 0, self.values[-depth], self.values[depth - 1]
        )
        return np.maximum(
            np.floor(terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)),
            _NO_SCORE / 2,
        )


def _to_sorted_arrays(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors, with components rounded down."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), np.floor(to_matrix(table["vector"], n_dims))


def _search_tile(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not (len(candidates) and len(queries)):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    n_dims = max(
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (candidates, queries)
    )
    index = SortedLists(*_to_sorted_arrays(candidates, n_dims))
    query_ids, vectors = _to_sorted_arrays(queries, n_dims)
    results = []
    for batch in np.array_split(
        np.arange(len(query_ids)), math.ceil(len(query_ids) / _QUERIES_PER_SCAN)
    ):
        scores, rows, _ = index.search(query_ids[batch], vectors[batch], k)
        hits = np.nonzero(scores != _NO_SCORE)
        hit_ids = {
            "query_id": query_ids[batch][hits[0]],
            "vec_id": index.ids[rows[hits]],
        }
        results.append(pa.table({**hit_ids, "score": scores[hits]}))
    return pa.concat_tables(results)


def _replicate_to_tiles(
    vectors: DataFrame, scale: float, hashed_side: str, n_blocks: dict[str, int]
) -> GroupedData:
    """Hash one valid vector per id to a block of `hashed_side` and replicate it to every block of the other side."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    df = vectors.select(col("vec_id").cast("long").alias("id"), scaled.alias("vector"))
    df = df.filter(col("id").isNotNull() & is_finite(col("vector")))
    # Deduplicate first, since rows with the same id would all hash to one block.
    df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    for side, n in n_blocks.items():
        hashed_block = pmod(xxhash64("id"), lit(n)).cast("int")
        all_blocks = explode(sequence(lit(0), lit(n - 1)))
        df = df.withColumn(side, hashed_block if side == hashed_side else all_blocks)
    # Tiles are small but expensive to search, so their partitions must not be coalesced by size.
    return df.repartition(task_count(vectors.sparkSession), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )


def find_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256,
    block_rows: int = 8192
) -> DataFrame:
    """Return each query's top k candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Each component x is quantised to floor(scale * x), so scores are exact; those beyond 64 bits saturate.
    Ties go to the smaller `vec_id`, and a query never matches its own id. A query with fewer than k candidates
    returns all of them, or no rows if it has none. Rows with a null id, a null vector or a null or non-finite
    component are ignored. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.

    Each task searches about `block_rows` candidates for about as many queries, and emits k rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_counts = zip(_TILE_KEY, (candidates.count(), queries.count()), strict=True)
    n_blocks = {
        side: max(1, math.ceil(n_rows / block_rows)) for side, n_rows in row_counts
    }
    tiles = _replicate_to_tiles(candidates, scale, _TILE_KEY[0], n_blocks).cogroup(
        _replicate_to_tiles(queries, scale, _TILE_KEY[1], n_blocks)
    )
    schema = "query_id long, vec_id long, score long"
    tile_results = tiles.applyInArrow(
        lambda tile_candidates, tile_queries: _search_tile(
            tile_candidates, tile_queries, k
        ),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)

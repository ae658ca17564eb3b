"""Cluster near-duplicate embeddings, pruning pairs with binary codes before verifying candidates on the full vectors.

A code holds the sign bits of a randomly rotated unit vector. Applying the inverse rotation and a stored scale factor
reconstructs the vector plus an orthogonal error with a uniformly random direction; the error's norm is also stored.
Each vector has two codes under independent rotations, so the dot product of one vector's first code and another's
second is an unbiased estimate of their cosine similarity, with a known confidence bound.
See Gao and Long, "RaBitQ: Quantizing high-dimensional vectors with a theoretical error bound", SIGMOD 2024.

Identical vectors are deduplicated first. The rest are compared only if they share a random-hyperplane LSH band. The
width and number of bands grow with the table, which keeps buckets small and the false negative rate constant. Oversized
buckets are split into tiles, and each tile emits link counts and a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barwright.llm.groups import with_component_ids
from barwright.llm.texts import salt_columns
from barwright.llm.vectors import is_finite, to_lists, to_matrix
from barwright.scale.components import compute_component_labels
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize

_TILE_KEY = ["bucket", "left_slice", "right_slice"]
_TILE_NODE_COLUMNS = [*_TILE_KEY, "slice", "node"]
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_MIN_CODE_BITS = 128
_PAIR_BATCH_SIZE = 8192
_ROUNDING_TOLERANCE = 1e-4


def _lists_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squared norm in double range without changing any cosine."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class Quantiser:
    """Quantise unit vectors to binary codes using a fixed random rotation."""

    def __init__(self, width: int, rng: np.random.Generator):
        n_bits = max(_MIN_CODE_BITS, 64 * math.ceil(width / 64))
        q, r = np.linalg.qr(rng.standard_normal((n_bits, width)))
        self.rotation = (q * np.sign(np.diag(r))).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes packed as 64-bit words, and each vector's correction factors: scale and error norm."""
        rotated = unit_vectors @ self.rotation.T
        codes = np.packbits(rotated > 0, axis=1).view(np.int64)
        scales = (1 / np.abs(rotated).sum(axis=1)).astype(np.float32)
        errors = np.linalg.norm(self.decode(codes, scales) - unit_vectors, axis=1)
        return codes, np.column_stack([scales, errors]).astype(np.float32)

    def decode(self, codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Reconstruct unbiased estimates of the unit vectors from their codes."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        return signs @ self.rotation * scales[:, None]


@dataclass(frozen=True)
class SearchSettings:
    """Recall and partitioning settings for the similarity search.

    `miss_chance` is the probability that a pair at the threshold shares no band; it is far lower for more similar
    pairs. A pair's similarity may be underestimated by `confidence` standard deviations before it is pruned. Buckets
    average at most `bucket_rows` vectors, and those larger than `slice_rows` are split into slices of that size.
    """

    miss_chance: float = 1e-4
    confidence: float = 4.0
    bucket_rows: int = 512
    slice_rows: int = 1024
    seed: int = 0


class _LshSearch:
    """The random rotations and LSH hyperplanes for one table, and the executor-side search steps that use them."""

    def __init__(
        self, n_vectors: int, width: int, threshold: float, settings: SearchSettings
    ):
        rng = np.random.default_rng(settings.seed)
        self.width, self.threshold = width, threshold
        self.quantisers = {
            "left": Quantiser(width, rng),
            "right": Quantiser(width, rng),
        }
        self.deviation = min(1.0, settings.confidence / math.sqrt(max(1, width - 1)))
        self.band_bits = math.ceil(math.log2(max(2, n_vectors / settings.bucket_rows)))
        collision_prob = min(
            0.99, (1 - math.acos(threshold) / math.pi) ** self.band_bits
        )
        n_bands = math.ceil(
            math.log(settings.miss_chance) / math.log1p(-collision_prob)
        )
        self.planes = rng.standard_normal((n_bands, width, self.band_bits))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the binary codes, correction factors and per-band LSH buckets of each `vector`."""
        for batch in batches:
            vectors = _rescale_vectors(to_matrix(batch["vector"], self.width))
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for side, quantiser in self.quantisers.items():
                codes, factors = map(to_lists, quantiser.encode(unit_vectors))
                batch = batch.append_column(f"{side}_code", codes).append_column(
                    f"{side}_factors", factors
                )
            keys = (unit_vectors @ self.planes > 0) @ (1 << np.arange(self.band_bits))
            yield batch.append_column(
                "buckets", to_lists(keys.T + (np.arange(len(keys)) << self.band_bits))
            )

    def doubtful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs that may reach the threshold, based on their codes alone."""
        slices, sides = tile["slice"].to_numpy(), []
        for side, quantiser in self.quantisers.items():
            rows = np.flatnonzero(slices == tile[f"{side}_slice"][0].as_py())
            scales, errors = _lists_to_matrix(tile[f"{side}_factors"])[rows].T
            sides.append(
                (
                    rows,
                    quantiser.decode(
                        _lists_to_matrix(tile[f"{side}_code"])[rows], scales
                    ),
                    errors,
                )
            )
        (left, left_decoded, left_errors), (right, right_decoded, right_errors) = sides

        # A vector's error only acts on the other vector's orthogonal component, which is at most `sine` for a link.
        sine = math.sqrt(1 - self.threshold**2)
        bounds = self.deviation * (
            np.outer(left_errors + sine, right_errors + sine) - sine**2
        )
        left_idx, right_idx = np.nonzero(
            left_decoded @ right_decoded.T + bounds
            >= self.threshold - _ROUNDING_TOLERANCE
        )
        left = left[left_idx]
        right = right[right_idx]
        nodes = tile["node"].to_numpy()
        is_canonical = (slices[left] != slices[right]) | (nodes[left] < nodes[right])
        return left[is_canonical], right[is_canonical]

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the candidate rows of a tile, whose full vectors are needed for verification."""
        return tile.select(_TILE_NODE_COLUMNS).take(
            np.union1d(*self.doubtful_pairs(tile))
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each linked `node` with its root (`other`) and link count within this tile."""
        left, right = self.doubtful_pairs(tile)
        # Count each pair only in the first band where it collides.
        for earlier_buckets in _lists_to_matrix(tile["buckets"]).T[
            : tile["bucket"][0].as_py() >> self.band_bits
        ]:
            no_collision = earlier_buckets[left] != earlier_buckets[right]
            left = left[no_collision]
            right = right[no_collision]

        vectors = _rescale_vectors(to_matrix(tile["vector"], self.width))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        dot_products = np.zeros(len(left))
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            dot_products[chunk] = np.einsum(
                "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
            )
        is_link = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= self.threshold
        )
        left, right = left[is_link], right[is_link]

        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.bincount(
            np.r_[left, right], n_copies[np.r_[right, left]], len(tile)
        ).astype(np.int64)
        rows, roots = compute_component_labels(left, right)
        return pa.table(
            {"node": nodes[rows], "other": nodes[roots], "n_links": n_links[rows]}
        )


def _hash_vector() -> list[Column]:
    """Return a 128-bit hash of the `vector` column, used to join rows to nodes without shuffling the vectors."""
    return [xxhash64(lit(name), "vector").alias(name) for name in _DIGEST_COLUMNS]


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count: tiles are small but CPU-heavy, so must not be coalesced by size."""
    return df.repartition(task_count(df.sparkSession), *_TILE_KEY).groupBy(*_TILE_KEY)


def _replicate_to_tiles(encoded: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each node's codes to all its buckets, once per slice that its own slice must be compared with."""
    code_columns = ["left_code", "left_factors", "right_code", "right_factors"]
    entries = encoded.select("node", *code_columns, explode("buckets").alias("bucket"))
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("n_slices")
    )
    entries = lookup_join(
        entries,
        materialize(slice_counts.filter("n_slices > 1")),
        ["bucket"],
        "left",
        spread=["node"],
    )
    n_slices = coalesce("n_slices", lit(1))
    entries = entries.withColumn("slice", pmod(xxhash64("node"), n_slices))
    entries = entries.withColumn("meets", explode(sequence(lit(0), n_slices - 1)))
    slice_pair = [
        least("slice", "meets").alias("left_slice"),
        greatest("slice", "meets").alias("right_slice"),
    ]
    return entries.select("bucket", *slice_pair, "slice", "node", *code_columns)


def group_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`, and find connected components.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
    smallest id in its component) and `kept` (whether that is its own id). Pairs below the threshold are never linked.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite element, are kept and
    never linked. Shorter vectors are zero-padded. Duplicate rows are linked like any other identical vectors.
    Counting links among n distinct, mutually similar vectors takes n * n / 2 dot products, spread over many tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    df = vectors.select("vec_id", when(is_valid, vector).alias("vector"))
    n_vectors, width = df.agg(count("vector"), F.max(array_size("vector"))).first()
    search = _LshSearch(n_vectors, width or 1, threshold, settings)

    distinct = (
        df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
    )
    code_fields = [
        f"{side}_code array<long>, {side}_factors array<float>"
        for side in search.quantisers
    ]
    schema = ", ".join(
        [*map(" ".join, distinct.dtypes), *code_fields, "buckets array<long>"]
    )
    encoded = distinct.mapInArrow(search.encode, schema)
    encoded = materialize(
        encoded.select(
            "*", *_hash_vector(), monotonically_increasing_id().alias("node")
        )
    )

    tiles = _replicate_to_tiles(encoded, settings.slice_rows)
    candidates = _group_by_tile(tiles).applyInArrow(
        lambda tile: search.suspects(tile), tiles.select(*_TILE_NODE_COLUMNS).schema
    )
    with_vectors = candidates.join(encoded.drop("first_id", *_DIGEST_COLUMNS), "node")
    links = _group_by_tile(with_vectors).applyInArrow(
        lambda tile: search.links(tile), "node long, other long, n_links long"
    )
    links = materialize(links)

    nodes = with_component_ids(
        encoded.select("node", "first_id", "n_copies", *_DIGEST_COLUMNS), links
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    linked = materialize(
        nodes.select(*_DIGEST_COLUMNS, n_links.alias("n_links"), "component_id").filter(
            "n_links > 0"
        )
    )
    result = lookup_join(
        df.select("vec_id", *_hash_vector()),
        linked,
        _DIGEST_COLUMNS,
        "left",
        spread=salt_columns("vec_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )

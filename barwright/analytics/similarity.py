"""Find the most similar daily series across all exchanges by cosine similarity of returns.

The search uses an inverted file (IVF) index. Spherical k-means clusters n series into about sqrt(n) cells, and each
series is compared only with the members of its nearest cells. The number of cells to probe depends on the data, so
it is calibrated by running an exhaustive search on a fixed-size sample.
Centroids and series are both DataFrames and are compared in fixed-size tiles, so neither has to fit on a single
machine. The search is approximate, but every reported similarity is exact.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barwright.analytics.vectors import (
    select_top_peers,
    get_common_days,
    to_dense_matrix,
    rank_top_candidates,
    build_return_vectors,
)
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_LOGGER = logging.getLogger(__name__)

_VECTOR_COLUMNS = ["series_id", "days", "returns"]
_CANDIDATE_SCHEMA = "series_id long, peer_id long, score double, cell long"


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the similarity search.

    `target` is the desired fraction of returned peers that score within `slack` of a series' true k-th best
    peer, measured on a sample of `audited` series.
    """

    target: float = 0.96
    slack: float = 0.02
    audited: int = 512
    tile_size: int = 1024
    training_steps: int = 2


DEFAULT_SEARCH = SearchSettings()


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    sampled_ids = (
        vectors.select("series_id")
        .orderBy(xxhash64("series_id", lit(seed)))
        .limit(sample_size)
    )
    return materialize(vectors.join(sampled_ids, "series_id", "left_semi"))


def _limit_duplicate_vectors(vectors: DataFrame, n_peers: int) -> DataFrame:
    """Keep the `n_peers + 1` lowest ids per distinct vector. Ties go to the lower id, so the rest can't be peers."""
    window = Window.partitionBy(
        xxhash64("days", "returns"), F.hash("days", "returns")
    ).orderBy("series_id")
    return (
        vectors.withColumn("_copy", row_number().over(window))
        .where(col("_copy") <= n_peers + 1)
        .drop("_copy")
    )


def _with_nearest_cells(
    vectors: DataFrame, centroids: DataFrame, n_nearest: int, tile_size: int
) -> DataFrame:
    """Add `cells`, the ids of the `n_nearest` nearest centroids, nearest first."""
    single_cell_dfs = [
        df.withColumn("cells", array(lit(0).cast("long")))
        for df in (vectors, centroids)
    ]
    nearest = rank_top_candidates(
        _search_cells(*single_cell_dfs, n_nearest, tile_size, skip_own=False), n_nearest
    )
    cells = sort_array(collect_list(struct("place", "peer_id")))["peer_id"].alias(
        "cells"
    )
    return materialize(
        vectors.join(nearest.groupBy("series_id").agg(cells), "series_id")
    )


def _train_centroids(
    vectors: DataFrame, n_cells: int, settings: SearchSettings
) -> DataFrame:
    """Train unit-length centroids with spherical k-means. Each keeps the id of the series that initialised it."""
    centroids = _sample_vectors(vectors, n_cells, seed=0)
    for _ in range(settings.training_steps):
        assignments = _with_nearest_cells(vectors, centroids, 1, settings.tile_size)
        entries = assignments.select(
            get("cells", 0).alias("series_id"), inline(arrays_zip("days", "returns"))
        )
        totals = entries.groupBy("series_id", "days").agg(
            F.sum("returns").alias("total")
        )
        by_day = sort_array(collect_list(struct("days", "total")))
        norm = sqrt(F.sum(col("total") ** 2)).alias("length")
        sums = totals.groupBy("series_id").agg(
            by_day["days"].alias("days"), by_day["total"].alias("returns"), norm
        )
        centroids = materialize(_normalise_vectors(sums))
    return centroids


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    normalised = transform(
        "returns", lambda value: coalesce(try_divide(value, "length"), value)
    )
    return vectors.withColumn("returns", normalised).select(*_VECTOR_COLUMNS)


def _search_cells(
    queries: DataFrame,
    members: DataFrame,
    n_peers: int,
    tile_size: int,
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's top peers per tile, among the members whose first cell is in the query's `cells`."""
    rows = members.select(
        *_VECTOR_COLUMNS, get("cells", 0).alias("cell"), lit(False).alias("seeks")
    ).union(queries.select(*_VECTOR_COLUMNS, explode("cells"), lit(True)))
    is_query = col("seeks")
    tile_counts = rows.groupBy("cell").agg(
        ceil(count_if(is_query) / tile_size).alias("n_seeking"),
        ceil(count_if(~is_query) / tile_size).alias("n_held"),
    )
    with_counts = lookup_join(
        rows,
        tile_counts.where("n_seeking > 0 AND n_held > 0"),
        ["cell"],
        spread=["series_id"],
    )
    own_tile = pmod(
        xxhash64("series_id"), when(is_query, col("n_seeking")).otherwise(col("n_held"))
    )
    other_tiles = sequence(
        lit(0), when(is_query, col("n_held")).otherwise(col("n_seeking")) - 1
    )
    tiled = with_counts.withColumn("other", explode(other_tiles)).withColumn(
        "tiles",
        when(is_query, array(own_tile, "other")).otherwise(array("other", own_tile)),
    )

    def score_tile_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["seeks"]]
        right = pdf[~pdf["seeks"]].sort_values("series_id")
        if left.empty or right.empty:
            return pd.DataFrame()
        days = get_common_days(left, right)
        similarities = to_dense_matrix(left, days) @ to_dense_matrix(right, days).T
        # Round so that duplicate series tie exactly, regardless of their position in the matrix.
        top_peers = select_top_peers(
            similarities.round(13),
            left["series_id"],
            right["series_id"],
            n_peers,
            skip_own,
        )
        return top_peers.assign(cell=pdf["cell"].iloc[0])

    repartitioned = tiled.select(*rows.columns, "tiles").repartition(
        task_count(rows.sparkSession), "cell", "tiles"
    )
    return repartitioned.groupBy("cell", "tiles").applyInPandas(
        score_tile_pair, _CANDIDATE_SCHEMA
    )


def _estimate_probe_count(
    sample: DataFrame, members: DataFrame, n_peers: int, settings: SearchSettings
) -> int:
    """Estimate the probes needed to meet the recall target on `sample` and give every series `n_peers` candidates."""
    per_cell = materialize(
        rank_top_candidates(
            _search_cells(sample, members, n_peers, settings.tile_size), n_peers, "cell"
        )
    )

    thresholds = (
        rank_top_candidates(per_cell, n_peers)
        .groupBy("series_id")
        .agg((F.min("score") - settings.slack).alias("needed"))
    )
    qualifying = (
        per_cell.join(thresholds, "series_id")
        .where("score >= needed")
        .join(sample, "series_id")
    )
    earliest_hits = rank_top_candidates(
        qualifying.withColumn("score", -array_position("cells", col("cell"))), n_peers
    )
    probes_for_recall = earliest_hits.agg(
        ceil(percentile(-col("score"), settings.target))
    ).first()[0]

    smallest_cell_sizes = (
        members.groupBy("cells")
        .count()
        .select("count")
        .orderBy("count")
        .take(n_peers + 1)
    )
    return max(
        probes_for_recall or 1,
        int(np.searchsorted(np.cumsum(smallest_cell_sizes), n_peers + 1)) + 1,
    )


def find_similar_series(
    series: DataFrame,
    bars: DataFrame,
    n_peers: int = 5,
    min_days: int = 30,
    settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Return the `n_peers` nearest neighbours of each daily series with at least `min_days` returns, not all zero."""
    norm = sqrt(F.sum(col("log_return") ** 2)).alias("length")
    vectors = materialize(
        _normalise_vectors(
            build_return_vectors(series, bars, min_days, norm).where("length > 0")
        )
    )
    members = materialize(_limit_duplicate_vectors(vectors, n_peers))

    n_cells = math.ceil(math.sqrt(members.count()))
    centroids = _train_centroids(members, n_cells, settings)
    members = _with_nearest_cells(members, centroids, 1, settings.tile_size)
    centroids = centroids.join(
        members.select(get("cells", 0).alias("series_id")).distinct(),
        "series_id",
        "left_semi",
    )
    sample = _with_nearest_cells(
        _sample_vectors(vectors, settings.audited, seed=1),
        centroids,
        n_cells,
        settings.tile_size,
    )
    n_probes = _estimate_probe_count(sample, members, n_peers, settings)
    _LOGGER.info("Probing %d of %d cells", n_probes, n_cells)

    queries = _with_nearest_cells(vectors, centroids, n_probes, settings.tile_size)
    top_peers = rank_top_candidates(
        _search_cells(queries, members, n_peers, settings.tile_size), n_peers
    )
    return top_peers.select(
        "series_id", "place", "peer_id", col("score").alias("similarity")
    )

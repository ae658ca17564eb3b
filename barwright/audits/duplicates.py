"""Find groups of duplicate series that store the same instrument.

Two series are linked if they share enough identical bars. A history may have very many copies, so the
linked pairs are never enumerated:

1. Bars shared by exactly the same set of series are collapsed into one weighted *segment* (`stretch`).
2. Series with exactly the same segments form an *equivalence class*, represented by one of them (`node`).
3. The representatives are compared in tiles by matrix multiplication. For each series, a tile pair emits
   only its link count and one edge to a series in its group.
4. The connected components of those edges are the duplicate groups.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from barwright.scale.components import connected_components
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.workers import register_pickle_by_value
from barwright.schemas import PRICES

register_pickle_by_value(__name__)

_QUOTE_COLUMNS = ["ts", *PRICES]
_SIDES = ("left", "right")
_TILE_COLUMNS = ("tile", "size")

# Array columns describing a segment's members within a tile, mapped to the columns they are collected from.
_MEMBER_LIST_COLUMNS = {"slots": "slot", "nodes": "series_id", "twins": "n_twins"}


def _hash_set(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit order-independent hash, without collecting them."""
    return concat_ws(
        ":", *[F.hex(bit_xor(xxhash64(lit(seed), column))) for seed in range(2)]
    )


def _build_segment_memberships(bars: DataFrame) -> DataFrame:
    """Return one row per series and segment, with the segment's bar count `n_bars` and series count `n_holders`."""
    quotes = bars.where("high > low").select("series_id", *_QUOTE_COLUMNS).dropna()
    quote_groups = quotes.groupBy(*_QUOTE_COLUMNS).agg(
        count("*").alias("n_holders"), _hash_set("series_id").alias("stretch")
    )
    segments = quote_groups.where("n_holders > 1").groupBy("stretch", "n_holders")
    segments = segments.agg(
        count("*").alias("n_bars"), F.min(struct(*_QUOTE_COLUMNS)).alias("first_quote")
    )
    by_first_quote = materialize(
        segments.select("stretch", "n_holders", "n_bars", "first_quote.*")
    )
    return lookup_join(
        quotes, by_first_quote, _QUOTE_COLUMNS, spread=["series_id"]
    ).drop(*_QUOTE_COLUMNS)


def _group_equivalent_series(memberships: DataFrame, min_bars: int) -> DataFrame:
    """Map each series with enough shared bars to its class's lowest id (`node`) and its most widely shared segment."""
    signatures = memberships.groupBy("series_id").agg(
        _hash_set("stretch").alias("profile"),
        F.sum("n_bars").alias("n_shared"),
        F.max(struct("n_holders", "stretch")).alias("widest"),
    )
    signatures = signatures.where(col("n_shared") >= min_bars)
    classes = signatures.groupBy("profile").agg(
        F.min("series_id").alias("node"), count("*").alias("n_twins")
    )
    joined = lookup_join(signatures, classes, ["profile"], spread=["series_id"])
    return joined.select("series_id", "node", "n_twins", "widest.*")


def _find_min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest reachable id for each node on both sides of a bipartite graph, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        next_right = np.minimum(
            right, np.where(adjacency.T, left, sentinel).min(axis=1)
        )
        if np.array_equal(next_right, right):
            return left, right
        right = next_right


class _Tile:
    """One side of a tile comparison. Each slot's node id and class size are populated as segments are read."""

    def __init__(self, side: str, size: int):
        self.side = side
        self.nodes = np.zeros(size, np.int64)
        self.twins = np.zeros(size, np.int64)

    def read(self, segments: pd.DataFrame) -> np.ndarray:
        """Record the batch's node ids and class sizes, and return its segment-by-slot incidence matrix."""
        slots, nodes, class_sizes = (
            np.concatenate(segments[f"{self.side}_{name}"].to_numpy())
            for name in _MEMBER_LIST_COLUMNS
        )
        self.nodes[slots], self.twins[slots] = nodes, class_sizes
        incidence = np.zeros((len(segments), len(self.nodes)), np.float32)
        incidence[
            np.repeat(
                np.arange(len(segments)), segments[f"{self.side}_slots"].map(len)
            ),
            slots,
        ] = 1
        return incidence


def _link_tiles(
    tile_pair: tuple[int, ...], batches: Iterator[pd.DataFrame], min_bars: int
) -> pd.DataFrame:
    """Find the links between two tiles from batches of their shared segments."""
    left_tile, left_size, right_tile, right_size = tile_pair
    left = _Tile("left", left_size)
    right = _Tile("right", right_size)
    overlap = sum(
        (left.read(batch).T * batch["n_bars"].to_numpy(np.float32)) @ right.read(batch)
        for batch in batches
    )
    adjacency = overlap >= min_bars
    left_labels, right_labels = _find_min_reachable_ids(
        adjacency, left.nodes, right.nodes
    )
    links = [
        pd.DataFrame(
            {
                "node": left.nodes,
                "other": left_labels,
                "n_reached": adjacency @ right.twins,
            }
        )
    ]
    if left_tile != right_tile:
        links.append(
            pd.DataFrame(
                {
                    "node": right.nodes,
                    "other": right_labels,
                    "n_reached": left.twins @ adjacency,
                }
            )
        )
    return pd.concat(links).query("n_reached > 0")


def _slots(class_members: DataFrame, tile_size: int) -> DataFrame:
    """Assign a `tile`, the tile's `size` and a `slot` within it to each node that needs comparing.

    A node whose segments occur only within its own equivalence class has no other links. The rest are tiled by
    their most widely shared segment, which co-locates copies of the same history.
    """
    candidates = class_members.where("series_id = node AND n_holders > n_twins")
    tile_counts = candidates.groupBy("stretch").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tile = xxhash64("stretch", pmod(xxhash64("node"), "n_tiles")).alias("tile")
    tiled = lookup_join(candidates, tile_counts, ["stretch"], spread=["node"]).select(
        "series_id", "n_twins", tile
    )
    window = Window.partitionBy("tile")
    return tiled.withColumns(
        {
            "slot": row_number().over(window.orderBy("series_id")) - 1,
            "size": count("*").over(window),
        }
    )


def _find_links(memberships: DataFrame, slots: DataFrame, min_bars: int) -> DataFrame:
    """Return, per `node` and tile pair, its linked series count (including itself) and an `other` node in its group."""
    members = collect_list(struct(*_MEMBER_LIST_COLUMNS.values()))
    tile_segments = (
        lookup_join(memberships, slots, ["series_id"], spread=["stretch"])
        .groupBy("stretch", "n_bars", *_TILE_COLUMNS)
        .agg(
            *[
                members[field].alias(name)
                for name, field in _MEMBER_LIST_COLUMNS.items()
            ]
        )
    )
    left, right = (
        tile_segments.withColumnsRenamed(
            {name: f"{side}_{name}" for name in (*_TILE_COLUMNS, *_MEMBER_LIST_COLUMNS)}
        )
        for side in _SIDES
    )

    def link_tile_pair(
        key: tuple[int, ...], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        yield _link_tiles(key, batches, min_bars)

    # Spark underestimates the size of rows with arrays, so force a sort-merge join to prevent a broadcast.
    shared = left.join(right.hint("merge"), ["stretch", "n_bars"]).where(
        "left_tile <= right_tile"
    )
    pair_key = [f"{side}_{name}" for side in _SIDES for name in _TILE_COLUMNS]
    repartitioned = shared.repartition(task_count(memberships.sparkSession), *pair_key)
    return repartitioned.groupBy(*pair_key).applyInPandas(
        link_tile_pair, "node long, other long, n_reached long"
    )


def find_duplicate_groups(
    bars: DataFrame, min_bars: int = 5, tile_size: int = 1024
) -> DataFrame:
    """Return each linked series with its `n_links`, and the lowest id and size of its connected component.

    Only bars with all four prices and a high above the low are compared; flat bars match by chance too often.
    """
    memberships = materialize(_build_segment_memberships(bars))
    class_members = materialize(_group_equivalent_series(memberships, min_bars))
    links = materialize(
        _find_links(memberships, _slots(class_members, tile_size), min_bars)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_reached").alias("n_reached"))
    nodes = link_counts.join(connected_components(links), "node", "left")
    members = lookup_join(class_members, nodes, ["node"], "left", spread=["series_id"])
    linked = members.select(
        "series_id",
        coalesce("component", "node").alias("component"),
        (coalesce("n_reached", "n_twins") - 1).alias("n_links"),
    )
    linked = materialize(linked.where("n_links > 0"))
    groups = linked.groupBy("component").agg(
        F.min("series_id").alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(linked, groups, ["component"], spread=["series_id"])
    return grouped.select("series_id", "group_id", "group_size", "n_links")

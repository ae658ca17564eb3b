"""Compute corpus-wide key counts and return them to each block that contains the keys.

A block's partial counts are its distinct 64-bit keys in ascending order, with their counts. They are sharded by the
leading bits of the keys, each shard is aggregated in one task, and the totals are returned in the original key order.
A key is thus shuffled once per block regardless of its frequency, taking about six bytes, and its total about one.

The fan-out of each split is capped to keep the pieces large. If that leaves a shard too big for one task, groups
of blocks first pre-aggregate their pieces of it, and the merged counts are split again.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from barwright.llm.tables import materialize_with_shuffle_cleanup

PARTIAL_COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, totals binary, n_counted long"


def pack(values: np.ndarray) -> bytes:
    """Encode unsigned integers as compressed byte planes, so the high bytes of small values compress away."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers encoded by `pack`."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return planes.T.ravel().view(f"<u{width}").astype(np.uint64)


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and pack sorted keys. Decode them with `unpack(...).cumsum()`."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def build_counts_row(
    block: int, keys: np.ndarray, counts: np.ndarray, shard: int = 0
) -> dict:
    """Build a `PARTIAL_COUNTS_SCHEMA` row from distinct, sorted and uniformly distributed keys."""
    return {
        "block": block,
        "shard": shard,
        "keys": pack_deltas(keys),
        "counts": pack(counts),
    }


def concat_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate one block's totals in key order, given all its rows from `compute_corpus_totals`."""
    return np.concatenate(
        [unpack(totals) for totals in answers.sort_by("shard")["totals"].to_pylist()]
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, keys, counts in zip(
            batch["block"].to_pylist(), batch["keys"], batch["counts"], strict=True
        ):
            keys, counts = unpack(keys.as_py()).cumsum(), unpack(counts.as_py())
            shards = (keys >> (63 - shard_bits) >> 1).astype(np.int64)
            spans = pairwise([*np.flatnonzero(np.diff(shards, prepend=-1)), len(keys)])
            yield pa.RecordBatch.from_pylist(
                [
                    build_counts_row(block, keys[a:b], counts[a:b], shards[a])
                    for a, b in spans
                ]
            )


def _sum_by_key(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each piece's indices into the distinct keys."""
    keys_per_piece = [unpack(keys).cumsum() for keys in pieces["keys"].to_pylist()]
    keys, key_indices = np.unique(np.concatenate(keys_per_piece), return_inverse=True)
    sums = np.bincount(
        key_indices,
        np.concatenate([unpack(counts) for counts in pieces["counts"].to_pylist()]),
    )
    return (
        keys,
        sums,
        np.split(key_indices, np.cumsum([len(piece) for piece in keys_per_piece])[:-1]),
    )


def _build_totals_table(
    pieces: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray, n_counted: int
) -> pa.Table:
    columns = {
        "totals": [pack(totals[indices]) for indices in key_indices],
        "n_counted": [n_counted] + [0] * (len(key_indices) - 1),
    }
    return pa.table({"block": pieces["block"], "shard": pieces["shard"], **columns})


def _compute_shard_totals(pieces: pa.Table) -> pa.Table:
    _, sums, key_indices = _sum_by_key(pieces)
    return _build_totals_table(pieces, key_indices, sums, np.count_nonzero(sums))


def _merge_counts(pieces: pa.Table) -> pa.Table:
    keys, sums, _ = _sum_by_key(pieces)
    return pa.Table.from_pylist(
        [
            build_counts_row(
                pieces["team"][0].as_py(), keys, sums, pieces["shard"][0].as_py()
            )
        ]
    )


def _propagate_totals(pieces: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, key_indices = _sum_by_key(pieces)
    return _build_totals_table(
        pieces,
        key_indices,
        concat_totals(answers),
        answers["n_counted"].to_numpy().sum(),
    )


def compute_corpus_totals(
    partial_counts: DataFrame, shard_bits: int, bits_per_level: int, bits_used: int = 0
) -> DataFrame:
    """Aggregate partial counts in 2 ** `shard_bits` shards and return `shard` and `totals` rows for each `block`.

    The `n_counted` column sums to the number of distinct keys with a positive total.
    """
    bits = min(shard_bits, bits_per_level)
    pieces = partial_counts.mapInArrow(
        partial(_split_into_shards, shard_bits=bits_used + bits), PARTIAL_COUNTS_SCHEMA
    )
    bits_left = shard_bits - bits
    if not bits_left:
        return materialize_with_shuffle_cleanup(
            pieces.groupBy("shard").applyInArrow(_compute_shard_totals, _TOTALS_SCHEMA)
        )

    block_groups = materialize_with_shuffle_cleanup(
        pieces.withColumn("team", pmod(xxhash64("block"), lit(2**bits_left)))
    ).groupBy("team", "shard")
    group_totals = compute_corpus_totals(
        block_groups.applyInArrow(_merge_counts, PARTIAL_COUNTS_SCHEMA),
        bits_left,
        bits_per_level,
        bits_used + bits,
    )
    group_totals = group_totals.withColumn(
        "cut_from", shiftright("shard", min(bits_left, bits_per_level))
    )
    return materialize_with_shuffle_cleanup(
        block_groups.cogroup(group_totals.groupBy("block", "cut_from")).applyInArrow(
            _propagate_totals, _TOTALS_SCHEMA
        )
    )

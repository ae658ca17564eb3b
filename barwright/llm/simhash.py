"""Group near-duplicate texts by the Hamming distance of their SimHash fingerprints, using a meet-in-the-middle search.

Two fingerprints are within distance d only if some variant lies within ceil(d / 2) of both. So every distinct
fingerprint emits all such variants, and those that emit the same one are verified and linked. No link is missed.
See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002, for the fingerprints.

Variants are bucketed by their leading bits. All variants of a fingerprint in one bucket are shuffled as a single
row and expanded afterwards: a few dozen rows instead of 2,081 at distance 4. An oversized bucket, such as one
around a large cluster of near duplicates, is split on a longer prefix.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from barwright.llm.groups import with_component_ids
from barwright.llm.texts import per_text, row_key, salt_columns, spread
from barwright.llm.verdicts import filter_by_decisions
from barwright.scale.components import compute_component_labels
from barwright.scale.hot_keys import task_count
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize

_SEED = 42
_BITS = 64
_BITS_PER_SPLIT = 8
# The target bucket size is below the limit by this factor, so that only skewed buckets need another split.
_HEADROOM = 4


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of the `text` column: the bits that are set in over half the XXH64 hashes of its shingles.

    A-Z is lowercased, and repeated shingles count each time. A text with fewer words than a shingle is one shingle,
    and a text that is null or has no words gets the fingerprint 0.
    """
    return per_text(
        partial(_compute_fingerprint, shingle_words=shingle_words), pa.int64()
    )


def _build_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Build all XOR masks that flip at most `max_flips` of the given `bits`."""
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for n in range(max_flips + 1)
        for flipped_bits in combinations(bits, n)
    ]
    return np.array(masks, np.uint64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n) for n in range(radius + 1))


def _find_bucket_collisions(
    bucket: pa.Table, masks: list[np.ndarray], max_distance: int
) -> pa.Table:
    """Expand a bucket's variants, and return a spanning forest of the colliding fingerprints within `max_distance`.

    `masks[n]` flips at most n additional bits outside the bucket prefix.
    """
    fingerprints, prefix_variants = (
        bucket[name].to_numpy().view(np.uint64) for name in ("node", "stem")
    )
    remaining_flips = len(masks) - 1 - np.bitwise_count(fingerprints ^ prefix_variants)
    variants = np.concatenate(
        [
            (prefix_variants[remaining_flips == n, None] ^ flips).ravel()
            for n, flips in enumerate(masks)
        ]
    )
    originals = np.concatenate(
        [
            np.repeat(fingerprints[remaining_flips == n], len(flips))
            for n, flips in enumerate(masks)
        ]
    )

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    colliding = order[np.r_[equals_next, False] | np.r_[False, equals_next]]
    variants = variants[colliding]
    originals = originals[colliding]

    # If two fingerprints that share a variant are within `max_distance`, both are also within that distance of
    # the fingerprint nearest to the variant, so one pair each is sufficient.
    order = np.lexsort((originals, np.bitwise_count(variants ^ originals), variants))
    variants = variants[order]
    originals = originals[order]
    pairs = pa.table(
        {"owner": originals, "nearest": originals[np.searchsorted(variants, variants)]}
    )
    originals, nearest = (
        column.to_numpy()
        for column in pairs.group_by(pairs.column_names, False).aggregate([]).columns
    )
    verified = (originals != nearest) & (
        np.bitwise_count(originals ^ nearest) <= max_distance
    )
    nodes, roots = compute_component_labels(
        originals[verified].view(np.int64), nearest[verified].view(np.int64)
    )
    return pa.table({"node": nodes, "other": roots})


def _find_links(
    variants: DataFrame,
    expanded_bits: int,
    bucket_bits: int,
    max_distance: int,
    bucket_variants: int,
) -> DataFrame:
    """Find links between fingerprints (`node`), each given with a `stem`: a variant in its top `expanded_bits` bits."""
    radius = math.ceil(max_distance / 2)
    suffix_bits = _BITS - bucket_bits
    prefix_masks = _build_flip_masks(
        range(suffix_bits, _BITS - expanded_bits), radius
    ).view(np.int64)
    n_flipped = bit_count(col("node").bitwiseXOR(col("stem")))
    variants = variants.withColumn("mask", explode(lit(prefix_masks)))
    variants = variants.select(
        "node", col("stem").bitwiseXOR(col("mask")).alias("stem")
    ).filter(n_flipped <= radius)
    variants = variants.withColumn("bucket", shiftrightunsigned("stem", suffix_bits))

    def find_collisions(df: DataFrame) -> DataFrame:
        suffix_masks = [
            _build_flip_masks(range(suffix_bits), max_flips)
            for max_flips in range(radius + 1)
        ]
        buckets = df.repartition(task_count(df.sparkSession), "bucket").groupBy(
            "bucket"
        )
        return buckets.applyInArrow(
            lambda bucket: _find_bucket_collisions(bucket, suffix_masks, max_distance),
            "node long, other long",
        )

    n_variants = lit(
        [
            _hamming_ball_size(suffix_bits, radius - flipped)
            for flipped in range(radius + 1)
        ]
    )[n_flipped]
    bucket_sizes = variants.groupBy("bucket").agg(F.sum(n_variants).alias("n_variants"))
    oversized_buckets = materialize(
        bucket_sizes.filter(col("n_variants") > bucket_variants).select("bucket")
    )
    if not suffix_bits or oversized_buckets.isEmpty():
        return find_collisions(variants)
    regular, skewed = (
        lookup_join(variants, oversized_buckets, ["bucket"], how, spread=["node"])
        for how in ("anti", "semi")
    )
    next_bucket_bits = min(_BITS, bucket_bits + _BITS_PER_SPLIT)
    return find_collisions(regular).union(
        _find_links(
            materialize(skewed),
            bucket_bits,
            next_bucket_bits,
            max_distance,
            bucket_variants,
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, *, bucket_variants: int = 1 << 21
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component, to rows of `doc_id` and a 64-bit `fingerprint`.

    A task expands at most `bucket_variants` variants at a time. `fingerprints` is read several times.
    """
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    n_nodes = nodes.count()
    radius = math.ceil(max_distance / 2)
    bucket_bits = math.ceil(
        math.log2(
            max(
                2,
                _HEADROOM
                * n_nodes
                * _hamming_ball_size(_BITS, radius)
                / bucket_variants,
            )
        )
    )
    # Fingerprints are tiny on input, so size the partitions by the number of rows that they emit.
    partitioned = nodes.select("node").repartition(
        1 + n_nodes * _hamming_ball_size(bucket_bits, radius) // bucket_variants
    )
    links = _find_links(
        partitioned.withColumn("stem", col("node")),
        0,
        bucket_bits,
        max_distance,
        bucket_variants,
    )
    components = materialize(
        with_component_ids(nodes, links).select(
            col("node").alias("fingerprint"), "component_id"
        )
    )
    grouped = lookup_join(
        fingerprints, components, ["fingerprint"], spread=salt_columns("doc_id")
    )
    return grouped.select(*fingerprints.columns, "component_id")


def group_texts(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. Texts are never truncated, and those
    without words are linked like any other. Duplicate rows are preserved. Null ids are ignored when choosing the
    `component_id`, so it is null if all ids in the component are null.
    """
    fingerprints = spread(docs.select("doc_id", "text")).select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each `group_texts` group, with all its columns.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("has_no_id"), row_key("text").alias("row")
    )
    groups = group_texts(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    decisions = groups.selectExpr("doc_id.row AS key", "doc_id = component_id AS kept")
    return filter_by_decisions(docs, decisions, ["text"], once=True)

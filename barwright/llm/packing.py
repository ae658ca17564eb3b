"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

A document is split only if it is longer than a sequence. Pieces are hash-partitioned into groups of bounded size,
which distributes a dominant source and any cluster of duplicates across all tasks. Within a group, each piece goes to
the fullest bin that has room for it and no conflict with it. Pieces that are long or have many conflicts go first;
sorted by length alone, the short pieces of a dominant source would come last and conflict with every open bin.
See Ding et al., "Fewer truncations improve language modeling", ICML 2024, and Fernandes Muritiba et al.,
"Algorithms for the bin packing problem with conflicts", INFORMS Journal on Computing 2010.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from barwright.llm.texts import WORD_PATTERN, spread
from barwright.scale.hot_keys import task_count
from barwright.scale.scratch import materialize

_BINS_PER_GROUP = 1 << 24


@dataclass(slots=True)
class _Bin:
    """A sequence being packed. The bitmasks mark the sources and clusters that it no longer accepts."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def _build_label_bitmasks(labels: Sequence) -> list[int]:
    """Map each repeated label to a single-bit mask. Nulls and unique labels can't conflict, so they map to 0."""
    repeated_labels = (
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    )
    mask_by_label = {label: 1 << bit for bit, label in enumerate(repeated_labels)}
    return [mask_by_label.get(label, 0) for label in labels]


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    per_source: int | None,
) -> Iterator[tuple[int, int]]:
    """Yield the best-fit bin number and the offset within that bin for each piece, in input order."""
    get_residual = attrgetter("residual")
    open_bins: list[_Bin] = []
    n_bins = 0
    for length, source_mask, cluster_mask in zip(
        lengths,
        _build_label_bitmasks(sources),
        _build_label_bitmasks(clusters),
        strict=True,
    ):
        for i in range(
            bisect_left(open_bins, length, key=get_residual), len(open_bins)
        ):
            if not (
                open_bins[i].sources & source_mask
                or open_bins[i].clusters & cluster_mask
            ):
                target_bin = open_bins.pop(i)
                break
        else:
            target_bin = _Bin(n_bins, capacity)
            n_bins += 1
        yield target_bin.number, capacity - target_bin.residual

        target_bin.residual -= length
        target_bin.clusters |= cluster_mask
        target_bin.per_source[source_mask] += 1
        if target_bin.per_source[source_mask] == per_source:
            target_bin.sources |= source_mask
        if target_bin.residual:
            insort(open_bins, target_bin, key=get_residual)


def _compute_label_frequencies(labels: pa.ChunkedArray) -> np.ndarray:
    """Return the relative frequency of each piece's label, or 0 for a null label."""
    counts = Counter(labels.drop_null().to_pylist())
    return np.array([counts[label] for label in labels.to_pylist()]) / len(labels)


def _pack_group(pieces: pa.Table, capacity: int, per_source: int | None) -> pa.Table:
    conflict_scores = _compute_label_frequencies(
        pieces["cluster_id"]
    ) + _compute_label_frequencies(pieces["source"]) / (per_source or math.inf)
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster_id")
    ]
    scored = pieces.append_column(
        "difficulty", [pieces["length"].to_numpy() / capacity + conflict_scores]
    )
    pieces = scored.sort_by([("difficulty", "descending"), *tiebreakers]).drop_columns(
        "difficulty"
    )
    packing_inputs = (
        pieces[name].to_pylist() for name in ("length", "source", "cluster_id")
    )
    bins, offsets = np.array(
        list(pack_best_fit(*packing_inputs, capacity, per_source))
    ).T
    bin_ids = pieces["group"].to_numpy() * _BINS_PER_GROUP + bins
    return (
        pieces.drop_columns("group")
        .append_column("bin_id", [bin_ids])
        .append_column("offset", [offsets])
    )


def _distribute_pieces(pieces: DataFrame, n_groups: int) -> GroupedData:
    """Group pieces by hash. Duplicates are assigned round-robin, shuffled as a count and expanded afterwards."""
    piece_counts = pieces.groupBy(*pieces.columns).count()
    salted = piece_counts.withColumn(
        "turn", explode(sequence(lit(1), least("count", lit(n_groups))))
    )
    group_id = (pmod(xxhash64(*pieces.columns), lit(n_groups)) + col("turn")) % n_groups
    partitioned = salted.withColumn("group", group_id).repartition(
        task_count(pieces.sparkSession), "group"
    )
    expanded = partitioned.withColumn(
        "copy", explode(sequence("turn", "count", lit(n_groups)))
    )
    return expanded.select(*pieces.columns, "group").groupBy("group")


def measure_words(docs: DataFrame) -> DataFrame:
    """Build input for `pack_documents` without a tokenizer, counting words plus an end-of-sequence (EOS) token.

    Identical texts share a cluster. A null text is treated as empty, so it has only the EOS token.
    """
    text = coalesce("text", lit(""))
    n_tokens = regexp_count(text, lit(WORD_PATTERN)) + 1
    df = spread(docs.select("doc_id", "source", "text"))
    return df.select(
        "doc_id",
        "source",
        n_tokens.alias("n_tokens"),
        xxhash64(text).alias("cluster_id"),
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    per_source: int | None = 1,
    *,
    group_pieces: int = 4096,
) -> DataFrame:
    """Pack all tokens of the documents (`doc_id`, `n_tokens`, `source`, `cluster_id`) into bins of `capacity` tokens.

    Returns one row per piece: `doc_id`, `source`, `cluster_id`, its index `piece`, its `start` and `length` in the
    document, and its `bin_id` and `offset`. Bin ids are not contiguous. No bin holds two pieces from one cluster, or
    more than `per_source` pieces from one source. A source too dominant for that limit leaves bins underfilled.

    A null source or cluster never conflicts. A document with a null, zero or negative token count produces no
    pieces. Null ids are preserved, and duplicate rows are each packed. Ties are broken by id, so the
    result doesn't depend on partitioning. A task packs about `group_pieces` pieces at a time.
    """
    if capacity < 1 or (per_source is not None and per_source < 1):
        raise ValueError(
            "A bin must take at least one token, and one piece of a source"
        )
    n_tokens = col("n_tokens").cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", "cluster_id", n_tokens)
    ).filter(n_tokens > 0)
    pieces = doc_sizes.withColumn(
        "piece", explode(sequence(lit(0), expr(f"(n_tokens - 1) div {capacity:d}")))
    )
    start = col("piece") * capacity
    pieces = pieces.withColumns(
        {"start": start, "length": least(n_tokens - start, lit(capacity))}
    ).drop("n_tokens")

    groups = _distribute_pieces(
        pieces, max(1, math.ceil(pieces.count() / group_pieces))
    )
    schema = ", ".join([*map(" ".join, pieces.dtypes), "bin_id long", "offset long"])
    return groups.applyInArrow(
        lambda group: _pack_group(group, capacity, per_source), schema
    )


def build_sequences(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    """Assemble one packed sequence per `bin_id`, with its token `ids` and the `doc_ids` and `offsets` of its pieces.

    `pieces` comes from `pack_documents`. `tokens` holds the `ids` of each `doc_id`, which must be unique and not null.
    """
    token_ids = F.slice(
        "ids", (col("start") + 1).cast("int"), col("length").cast("int")
    )
    joined = pieces.join(tokens.select("doc_id", "ids"), "doc_id")
    parts_by_bin = joined.groupBy("bin_id").agg(
        sort_array(
            collect_list(struct("offset", "doc_id", token_ids.alias("ids")))
        ).alias("parts")
    )
    return parts_by_bin.selectExpr(
        "bin_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )

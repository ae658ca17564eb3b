"""Test that packing places each token exactly once, in the best-fit bin that meets source and cluster constraints."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.packing import (
    pack_best_fit,
    build_sequences,
    measure_words,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.rows import values

LABELS = st.sampled_from([None, 1, 2, 3, 4])


def sizes(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, n_tokens int, source string, cluster_id long"
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), LABELS, LABELS), min_size=1),
    st.sampled_from([1, 2, None]),
)
def test_assigns_each_chunk_to_best_fit_compatible_bin(chunks, max_per_source):
    bins = defaultdict(list)
    assignments = pack_best_fit(*zip(*chunks), 10, max_per_source)
    for (length, source, cluster), (assigned_bin, offset) in zip(
        chunks, assignments, strict=True
    ):
        eligible_bins = {
            bin_id: used_tokens
            for bin_id, bin_chunks in bins.items()
            if (used_tokens := sum(chunk[0] for chunk in bin_chunks)) + length <= 10
            and (
                source is None
                or [chunk[1] for chunk in bin_chunks].count(source) != max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in bin_chunks])
        }
        assert offset == max(eligible_bins.values(), default=0)
        assert (
            eligible_bins[assigned_bin] == offset
            if eligible_bins
            else assigned_bin not in bins
        )
        bins[assigned_bin].append((length, source, cluster))


def test_packs_skewed_sources_and_clusters_efficiently_without_conflicts(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.randint(1, 150), f"s{max(0, i % 30 - 9)}", i if i % 3 else -1)
        for i in range(1500)
    ]
    packed_df = pack_documents(
        with_conflicting_columns(sizes(spark, rows)), 100, group_pieces=500
    )
    expected = [
        (i, start, min(100, n - start))
        for i, n, *_ in rows
        for start in range(0, n, 100)
    ]
    assert values(packed_df, "doc_id", "start", "length") == expected

    bins = defaultdict(list)
    for bin_id, *chunk in values(
        packed_df, "bin_id", "offset", "length", "source", "cluster_id"
    ):
        bins[bin_id].append(chunk)
    for offsets, lengths, sources, clusters in (
        zip(*chunks) for chunks in bins.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 100
        assert len(set(sources)) == len(set(clusters)) == len(offsets)
    assert len(bins) * 100 <= 1.03 * sum(row[1] for row in rows)
    assert values(
        pack_documents(sizes(spark, rows[::-1]), 100, group_pieces=500), "*"
    ) == values(packed_df, "*")


def test_handles_edge_cases_and_empty_input(spark):
    packed_df = pack_documents(
        measure_words(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))), 2048
    )
    expected_token_counts = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected_token_counts[doc_id] += len((text or "").encode().split()) + 1
    assert (
        dict(values(packed_df.groupBy("doc_id").sum("length"), "*"))
        == expected_token_counts
    )
    assert packed_df.filter("doc_id = 9007").select("bin_id").distinct().count() == 2
    assert (
        pack_documents(
            sizes(spark, [(1, None, "a", 1), (2, 0, None, None), (3, -1, "a", 1)]), 10
        ).count()
        == 0
    )
    assert pack_documents(sizes(spark, []), 10).count() == 0


def test_build_sequences_concatenates_chunk_tokens(spark):
    tokens_df = spark.createDataFrame(
        [(1, [10, 11, 12, 13, 14]), (2, [20, 21, 22])], "doc_id long, ids array<int>"
    )
    packed_df = pack_documents(sizes(spark, [(1, 5, "a", 1), (2, 3, "b", 2)]), 4)
    assert values(
        build_sequences(packed_df, tokens_df), "ids", "doc_ids", "offsets"
    ) == [
        ([10, 11, 12, 13], [1], [0]),
        ([14, 20, 21, 22], [1, 2], [0, 1]),
    ]


def test_duplicate_rows_are_preserved_and_evenly_distributed(spark):
    packed_df = pack_documents(
        sizes(spark, [(None, 1, None, None)] * 1003), 500, group_pieces=101
    )
    assert (
        values(packed_df.groupBy("bin_id").count(), "count")
        == [(100,)] * 7 + [(101,)] * 3
    )

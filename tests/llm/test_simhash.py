"""Tests that meet-in-the-middle SimHash grouping matches a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from barwright.llm.simhash import group_fingerprints, group_texts, keep_one_per_group
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import values


def signed(number):
    return number - (number >> 63 << 64)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_synthetic_fingerprints():
    """Generate pairs at Hamming distances 0-6, a chain, and a dense cluster containing a third of the rows."""
    rng = random.Random(0)

    def flip_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(120)]
    fingerprints += [
        flip_bits(fingerprint, i % 7) for i, fingerprint in enumerate(fingerprints)
    ]
    for _ in range(20):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [flip_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(130)]
    return rng.sample(fingerprints, len(fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "bucket_variants"),
    [(0, 50), (3, 1 << 21), (4, 1 << 21), (4, 40_000)],
)
def test_fingerprint_groups_match_brute_force(spark, max_distance, bucket_variants):
    fingerprints = make_synthetic_fingerprints()
    ids = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    actual = group_fingerprints(
        fingerprints_df, max_distance, bucket_variants=bucket_variants
    )
    assert dict(
        values(actual, "doc_id", "component_id")
    ) == reference_connected_components(ids, edges)


def test_group_texts_returns_expected_fingerprints_and_components(spark, either_plan):
    rows = [
        *EDGE_CASE_ROWS,
        (3, generate_prose(1, 3000)),
        (2, generate_prose(1, 3000).upper() + " more"),
        (4, "a b c d e"),
        (5, generate_prose(2)),
    ]
    actual = values(group_texts(with_conflicting_columns(documents(spark, rows))), "*")
    component_by_row = {
        (3, generate_prose(1, 3000)): 2,
        (None, None): 9000,
        **dict.fromkeys(EDGE_CASE_ROWS[:3], 9000),
    }
    expected = [
        (
            row[0],
            signed(compute_reference_fingerprint(row[1])),
            component_by_row.get(row, row[0]),
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9003, "another text under a used id")])
    )
    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [
        (i,) for i in (None, 9000, 9003, 9003, 9004, 9005, 9006, 9007)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_texts(documents(spark, [])).count() == 0

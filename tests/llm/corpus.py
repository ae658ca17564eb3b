"""Helpers for building small test corpora. All texts, IDs and vectors are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "ea"],
    "de": ["sch", "ung", "keit", "ü", "ver", "pf"],
    "fr": ["eau", "é", "ment", "oi", "que", "eux"],
}
LONG_TEXT = " ".join(f"w{i % 7919}" for i in range(120_000))

# Null and blank texts, unusual whitespace, a very long text and word, a duplicate row, and null IDs.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "One"),
    (9004, "\N{NO-BREAK SPACE}ÄB\x1c İ\x00Σ 🙃"),
    (9005, LONG_TEXT),
    (9006, "x" * 30_000),
    (9007, "the very same row twice over"),
    (9007, "the very same row twice over"),
    (None, "a row that has no id"),
    (None, None),
]

# Column names that the operators use internally, for testing name collisions.
_CONFLICTING_COLUMNS = (
    "bin_id block bucket component_id copy count group held_out host id ids kept key n_rows node offset piece range "
    "rank row score shard slot start stratum strength template vector words"
).split()


def generate_prose(seed: int, n_words: int = 80, language: str = "en") -> str:
    """Generate sentences of random words built from the given language's syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate text degraded by all-caps words, excess symbols or repetition."""
    words = generate_prose(seed).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        words[:1] * 80,
    ]
    return " ".join(variants[seed % 3])


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def reference_connected_components(
    node_ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum node ID along edges until convergence."""
    labels = {node: node for node in node_ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

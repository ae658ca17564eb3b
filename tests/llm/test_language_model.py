"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from barwright.llm import language_model
from barwright.llm.language_model import fit_weights, score_texts
from barwright.llm.tallies import pack, pack_deltas, unpack
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.rows import values


def generate_markov_text(seed, n_words=60):
    """Generate text from a Markov chain in which each word has two likely successors."""
    rng = random.Random(seed)
    word = seed % 30
    words = []
    for _ in range(n_words):
        word = (
            (7 * word + rng.randint(0, 1)) % 30
            if rng.random() < 0.9
            else rng.randrange(300)
        )
        words.append(f"W{word}")
    return " ".join(words)


def ngrams(text, n):
    tokens = ["start"] * (n - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[i:] for i in range(n))))


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.counts = [
            Counter(ngram for text in texts for ngram in ngrams(text, n + 1))
            for n in range(order)
        ]
        self.contexts = [
            Counter(ngram[:-1] for ngram in counts.elements()) for counts in self.counts
        ]
        self.n_tokens, self.n_distinct = self.counts[0].total(), len(self.counts[0])

    def evidence(self, text):
        """Yield per-token probability estimates and context-count buckets for each n-gram order."""
        for n, (counts, contexts) in enumerate(zip(self.counts, self.contexts)):
            count_pairs = [
                (counts[ngram], contexts[ngram[:-1]]) for ngram in ngrams(text, n + 1)
            ]
            buckets = [
                context_count.bit_length() if n else min(context_count, 1)
                for _, context_count in count_pairs
            ]
            yield np.array(
                [count / max(context_count, 1) for count, context_count in count_pairs]
            ), np.array(buckets)

    def score(self, text, weights):
        probabilities = 1 / (self.n_distinct + 1)
        for (estimates, buckets), bucket_weights in zip(self.evidence(text), weights):
            probabilities = (
                bucket_weights[buckets] * estimates
                + (1 - bucket_weights[buckets]) * probabilities
            )
        return np.log10(probabilities).sum()


@pytest.fixture
def fitted(monkeypatch):
    """Record the interpolation weights returned by each call to fit_weights."""
    recorded_weights = []

    def fit_and_record(*args):
        recorded_weights.append(fit_weights(*args))
        return recorded_weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_and_record)
    return recorded_weights


@pytest.mark.parametrize(
    "layout", [{}, {"block_bytes": 900, "bits_per_cut": 1}], ids=["one_shard", "teams"]
)
def test_scores_match_reference_model(spark, fitted, layout):
    rows = [
        *((seed, generate_markov_text(seed)) for seed in range(90)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_rows = collect_records(
        score_texts(docs_df, col("doc_id") % 3 == 1, **layout)
    )
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if (doc_id or 0) % 3 != 1], 3
    )

    scored_rows.sort(key=lambda row: (row["doc_id"] or 0, row["n_tokens"]))
    for row, (doc_id, text) in zip(
        scored_rows,
        sorted(rows, key=lambda r: (r[0] or 0, len(r[1] or ""))),
        strict=True,
    ):
        counts = [model.counts[0][ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (model.n_tokens + model.n_distinct + 1))
            for count in counts
        )
        assert (row["doc_id"], row["held_out"]) == (doc_id, (doc_id or 0) % 3 == 1)
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert row["train_tokens"] == model.n_tokens
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, model.score(text, fitted[0]))
        )


def test_weights_match_deleted_interpolation_and_improve_held_out_scores(spark, fitted):
    texts = [generate_markov_text(seed) for seed in range(50)]
    scored_df = score_texts(
        documents(spark, list(enumerate(texts))), col("doc_id") >= 40, order=2
    )
    assert all(
        score > base_score
        for score, base_score in values(
            scored_df.filter("held_out"), "score", "base_score"
        )
    )

    leave_one_out = [
        list(
            ReferenceLanguageModel(texts[:i] + texts[i + 1 : 40], 2).evidence(texts[i])
        )
        for i in range(40)
    ]
    estimates, buckets = (
        [
            np.concatenate([evidence[n][part] for evidence in leave_one_out])
            for n in (0, 1)
        ]
        for part in (0, 1)
    )
    uniform = 1 / (ReferenceLanguageModel(texts[:40], 1).n_distinct + 1)
    assert fitted[0] == pytest.approx(
        fit_weights(estimates, buckets, np.ones(len(buckets[0])), uniform), abs=0.02
    )


def test_expectation_maximisation_recovers_known_mixture():
    estimate = np.array([0.7, 0.2, 0.1, 0.0])
    counts = (
        np.concatenate([weight * estimate + (1 - weight) / 4 for weight in (0.2, 0.9)])
        * 1e6
    )
    weights = fit_weights(
        [np.tile(estimate, 2)], [np.repeat([1, 5], 4)], counts, uniform=1 / 4
    )
    assert weights[0, [0, 1, 5]] == pytest.approx([0, 0.2, 0.9], abs=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    held_out_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    )
    actual = values(
        held_out_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert score_texts(documents(spark, []), lit(False), order=1).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_integer_packing_round_trips(numbers):
    numbers = np.array(numbers, np.uint64)
    assert np.array_equal(unpack(pack(numbers)), numbers)
    assert np.array_equal(
        unpack(pack_deltas(np.sort(numbers))).cumsum(), np.sort(numbers)
    )

"""Rank documents by quality with a Bradley-Terry model, and drop the lowest quantile.

A document's strength is a weighted sum of its text features, and the log-odds that one document is preferred to
another equal their difference in strength. The weights therefore minimise the logistic loss on feature differences.
See Bradley and Terry, "Rank analysis of incomplete block designs", Biometrika 1952.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    first,
    floor,
    lit,
    posexplode,
    xxhash64,
)

from barwright.llm.texts import per_text, spread
from barwright.llm.vectors import to_matrix
from barwright.scale.scratch import materialize

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_IN_CLASS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_N_FEATURES = 2 * (len(_BYTE_CLASSES) + 9)

_RIDGE = 1.0
_CALIBRATION_RIDGE = 0.01
_NEWTON_STEPS = 50
_STEPS_PER_UNIT = 64


def text_features(text: bytes) -> np.ndarray | None:
    """Compute language-agnostic character, word and repetition ratios for a text, plus their square roots.

    All features are between 0 and 1. Returns None if the text has no words.
    """
    words = text.lower().split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    ratios = np.array(
        [
            *_IN_CLASS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text),
            1 / len(words),
            len(words) / len(text),
            len(word_counts) / len(words),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(eq, words, words[1:])) / len(words),
            1 - len(text.translate(None, _NOT_LETTERS).split()) / len(words),
            1 - len(set(lines)) / len(lines),
            sum(line.endswith(b".") for line in lines) / len(lines),
            max(0, 1 - len(zstandard.compress(text, 1)) / len(text)),
        ]
    )
    return np.concatenate([ratios, np.sqrt(ratios)])


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray | float, ridge: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights to pairwise feature differences (preferred minus rejected). Return zeros if there are no pairs."""
    scales = (
        np.linalg.norm(feature_diffs, axis=0) / math.sqrt(max(1, len(feature_diffs)))
        + 0.01
    )
    return _fit_logistic(feature_diffs / scales, 1.0, _RIDGE) / scales


def _with_features(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join `features` onto a bounded sample by `doc_id`. Ids whose text is missing or has no words are dropped."""
    texts = spread(docs.select("doc_id", "text")).join(
        broadcast(sample.select("doc_id")), "doc_id", "semi"
    )
    doc_features = texts.select(
        "doc_id", per_text(text_features, pa.list_(pa.float64())).alias("features")
    )
    return sample.join(
        doc_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .dropna(),
        "doc_id",
    )


def _take_bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    return materialize(
        df.dropna().distinct().orderBy(xxhash64(*df.columns)).limit(max_rows)
    )


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model. When fitted to labels, strength is also the log-odds of good quality."""

    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def from_preferences(
        cls, docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000
    ) -> "Ranker":
        """Fit to at most `max_pairs` rows of `better_id` and `worse_id`, sampled by hash.

        Pairs are deduplicated. Those with a null, an unknown id or a text without words are skipped.
        """
        pairs = _take_bounded_sample(
            preferences.select("better_id", "worse_id"), max_pairs
        )
        pair_docs = pairs.select(
            "*", posexplode(array("better_id", "worse_id")).alias("side", "doc_id")
        )
        pair_features = (
            _with_features(docs, pair_docs)
            .groupBy(*pairs.columns)
            .pivot("side", [0, 1])
            .agg(first("features"))
        )
        pair_features = pair_features.dropna().orderBy(*pairs.columns).toArrow()
        return cls(
            _fit_bradley_terry(
                to_matrix(pair_features["0"], _N_FEATURES)
                - to_matrix(pair_features["1"], _N_FEATURES)
            )
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 30_000,
        seed: int = 0,
    ) -> "Ranker":
        """Fit to at most `max_labelled` rows of `doc_id` and `quality` (1 or 0), sampled by hash.

        Positive and negative examples are paired at random, giving twice as many pairs as there are documents.
        Label rows are deduplicated. Other label values, unknown ids and texts without words are skipped.
        Unless both classes are present, all texts get the same strength.
        """
        sample = _take_bounded_sample(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)"), max_labelled
        )
        labelled = (
            _with_features(docs, sample)
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        )
        features = to_matrix(labelled["features"], _N_FEATURES)
        is_positive = labelled["quality"].to_numpy() == 1
        positives = np.flatnonzero(is_positive)
        negatives = np.flatnonzero(~is_positive)
        n_pairs = 2 * len(is_positive) if len(positives) and len(negatives) else 0
        rng = np.random.default_rng(seed)
        winners, losers = (
            rng.permutation(np.resize(indices, n_pairs))
            for indices in (positives, negatives)
        )
        weights = _fit_bradley_terry(features[winners] - features[losers])

        # Pairs determine only differences in strength. Platt scaling calibrates strengths to the labels' log-odds.
        design_matrix = np.column_stack([features @ weights, np.ones(len(features))])
        slope, intercept = _fit_logistic(
            design_matrix, is_positive.astype(float), _CALIBRATION_RIDGE
        )
        return cls(slope * weights, float(intercept))

    def strength(self) -> Column:
        """Return the strength of the `text` column, or null for texts without words."""
        weights, intercept = self.weights, self.intercept

        def compute_strength(text: bytes) -> float | None:
            features = text_features(text)
            return None if features is None else features @ weights + intercept

        return per_text(compute_strength, pa.float64())


def _compute_quantile_threshold(
    strengths: DataFrame, drop_share: float | None, pass_mark: float
) -> float:
    """Return a strength threshold that drops the lowest `drop_share` of documents, or fewer if strengths tie.

    Features are bounded, and so are strengths. Their histogram with a bin width of 1/64 is therefore small at any
    scale. Among thresholds that drop the same documents, the one nearest to the log-odds of `pass_mark` is chosen.
    """
    binned = strengths.dropna(subset="strength").groupBy(
        floor(col("strength") * _STEPS_PER_UNIT).alias("step")
    )
    histogram = (
        binned.agg(count("*"), F.sum(1 / (1 + exp("strength"))))
        .toArrow()
        .sort_by("step")
    )
    bins, n_docs, n_expected_bad = (column.to_numpy() for column in histogram.columns)
    n_to_drop = (
        n_expected_bad.sum() if drop_share is None else drop_share * n_docs.sum()
    )
    cutoff_index = np.searchsorted(np.cumsum(n_docs), round(n_to_drop), side="right")
    lower_bound = (
        (bins[cutoff_index - 1] + 1) / _STEPS_PER_UNIT if cutoff_index else -math.inf
    )
    upper_bound = (
        bins[cutoff_index] / _STEPS_PER_UNIT if cutoff_index < len(bins) else math.inf
    )
    return float(
        np.clip(math.log(pass_mark / (1 - pass_mark)), lower_bound, upper_bound)
    )


def rate(
    docs: DataFrame,
    ranker: Ranker,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Score each input row, returning `doc_id`, `strength`, a `score` from 0 to 1 and a `kept` flag.

    The lowest `drop_share` of the documents with words are not kept; ties at the threshold are all kept.
    By default, this is the fraction of these documents that a ranker fitted to labels expects to be low quality.
    The score is a logistic function of the strength that equals `pass_mark` at the threshold.
    A text that is null or has no words gets a null strength, scores 0 and is not kept.
    Null ids and duplicate rows are preserved.
    """
    strengths = materialize(
        spread(docs.select("doc_id", "text")).select(
            "doc_id", ranker.strength().alias("strength")
        )
    )
    gap_to_threshold = _compute_quantile_threshold(
        strengths, drop_share, pass_mark
    ) - col("strength")
    score = coalesce(
        pass_mark / (pass_mark + (1 - pass_mark) * exp(gap_to_threshold)), lit(0.0)
    )
    return strengths.withColumn("score", score).withColumn(
        "kept", col("score") >= pass_mark
    )


def filter_by_quality(
    docs: DataFrame, ranker: Ranker, drop_share: float | None = None
) -> DataFrame:
    """Return the rows that `rate` keeps, with all their columns. Texts are read twice to avoid shuffling them."""
    strengths = materialize(
        spread(docs.select("text")).select(ranker.strength().alias("strength"))
    )
    return docs.filter(
        ranker.strength()
        >= _compute_quantile_threshold(strengths, drop_share, pass_mark=0.5)
    )

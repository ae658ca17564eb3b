"""Score texts with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates its maximum-likelihood estimate given the previous n - 1 tokens with the next lower
order, down to a uniform distribution over the vocabulary plus one unknown word. Interpolation weights depend on the
context's count, bucketed by powers of two. They are fitted by expectation-maximisation on leave-one-out counts: each
training text in turn is subtracted from the counts and used as held-out data.
See Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data", 1980.

No n-grams are pruned, and the counts stay distributed: each block of texts looks up only its own n-grams.
Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)
from xxhash import xxh3_64_intdigest

from barwright.llm.tables import materialize_with_shuffle_cleanup
from barwright.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    compute_corpus_totals,
    concat_totals,
    pack,
    pack_deltas,
    build_counts_row,
    unpack,
)
from barwright.llm.texts import split_batches, spread, text_bytes

# Whitespace is never a word, so it is safe to use as the end-of-text token.
_END_TOKEN = b" "
_START_KEY = 0
_BLOCKS_PER_SHARD = 4
_N_BUCKETS = 64
_MAX_ORDER = 5
_EM_STEPS = 200


@dataclass(frozen=True)
class _TrainingStats:
    """Text count, token count and vocabulary size of the training set."""

    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def uniform(self) -> float:
        return 1 / (self.n_distinct + 1)


class _TokenBlock:
    """The concatenated tokens of a block of texts."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.tokens = unpack(row["words"][0].as_py()).cumsum()[
            unpack(row["tokens"][0].as_py())
        ]
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.is_training = np.repeat(
            np.logical_not(row["held_out"][0].as_py()), self.lengths
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, and the index of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(n - 1):
            context = self.preceding(keys, _START_KEY)
            keys = (context ^ (context >> 31)) * np.uint64(
                0x9E3779B97F4A7C15
            ) + self.tokens
        return np.unique(keys, return_inverse=True)

    def counts(
        self, totals: pa.Table, n: int, delete_own_text: bool = False
    ) -> np.ndarray:
        """Return the training-set count of the n-gram ending at each token."""
        keys, inverse = self.ngrams(n)
        counts = concat_totals(totals.filter(pc.equal(totals["n"], n))).astype(
            np.int64
        )[inverse]
        if delete_own_text:
            text_ngram_keys = (
                np.repeat(np.arange(len(self.lengths)), self.lengths) * len(keys)
                + inverse
            )
            _, own_inverse, own_counts = np.unique(
                text_ngram_keys, return_inverse=True, return_counts=True
            )
            counts -= own_counts[own_inverse] * self.is_training
        return counts

    def estimates(
        self, counts: list[np.ndarray], n_tokens: int | np.ndarray, n_texts: int
    ) -> tuple[list, list]:
        """Return each token's maximum-likelihood estimate and context bucket (0 if unseen) for every order."""
        contexts = [
            np.broadcast_to(n_tokens, self.tokens.shape),
            *(self.preceding(c, n_texts) for c in counts[:-1]),
        ]
        estimates = [
            count / np.maximum(context, 1)
            for count, context in zip(counts, contexts, strict=True)
        ]
        return estimates, [
            np.sign(contexts[0]),
            *(np.frexp(context)[1] for context in contexts[1:]),
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token `values` within each text."""
        return np.add.reduceat(values, self.starts)


def _tokenise(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", block_bytes):
        texts = (
            chain(text.lower().split(), [_END_TOKEN])
            for text in batch["text"].to_pylist()
        )
        hashed = [
            np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64) for tokens in texts
        ]
        vocabulary, tokens = np.unique(np.concatenate(hashed), return_inverse=True)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "lengths": pa.array(map(len, hashed)),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(batch)], values)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {**row, "words": [pack_deltas(vocabulary)], "tokens": [pack(tokens)]}
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _TokenBlock(row)
        keys, inverse = block.ngrams(n)
        yield pa.RecordBatch.from_pylist(
            [
                build_counts_row(
                    row["block"][0].as_py(),
                    keys,
                    np.bincount(inverse, block.is_training),
                )
            ]
        )


def _compute_held_out_counts(
    row: pa.Table, totals: pa.Table, stats: _TrainingStats, order: int
) -> pa.Table:
    """Aggregate leave-one-out statistics for the training tokens, excluding each token's own text from the counts.

    Tokens share a histogram cell, which sums their estimates, if they have the same buckets and their estimates lie
    between the same powers of four. The number of cells therefore grows only logarithmically with corpus size.
    """
    block = _TokenBlock(row)
    counts = [
        block.counts(totals, n, delete_own_text=True) for n in range(1, order + 1)
    ]
    n_other_tokens = stats.n_tokens - np.repeat(block.lengths, block.lengths)
    estimates, buckets = block.estimates(counts, n_other_tokens, stats.n_texts - 1)
    magnitudes = [
        np.where(estimate > 0, 1 + (1 - np.frexp(estimate)[1]) // 2, 0)
        for estimate in estimates
    ]
    axes = [axis[block.is_training] for axis in buckets + magnitudes]
    cells, inverse = np.unique(
        np.ravel_multi_index(axes, [_N_BUCKETS] * len(axes)), return_inverse=True
    )
    sums = {
        f"sum_{n}": np.bincount(inverse, e[block.is_training]).astype(float)
        for n, e in enumerate(estimates)
    }
    return pa.table({"cell": cells, "n_tokens": np.bincount(inverse), **sums})


def _interpolate(
    estimates: list, buckets: list, weights: np.ndarray, uniform: float
) -> list[np.ndarray]:
    """Return the interpolated probabilities at every order, starting with the uniform probability."""
    probs = [uniform]
    for estimate, bucket, bucket_weights in zip(
        estimates, buckets, weights, strict=True
    ):
        weight = bucket_weights[bucket]
        probs.append(weight * estimate + (1 - weight) * probs[-1])
    return probs


def fit_weights(
    estimates: list, buckets: list, n_tokens: np.ndarray, uniform: float
) -> np.ndarray:
    """Fit the interpolation weight for each order and bucket by EM, maximising the held-out likelihood.

    Add-half smoothing keeps the fitted weights strictly between 0 and 1. Unseen contexts have weight 0.
    """
    weights = np.full((len(estimates), _N_BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(_EM_STEPS):
        probs, remaining_mass = (
            _interpolate(estimates, buckets, weights, uniform),
            n_tokens,
        )
        for n in reversed(range(len(estimates))):
            assigned_mass = (
                remaining_mass * weights[n, buckets[n]] * estimates[n] / probs[n + 1]
            )
            assigned, total = (
                np.bincount(buckets[n], mass, _N_BUCKETS)
                for mass in (assigned_mass, remaining_mass)
            )
            weights[n, 1:] = ((assigned + 0.5) / (total + 1))[1:]
            remaining_mass = remaining_mass - assigned_mass
    return weights


def _learn_weights(cells: DataFrame, stats: _TrainingStats, order: int) -> np.ndarray:
    histogram = (
        materialize_with_shuffle_cleanup(cells.groupBy("cell").sum(*cells.columns[1:]))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, n_tokens, *sums = (column.to_numpy() for column in histogram.columns)
    buckets = np.unravel_index(cell_ids, [_N_BUCKETS] * 2 * order)[:order]
    return fit_weights(
        [total / n_tokens for total in sums], list(buckets), n_tokens, stats.uniform
    )


def _score_block(
    row: pa.Table, totals: pa.Table, stats: _TrainingStats, weights: np.ndarray
) -> pa.Table:
    block = _TokenBlock(row)
    counts = [block.counts(totals, n) for n in range(1, len(weights) + 1)]
    probs = _interpolate(
        *block.estimates(counts, stats.n_tokens, stats.n_texts), weights, stats.uniform
    )
    add_one_probs = (counts[0] + 1) / (stats.n_tokens + stats.n_distinct + 1)
    scores = {
        "doc_id": row["doc_id"][0].values,
        "held_out": row["held_out"][0].values,
        "n_tokens": block.lengths,
        "n_known": block.per_text(np.sign(counts[0])),
        "train_tokens": np.full(len(block.lengths), stats.n_tokens),
        "base_score": block.per_text(np.log10(add_one_probs)),
        "score": block.per_text(np.log10(probs[-1])),
    }
    return pa.table(scores)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    *,
    block_bytes: int = 3 << 20,
    bits_per_cut: int = 9,
) -> DataFrame:
    """Train a model on the documents that aren't `held_out`, and score all documents with it.

    Tokens are the words, with A-Z lower-cased, plus one end token. Returns one row per input row: `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (the log10 probability
    under an add-one unigram model), `score` (the log10 probability under this model) and `perplexity`.

    A null or empty text yields only the end token. A null `held_out` is treated as false; null ids are passed through.
    Duplicate rows are counted and returned once per occurrence. If the training set is empty, all scores are 0.

    Texts of any length are processed whole, in blocks of about `block_bytes`. A block's counts are split into at most
    2 ** `bits_per_cut` chunks per shuffle. Neither setting affects the scores.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {_MAX_ORDER}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = spread(
        docs.select(
            "doc_id", coalesce(held_out, lit(False)).alias("held_out"), text_bytes()
        )
    )
    schema = f"doc_id array<{id_type}>, held_out array<boolean>, lengths array<long>, words binary, tokens binary"
    blocks = texts.mapInArrow(partial(_tokenise, block_bytes=block_bytes), schema)
    blocks = materialize_with_shuffle_cleanup(
        blocks.withColumn("block", monotonically_increasing_id())
    )

    lengths = blocks.select(inline(arrays_zip("held_out", "lengths")))
    train_length = when(~col("held_out"), col("lengths"))
    n_texts, n_tokens = lengths.agg(F.count(train_length), F.sum(train_length)).first()
    shard_bits = math.ceil(math.log2(max(1, blocks.count() / _BLOCKS_PER_SHARD)))

    def compute_ngram_totals(n: int) -> DataFrame:
        partial_counts = blocks.drop("doc_id").mapInArrow(
            partial(_count_ngrams, n=n), PARTIAL_COUNTS_SCHEMA
        )
        return compute_corpus_totals(
            partial_counts, shard_bits, bits_per_cut
        ).withColumn("n", lit(n))

    ngram_totals = [compute_ngram_totals(n) for n in range(1, order + 1)]
    stats = _TrainingStats(
        n_texts, n_tokens or 0, ngram_totals[0].agg(F.sum("n_counted")).first()[0] or 0
    )
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, ngram_totals).groupBy("block")
    )

    cell_schema = ", ".join(
        ["cell long, n_tokens long", *(f"sum_{n} double" for n in range(order))]
    )
    cells = cogrouped.applyInArrow(
        lambda row, totals: _compute_held_out_counts(row, totals, stats, order),
        cell_schema,
    )
    weights = _learn_weights(cells, stats, order)

    scores = cogrouped.applyInArrow(
        lambda row, totals: _score_block(row, totals, stats, weights),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))

"""Identify each document's language by combining its text with its source metadata.

    posterior  ~  P(text | language)  x  P(declared tag | language)  x  P(language | host)

The text is scored by naive Bayes over byte 4-grams. The other two factors are estimated from the input corpus, using
each text's normalised likelihoods as a soft vote. The host prior is smoothed hierarchically towards the site, domain,
top-level domain and corpus priors, so a host seen only once backs off to, say, the prior for `.de`. All counts are
leave-one-out: a document's own vote is excluded when scoring it.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    zip_with,
)

from barwright.llm.texts import per_text, row_key, salt_columns, spread, text_bytes
from barwright.llm.verdicts import filter_by_decisions
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize

UNDETERMINED = "und"

_GRAM_BYTES = 4
_SLOT_BITS = 17
_N_SLOTS = 1 << _SLOT_BITS
_GRAM_BATCH_SIZE = 1 << 14
_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_LETTERS_ONLY_TABLE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
# Assumed fraction of text in any language that consists of names, quotations and noise.
_NOISE = 0.1
# Weight of the prior when smoothing, as a pseudo-count of documents.
_PRIOR_DOCS = 5.0
# Prior probability that a declared tag is correct, before updating on the corpus.
_TAG_RELIABILITY = 0.8
# Parent levels of a host, mapped to the number of trailing DNS labels they keep.
_HOST_LEVELS = {"suffix": 1, "domain": 2, "site": 3}


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `en-GB`, or null if the tag specifies no language."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~code.isin("", UNDETERMINED), code)


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract `doc_id`, the main `text`, the `declared` tag and the `host` from `page_id`, `url` and `html`."""
    boilerplate = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    )
    text = regexp_replace(
        regexp_replace("html", boilerplate, " "), r"<[^<>]*+>|&#?\w++;", " "
    )
    return pages.select(
        col("page_id").alias("doc_id"),
        text.alias("text"),
        regexp_extract(
            "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", 1
        ).alias("declared"),
        regexp_extract(
            "url", r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        ).alias("host"),
    )


def _slots(text: bytes) -> np.ndarray:
    """Return the hash slot of each 4-gram, after reducing the text to letters with one space around each word."""
    words = text.lower().translate(_LETTERS_ONLY_TABLE).split()
    padded = b" " + b" ".join(words) + b"  "
    ngrams = np.ndarray(len(padded) - _GRAM_BYTES + 1, "<u4", padded, strides=(1,))
    return (ngrams * np.uint32(2654435761)) >> (32 - _SLOT_BITS)


def _compute_log_likelihoods(
    slots: np.ndarray, log_probabilities: np.ndarray
) -> np.ndarray:
    """Sum log probabilities per language in chunks, as a book's full n-gram by language matrix would take gigabytes."""
    chunks = (
        slots[start : start + _GRAM_BATCH_SIZE]
        for start in range(0, len(slots), _GRAM_BATCH_SIZE)
    )
    # Correct for overlapping 4-grams counting every byte four times.
    return (
        sum(
            np.ones(len(chunk)) @ log_probabilities.take(chunk, axis=0)
            for chunk in chunks
        )
        / _GRAM_BYTES
    )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_SLOTS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["lang"].to_pylist(), batch["text"], strict=True
        ):
            np.add.at(counts[language], _slots(text.as_py()), 1)
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "n": slot_counts[slots],
            }
        )


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed 4-grams by language. The first language, `und`, has a uniform distribution."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, max_languages: int = 256) -> "TextModel":
        """Fit the model on the `text` and `lang` columns, skipping rows whose tag specifies no language.

        The model takes half a megabyte per language. Raises `ValueError` if there are more than `max_languages`.
        """
        df = labelled.select(
            parse_language_code(col("lang")).alias("lang"), text_bytes()
        ).dropna()
        known_languages = sorted(
            row.lang for row in df.select("lang").distinct().take(max_languages + 1)
        )
        if len(known_languages) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages")
        languages = [UNDETERMINED, *known_languages]
        partial_counts = spread(df).mapInArrow(
            _count_slots, "lang string, slot long, n long"
        )
        totals = (
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((_N_SLOTS, len(languages)))
        counts[
            totals["slot"].to_numpy(),
            pc.index_in(totals["lang"], pa.array(languages)).to_numpy(),
        ] = totals["n"]
        counts[:, 0] = 1
        frequencies = counts / np.maximum(counts.sum(axis=0), 1)
        return cls(
            languages,
            np.log((1 - _NOISE) * frequencies + _NOISE / _N_SLOTS).astype(np.float32),
        )

    def likelihoods(self) -> Column:
        """Return per-language likelihoods of the `text` column, normalised to sum to 1; null if it has no letters."""
        log_probabilities = self.log_probabilities

        def score_text(text: bytes) -> np.ndarray | None:
            slots = _slots(text)
            if not len(slots):
                return None
            log_likelihoods = _compute_log_likelihoods(slots, log_probabilities)
            likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
            return likelihoods / likelihoods.sum()

        return per_text(score_text, pa.list_(pa.float64()))


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sum_votes(votes_column: str, n_languages: int) -> Column:
    return array(
        *(coalesce(F.sum(col(votes_column)[i]), lit(0.0)) for i in range(n_languages))
    )


def _smooth_vote_shares(votes: Column | str, prior: Column | str) -> Column:
    """Return the leave-one-out language distribution of `votes`, smoothed towards `prior`."""
    n_others = greatest(_array_sum(votes) - _array_sum("vote"), lit(0.0))
    other_votes = zip_with(
        votes, "vote", lambda total, own_vote: greatest(total - own_vote, lit(0.0))
    )
    return zip_with(
        other_votes,
        prior,
        lambda n, prob: (n + _PRIOR_DOCS * prob) / (n_others + _PRIOR_DOCS),
    )


def _aggregate_host_votes(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Sum the votes for each `host` and its parent levels. A level's votes are null if it equals the host itself."""
    hosts = (
        evidence.dropna(subset="host")
        .groupBy("host")
        .agg(_sum_votes("vote", n_languages).alias("host_votes"))
    )
    levels = {
        level: substring_index("host", ".", -n_labels)
        for level, n_labels in _HOST_LEVELS.items()
    }
    hosts = result = materialize(hosts.withColumns(levels))
    for level in _HOST_LEVELS:
        votes_column = f"{level}_votes"
        level_votes = hosts.groupBy(level).agg(
            _sum_votes("host_votes", n_languages).alias(votes_column)
        )
        result = lookup_join(result, level_votes, [level], spread=["host"])
        result = result.withColumn(
            votes_column, when(col(level) != col("host"), col(votes_column))
        ).drop(level)
    return materialize(result)


def identify_languages(docs: DataFrame, model: TextModel) -> DataFrame:
    """Predict the language of each row, given `doc_id`, `text`, `declared` (a language tag) and `host`.

    Returns one row per input row: `doc_id`, `lang`, its posterior as `confidence`, `text_lang` (the text-only
    prediction), and the normalised `declared` and `host`. Text that resembles no known language is labelled `und`; a
    language closely related to a known one is classified as that one. Null, empty or malformed evidence is ignored,
    so a text without letters has a null `text_lang` and is classified from its metadata. Ties resolve to `und`, then
    alphabetically. Null ids are passed through, and duplicate rows vote once per occurrence.
    """
    languages = lit(list(model.languages))
    n_languages = len(model.languages)
    evidence = spread(docs.select("doc_id", "text", "declared", "host")).select(
        "doc_id",
        parse_language_code(col("declared")).alias("declared"),
        nullif(btrim(lower("host"), lit(". ")), lit("")).alias("host"),
        model.likelihoods().alias("by_text"),
    )
    evidence = materialize(evidence).withColumn(
        "vote", coalesce("by_text", lit([0.0] * n_languages))
    )
    tag_votes = materialize(
        evidence.groupBy("declared").agg(
            _sum_votes("vote", n_languages).alias("tag_votes")
        )
    )
    corpus_votes = lit(tag_votes.agg(_sum_votes("tag_votes", n_languages)).first()[0])

    df = lookup_join(
        evidence, tag_votes, ["declared"], "left", spread=salt_columns("doc_id")
    )
    df = lookup_join(
        df,
        _aggregate_host_votes(evidence, n_languages),
        ["host"],
        "left",
        spread=salt_columns("doc_id"),
    )
    uniform = lit([1 / n_languages] * n_languages)
    df = df.withColumn(
        "overall", _smooth_vote_shares(corpus_votes, uniform)
    ).withColumn("prior", col("overall"))
    for level in (*_HOST_LEVELS, "host"):
        df = df.withColumn(
            "prior", coalesce(_smooth_vote_shares(f"{level}_votes", "prior"), "prior")
        )

    # By Bayes' rule P(tag | language) is proportional to P(language | tag) / P(language).
    tag_lang = when(
        array_contains(languages, col("declared")), col("declared")
    ).otherwise(UNDETERMINED)
    tag_prior = zip_with(
        languages,
        "overall",
        lambda code, prob: prob
        + _TAG_RELIABILITY * ((code == tag_lang).cast("double") - prob),
    )
    tag_likelihood = zip_with(
        _smooth_vote_shares("tag_votes", tag_prior),
        "overall",
        lambda prob, prior: prob / prior,
    )
    joint = col("prior")
    for factor in (col("by_text"), tag_likelihood):
        joint = zip_with(
            joint, coalesce(factor, uniform), lambda acc, likelihood: acc * likelihood
        )

    def argmax_language(scores: str) -> Column:
        return get(
            languages, array_position(col(scores), array_max(scores)).cast("int") - 1
        )

    return df.withColumn("joint", joint).select(
        "doc_id",
        argmax_language("joint").alias("lang"),
        (array_max("joint") / _array_sum("joint")).alias("confidence"),
        argmax_language("by_text").alias("text_lang"),
        "declared",
        "host",
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any known language) with at least `min_confidence`.

    Uses `lang` as the declared tag and `source` as the host. Preserves all columns and drops texts without letters.
    """
    key_columns = ["text", "lang", "source"]
    key = row_key(*key_columns)
    evidence = docs.select(
        key.alias("doc_id"),
        "text",
        col("lang").alias("declared"),
        col("source").alias("host"),
    )
    is_target_language = col("lang").isin(
        list(model.languages[1:] if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & col("text_lang").isNotNull()
        & (col("confidence") >= min_confidence)
    )
    decisions = identify_languages(evidence, model).select(
        col("doc_id").alias("key"), is_accepted.alias("kept")
    )
    return filter_by_decisions(
        docs, decisions, key_columns, expect_few=languages is None
    )

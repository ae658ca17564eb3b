"""Detect license passages anywhere in a text, using only built-in Spark functions.

A notice is a tiny part of its document, so document-level MinHash would never match it. Texts are therefore split into
small overlapping windows and templates into chunks (`piece`), such that any chunk-sized span of a text fits in one
window. A window that shares a MinHash band with a chunk is a candidate for that template, and the passage around the
window is then verified by exact containment: the fraction of the template's shingles that it contains.
See Broder, "On the resemblance and containment of documents", 1997.

Windows are hashed and looked up in the stage that reads the texts. Only candidate passages are shuffled.
"""

import json
import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barwright.llm.license_templates import TEMPLATES, Template
from barwright.llm.texts import spread

# An index entry is eight numbers, so this bounds the broadcast index at about 100 MB.
_MAX_INDEX_ROWS = 1_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and MinHash LSH parameters. Window and chunk (`piece`) sizes are in shingles."""

    min_containment: float = 0.8
    shingle_words: int = 2
    window: int = 5
    piece: int = 3
    rows_per_band: int = 2
    miss_chance: float = 1e-3

    def least_shared(self, n_shingles: int) -> int:
        """Return the minimum number of shingles that a matching template's best chunk shares with one window.

        However the missing shingles are distributed, at least one chunk is missing no more than the average.
        """
        chunk_size = min(self.piece, n_shingles)
        n_missing = math.floor((1 - self.min_containment) * n_shingles + 1e-9)
        return max(1, chunk_size - n_missing // (n_shingles // chunk_size))

    def least_similarity(self, n_shingles: int) -> float:
        """Return the minimum Jaccard similarity between a matching template's best chunk and its window."""
        min_shared = self.least_shared(n_shingles)
        return min_shared / (self.window + min(self.piece, n_shingles) - min_shared)

    def n_bands(self, template_sizes: Sequence[int]) -> int:
        """Return the number of bands needed to keep the weakest match's false negative rate within `miss_chance`."""
        collision_prob = (
            min(map(self.least_similarity, template_sizes)) ** self.rows_per_band
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
        )

    def n_shingles(self, template: Template) -> int:
        """Return the number of shingles in a template."""
        return len(re.findall(r"[^\W_]+", template.text)) - self.shingle_words + 1


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words_col: str, size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words_col) - size + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, size), " ")
    )


def _explode_bands(
    df: DataFrame, window_size: int, stride: int, settings: ScanSettings, n_bands: int
) -> DataFrame:
    """Explode `words` into one row per window and band, with the window's `start` and shingles and the band's `key`."""
    last_start = F.size("words") - settings.shingle_words
    windows = df.withColumn(
        "start",
        explode(when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))),
    )

    # Represent shingles as columns and bands as rows to keep all hashing in generated code.
    def hash_shingle(position: int) -> Column:
        first_word = least(col("start") + position, last_start)
        return xxhash64(
            *(get("words", first_word + i) for i in range(settings.shingle_words))
        )

    shingles = {
        f"shingle_{position}": hash_shingle(position) for position in range(window_size)
    }
    salts = lit([random.Random(band).getrandbits(62) for band in range(n_bands)])
    bands = windows.withColumns(shingles).withColumn("salt", explode(salts))

    def min_hash(band_row: int) -> Column:
        hashes = [
            xxhash64(col(name).bitwiseXOR(col("salt") + band_row)) for name in shingles
        ]
        return least(*hashes) if window_size > 1 else hashes[0]

    band_key = xxhash64(*map(min_hash, range(settings.rows_per_band)))
    return bands.select(*df.columns, "start", *shingles, band_key.alias("key"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    entries = [
        {**t._asdict(), "least_shared": settings.least_shared(settings.n_shingles(t))}
        for t in templates
    ]
    schema = (
        "array<struct<license: string, form: string, text: string, least_shared: int>>"
    )
    exploded = posexplode(from_json(lit(json.dumps(entries)), schema)).alias(
        "template", "entry"
    )
    template_df = (
        spark.range(1, numPartitions=1).select(exploded).select("template", "entry.*")
    )
    return template_df.withColumn("words", _extract_words("text")).drop("text")


def _build_template_index(
    templates: DataFrame, settings: ScanSettings, n_bands: int
) -> DataFrame:
    """Build the LSH index, with one row per full template chunk and band. A shorter template counts as one chunk."""
    n_shingles = F.size("words") - settings.shingle_words + 1
    chunks = _explode_bands(
        templates, settings.piece, settings.piece, settings, n_bands
    )
    return chunks.filter(
        (col("start") == 0) | (col("start") + settings.piece <= n_shingles)
    ).select(
        "key",
        "template",
        "least_shared",
        col("start").alias("piece_start"),
        F.size("words").alias("n_words"),
        *(
            when(n_shingles > i, col(f"shingle_{i}")).alias(f"piece_{i}")
            for i in range(settings.piece)
        ),
    )


def _find_candidate_passages(
    docs: DataFrame, templates: DataFrame, settings: ScanSettings, n_bands: int
) -> DataFrame:
    """Return a candidate `passage` and its word `offset` for each `template` that a document window collides with."""
    tokenized = spread(docs.select("doc_id", "text")).select(
        "doc_id", _extract_words("text").alias("words")
    )
    windows = _explode_bands(
        tokenized,
        settings.window,
        settings.window - settings.piece + 1,
        settings,
        n_bands,
    )

    # Filter out false positives: one common phrase such as "of the" can cause a collision, but not a match.
    window_shingles = [col(f"shingle_{i}") for i in range(settings.window)]
    n_shared = sum(
        when(col(f"piece_{i}").isin(window_shingles), 1).otherwise(0)
        for i in range(settings.piece)
    )
    hits = windows.join(
        broadcast(_build_template_index(templates, settings, n_bands)), "key"
    )
    hits = hits.filter(n_shared >= col("least_shared"))

    # Pad the passage to allow for inserted words. Round its start so that hits for one match can be deduplicated.
    padding = settings.window + ceil(col("n_words") * (1 - settings.min_containment))
    offset = greatest(
        (floor((col("start") - col("piece_start")) / padding) - 1) * padding, lit(0)
    ).cast("int")
    passage = array_join(
        F.slice("words", offset + 1, (col("n_words") + 3 * padding).cast("int")), " "
    )
    return hits.select(
        "doc_id", "template", offset.alias("offset"), passage.alias("passage")
    ).distinct()


def _verify_passages(
    passages: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the best `match` that meets `min_containment` per document and template. Ties go to the earliest."""
    template_shingles = templates.withColumn(
        "wanted", _build_shingles("words", settings.shingle_words)
    ).drop("words")
    df = passages.withColumn("words", split("passage", " "))
    df = df.withColumn("found", _build_shingles("words", settings.shingle_words)).join(
        broadcast(template_shingles), "template"
    )
    positions = array_remove(
        transform("wanted", lambda shingle: array_position(col("found"), shingle)), 0
    )
    df = df.withColumn("places", positions).withColumn(
        "containment", F.size("places") / F.size("wanted")
    )
    first_word = col("offset") + array_min("places") - 1
    end_word = col("offset") + array_max("places") - 1 + settings.shingle_words
    match = struct(
        "license",
        "form",
        "containment",
        first_word.alias("first_word"),
        end_word.alias("end_word"),
    )
    best_match = min_by(match, struct(-col("containment"), first_word, end_word))
    matches = df.groupBy("doc_id", "template").agg(best_match.alias("match"))
    return matches.filter(col("match.containment") >= settings.min_containment)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that are mostly covered by one with higher containment, such as GPL 2 in a GPL 3 notice."""

    def supersedes(other: Column, match: Column) -> Column:
        overlap = least(other.end_word, match.end_word) - greatest(
            other.first_word, match.first_word
        )
        return (other.containment > match.containment) & (
            2 * overlap > match.end_word - match.first_word
        )

    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list("match").alias("matches")
    )
    best_matches = F.filter(
        "matches",
        lambda match: ~exists("matches", lambda other: supersedes(other, match)),
    )
    return matches_by_doc.select("doc_id", inline(best_matches))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and matched template: `doc_id`, `license`, `form`, `containment` and the span.

    Words are lowercased runs of letters and digits. The span is the zero-based range [`first_word`, `end_word`) of the
    best occurrence, or the earliest in a tie. Templates that match equally well are all reported.
    Documents without a match, including null and empty texts, produce no rows. Rows with the same id, including a null
    id, count as one document. Texts are never truncated.
    """
    template_sizes = [settings.n_shingles(template) for template in templates]
    if min(template_sizes, default=0) < 1 or settings.piece > settings.window:
        raise ValueError(
            "There must be templates of at least one shingle each, and a piece must fit in a window"
        )
    n_bands = settings.n_bands(template_sizes)
    if (
        n_bands * sum(math.ceil(size / settings.piece) for size in template_sizes)
        > _MAX_INDEX_ROWS
    ):
        raise ValueError(
            "The templates are too long to broadcast; scan for some of them at a time"
        )
    template_df = _build_template_table(docs.sparkSession, templates, settings)
    return _resolve_overlapping_matches(
        _verify_passages(
            _find_candidate_passages(docs, template_df, settings, n_bands),
            template_df,
            settings,
        )
    )

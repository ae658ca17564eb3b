"""Load landed CSV and JSON feed files into one typed table, with load statistics that reconcile every input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from barwright.operators.feed import normalize_feed, row_reject_reason
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.schemas import DATE, DOUBLE, FEED, LONG, MEASURES, TEXT, TIME, schema_of
from barwright.sources.landing import BROKEN_LINE
from barwright.sources.versioned import Layout, VersionedTable
from barwright.streaming.sink import TableSink

MALFORMED = "malformed"

_LANDING_COLUMNS = ["landing_day", "file_format"]
_METADATA_SCHEMA = schema_of(
    **{field.name: field.dataType for field in FEED if field.name not in MEASURES},
    landing_day=DATE,
    file_format=TEXT,
    batch=TEXT,
)
_RAW_TEXT_SCHEMA = schema_of(**dict.fromkeys([*MEASURES, BROKEN_LINE], TEXT))
_TYPED_SCHEMA = schema_of(_METADATA_SCHEMA, **dict.fromkeys(MEASURES, DOUBLE))
_QUARANTINE_SCHEMA = schema_of(_METADATA_SCHEMA, texts=_RAW_TEXT_SCHEMA, reason=TEXT)
_COUNT_COLUMNS = ["n_read", "n_repeats", "n_quarantined", "n_loaded", "n_closes"]
_LOAD_STATS_SCHEMA = schema_of(
    landing_day=DATE,
    file_format=TEXT,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    max_close=DOUBLE,
    first_ts=TIME,
    last_ts=TIME,
)


class FeedFileLoad(TableSink):
    """Maintains the `typed`, `quarantine` and `tallies` tables. The checkpoint tracks which files have been loaded.

    A row whose `seq` was seen before, in any file, is a duplicate. Of the remaining rows, those that are malformed,
    lack a timestamp or cannot be parsed are quarantined with their raw text.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.typed = VersionedTable(
            spark,
            f"{folder}/typed",
            _TYPED_SCHEMA,
            Layout.by_day("landing_day", ["seq"]),
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self.tallies = VersionedTable(spark, f"{folder}/tallies", _LOAD_STATS_SCHEMA)

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Return distinct typed rows, counted in `n_copies`. Only rows with a reject `reason` keep their raw text."""
        # The fields of a corrupt record can't be trusted, so null its seq to exclude it from deduplication by seq.
        rows = batch.withColumns(
            {
                "seq": when(col(BROKEN_LINE).isNull(), col("seq")),
                "texts": struct(*_RAW_TEXT_SCHEMA.names),
            }
        )
        reason = when(col("seq").isNull(), MALFORMED).otherwise(row_reject_reason())
        validated = normalize_feed(rows.drop(BROKEN_LINE)).withColumns(
            {"reason": reason, "texts": when(reason.isNotNull(), col("texts"))}
        )
        return validated.groupBy(*validated.columns).agg(count("*").alias("n_copies"))

    def write(self, reduced: DataFrame, label: str) -> None:
        """Append the non-duplicate rows and this batch's load statistics."""
        flagged = self._with_novelty(reduced, label).withColumn("batch", lit(label))
        is_loaded = col("is_new") & col("reason").isNull()
        is_quarantined = col("is_new") & col("reason").isNotNull()
        self.typed.append(flagged.filter(is_loaded), label)
        self.quarantine.append(flagged.filter(is_quarantined), label)

        close = when(is_loaded, col("close"))
        ts = when(is_loaded, col("ts"))
        load_stats = flagged.groupBy(*_LANDING_COLUMNS).agg(
            F.sum("n_copies").alias("n_read"),
            (F.sum("n_copies") - count_if("is_new")).alias("n_repeats"),
            count_if(is_quarantined).alias("n_quarantined"),
            count_if(is_loaded).alias("n_loaded"),
            count(close).alias("n_closes"),
            F.max(close).alias("max_close"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
        self.tallies.append(load_stats, label)

    def account(self) -> DataFrame:
        """Return row counts by outcome and the loaded rows' max close and time range, per landing day and format."""
        return (
            self.tallies.read()
            .groupBy(*_LANDING_COLUMNS)
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.max("max_close").alias("max_close"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    def _with_novelty(self, reduced: DataFrame, label: str) -> DataFrame:
        """Add `is_new`. For a duplicate seq, an earlier batch takes precedence, then the earliest landing day."""
        min_seq, max_seq = reduced.agg(F.min("seq"), F.max("seq")).first()
        stored = (
            self.typed.read()
            .select("seq", "batch")
            .union(self.quarantine.read().select("seq", "batch"))
        )
        # Stored files are sorted by seq, so the range filter skips most of them.
        seen_seqs = stored.filter(
            col("seq").between(min_seq, max_seq) & (col("batch") != label)
        )

        incoming = reduced.withColumn(
            "claim", concat_ws("/", *_LANDING_COLUMNS, xxhash64(*reduced.columns))
        )
        candidates = (
            incoming.select("seq", "claim")
            .dropna()
            .union(seen_seqs.select("seq", lit("")))
        )
        duplicate_seqs = (
            candidates.groupBy("seq").count().filter("count > 1").select("seq")
        )
        first_per_seq = (
            candidates.join(duplicate_seqs, "seq")
            .groupBy("seq")
            .agg(F.min("claim").alias("winner"))
        )
        joined = lookup_join(
            incoming, materialize(first_per_seq), ["seq"], "left", spread=["claim"]
        )
        return joined.withColumn(
            "is_new", col("winner").isNull() | (col("claim") == col("winner"))
        )

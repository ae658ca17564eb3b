"""Named queries that replay a table from a data directory through a streaming job and return its final state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.plans.working_copy import RUN_TIME, working_copy
from barwright.scale.scratch import create_scratch_folder
from barwright.schemas import BAR_KEY
from barwright.sources.landing import stream_landing, write_landing
from barwright.sources.tables import read_table
from barwright.streaming.bursts import ErrorBursts
from barwright.streaming.candles import HourlyCandles
from barwright.streaming.captures import CaptureIngest
from barwright.streaming.conversion import BahtConversion
from barwright.streaming.dedup import read_versions, start_dedup
from barwright.streaming.feed_files import FeedFileLoad
from barwright.streaming.ingest import FeedIngest
from barwright.streaming.quotes import LatestQuotes
from barwright.streaming.replay import replay_table


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed into a working copy of the store and return the resulting bars."""
    store = working_copy(spark, data_dir, "series", "bars")
    FeedIngest(store, clock=lambda: RUN_TIME).catch_up(
        replay_table(spark, data_dir, "feed")
    )
    return store.read_bars().dropna(subset=BAR_KEY)


def feed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to landing files (even seqs as CSV, odd as JSON), load them, and return the load statistics."""
    folder = create_scratch_folder(spark, "feed-files")
    feed = read_table(spark, data_dir, "feed")
    is_even = col("seq") % 2 == 0
    write_landing(feed.filter(is_even), f"{folder}/landing", "csv")
    write_landing(feed.filter(~is_even), f"{folder}/landing", "json")
    job = FeedFileLoad(spark, folder)
    job.catch_up(stream_landing(spark, f"{folder}/landing"))
    return job.account()


def capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all captures and return the latest version of each chart series' bars."""
    job = CaptureIngest(
        read_table(spark, data_dir, "series"), create_scratch_folder(spark, "captures")
    )
    job.catch_up(replay_table(spark, data_dir, "captures"))
    return job.bars.read()


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each streamed bar."""
    folder = create_scratch_folder(spark, "versions")
    start_dedup(replay_table(spark, data_dir, "feed"), folder).awaitTermination()
    return read_versions(spark, folder)


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all streamed minute bars into hourly candles."""
    job = HourlyCandles(spark, create_scratch_folder(spark, "candles"))
    job.catch_up(replay_table(spark, data_dir, "feed"))
    return job.candles.read()


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed instrument's latest close and its change from the previous bar."""
    job = LatestQuotes(spark, create_scratch_folder(spark, "quotes"))
    job.catch_up(replay_table(spark, data_dir, "feed"))
    return job.quotes()


def stream_fx_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each streamed close to baht using that day's FX rate from the same stream."""
    series = read_table(spark, data_dir, "series")
    start_date = RUN_TIME - timedelta(days=1)
    job = BahtConversion(
        series, create_scratch_folder(spark, "conversion"), started=start_date
    )
    job.catch_up(replay_table(spark, data_dir, "feed"))
    return job.converted()


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's bursts of at least three errors in the streamed run log."""
    job = ErrorBursts(
        read_table(spark, data_dir, "series"), create_scratch_folder(spark, "bursts")
    )
    job.catch_up(replay_table(spark, data_dir, "run_log"))
    return job.bursts()

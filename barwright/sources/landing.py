"""The landing folders of the feed: CSV and JSON-lines files under `<format>/landing_day=<day>`."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.functions.times import day_of
from barwright.schemas import DATE, FEED, TEXT, schema_of
from barwright.sources.folders import Folder

# Corrupt record column: the raw line if it doesn't match the feed schema, otherwise null.
BROKEN_LINE = "broken_line"

# RFC 4180 CSV with whitespace preserved. Null is an empty field and an empty string is `""`.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_landing(feed_df: DataFrame, root: str, file_format: str) -> None:
    """Append feed rows to the landing zone as `csv` or `json`."""
    landing_df = feed_df.select(*FEED.names, day_of("landed_at").alias("landing_day"))
    writer = landing_df.write.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    writer.partitionBy("landing_day").save(
        f"{root}/{file_format}", mode="append", timestampNTZFormat=_TIME_FORMAT
    )


def _stream_format(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    # A restarted query must have the same sources, so set up the source even if this format has no files yet.
    Folder(spark, f"{root}/{file_format}").create()
    reader = spark.readStream.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    # Spark reads `""` as null unless `nullValue` is overridden, so use a sentinel that appears in no file.
    reader = reader.options(
        nullValue=uuid.uuid4().hex, columnNameOfCorruptRecord=BROKEN_LINE
    )
    df = reader.schema(schema_of(FEED, **{BROKEN_LINE: TEXT}, landing_day=DATE)).load(
        f"{root}/{file_format}"
    )
    return df.withColumn("file_format", lit(file_format))


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV and JSON landing files as one stream, with `landing_day` and `file_format` columns."""
    return reduce(
        DataFrame.unionByName,
        [_stream_format(spark, root, file_format) for file_format in _FORMAT_OPTIONS],
    )

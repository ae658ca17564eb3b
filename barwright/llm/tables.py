"""Read corpus tables from a data directory, and materialize intermediate tables in long-running jobs."""

from pyspark.sql import DataFrame, SparkSession

from barwright.scale.scratch import materialize
from barwright.session import with_settings
from barwright.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df`, and have Spark delete its upstream shuffle files as soon as the table is written."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)

"""Temporary stores for running a job against a data folder without modifying it."""

from datetime import datetime

from pyspark.sql import SparkSession

from barwright.scale.scratch import create_scratch_folder
from barwright.sources.store import Store
from barwright.sources.tables import read_table

# The named queries use a fixed run time so that their results are deterministic.
RUN_TIME = datetime(2024, 2, 1)


def working_copy(spark: SparkSession, data_dir: str, *names: str) -> Store:
    """Create a store in scratch space with copies of the named tables."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    return store.import_tables(
        **{name: read_table(spark, data_dir, name) for name in names}
    )

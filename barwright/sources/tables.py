"""Data directories containing one plain Parquet table per name, each read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_present_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables from `data_dir`, skipping missing ones. The directory itself must exist."""
    directory = Folder(spark, data_dir)
    if not directory.holds("."):
        raise FileNotFoundError(f"There is no folder {data_dir}")
    return {
        name: read_table(spark, data_dir, name)
        for name in names
        if directory.holds(f"{name}.parquet")
    }


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a table to `data_dir` and read it back. The table must not exist yet."""
    path = table_path(data_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

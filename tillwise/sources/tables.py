"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the input table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, get_table_path(data_dir, name), name)


def stream_with_schema(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the schema of the input table ``name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file under a directory exactly once.

    By default, Spark skips files modified more than a week before the newest one. Without recursive file lookup,
    it also reads files twice when a file name in their batch contains a glob character.
    """
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

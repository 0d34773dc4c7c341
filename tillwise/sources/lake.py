"""Parquet and JSON folders in the data lake: staged copies, results per execution date, nested records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise import files
from tillwise.runtime import create_literal_df
from tillwise.schemas import TRANSACTIONS_SCHEMA


def stage_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, overwriting the previous copy."""
    df.write.parquet(
        files.check_safe_to_overwrite(df.sparkSession, path), mode="overwrite"
    )


def get_date_partition_path(root: str, exec_date: date) -> str:
    """The folder of one execution date under ``root``."""
    return f"{root}/exec_date={exec_date.isoformat()}"


def write_dated(df: DataFrame, root: str, exec_date: date) -> None:
    """Publish ``df`` as the result of one execution date, leaving all other dates as they are."""
    stage_parquet(df, get_date_partition_path(root, exec_date))


def write_date_partitions(df: DataFrame, root: str) -> None:
    """Dynamically overwrite the ``exec_date`` partitions in ``df`` in one job, leaving other partitions unchanged."""
    writer = df.hint("rebalance", "exec_date").write.partitionBy("exec_date")
    writer.option("partitionOverwriteMode", "dynamic").parquet(root, mode="overwrite")


def read_date_partitions(
    spark: SparkSession, root: str, schema: str, exec_date: date | None = None
) -> DataFrame:
    """Read all date partitions, or only the given one, with ``exec_date`` as the first column."""
    if exec_date is None and not _has_date_partitions(spark, root):
        return create_literal_df(spark, [], f"exec_date date, {schema}")
    reader = spark.read.schema(f"{schema}, exec_date date").option("basePath", root)
    df = reader.parquet(get_date_partition_path(root, exec_date) if exec_date else root)
    return df.select("exec_date", *df.drop("exec_date").columns)


def read_transactions(
    spark: SparkSession, path: str, exec_date: date | None = None
) -> DataFrame:
    """Read staged, cleaned transactions. If ``path`` holds date-partitioned snapshots, ``exec_date`` must select one."""
    if _has_date_partitions(spark, path):
        if exec_date is None:
            raise ValueError(
                f"{path} holds dated snapshots; name the execution date to read"
            )
        path = get_date_partition_path(path, exec_date)
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(path)


def write_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON Lines, keeping null fields and overwriting the previous output."""
    writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(
        files.check_safe_to_overwrite(df.sparkSession, path),
        mode="overwrite",
        ignoreNullFields=False,
    )


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read records written by ``write_records``."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _has_date_partitions(spark: SparkSession, folder: str) -> bool:
    return files.count(spark, folder, "exec_date=*") > 0

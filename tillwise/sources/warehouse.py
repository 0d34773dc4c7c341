"""Idempotent loads into warehouse tables in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise import files


def replace_table(
    df: DataFrame, table: str, location: str | None = None, batch: str | None = None
) -> int:
    """Overwrite a table with ``df`` and return its row count.

    Passing ``batch`` partitions the table by batch, which ``append_batch`` requires. Files are written to
    ``location``, which defaults to the table's directory in its database. Setting the path explicitly lets a
    restart overwrite files left by an interrupted load.
    """
    spark = df.sparkSession
    writer = (
        df.write
        if batch is None
        else df.withColumn("batch", lit(batch)).write.partitionBy("batch")
    )
    table_path = files.check_safe_to_overwrite(
        spark, location or _get_default_location(spark, table)
    )
    writer.saveAsTable(table, "parquet", "overwrite", path=table_path)
    return spark.table(table).count()


def append_batch(
    spark: SparkSession,
    staged_path: str,
    table: str,
    batch: str,
    other_row_count: int | None = None,
) -> int:
    """Load staged Parquet files into a table using their own schema, and return the table's row count.

    The batch's partition is overwritten, so a retry does not duplicate rows. Files whose columns or types differ
    from the table's are rejected. A caller that has just loaded the other batches can pass their total as
    ``other_row_count`` so that only this batch's partition is scanned for the count.
    """
    staged_df = spark.read.parquet(staged_path)
    target_df = spark.table(table).drop("batch")
    if sorted(staged_df.dtypes) != sorted(target_df.dtypes):
        raise ValueError(
            f"batch {batch} has the columns {staged_df.dtypes}, but {table} has {target_df.dtypes}"
        )
    spark.sql(
        "INSERT OVERWRITE IDENTIFIER(:name) PARTITION (batch = :batch) SELECT * FROM {rows}",
        args={"name": table, "batch": batch},
        rows=staged_df.select(*target_df.columns),
    )
    if other_row_count is None:
        return spark.table(table).count()
    return other_row_count + spark.table(table).filter(col("batch") == batch).count()


def register_external(spark: SparkSession, table: str, path: str, schema: str) -> None:
    """Register Parquet files as an external table, replacing any existing external table of that name."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table})
    spark.catalog.createTable(table, path, "parquet", StructType.fromDDL(schema))


def _get_default_location(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"

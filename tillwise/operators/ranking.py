"""Ranking without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillwise.runtime import materialize, create_literal_df


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank_no``.

    Spark pushes the row number filter down as a top-n within each input partition, so at most ``n``
    rows per partition and group are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize ``df`` into similarly sized range partitions, splitting large groups across partitions.

    Adds ``_range``, the partition ID in sort order, and ``_serial``, a row ID that is consecutive within a partition.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_columns))


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 0-based row index, ``position``, in the given order. The result is cheap to read repeatedly."""
    partitioned_df = range_partition(df, order_by)
    offsets, preceding_rows = [], 0
    for partition_id, row_count, min_id in sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    ):
        offsets.append((partition_id, preceding_rows - min_id))
        preceding_rows += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, position
    )

"""Tests for refund matching when neither the catalogue nor the refunds are small enough to broadcast."""

from pyspark.sql.functions import col
from tests.comparing import collect_sorted_rows
from tests.made_up import make_invoice_line
from tillwise.operators.joins import BROADCAST_BYTES_CONF_KEY, semi_join


def test_semi_join_matches_int_and_bigint_keys_above_broadcast_threshold(
    spark, configure
):
    configure(BROADCAST_BYTES_CONF_KEY, 1000)
    df = spark.range(100).select(col("id").cast("int"))
    assert collect_sorted_rows(semi_join(df, spark.range(0, 100, 2))) == [
        (key,) for key in range(0, 100, 2)
    ]

"""Aggregation of invoice lines into one basket of distinct items per invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    forall,
    inline,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillwise.operators import cleaning
from tillwise.operators.joins import join_dimension
from tillwise.operators.outliers import build_model_ready_transactions
from tillwise.runtime import materialize, compute_num_tasks

LINES_PER_TASK = 500_000


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Return the model-ready merchandise lines of known customers, with canonical descriptions."""
    return cleaning.filter_merchandise_lines(
        cleaning.drop_anonymous(build_model_ready_transactions(lines))
    )


def build_baskets(
    lines: DataFrame,
    item_col: str = "description",
    min_items: int = 2,
    line_count: float | None = None,
) -> DataFrame:
    """Return each invoice's minimum customer id and its sorted ``items`` with a net quantity of at least one.

    Lines are first aggregated by invoice and item, so basket size depends only on the number of distinct items. This
    barely reduces the row count, so lines are repartitioned to a fixed size per task; pass an approximate
    ``line_count`` to skip counting them. Invoices are pre-aggregated per input partition to avoid skew from huge ones.
    """
    num_tasks = compute_num_tasks(
        lines.sparkSession,
        lines.count() if line_count is None else line_count,
        LINES_PER_TASK,
    )
    aggs = F.sum("quantity").alias("quantity"), F.min("customer_id").alias(
        "customer_id"
    )
    purchased_item = when(col("quantity") >= 1, col(item_col))
    return (
        lines.withColumn("_part", spark_partition_id())
        .repartition(num_tasks, "invoice_no", "_part")
        .groupBy("invoice_no", "_part", item_col)
        .agg(*aggs)
        .repartition(num_tasks, "invoice_no")
        .groupBy("invoice_no", item_col)
        .agg(*aggs)
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            sort_array(collect_list(purchased_item)).alias("items"),
        )
        .filter(size("items") >= min_items)
    )


def match_itemsets(baskets: DataFrame, itemsets: DataFrame, column: str) -> DataFrame:
    """Join each basket to the ``itemsets`` rows whose ``column``, an array of frequent items, is a subset of it.

    A basket's ``items`` are pruned to those that appear in an itemset, and itemsets are indexed by their first item.
    A basket is therefore compared only with itemsets that start with one of its items.
    """
    itemsets = materialize(itemsets)
    frequent_items = (
        itemsets.select(explode(column).alias("item")).agg(collect_set("item")).scalar()
    )
    itemset_index = itemsets.groupBy(col(column)[0].alias("_first")).agg(
        collect_list(struct("*")).alias("_sets")
    )
    basket_items = baskets.withColumn(
        "items", array_intersect("items", frequent_items)
    ).withColumn("_first", explode("items"))
    return (
        join_dimension(basket_items, itemset_index, "_first")
        .select(*baskets.columns, inline("_sets"))
        .filter(forall(column, lambda item: array_contains("items", item)))
    )

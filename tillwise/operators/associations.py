"""Association rules from frequent itemsets, and cross-sell recommendations based on them."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    size,
)

from tillwise.functions.numbers import to_exact_fraction
from tillwise.operators.baskets import match_itemsets
from tillwise.operators.ranking import top_n

MIN_LIFT = Fraction(1)


def association_rules(
    itemsets: DataFrame, min_lift: Fraction | float = MIN_LIFT, by: Sequence[str] = ()
) -> DataFrame:
    """Generate every antecedent/consequent split of each frequent itemset with a lift of at least ``min_lift``.

    MLlib only generates rules with a single consequent, so the splits are enumerated here using a bitmask.
    """

    def select_items(bit: int) -> Column:
        return F.filter("itemsets", lambda _, i: getbit("split", i) == bit)

    def get_support_counts(side: str) -> DataFrame:
        return itemsets.select(
            *by, col("itemsets").alias(side), col("baskets").alias(f"with_{side}")
        )

    joint_count = col("baskets")
    total = col("all_baskets")
    lhs_count = col("with_antecedents")
    rhs_count = col("with_consequents")
    return (
        itemsets.filter(size("itemsets") > 1)
        .withColumn(
            "split", explode(expr("sequence(1L, shiftleft(1L, size(itemsets)) - 2)"))
        )
        .select(
            *by,
            select_items(1).alias("antecedents"),
            select_items(0).alias("consequents"),
            joint_count,
            total,
        )
        .join(get_support_counts("antecedents"), [*by, "antecedents"])
        .join(get_support_counts("consequents"), [*by, "consequents"])
        .filter(meets_min_lift(min_lift, joint_count, lhs_count, rhs_count, total))
        .select(
            *by,
            "antecedents",
            "consequents",
            (joint_count / total).alias("support"),
            (joint_count / lhs_count).alias("confidence"),
            lift(joint_count, lhs_count, rhs_count, total).alias("lift"),
        )
    )


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rules by lift, breaking ties by highest confidence, then by items in ascending order."""
    return top_n(
        rules, n, [desc("lift"), desc("confidence"), "antecedents", "consequents"]
    )


def cross_sell(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend the consequents of each basket's matching rules, excluding items already in the basket.

    Each recommended item is also added as a singleton itemset so that matching does not prune it from the baskets.
    """
    candidates = (
        rules.select("antecedents", explode("consequents").alias("item"), "confidence")
        .withColumn("antecedents", explode(array("antecedents", array("item"))))
        .groupBy("antecedents", "item")
        .agg(count("*").alias("rule_count"), F.max("confidence").alias("confidence"))
    )
    return (
        match_itemsets(baskets.select("invoice_no", "items"), candidates, "antecedents")
        .filter(~array_contains("items", col("item")))
        .groupBy("invoice_no", "item")
        .agg(
            F.sum("rule_count").alias("rule_count"),
            F.max("confidence").alias("confidence"),
        )
    )


def lift(
    joint_count: Column, lhs_count: Column, rhs_count: Column, total: Column
) -> Column:
    """Compute lift from basket counts: observed co-occurrence divided by that expected under independence."""
    return joint_count.cast("double") * total / (lhs_count.cast("double") * rhs_count)


def meets_min_lift(
    min_lift: Fraction | float,
    joint_count: Column,
    lhs_count: Column,
    rhs_count: Column,
    total: Column,
) -> Column:
    """Check whether ``lift`` is at least ``min_lift`` using exact integer arithmetic."""
    min_lift = to_exact_fraction(min_lift)
    wide_type = "decimal(38,0)"
    return (
        joint_count.cast(wide_type) * total * min_lift.denominator
        >= lhs_count.cast(wide_type) * rhs_count * min_lift.numerator
    )

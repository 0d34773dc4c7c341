"""Price elasticity estimation, product margins and price optimization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from tillwise.functions.numbers import snap_to_zero
from tillwise.operators.cleaning import (
    filter_complete_lines,
    drop_fees,
    normalize_stock_code,
    sum_total_spend,
)
from tillwise.operators.joins import join_as_of
from tillwise.operators.outliers import build_amount_histogram, is_within_iqr_fences
from tillwise.runtime import materialize

# Prior standard deviation of product elasticities around the pooled elasticity.
ELASTICITY_SPREAD = 0.5


def filter_priced_sales(lines: DataFrame) -> DataFrame:
    """Keep complete product lines with a positive quantity and price."""
    return drop_fees(filter_complete_lines(lines)).filter(
        (col("quantity") > 0) & (col("unit_price") > 0)
    )


def estimate_price_elasticity(lines: DataFrame) -> DataFrame:
    """Estimate elasticity per stock code as the line-level least-squares slope of log quantity on log price."""
    slope = regr_slope(log("quantity"), log("unit_price"))
    return (
        filter_priced_sales(lines)
        .groupBy("stock_code")
        .agg(
            count("*").alias("lines"),
            count_distinct("unit_price").alias("prices"),
            slope.alias("elasticity"),
        )
        .withColumn(
            "elasticity", when(col("prices") > 1, snap_to_zero(col("elasticity")))
        )
    )


def with_unit_cost(product_days: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``unit_cost`` with an as-of join on stock code and ``day``; null if no cost was in effect yet.

    ``product_days`` must be materialized. Entries without a positive cost are ignored, and the highest cost is used
    when several take effect on the same day.
    """
    valid_costs = (
        normalize_stock_code(costs)
        .filter(col("unit_cost") > 0)
        .dropna(subset="stock_code")
    )
    cost_history = valid_costs.select(
        "stock_code", col("valid_from").alias("day"), "unit_cost"
    )
    return join_as_of(product_days, cost_history, ["stock_code"], "day").select(
        *product_days.columns, "latest.unit_cost"
    )


def compute_product_margins(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate ``filter_priced_sales`` by product and month; profit and margin cover only sales with a known cost."""
    by_day = filter_priced_sales(lines).groupBy(
        "stock_code", to_date("invoice_ts").alias("day")
    )
    daily_sales = with_unit_cost(
        materialize(by_day.agg(F.sum("quantity").alias("quantity"), sum_total_spend())),
        costs,
    )
    costed_sales = F.sum(when(isnotnull("unit_cost"), col("total_spend")))
    profit = costed_sales - F.sum(
        col("unit_cost") * col("quantity").cast("decimal(19,0)")
    )
    return daily_sales.groupBy("stock_code", trunc("day", "month").alias("month")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("total_spend").cast("double").alias("sales"),
        costed_sales.cast("double").alias("costed_sales"),
        profit.cast("double").alias("gross_profit"),
        (profit.cast("double") / costed_sales.cast("double")).alias("margin"),
    )


def propose_prices(
    lines: DataFrame,
    default_cost_ratio: float = 0.5,
    max_change: float = 0.15,
    costs: DataFrame | None = None,
) -> DataFrame:
    """Propose the profit-maximizing price for each product under a constant-elasticity demand curve.

    Elasticity is estimated from the product's share of the shop's daily units against the day's shelf price. Bulk
    orders are excluded to avoid reverse causality, since their size determines their price. Each product's slope is
    shrunk toward the pooled slope, more strongly the less evidence it has. Unit cost comes from ``costs`` as of the
    product's last day of sale, falling back to ``default_cost_ratio`` times the current price. The relative price
    change is capped at ``max_change``, and the result is clamped to the product's historical price range.
    """
    daily_prices = _aggregate_daily_prices(filter_priced_sales(lines))
    log_demand = col("log_demand")
    log_price = log("shelf_price")
    products = materialize(
        daily_prices.groupBy("stock_code").agg(
            count(log_demand).alias("days"),
            F.max("day").alias("day"),
            max_by("shelf_price", struct(log_demand.isNotNull(), "day")).alias(
                "current_price"
            ),
            F.min(when(log_demand.isNotNull(), col("shelf_price"))).alias("lowest"),
            F.max(when(log_demand.isNotNull(), col("shelf_price"))).alias("highest"),
            coalesce(regr_sxx(log_demand, log_price), lit(0.0)).alias("sxx"),
            coalesce(regr_sxy(log_demand, log_price), lit(0.0)).alias("sxy"),
            regr_syy(log_demand, log_price).alias("syy"),
        )
    )
    pooled_slope, noise_variance = products.agg(
        try_divide(F.sum("sxy"), snap_to_zero(F.sum("sxx"))),
        snap_to_zero(
            try_divide(F.sum("syy"), F.sum(greatest(col("days") - 1, lit(0))))
        ),
    ).first()
    prior_weight = (noise_variance or 1e-6) / ELASTICITY_SPREAD**2
    shrunk_slope = (col("sxy") + prior_weight * (pooled_slope or 0.0)) / (
        col("sxx") + prior_weight
    )

    cost_ratio = lit(default_cost_ratio)
    if costs is not None:
        products = with_unit_cost(products, costs)
        cost_ratio = coalesce(
            col("unit_cost").cast("double") / col("current_price"), cost_ratio
        )

    price_ratio = col("proposed_price").cast("double") / col("current_price")
    volume_ratio = F.pow(price_ratio, "elasticity")
    return (
        products.withColumn("elasticity", F.round(shrunk_slope, 6))
        .withColumn("proposed_price", _optimal_price(cost_ratio, max_change))
        .select(
            "stock_code",
            "days",
            "elasticity",
            "current_price",
            "proposed_price",
            when(price_ratio > 1, "raise")
            .when(price_ratio < 1, "lower")
            .otherwise("keep")
            .alias("action"),
            (volume_ratio - 1).alias("expected_quantity_change"),
            (volume_ratio * price_ratio - 1).alias("expected_revenue_change"),
            try_divide(
                volume_ratio * (price_ratio - cost_ratio) - (1 - cost_ratio),
                F.abs(1 - cost_ratio),
            ).alias("expected_profit_change"),
        )
    )


def _aggregate_daily_prices(sales: DataFrame) -> DataFrame:
    """Compute the modal price and log share of shop units per stock code and day, excluding quantity outliers."""
    inlier_quantity = when(
        is_within_iqr_fences(build_amount_histogram(sales), "quantity", weight="lines"),
        col("quantity"),
    )
    product_days = materialize(
        sales.groupBy("stock_code", to_date("invoice_ts").alias("day"), "unit_price")
        .agg(
            count(inlier_quantity).alias("lines"), F.sum(inlier_quantity).alias("units")
        )
        .groupBy("stock_code", "day")
        .agg(
            F.max(struct("lines", "unit_price"))["unit_price"].alias("shelf_price"),
            F.sum("units").alias("units"),
        )
    )
    daily_totals = product_days.groupBy("day").agg(F.sum("units").alias("shop_units"))
    return product_days.join(broadcast(daily_totals), "day").withColumn(
        "log_demand", log(col("units") / col("shop_units"))
    )


def _optimal_price(cost_ratio: Column, max_change: float) -> Column:
    """Return the profit-maximizing price, clamped to ``max_change`` and the historical price range.

    For an elasticity e below -1, profit peaks at cost * e / (1 + e); otherwise it increases with price.
    """
    current_price = col("current_price")
    elasticity = col("elasticity")
    optimal_ratio = when(elasticity < -1, cost_ratio * elasticity / (1 + elasticity))
    clamped_ratio = greatest(
        lit(1 - max_change), least(lit(1 + max_change), optimal_ratio)
    )
    target_price = F.round(current_price * clamped_ratio.cast("decimal(9,6)"), 3)
    clamped_price = greatest(
        least("lowest", current_price),
        least(greatest("highest", current_price), target_price),
    )
    return clamped_price.cast("decimal(18,3)")

"""Sales reports over complete transaction lines. Monetary amounts are summed exactly before casting to double."""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    grouping,
    hour,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    nullif,
    pmod,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.cleaning import (
    filter_complete_lines,
    is_complete,
    modal_description,
    sum_total_spend,
)
from tillwise.operators.ranking import top_n
from tillwise.runtime import materialize_as_table, compute_num_tasks
from tillwise.schemas import ANONYMOUS_CUSTOMER_ID, OVERALL

# The dashboard's drill-through grains and their grouping columns.
DASHBOARD_KEY = ("month", "country", "stock_code")
PRODUCT_MONTH = ("month", "stock_code")
MARKET_GRAINS = {
    "total": (),
    "month": ("month",),
    "month_country": ("month", "country"),
}
PRODUCT_GRAINS = {
    "month_product": PRODUCT_MONTH,
    "month_country_product": DASHBOARD_KEY,
}
BUYER_COLUMNS = ("invoice_no", "customer_id")

# Target lines sorted per task for distinct counts, and the monthly line count above which a product or buyer is skewed.
LINES_PER_TASK = 150_000
LINES_PER_PART = LINES_PER_TASK // 4


def aggregate_sales_by_time(lines: DataFrame) -> DataFrame:
    """Return net sales per invoice timestamp."""
    return (
        filter_complete_lines(lines)
        .groupBy("invoice_ts")
        .agg(sum_total_spend().cast("double").alias("total_spend"))
    )


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` canonical descriptions by net sales, merging stock codes that share a description.

    Sales and description frequencies are aggregated in one pass, so descriptions need not be canonicalized first.
    """
    products = (
        lines.groupBy("stock_code", "description")
        .agg(
            _line_count(),
            F.sum(when(is_complete(), col("total_spend"))).alias("total_spend"),
        )
        .groupBy("stock_code")
        .agg(modal_description(), sum_total_spend())
        .dropna(subset="total_spend")
        .groupBy("description")
        .agg(sum_total_spend())
    )
    return top_n(products, n, [desc("total_spend"), "description"]).select(
        "rank_no", "description", col("total_spend").cast("double")
    )


def get_top_countries(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries for each of the measures ``lines`` and ``sales``."""
    countries = (
        filter_complete_lines(lines)
        .dropna(subset="country")
        .groupBy("country")
        .agg(_line_count(), sum_total_spend())
    )
    measures = create_map(lit("lines"), col("lines"), lit("sales"), col("total_spend"))
    unpivoted = countries.select("*", explode(measures).alias("measure", "figure"))
    return top_n(unpivoted, n, [desc("figure"), "country"], by=["measure"]).select(
        "measure", "rank_no", "country", "lines", col("total_spend").cast("double")
    )


def aggregate_hourly_sales(lines: DataFrame) -> DataFrame:
    """Return line counts and net sales per country and hour of day, with each hour's line count over all countries."""
    return (
        filter_complete_lines(lines)
        .groupBy("country", hour("invoice_ts").alias("hour_of_day"))
        .agg(_line_count(), sum_total_spend().cast("double").alias("total_spend"))
        .withColumn(
            "all_country_lines", F.sum("lines").over(Window.partitionBy("hour_of_day"))
        )
    )


def find_rare_descriptions(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the least frequent descriptions. On conformed but uncleaned lines, these reveal notes and typos."""
    counts = lines.groupBy("description").agg(_line_count())
    return top_n(counts, n, ["lines", "description"]).select(
        "rank_no", "description", "lines"
    )


def find_short_stock_codes(lines: DataFrame, length_threshold: int = 5) -> DataFrame:
    """Count lines per stock code shorter than ``length_threshold`` characters; such codes are mostly fees."""
    return (
        lines.filter(length("stock_code") < length_threshold)
        .groupBy("stock_code")
        .agg(_line_count())
    )


def compute_monthly_growth(lines: DataFrame, scopes: Mapping[str, str]) -> DataFrame:
    """Compute month-on-month growth of net sales, overall and for each member of a scope.

    ``scopes`` maps each scope name to its dimension column. Growth is null when the member's sales
    for the previous calendar month are missing or exactly 0.
    """
    members = {OVERALL: lit(OVERALL)} | {
        name: col(column).cast("string") for name, column in scopes.items()
    }
    memberships = array(
        *[
            struct(lit(name).alias("scope"), m.alias("member"))
            for name, m in members.items()
        ]
    )
    member_window = Window.partitionBy("scope", "member").orderBy("month")
    is_consecutive = lag("month").over(member_window) == add_months("month", -1)
    sales = col("total_spend")
    previous = col("previous")
    return (
        filter_complete_lines(lines)
        .groupBy(_invoice_month(), *scopes.values())
        .agg(sum_total_spend())
        .select(inline(memberships), "month", "total_spend")
        .dropna(subset="member")
        .groupBy("scope", "member", "month")
        .agg(sum_total_spend())
        .withColumn("previous", when(is_consecutive, lag(sales).over(member_window)))
        .select(
            "scope",
            "member",
            "month",
            sales.cast("double").alias("sales"),
            previous.cast("double").alias("previous_sales"),
            try_divide(
                (sales - previous).cast("double"), previous.cast("double")
            ).alias("growth"),
        )
    )


def build_dashboard_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, distinct invoices and customers, quantity and net sales at every drill-through grain.

    Sums roll up from the finest grain, and market-level distinct counts from one row per invoice and customer; one
    scan provides both. A second scan counts distinct buyers (invoices and customers) per product. Distinct counts
    run in fixed-size tasks, so a larger input increases the number of tasks rather than their size.
    """
    detail = filter_complete_lines(lines).withColumns(
        {
            "month": _invoice_month(),
            "customer_id": nullif("customer_id", lit(ANONYMOUS_CUSTOMER_ID)),
        }
    )
    amounts = [F.sum("quantity").alias("quantity"), sum_total_spend()]
    buyer_cols = BUYER_COLUMNS
    grouped = detail.groupingSets(
        [list(DASHBOARD_KEY), ["month", "country", *buyer_cols]],
        *DASHBOARD_KEY,
        *buyer_cols,
    )
    aggregated = materialize_as_table(grouped.agg(_line_count(), *amounts))
    product_totals = aggregated.dropna(subset="stock_code")
    invoice_totals = aggregated.dropna(subset="invoice_no")
    by_buyer = _unpivot_buyers(invoice_totals, "month", "country", "lines").groupBy(
        "month", "country", "kind", "buyer"
    )
    buyers = materialize_as_table(by_buyer.agg(F.sum("lines").alias("lines")))
    tasks = compute_num_tasks(
        lines.sparkSession,
        product_totals.agg(F.sum("lines")).first()[0] or 0,
        LINES_PER_TASK,
    )
    partial_results = [
        _aggregate_at_grains(
            product_totals,
            MARKET_GRAINS | PRODUCT_GRAINS,
            F.sum("lines").alias("lines"),
            *amounts,
        ),
        _once_per_group(
            buyers.drop("lines").repartition(tasks, "buyer"), MARKET_GRAINS
        ),
        *[
            _once_per_group(df, PRODUCT_GRAINS)
            for df in _partition_product_buyers(detail, product_totals, buyers, tasks)
        ],
    ]
    counts = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("lines", "invoices", "customers", "quantity")
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_results
        )
        .groupBy("grain", *DASHBOARD_KEY)
        .agg(*counts, F.sum("total_spend").cast("double").alias("sales"))
    )


def _partition_product_buyers(
    detail: DataFrame, product_totals: DataFrame, buyers: DataFrame, tasks: int
) -> list[DataFrame]:
    """Return unpivoted buyers per month, country and product, with duplicates, as DataFrames with disjoint buyers.

    Pre-aggregating by product and buyer barely reduces the row count, so lines are repartitioned as is. Only a buyer
    with very many lines could then overload a task. Any such hot keys are rescanned and deduplicated before the shuffle.
    """

    def repartition_and_unpivot(lines: DataFrame) -> DataFrame:
        return _unpivot_buyers(
            _split_skewed_groups(lines, product_totals).repartition(
                tasks, *PRODUCT_MONTH, "part"
            ),
            *DASHBOARD_KEY,
            "part",
        )

    hot_keys = broadcast(
        buyers.filter(col("lines") > LINES_PER_PART).select("buyer").distinct()
    )
    if hot_keys.isEmpty():
        return [repartition_and_unpivot(detail)]
    without_hot_keys = detail
    for name in BUYER_COLUMNS:
        joined = without_hot_keys.join(
            hot_keys, col(name).cast("string") == col("buyer"), "left"
        )
        without_hot_keys = joined.withColumn(
            name, when(isnull("buyer"), col(name))
        ).drop("buyer")
    return [
        repartition_and_unpivot(without_hot_keys),
        _unpivot_buyers(detail, *DASHBOARD_KEY).join(hot_keys, "buyer").distinct(),
    ]


def _split_skewed_groups(lines: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Salt skewed product-month groups by buyer hash, so that distinct counts are additive across buckets.

    A line whose invoice and customer hash to different buckets is split into two rows, one for each identifier.
    """
    bucket_counts = product_totals.groupBy(*PRODUCT_MONTH).agg(
        ceil(F.sum("lines") / LINES_PER_PART).alias("parts")
    )
    num_buckets = coalesce("parts", lit(1))
    salts = {
        name: when(isnotnull(name), pmod(xxhash64(name), num_buckets))
        for name in BUYER_COLUMNS
    }
    return (
        lines.join(
            broadcast(bucket_counts.filter(col("parts") > 1)),
            list(PRODUCT_MONTH),
            "left",
        )
        .withColumn("part", explode(array_distinct(array(*salts.values()))))
        .dropna(subset="part")
        .withColumns(
            {name: when(col("part") == salt, col(name)) for name, salt in salts.items()}
        )
    )


def _unpivot_buyers(rows: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row's invoice (``kind`` 0) and customer (``kind`` 1) into ``buyer``, keeping ``columns``."""
    buyers = posexplode(array("invoice_no", col("customer_id").cast("string"))).alias(
        "kind", "buyer"
    )
    return rows.select(*columns, buyers).dropna(subset="buyer")


def _once_per_group(
    buyers: DataFrame, grains: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Emit one row per distinct buyer in each group of the ``grains``, with a 1 in ``invoices`` or ``customers``.

    Each grain must add one column to the previous grain. With a buyer's rows sorted by those columns, a row starts
    a new group if it is the buyer's first or if one of the grouping columns changes.
    """
    coarsest, *_, finest = grains.values()
    drill_cols = [name for name in finest if name not in coarsest]
    buyer_window = Window.partitionBy(
        "buyer", *buyers.drop("buyer", *drill_cols).columns
    ).orderBy(*drill_cols)
    change_flags = [
        ~col(name).eqNullSafe(lag(name).over(buyer_window))
        for name in ("buyer", *drill_cols)
    ]
    group_starts = [
        when(is_start, grain)
        for grain, is_start in zip(grains, accumulate(change_flags, or_), strict=True)
    ]
    grains_by_col = {
        name: [grain for grain, grain_cols in grains.items() if name in grain_cols]
        for name in drill_cols
    }
    return (
        buyers.withColumn("opened", array(*group_starts))
        .withColumn("grain", explode_outer("opened"))
        .dropna(subset="grain")
        .withColumns(
            {
                name: when(col("grain").isin(grain_names), col(name))
                for name, grain_names in grains_by_col.items()
            }
        )
        .select(
            "grain",
            *finest,
            (1 - col("kind")).alias("invoices"),
            col("kind").alias("customers"),
        )
    )


def _aggregate_at_grains(
    rows: DataFrame, grains: Mapping[str, tuple[str, ...]], *measures: Column
) -> DataFrame:
    """Aggregate at several named grains in one pass using grouping sets."""
    group_cols = max(grains.values(), key=len)
    grouping_flags = array(*map(grouping, group_cols))
    grain = coalesce(
        *[
            when(
                grouping_flags == lit([int(name not in cols) for name in group_cols]),
                grain,
            )
            for grain, cols in grains.items()
        ]
    )
    return rows.groupingSets([list(cols) for cols in grains.values()], *group_cols).agg(
        grain.alias("grain"), *measures
    )


def _line_count() -> Column:
    return count("*").alias("lines")


def _invoice_month() -> Column:
    return trunc("invoice_ts", "month").alias("month")

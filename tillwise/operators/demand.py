"""Daily demand series, overall and per product, and feature tables for forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
    when,
)

from tillwise.functions.numbers import sum_where
from tillwise.operators import cleaning, timeseries
from tillwise.operators.joins import join_dimension
from tillwise.operators.outliers import LineFilters
from tillwise.operators.profile import (
    build_invoice_headers,
    aggregate_customer_invoices,
)
from tillwise.runtime import materialize, materialize_as_table, run_concurrently
from tillwise.schemas import OVERALL

MEASURES = (
    "all_qty",
    "all_sales",
    "refund_sales",
    "refund_qty",
    "discount_sales",
    "free_qty",
    "total_sales",
    "total_qty",
)

# Lag offset of each feature, in rows. The shop trades six days a week, so 6 rows are one week.
DEMAND_LAGS = {
    "total_sales": 6,
    "total_unique_item": 6,
    "refund_sales": 12,
    "free_qty": 16,
}
PRODUCT_LAGS = {
    "refund_qty": 5,
    "total_qty": 6,
    "total_sales": 6,
    "refund_sales": 12,
    "free_qty": 16,
}
SEGMENTS = range(10)
ACTIVITY_COLUMNS = tuple(f"segment_{segment}" for segment in SEGMENTS)
SEGMENT_LAGS = {
    f"segment_{segment}": 12 if segment == 3 else 6 for segment in SEGMENTS[1:]
}
MOVING_AVERAGE_ROWS = 7

CALENDAR_FEATURES = ("dayofweek", "month", "year", "dayofmonth", "is_holiday")
SIGNALS = ("total_unique_item", *MEASURES, *ACTIVITY_COLUMNS, *CALENDAR_FEATURES)


def compute_daily_demand(
    lines: DataFrame, filters: LineFilters | None = None, by: str | None = None
) -> DataFrame:
    """Compute overall demand for each day with model-ready lines, as the series ``all``. Gaps are not filled.

    ``all_qty`` and ``all_sales`` sum absolute values. Refunds, discounts and free goods are then added as
    negative offsets, so ``total_qty`` and ``total_sales`` are gross demand rather than net.
    If ``by`` is set, returns one series per value of that column, such as the country.
    """
    return _build_overall_series(_aggregate_product_days(lines, filters, by))


def compute_product_daily_demand(
    lines: DataFrame, filters: LineFilters | None = None
) -> DataFrame:
    """Compute daily demand with one ``series`` per stock code. Outlier thresholds still come from the whole table."""
    return _build_product_series(_aggregate_product_days(lines, filters))


def build_demand_series(
    lines: DataFrame, filters: LineFilters | None = None
) -> DataFrame:
    """Build the union of the overall and per-product series from a single pass over the lines."""
    product_days = _aggregate_product_days(lines, filters)
    return (
        _build_overall_series(product_days)
        .drop("total_unique_item")
        .unionByName(_build_product_series(product_days))
    )


def count_segment_invoices(
    model_ready_lines: DataFrame, labels: DataFrame, by: str | None = None
) -> DataFrame:
    """Count invoices per series, day and segment, attributing each by its earliest line with a labelled customer.

    If ``by`` is set, each value of that column is a separate series, computed from its own lines only.
    """
    customer_invoices = aggregate_customer_invoices(
        cleaning.drop_anonymous(model_ready_lines).select("*", _series_key(by)),
        keys=["series"],
    )
    labelled_invoices = join_dimension(
        customer_invoices, labels.select("customer_id", "segment"), "customer_id"
    ).dropna(subset="segment")
    return (
        build_invoice_headers(labelled_invoices, ["series"])
        .groupBy("series", to_date("invoice_ts").alias("day"), "segment")
        .agg(count("*").alias("invoices"))
    )


def segment_activity(model_ready_lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Count invoices per day and segment, zero-filling segments with no invoices on an active day."""
    counts = materialize(count_segment_invoices(model_ready_lines, labels))
    return (
        counts.groupBy("day")
        .agg(
            map_from_entries(collect_list(struct("segment", "invoices"))).alias(
                "by_segment"
            )
        )
        .withColumn("segments", counts.agg(collect_set("segment")).scalar())
        .withColumn("segment", explode("segments"))
        .select(
            "day",
            "segment",
            coalesce(try_element_at("by_segment", "segment"), lit(0)).alias("invoices"),
        )
    )


def build_daily_signals(
    lines: DataFrame, labels: DataFrame, holidays: DataFrame, by: str | None = None
) -> DataFrame:
    """Build unlagged daily signals: ``compute_daily_demand`` measures, invoices per segment and calendar features."""
    filters = LineFilters.measure(lines)
    join_keys = ["series", "day"]

    def count_invoices() -> DataFrame:
        invoices = count_segment_invoices(
            cleaning.filter_complete_lines(lines).filter(filters.model_ready),
            labels,
            by,
        )
        return materialize(
            invoices.groupBy(*join_keys)
            .pivot("segment", list(SEGMENTS))
            .sum("invoices")
        )

    demand, activity = run_concurrently(
        lines.sparkSession,
        lambda: compute_daily_demand(lines, filters, by),
        count_invoices,
    )
    return _with_calendar(
        demand.join(
            activity.toDF(*join_keys, *ACTIVITY_COLUMNS), join_keys, "left"
        ).fillna(0, ACTIVITY_COLUMNS),
        holidays,
    )


def build_demand_features(
    lines: DataFrame, labels: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the daily forecasting table: target, same-day adjustments, calendar features, lags and segment activity."""
    return _with_history_features(
        build_daily_signals(lines, labels, holidays), DEMAND_LAGS | SEGMENT_LAGS
    ).select(
        "day",
        "total_qty",
        "refund_qty",
        "discount_sales",
        *CALENDAR_FEATURES,
        *_lag_column_names(DEMAND_LAGS),
        "lag_sma_sales",
        "segment_0",
        *_lag_column_names(SEGMENT_LAGS),
    )


def build_product_features(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build forecasting features for product series. No feature uses same-day measures, which avoids leakage."""
    return _with_calendar(
        _with_history_features(series, PRODUCT_LAGS), holidays
    ).select(
        col("series").alias("stock_code"),
        "day",
        "total_qty",
        "day_name",
        *CALENDAR_FEATURES,
        *_lag_column_names(PRODUCT_LAGS),
        "lag_sma_sales",
    )


def _with_history_features(series: DataFrame, lags: dict[str, int]) -> DataFrame:
    moving_average = timeseries.lagged_average(
        "total_sales", MOVING_AVERAGE_ROWS, MOVING_AVERAGE_ROWS
    )
    return timeseries.with_lag_features(series, lags).withColumn(
        "lag_sma_sales", moving_average
    )


def _with_calendar(series: DataFrame, holidays: DataFrame) -> DataFrame:
    return timeseries.flag_holidays(timeseries.with_calendar_features(series), holidays)


def _lag_column_names(columns: Sequence[str]) -> list[str]:
    return [f"lag_{name}" for name in columns]


def _aggregate_product_days(
    lines: DataFrame, filters: LineFilters | None, by: str | None = None
) -> DataFrame:
    """Compute totals and adjustments per stock code and day, applying both line filters in a single aggregation.

    Discount codes are identified by their canonical description, which depends on all lines, including those
    filtered out. The same aggregation counts the discount lines, and the codes are classified afterwards.
    """
    filters = filters or LineFilters.measure(lines)
    quantity = col("quantity")
    price = col("unit_price")
    spend = col("total_spend")
    is_model_ready = col("ready")
    is_adjustment = col("adjusts")
    is_discount = isnotnull("is_discount")
    flags = {
        "ready": filters.model_ready,
        "adjusts": filters.with_write_offs & (quantity < 0),
    }
    daily_totals = materialize_as_table(
        lines.withColumns(
            {
                name: cleaning.is_complete() & condition
                for name, condition in flags.items()
            }
        )
        .groupBy("stock_code", to_date("invoice_ts").alias("day"), _series_key(by))
        .agg(
            bool_or(is_model_ready).alias("was_sold"),
            sum_where(is_model_ready, F.abs(quantity)).alias("all_qty"),
            sum_where(is_model_ready, F.abs(spend)).alias("all_sales"),
            sum_where(is_adjustment & (price > 0), spend).alias("refund_sales"),
            sum_where(is_adjustment & (price > 0), quantity).alias("refund_qty"),
            sum_where(is_adjustment, spend).alias("discount_sales"),
            sum_where(is_adjustment & (price == 0), quantity).alias("free_qty"),
            *cleaning.discount_count_aggs(),
        )
    )
    discount_codes = cleaning.find_discount_codes(lines, daily_totals).withColumn(
        "is_discount", lit(True)
    )
    measure_conditions = {
        "refund_sales": ~is_discount,
        "refund_qty": ~is_discount,
        "discount_sales": is_discount,
    }
    return daily_totals.join(discount_codes, "stock_code", "left").withColumns(
        {
            name: when(condition, col(name)).otherwise(0)
            for name, condition in measure_conditions.items()
        }
    )


def _series_key(by: str | None) -> Column:
    return (col(by).cast("string") if by else lit(OVERALL)).alias("series")


def _build_overall_series(product_days: DataFrame) -> DataFrame:
    daily_totals = product_days.groupBy("series", "day").agg(
        count_if("was_sold").alias("total_unique_item"),
        *[F.sum(name).alias(name) for name in MEASURES if name in product_days.columns],
    )
    return daily_totals.filter(col("total_unique_item") > 0).select(
        "series", "day", "total_unique_item", *_measure_columns()
    )


def _build_product_series(product_days: DataFrame) -> DataFrame:
    return product_days.filter("was_sold").select(
        col("stock_code").alias("series"), "day", *_measure_columns()
    )


def _measure_columns() -> list[Column]:
    totals = {
        "total_sales": col("all_sales") + col("refund_sales") + col("discount_sales"),
        "total_qty": col("all_qty") + col("refund_qty") + col("free_qty"),
    }
    return [
        totals.get(name, col(name))
        .cast("double" if name.endswith("_sales") else "bigint")
        .alias(name)
        for name in MEASURES
    ]

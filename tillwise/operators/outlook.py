"""Top-down forecast of weekly quantity per product from a given forecast origin.

Individual products are too noisy to estimate seasonality, so the shop's total quantity is forecast first. Its recent
level is scaled by the change over the same weeks a year earlier and adjusted for the weekdays and holidays in the
horizon. The total is then allocated to products by their share of recent demand and of the same season last year.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillwise.functions.numbers import sum_where
from tillwise.runtime import create_literal_df

OUTLOOK_WEEKS = 4
RECENT_DAYS = 28
SHARE_HALF_LIFE_DAYS = 56

# Exactly 52 weeks, so that weekdays align year over year.
_YEAR_DAYS = 364


def forecast_weekly_outlook(
    series: DataFrame, holidays: DataFrame, origin: date, weeks: int = OUTLOOK_WEEKS
) -> DataFrame:
    """Forecast the quantity per ``week_no`` for each product sold on or before ``origin``.

    Returns the ``prediction`` and a ``naive`` baseline, the mean of the last four weeks. ``series`` is the
    materialized daily demand per product. Days after ``origin`` are used only for the ``actual`` quantity, which
    is null for weeks that extend past the end of the data.
    """
    daily_totals = dict(series.groupBy("day").sum("total_qty").collect())
    holiday_dates = {
        row.holiday_date for row in holidays.select("holiday_date").distinct().collect()
    }
    totals_by_offset = {
        (day - origin).days: max(total, 0)
        for day, total in daily_totals.items()
        if day <= origin
    }
    history = pd.Series(
        totals_by_offset, range(min(totals_by_offset, default=0), 1), float
    ).fillna(0)

    in_prior_season = (history.index > -_YEAR_DAYS) & (
        history.index <= 7 * weeks - _YEAR_DAYS
    )
    weights = pd.Series(
        0.5 ** (-history.index / SHARE_HALF_LIFE_DAYS) + in_prior_season, history.index
    )
    weights /= (weights * history).sum() or 1
    daily_weights = create_literal_df(
        series.sparkSession, weights.items(), "ahead int, weight double"
    )

    day_offset = col("ahead")
    week = col("week_no")
    weekly_actuals = array(
        [
            sum_where(day_offset.between(7 * i + 1, 7 * i + 7), "total_qty")
            for i in range(weeks)
        ]
    )
    prediction = (
        greatest(col("share"), lit(0.0))
        * lit(_forecast_weekly_totals(history, origin, holiday_dates, weeks))[week - 1]
    )
    return (
        series.withColumn("ahead", datediff("day", lit(origin)))
        .join(broadcast(daily_weights), "ahead", "left")
        .groupBy(col("series").alias("stock_code"))
        .agg(
            F.sum((col("weight") * col("total_qty")).cast("decimal(28,18)"))
            .cast("double")
            .alias("share"),
            (
                sum_where(day_offset.between(1 - RECENT_DAYS, 0), "total_qty")
                / (RECENT_DAYS / 7)
            ).alias("naive"),
            weekly_actuals.alias("by_week"),
        )
        .dropna(subset="share")
        .withColumn("week_no", explode(sequence(lit(1), lit(weeks))))
        .select(
            "stock_code",
            week,
            when(
                7 * week <= (max(daily_totals, default=origin) - origin).days,
                col("by_week")[week - 1],
            ).alias("actual"),
            "naive",
            prediction.alias("prediction"),
        )
    )


def _forecast_weekly_totals(
    history: pd.Series, origin: date, holidays: set[date], weeks: int
) -> list[float]:
    """Forecast the shop's total quantity per week from daily totals indexed by day offset from ``origin``."""
    offsets = pd.RangeIndex(history.index[0], 7 * weeks + 1)
    is_holiday = pd.Series(
        [origin + timedelta(days=offset) in holidays for offset in offsets], offsets
    )
    weekday = pd.Series(offsets % 7, offsets)
    non_holiday_totals = history[~is_holiday.loc[:0]]
    baseline = weekday.map(non_holiday_totals.groupby(weekday).mean()).fillna(
        history.mean()
    )
    holiday_totals = history[is_holiday.loc[:0]]
    baseline *= np.where(
        is_holiday,
        _safe_ratio(holiday_totals.sum(), baseline[holiday_totals.index].sum()),
        1,
    )

    def level(start: int, end: int) -> float:
        observed = history.loc[start:end]
        return _safe_ratio(observed.sum(), baseline[observed.index].sum())

    def seasonal_factor(start: int, end: int) -> float:
        if history.index[0] > 1 - RECENT_DAYS - _YEAR_DAYS:
            return 1.0
        return _safe_ratio(
            level(start - _YEAR_DAYS, end - _YEAR_DAYS),
            level(1 - RECENT_DAYS - _YEAR_DAYS, -_YEAR_DAYS),
        )

    week_ranges = [(7 * week + 1, 7 * week + 7) for week in range(weeks)]
    recent_level = level(1 - RECENT_DAYS, 0)
    return [
        float(
            baseline.loc[start:end].sum() * recent_level * seasonal_factor(start, end)
        )
        for start, end in week_ranges
    ]


def _safe_ratio(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 1.0

"""End-to-end tests for the star schema, weekly demand outlook and country forecast jobs."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, udf

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import NOON, make_invoice_line
from tillwise.operators import forecasting
from tillwise.operators.demand import build_daily_signals
from tillwise.operators.markets import MarketForecaster, build_market_features
from tillwise.operators.outlook import forecast_weekly_outlook
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.plans.country_forecast import run_country_forecast
from tillwise.plans.demand_outlook import read_outlooks, run_demand_outlook
from tillwise.plans.star_schema import DIMENSION_SCHEMAS, StarSchema, run_star_schema
from tillwise.queries import demand
from tillwise.queries.demand_sql import PRODUCT_DAILY_DEMAND
from tillwise.runtime import create_literal_df

SERIES_SCHEMA = "series string, day date, total_qty bigint"


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def no_holidays(spark):
    return made_up.table(spark, "holidays", [])


def test_star_schema_is_idempotent_complete_and_validated(
    spark, no_holidays, tmp_path, capsys
):
    lines_df = made_up.lines(
        spark,
        [
            make_invoice_line(),
            make_invoice_line(time="2024-03-01", country=None),
            make_invoice_line(*[None] * 8),
        ],
    )
    args = (
        lines_df,
        made_up.table(spark, "segment_labels", [(0, 3), (1, 2)]),
        no_holidays,
        str(tmp_path),
    )

    def collect_tables(star):
        return [
            collect_sorted_rows(star.facts()),
            *[collect_sorted_rows(star.dimension(name)) for name in DIMENSION_SCHEMAS],
        ]

    assert collect_tables(run_star_schema(*args)) == collect_tables(
        star := run_star_schema(*args)
    )
    assert star.dimension("date").count() == 30 + 29 + 1 + 1
    assert collect_sorted_rows(star.dimension("customer")) == [(0, 0, -1), (1, 1, 2)]
    march_df = star.facts(date(2024, 3, 1))
    march_df.explain()
    assert (
        march_df.count(),
        "PartitionFilters: [isnotnull(sale_month" in capsys.readouterr().out,
    ) == (1, True)

    with pytest.raises(ValueError, match="rows and spend"):
        star.validate(lines_df.limit(2))
    star.dimension("country").write.parquet(f"{tmp_path}/dim_country", mode="append")
    with pytest.raises(ValueError, match="2 country keys"):
        star.validate(lines_df)


def test_star_schema_scans_lines_three_times_and_facts_twice(
    spark, no_holidays, monkeypatch, tmp_path
):
    def track_reads(df, accumulator):
        return df.filter(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    original_facts = StarSchema.facts
    lines_read = spark.sparkContext.accumulator(0)
    facts_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        StarSchema, "facts", lambda star: track_reads(original_facts(star), facts_read)
    )
    lines_df = track_reads(made_up.lines(spark, [make_invoice_line()]), lines_read)
    run_star_schema(
        lines_df, made_up.table(spark, "segment_labels", []), no_holidays, str(tmp_path)
    )
    assert (lines_read.value, facts_read.value) == (3, 2)


def test_star_schema_preserves_nulls_and_duplicates_and_reports_each_invalid_dimension(
    spark, no_holidays, monkeypatch, tmp_path
):
    rows = [
        make_invoice_line(),
        make_invoice_line(),
        make_invoice_line(country="home", time=None),
        make_invoice_line(customer=2, country=None),
        *[make_invoice_line(*[None] * 8)] * 2,
    ]
    lines_df = made_up.lines(spark, rows)
    star = run_star_schema(
        lines_df,
        made_up.table(spark, "segment_labels", [(1, 2)]),
        no_holidays,
        str(tmp_path),
    )
    assert star.sales().count() == len(rows)
    assert collect_sorted_rows(star.dimension("customer")) == [
        (0, 0, -1),
        (1, 1, 2),
        (2, 2, -1),
    ]
    assert collect_sorted_rows(star.dimension("country").select("country")) == [
        (None,),
        ("Home",),
        ("home",),
    ]
    assert collect_sorted_rows(star.dimension("date").select("date_key")) == [
        (0,),
        (20240102,),
    ]

    # Key 0 is missing from the customer dimension and duplicated in the date dimension; these must not cancel out.
    corrupted_dims = {name: star.dimension(name) for name in DIMENSION_SCHEMAS}
    corrupted_dims["customer"] = corrupted_dims["customer"].filter("customer_key != 0")
    corrupted_dims["date"] = corrupted_dims["date"].union(corrupted_dims["date"])
    monkeypatch.setattr(StarSchema, "dimension", lambda _, name: corrupted_dims[name])
    with pytest.raises(
        ValueError, match=": 1 customer keys are [a-z ]+; 2 date keys are [a-z ]+$"
    ):
        star.validate(lines_df)


def test_outlook_matches_reference_sql_and_beats_naive_baseline(spark, large_shop):
    outlook = demand.demand_outlook_run(spark, large_shop).toArrow()
    expected_sql = f"""
    WITH days AS ({PRODUCT_DAILY_DEMAND}), origins AS (SELECT unnest([max(day) - 28, max(day)]) AS origin FROM days)
    SELECT origin, stock_code, week::INT AS week_no,
           CASE WHEN origin < (SELECT max(day) FROM days)
                THEN sum(if(day - origin BETWEEN 7 * week - 6 AND 7 * week, total_qty, 0))::BIGINT END AS actual,
           sum(if(origin - day BETWEEN 0 AND 27, total_qty, 0)) / 4 AS naive
    FROM days, origins, range(1, 5) weeks(week) GROUP BY origin, stock_code, week HAVING min(day) <= origin
    """
    assert_same_rows(
        outlook.drop_columns("prediction"), run_sql(expected_sql, large_shop)
    )
    forecast = outlook.to_pandas()
    assert forecast.prediction.between(0, 1e9).all()
    backtest = forecast.dropna()
    assert rmse(backtest.actual - backtest.prediction) <= 0.9 * rmse(
        backtest.actual - backtest.naive
    )


def test_outlook_applies_yearly_seasonality_and_holidays_without_data_leakage(spark):
    origin = date(2024, 6, 30)
    holiday_dates = [origin - timedelta(days=100), origin + timedelta(days=16)]
    holidays_df = made_up.table(
        spark, "holidays", [(day, None, None) for day in holiday_dates]
    )

    def predict(future_quantity):
        quantities = {
            offset: 20 if 8 <= offset + 364 <= 14 else 10
            for offset in range(-419, 1)
            if offset != -100
        }
        rows = [
            ("A", origin + timedelta(days=offset), units)
            for offset, units in quantities.items()
        ]
        series_df = create_literal_df(
            spark,
            [*rows, ("A", origin + timedelta(days=3), future_quantity)],
            SERIES_SCHEMA,
        )
        return [
            value
            for _, value in collect_sorted_rows(
                forecast_weekly_outlook(series_df, holidays_df, origin).select(
                    "week_no", "prediction"
                )
            )
        ]

    assert predict(1) == predict(1000) == pytest.approx([70, 140, 60, 70], abs=0.1)


def test_outlook_rerun_overwrites_only_its_forecast_origin(
    spark, no_holidays, tmp_path
):
    first_origin = date(2024, 1, 28)
    second_origin = date(2024, 2, 4)
    series_df = create_literal_df(
        spark,
        [("A", date(2024, 1, 1) + timedelta(days=offset), 1) for offset in range(35)],
        SERIES_SCHEMA,
    )
    assert run_demand_outlook(
        series_df, no_holidays, str(tmp_path), first_origin, 1
    ) == {"naive": 0, "prediction": 0}
    for weeks in (3, 2):
        assert (
            run_demand_outlook(
                series_df, no_holidays, str(tmp_path), second_origin, weeks
            )
            == {}
        )
    assert collect_sorted_rows(
        read_outlooks(spark, str(tmp_path)).groupBy("origin").count()
    ) == [(first_origin, 1), (second_origin, 2)]


@pytest.mark.parametrize(
    ("tables", "outlook_rows"), [("empty_shop", 0), ("one_line_shop", 4)]
)
def test_forecast_jobs_handle_insufficient_data(spark, request, tables, outlook_rows):
    assert (
        demand.demand_outlook_run(spark, request.getfixturevalue(tables)).count()
        == outlook_rows
    )
    assert demand.country_forecast_run(spark, request.getfixturevalue(tables)).isEmpty()


def test_country_forecasts_beat_training_mean_baseline(spark, large_shop):
    forecast = demand.country_forecast_run(spark, large_shop).toPandas()
    assert np.isfinite(forecast.prediction).all()
    assert rmse(forecast.total_qty - forecast.prediction) < rmse(
        forecast.total_qty - forecast.baseline
    )
    assert (
        forecast.groupby("country")[["baseline", "lag_rows", "window_rows"]].nunique()
        == 1
    ).all(axis=None)


def test_lag_is_selected_per_country_and_models_predict_the_same_after_reloading(
    spark, no_holidays, tmp_path, monkeypatch
):
    monkeypatch.setattr(forecasting, "WIDTHS", (5, 7))
    cycles = {"Four": [1, 1, 1, 5], "Nine": [1, 5, 1, 1, 1, 5, 5, 1, 1]}
    sales = [
        (country, day)
        for country, cycle in cycles.items()
        for day in range(100)
        for _ in range(cycle[day % len(cycle)])
    ]
    sales += [
        ("Rare", 3),
        ("Rare", 3),
        ("Rare", 90),
        ("New", 85),
        ("New", 95),
        (None, 1),
        (None, 99),
    ]
    rows = [
        make_invoice_line(
            f"{country}{day}", time=NOON + timedelta(days=day), country=country
        )
        for country, day in sales
    ]
    sources = (
        made_up.lines(spark, rows),
        made_up.table(spark, "segment_labels", [(1, 2)]),
        no_holidays,
    )
    search = RandomSearch(
        {"trees": (1,), "learning_rate": (0.5,), "max_depth": (0, 1)}, draws=2, folds=2
    )

    run = run_country_forecast(
        *sources, str(tmp_path), BoostingParams(1, 0.5, 1), search
    )
    forecast = run.forecast.toPandas().set_index("country")
    assert forecast.groupby("country").lag_rows.agg(["max", "size"]).T.to_dict(
        "list"
    ) == {
        "Four": [12, 20],
        "Nine": [9, 20],
        "Rare": [6, 1],
    }
    assert (forecast.lag_sales == forecast.total_qty).drop("Rare").all()
    assert forecast.loc["Rare", ["baseline", "window_rows"]].tolist() == [2, 7]

    def read_output(name):
        return spark.read.parquet(f"{run.path}/{name}")

    candidate_counts_df = (
        read_output("validation")
        .groupBy("country", "choice")
        .agg(count("*").alias("n"), count_if("is_chosen"))
    )
    assert (
        sorted(tuple(row)[2:] for row in candidate_counts_df.collect())
        == [(2, 1)] * 4 + [(4, 1)] * 2
    )
    assert collect_sorted_rows(
        read_output("scaled_signals").filter("country = 'Rare'").select("all_qty")
    ) == [(0,), (1,)]
    assert (read_output("segment_activity").count(), read_output("errors").count()) == (
        204,
        6,
    )
    holdout_start = NOON.date() + timedelta(days=80)
    holdout_df = build_market_features(
        build_daily_signals(*sources, by="country"), holdout_start
    ).filter(col("day") >= holdout_start)
    reloaded_forecast_df = MarketForecaster.load(spark, f"{run.path}/models").predict(
        holdout_df
    )
    assert_same_rows(
        *[
            df.select("country", "day", "prediction")
            for df in (reloaded_forecast_df, run.forecast)
        ]
    )

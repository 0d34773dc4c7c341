"""Multi-market forecasting with per-market lag, window and hyperparameter selection.

Most markets have too little history for a dedicated model, and one fit per market and candidate would not scale.
Instead, each candidate is fitted once per fold on all markets, with amounts normalized by each market's expanding
mean, and each market selects the candidate with the lowest validation error on its own rows. Folds are split by
calendar day to prevent future data from any market leaking into training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from tillwise import files
from tillwise.functions.vectors import feature_vector
from tillwise.operators import forecasting, timeseries
from tillwise.operators.demand import ACTIVITY_COLUMNS, CALENDAR_FEATURES
from tillwise.operators.forecasting import TARGET
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.runtime import (
    MAX_GROUPS,
    collect_bounded,
    map_concurrently,
    persisted,
    create_literal_df,
    repartition_deterministically,
)

# Defaults for markets with no scorable validation rows.
DEFAULT_CHOICES = {"lag_rows": 6, "window_rows": 7, "draw": 0}

VALIDATION_SCHEMA = "country string, choice string, candidate int, test_rows bigint, mse double, is_chosen boolean"

_PAST_ACTIVITY_COLUMNS = [f"past_{name}" for name in ACTIVITY_COLUMNS]
_FEATURES = [
    "relative_lag",
    "relative_average",
    "level",
    *CALENDAR_FEATURES,
    *_PAST_ACTIVITY_COLUMNS,
]

# Maps parameter name -> market -> selected value.
Choices = Mapping[str, Mapping[str, int]]


def build_market_features(signals: DataFrame, first_test_day: date) -> DataFrame:
    """Build all candidate features from per-market ``build_daily_signals`` output, without same-day leakage."""
    history_window = timeseries.series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    def training_mean(name: str) -> Column:
        return avg(when(col("day") < first_test_day, col(name))).over(history_window)

    def prior_week_ratio(name: str) -> Column:
        return try_divide(
            timeseries.lagged_average(name, timeseries.TRADING_DAYS_PER_WEEK, 1),
            training_mean(name),
        )

    return signals.select(
        col("series").alias("country"),
        "day",
        TARGET,
        *CALENDAR_FEATURES,
        training_mean(TARGET).alias("level"),
        training_mean("all_sales").alias("sales_level"),
        *[
            prior_week_ratio(name).alias(alias)
            for name, alias in zip(
                ACTIVITY_COLUMNS, _PAST_ACTIVITY_COLUMNS, strict=True
            )
        ],
        _candidate_map(
            {
                lag: F.lag("all_sales", lag).over(timeseries.series_window())
                for lag in forecasting.CANDIDATE_LAGS
            },
            "lags",
        ),
        _candidate_map(
            {
                width: timeseries.lagged_average("all_sales", width, width)
                for width in forecasting.WIDTHS
            },
            "averages",
        ),
    ).dropna(subset=["country", "level"])


@dataclass(frozen=True)
class MarketForecaster:
    """Forecaster with per-market parameter ``choices`` and one shared model per selected hyperparameter draw."""

    choices: Choices
    models: Mapping[int, GBTRegressionModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        selection_params: BoostingParams = forecasting.FULL_SELECTION_PARAMS,
        search: RandomSearch = forecasting.FULL_SEARCH,
    ) -> tuple["MarketForecaster", DataFrame]:
        """Tune lags, windows and hyperparameters in that order, then fit the final models.

        ``train_df`` is the training split of ``build_market_features`` output. Returns the forecaster and each
        candidate's validation error in every market with scorable rows.
        """
        spark = train_df.sparkSession
        choices = {name: {} for name in DEFAULT_CHOICES}
        results = []
        params_by_draw = dict(enumerate(search.candidates()))
        tuning_steps = {
            "lag_rows": (
                dict.fromkeys(forecasting.CANDIDATE_LAGS, selection_params),
                forecasting.SELECTION_FOLDS,
            ),
            "window_rows": (
                dict.fromkeys(forecasting.WIDTHS, selection_params),
                forecasting.SELECTION_FOLDS,
            ),
            "draw": (params_by_draw, search.folds),
        }
        with persisted(
            repartition_deterministically(train_df, ["country", "day"])
        ) as rows:
            days = sorted(row.day for row in rows.select("day").distinct().collect())
            for name, (candidates, num_folds) in tuning_steps.items():
                scores = _cross_validate(
                    rows,
                    choices,
                    name,
                    candidates,
                    _build_expanding_folds(days, num_folds),
                )
                for score in sorted(
                    scores, key=lambda s: (s.mse, s.candidate), reverse=True
                ):
                    choices[name][score.country] = score.candidate
                results += [
                    (s.country, name, *s[1:], choices[name][s.country] == s.candidate)
                    for s in scores
                ]
            selected_draws = (
                sorted({DEFAULT_CHOICES["draw"], *choices["draw"].values()})
                if days
                else []
            )
            models = map_concurrently(
                spark,
                lambda draw: _fit(
                    _prepare_examples(rows, choices), params_by_draw[draw]
                ),
                selected_draws,
            )
        return cls(
            choices, dict(zip(selected_draws, models, strict=True))
        ), create_literal_df(spark, results, VALIDATION_SCHEMA)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the selected parameters, their two lag features and ``prediction`` to ``build_market_features`` output.

        Predictions fall back to the market's mean if there was no training data.
        """
        examples = _prepare_examples(rows, self.choices)
        scored_dfs = [
            model.transform(examples.filter(col("draw") == draw))
            for draw, model in self.models.items()
        ]
        scored = (
            reduce(DataFrame.unionByName, scored_dfs)
            if scored_dfs
            else examples.withColumn("prediction", lit(0.0))
        )
        added_columns = [*DEFAULT_CHOICES, "lag_sales", "lag_sma_sales"]
        return scored.select(
            *rows.columns,
            *added_columns,
            F.round(_rescaled_prediction(), 6).alias("prediction"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forecaster to a new directory at ``path``."""
        map_concurrently(
            spark,
            lambda draw: self.models[draw].save(f"{path}/draw_{draw}"),
            self.models,
        )
        files.write_json(
            spark,
            f"{path}/choices.json",
            {"choices": self.choices, "draws": list(self.models)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MarketForecaster":
        """Load a forecaster written by ``save``."""
        metadata = files.read_json(spark, f"{path}/choices.json")
        models = {
            draw: GBTRegressionModel.load(f"{path}/draw_{draw}")
            for draw in metadata["draws"]
        }
        return cls(metadata["choices"], models)


class _CandidateScore(NamedTuple):
    country: str
    candidate: int
    test_rows: int
    mse: float


def _candidate_map(columns: Mapping[int, Column], alias: str) -> Column:
    return map_from_arrays(lit(list(columns)), array(*columns.values())).alias(alias)


def _scale_factor() -> Column:
    return greatest("level", lit(1.0))


def _rescaled_prediction() -> Column:
    return col("level") + col("prediction") * _scale_factor()


def _prepare_examples(rows: DataFrame, choices: Choices, **overrides: int) -> DataFrame:
    """Add MLlib feature, label and weight columns using per-market ``choices``; ``overrides`` apply to all markets."""

    def resolve_choice(name: str) -> Column:
        countries = lit(list(choices[name]))
        values = lit(list(choices[name].values()))
        lookup = map_from_arrays(
            countries.cast("array<string>"), values.cast("array<int>")
        )
        return coalesce(
            lit(overrides.get(name)),
            try_element_at(lookup, "country"),
            lit(DEFAULT_CHOICES[name]),
        )

    lag = col("lags")[col("lag_rows")]
    average = col("averages")[col("window_rows")]
    derived_columns = {
        "lag_sales": lag,
        "lag_sma_sales": average,
        "relative_lag": try_divide(lag, "sales_level"),
        "relative_average": try_divide(average, "sales_level"),
        "label": (col(TARGET) - col("level")) / _scale_factor(),
        "weight": _scale_factor(),
    }
    with_choices = rows.withColumns(
        {name: resolve_choice(name) for name in DEFAULT_CHOICES}
    )
    return with_choices.withColumns(derived_columns).select(
        "*", feature_vector(_FEATURES)
    )


def _fit(examples: DataFrame, params: BoostingParams) -> GBTRegressionModel:
    """Fit a GBT regressor weighted by market size, since normalized amounts have lower variance in larger markets."""
    return GBTRegressor(weightCol="weight", **params.as_params()).fit(examples)


def _build_expanding_folds(
    days: Sequence[date], num_folds: int
) -> list[tuple[date, date]]:
    """Return the first and last test day of each fold, or an empty list if there are too few days."""
    fold_size = len(days) // (num_folds + 1)
    starts = [len(days) - (num_folds - fold) * fold_size for fold in range(num_folds)]
    return [(days[start], days[start + fold_size - 1]) for start in starts if fold_size]


def _cross_validate(
    rows: DataFrame,
    choices: Choices,
    param_name: str,
    candidates: Mapping[int, BoostingParams],
    folds: list[tuple[date, date]],
) -> list[_CandidateScore]:
    """Compute MSE per market and candidate across all folds, skipping test rows with no lag available."""
    day = col("day")
    examples = {
        candidate: _prepare_examples(rows, choices, **{param_name: candidate})
        for candidate in candidates
    }
    has_lag = col("lags")[min(forecasting.CANDIDATE_LAGS)].isNotNull()
    error_aggs = F.count("*"), F.sum(F.pow(col(TARGET) - _rescaled_prediction(), 2))

    def run_trial(trial: tuple[int, tuple[date, date]]) -> list[tuple]:
        candidate, (test_start, test_end) = trial
        model = _fit(
            examples[candidate].filter(day < test_start), candidates[candidate]
        )
        scored = model.transform(
            examples[candidate].filter(day.between(test_start, test_end) & has_lag)
        )
        errors = collect_bounded(
            scored.groupBy("country").agg(*error_aggs), MAX_GROUPS, "markets"
        )
        return [((country, candidate), count, sse) for country, count, sse in errors]

    totals: dict[tuple[str, int], tuple[int, float]] = {}
    for errors in map_concurrently(
        rows.sparkSession, run_trial, product(candidates, folds)
    ):
        for key, count, sse in errors:
            total_count, total_sse = totals.get(key, (0, 0.0))
            totals[key] = total_count + count, total_sse + sse
    # Round to 9 significant digits because floating-point sums depend on the order of partial aggregation.
    return [
        _CandidateScore(*key, count, float(f"{sse / count:.9g}"))
        for key, (count, sse) in totals.items()
    ]

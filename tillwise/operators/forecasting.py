"""Gradient-boosted demand forecasting, with lag, window and hyperparameter selection by backtesting."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    Regressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    first,
    from_json,
    lit,
    rank,
    row_number,
    sqrt,
    struct,
    to_json,
    when,
)

from tillwise import files
from tillwise.functions.vectors import feature_vector
from tillwise.operators import timeseries
from tillwise.operators.metrics import regression_metric_aggs
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.runtime import (
    MAX_GROUPS,
    collect_bounded,
    map_concurrently,
    materialize,
    persisted,
    create_literal_df,
    repartition_deterministically,
)

TARGET = "total_qty"
MIN_FORECAST_DAYS = 30

# The FULL_* presets are the defaults. MLlib runs one job per tree level, so the full forecaster takes minutes and the
# full search takes hours. The QUICK_* presets are for reports and experiments.
FULL_FORECAST_PARAMS = BoostingParams(
    trees=1000, learning_rate=0.01, max_depth=10, min_leaf_rows=20
)
QUICK_FORECAST_PARAMS = BoostingParams(
    trees=20, learning_rate=0.2, max_depth=2, min_leaf_rows=10
)
FULL_PRODUCT_FORECAST_PARAMS = BoostingParams(
    trees=100, learning_rate=0.1, max_depth=6, min_leaf_rows=20
)
QUICK_PRODUCT_FORECAST_PARAMS = BoostingParams(
    trees=8, learning_rate=0.2, max_depth=4, min_leaf_rows=20, max_bins=64
)

FULL_SEARCH = RandomSearch(
    grid={
        "trees": (100, 200, 300, 400, 500),
        "learning_rate": (0.01, 0.05, 0.1, 0.2, 0.3),
        "max_depth": (5, 10, 15, 20, 25),
        "min_leaf_rows": (20,),
    },
    draws=100,
    folds=10,
)
QUICK_SEARCH = RandomSearch(
    grid={
        "trees": (4, 6),
        "learning_rate": (0.1, 0.2, 0.3),
        "max_depth": (2, 3),
        "min_leaf_rows": (10,),
    },
    draws=3,
    folds=10,
)

CANDIDATE_LAGS = (3, 6, 9, 12)
WIDTHS = range(1, 16)
SELECTION_FOLDS = 5
SELECTION_MIN_ROWS = 12
SELECTION_TREE_DEPTH = 4
FULL_SELECTION_PARAMS = BoostingParams(trees=100, learning_rate=0.3, max_depth=6)
QUICK_SELECTION_PARAMS = BoostingParams(trees=3, learning_rate=0.3, max_depth=3)

_FOLD_SCHEMA = (
    "series string, fold int, train_rows bigint, test_rows bigint, baseline_rmse double"
)


@dataclass(frozen=True)
class Forecaster:
    """A GBT regression model and its feature columns. Null features are allowed."""

    features: Sequence[str]
    model: GBTRegressionModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: Sequence[str],
        features: Sequence[str],
        settings: BoostingParams,
    ) -> "Forecaster":
        """Fit a model that predicts ``total_qty``. ``key`` must uniquely identify the rows of ``train``."""
        examples = train.select(
            *key, feature_vector(features), col(TARGET).cast("double").alias("label")
        )
        return cls(
            features,
            GBTRegressor(**settings.as_params()).fit(
                repartition_deterministically(examples, key)
            ),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.model.transform(
            rows.select("*", feature_vector(self.features))
        ).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forecaster to a new directory at ``path``."""
        self.model.save(f"{path}/trees")
        files.write_json(spark, f"{path}/forecaster.json", {"features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a forecaster written by ``save``."""
        features = files.read_json(spark, f"{path}/forecaster.json")["features"]
        return cls(features, GBTRegressionModel.load(f"{path}/trees"))


def find_first_test_day(rows: DataFrame) -> date | None:
    """Return the first day after the earliest 80% of distinct days, or None if there are too few to forecast."""
    days = sorted(row.day for row in rows.select("day").distinct().collect())
    return (
        days[math.floor(timeseries.TRAIN_FRACTION * len(days))]
        if len(days) >= MIN_FORECAST_DAYS
        else None
    )


def forecast_products(
    product_features: DataFrame, settings: BoostingParams = FULL_PRODUCT_FORECAST_PARAMS
) -> DataFrame:
    """Forecast the holdout period for all products with one global model, with last week's value as ``naive``.

    A global model lets slow-moving and new products benefit from other products' data. Each product is
    target-encoded as its mean quantity over the preceding training days.
    """
    key = ["stock_code", "day"]
    features_df = materialize(product_features.drop("day_name"))
    first_test_day = find_first_test_day(features_df)
    if first_test_day is None:
        forecast = features_df.filter(lit(False)).withColumn("prediction", lit(0.0))
    else:
        is_training = col("day") < first_test_day
        history_window = (
            Window.partitionBy("stock_code")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        features_df = features_df.withColumn(
            "level", avg(when(is_training, col(TARGET))).over(history_window)
        )
        forecaster = Forecaster.fit(
            features_df.filter(is_training),
            key,
            features_df.drop(*key, TARGET).columns,
            settings,
        )
        forecast = forecaster.predict(features_df.filter(~is_training))
    # Round off floating-point noise: training merges partial sums in a nondeterministic order.
    prediction = F.round("prediction", 6).alias("prediction")
    return forecast.select(
        *key, TARGET, col(f"lag_{TARGET}").alias("naive"), prediction
    )


def backtest(
    series_df: DataFrame,
    features: Sequence[str],
    target: str,
    models: Mapping[str, Callable[[], Regressor]],
    folds: int,
) -> DataFrame:
    """Evaluate each model on a small number of series using expanding-window cross-validation.

    Models are fitted concurrently. Returns one row of ``regression_metric_aggs`` per series, fold and model, plus
    the ``baseline_rmse`` from predicting the fold's training mean.
    """
    spark = series_df.sparkSession
    metric_aggs = regression_metric_aggs("label", "prediction")
    examples, fold_specs = _prepare_fold_examples(series_df, features, target, folds)

    def run_trial(trial: tuple[str, _Fold]) -> tuple:
        model_name, fold = trial
        fitted_model = models[model_name]().fit(fold.train(examples))
        return (
            model_name,
            *fold,
            *fitted_model.transform(fold.test(examples))
            .agg(*metric_aggs)
            .drop("test_rows")
            .first(),
        )

    with persisted(examples):
        rows = map_concurrently(
            spark,
            run_trial,
            [(model_name, fold) for model_name in models for fold in fold_specs],
        )
    metrics_schema = "mse double, rmse double, mae double, mape double, r2 double"
    return create_literal_df(
        spark, rows, f"model string, {_FOLD_SCHEMA}, {metrics_schema}"
    )


def select_lag(
    demand: DataFrame,
    model: BoostingParams = FULL_SELECTION_PARAMS,
    lags: Sequence[int] = CANDIDATE_LAGS,
) -> DataFrame:
    """Backtest a decision tree and a GBT model on each lag of ``all_sales`` and flag the best lag per model.

    Fitting and selection run separately for each ``series``, so pass only a few, such as the largest markets.
    """
    candidates = {
        lag: F.lag("all_sales", lag).over(timeseries.series_window()) for lag in lags
    }
    tree_factory = partial(DecisionTreeRegressor, maxDepth=SELECTION_TREE_DEPTH, seed=0)
    return _compare_candidates(
        demand,
        candidates,
        {"tree": tree_factory, "boosted": _make_gbt_factory(model)},
        "lag_rows",
    )


def select_window(
    demand: DataFrame,
    model: BoostingParams = FULL_SELECTION_PARAMS,
    widths: Sequence[int] = WIDTHS,
) -> DataFrame:
    """Backtest a GBT model on a moving average of ``all_sales`` for each window width, lagged by that width.

    As in ``select_lag``, the best candidate is selected per ``series``.
    """
    candidates = {
        width: timeseries.lagged_average("all_sales", width, width) for width in widths
    }
    return _compare_candidates(
        demand, candidates, {"boosted": _make_gbt_factory(model)}, "window_rows"
    ).drop("model")


def tune_forecaster(
    demand_features: DataFrame, search: RandomSearch = FULL_SEARCH
) -> DataFrame:
    """Return the MSE per search candidate and expanding-window fold of the training set, flagging the best candidate.

    Candidates that differ only in tree count are all scored from a single fit with the largest count.
    """
    spark = demand_features.sparkSession
    features = demand_features.drop("day", TARGET).columns
    series_df = materialize(demand_features.withColumn("series", lit("demand")))
    train = (
        timeseries.chronological_split(series_df)
        .filter(~col("is_test"))
        .select(*series_df.columns)
    )
    examples, fold_specs = _prepare_fold_examples(train, features, TARGET, search.folds)
    tree_counts: dict[BoostingParams, dict[int, int]] = {}
    for draw, settings in enumerate(search.candidates()):
        tree_counts.setdefault(replace(settings, trees=0), {})[draw] = settings.trees

    def run_trial(trial: tuple[BoostingParams, _Fold]) -> list[tuple]:
        base_params, fold = trial
        fitted_model = _make_gbt_factory(
            replace(base_params, trees=max(tree_counts[base_params].values()))
        )().fit(fold.train(examples))
        errors = fitted_model.evaluateEachIteration(fold.test(examples), "squared")
        param_values = (base_params.learning_rate, base_params.max_depth)
        return [
            (draw, *fold, num_trees, *param_values, errors[num_trees - 1])
            for draw, num_trees in tree_counts[base_params].items()
        ]

    with persisted(examples):
        results = map_concurrently(
            spark,
            run_trial,
            [(base_params, fold) for base_params in tree_counts for fold in fold_specs],
        )
    schema = f"draw int, {_FOLD_SCHEMA}, trees int, learning_rate double, max_depth int, mse double"
    return (
        create_literal_df(spark, [row for rows in results for row in rows], schema)
        .withColumn("mean_mse", avg("mse").over(Window.partitionBy("draw")))
        .withColumn(
            "is_best",
            rank().over(Window.partitionBy("series").orderBy("mean_mse", "draw")) == 1,
        )
        .select(
            "draw",
            "fold",
            "train_rows",
            "test_rows",
            "trees",
            "learning_rate",
            "max_depth",
            "mse",
            "is_best",
        )
    )


class _Fold(NamedTuple):
    series: str
    fold: int
    train_rows: int
    test_rows: int
    baseline_rmse: float

    def train(self, examples: DataFrame) -> DataFrame:
        return examples.filter(
            col("series").eqNullSafe(self.series) & (col("row_no") < self.train_rows)
        )

    def test(self, examples: DataFrame) -> DataFrame:
        return examples.filter(
            col("series").eqNullSafe(self.series) & (col("fold") == self.fold)
        )


def _prepare_fold_examples(
    series_df: DataFrame, features: Sequence[str], target: str, folds: int
) -> tuple[DataFrame, list[_Fold]]:
    """Return materialized MLlib examples and the expanding-window folds of each series."""
    label = col(target).cast("double")
    history_window = timeseries.series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    examples = repartition_deterministically(
        timeseries.with_test_fold(timeseries.with_row_numbers(series_df), "rows", folds)
        .withColumn("mean_so_far", avg(label).over(history_window))
        .withColumn(
            "baseline",
            first("mean_so_far").over(
                Window.partitionBy("series", "fold").orderBy("day")
            ),
        )
        .select(
            "series",
            "row_no",
            "fold",
            "baseline",
            label.alias("label"),
            feature_vector(features),
        ),
        ["series", "row_no"],
    )
    fold_stats = (
        examples.dropna(subset="fold")
        .groupBy("series", "fold")
        .agg(
            F.min("row_no"),
            count("*"),
            sqrt(avg(F.pow(col("label") - col("baseline"), 2))),
        )
        .orderBy("series", "fold")
    )
    return examples, [
        _Fold(*row) for row in collect_bounded(fold_stats, MAX_GROUPS, "folds")
    ]


def _make_gbt_factory(settings: BoostingParams) -> Callable[[], Regressor]:
    return partial(GBTRegressor, **settings.as_params())


def _compare_candidates(
    demand: DataFrame,
    candidates: Mapping[int, Column],
    models: Mapping[str, Callable[[], Regressor]],
    name: str,
) -> DataFrame:
    """Backtest each candidate feature for ``all_sales``, combined with same-day quantity and distinct item count."""
    same_day_cols = ["all_qty", "total_unique_item"]
    base_cols = ["series", "day", "all_sales", *same_day_cols]
    candidate_series = (
        materialize(demand.select(*base_cols))
        .select(*base_cols, *[expr.alias(str(key)) for key, expr in candidates.items()])
        .unpivot(base_cols, None, name, "candidate")
        .dropna(subset="candidate")
        .withColumn(
            "series", to_json(struct("series", col(name).cast("int").alias(name)))
        )
    )
    eligible_series = timeseries.with_row_numbers(candidate_series).filter(
        col("rows") >= SELECTION_MIN_ROWS
    )
    trial_key = from_json("series", f"series string, {name} int")
    return (
        backtest(
            eligible_series,
            [*same_day_cols, "candidate"],
            "all_sales",
            models,
            SELECTION_FOLDS,
        )
        .groupBy(
            trial_key["series"].alias("series"), "model", trial_key[name].alias(name)
        )
        .agg(
            F.max(col("train_rows") + col("test_rows")).alias("rows_used"),
            avg("baseline_rmse").alias("baseline_rmse"),
            *[bround(avg(metric), 3).alias(metric) for metric in ("r2", "rmse", "mae")],
        )
        .withColumn(
            "is_best",
            row_number().over(
                Window.partitionBy("series", "model").orderBy("rmse", name)
            )
            == 1,
        )
    )

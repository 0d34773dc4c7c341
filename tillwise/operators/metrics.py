"""Classification and regression metrics, implemented as aggregations to evaluate many groups in one job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.numbers import (
    ratio_or_zero,
    rounded_mean_of_quotients,
    rounded_quotient,
    snap_to_zero,
)

METRIC_DIGITS = 4
RETRAIN_F1_THRESHOLD = 0.75

# Lower bound on the MAPE denominator, to avoid division by zero when the actual value is 0.
MAPE_EPSILON = 2.0**-52


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``customers`` per true ``segment`` and ``predicted_segment``."""
    return scored.groupBy(*by, "segment", "predicted_segment").agg(
        count("*").alias("customers")
    )


def label_counts(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count support, predictions and true positives (``hits``) per true or predicted label in a confusion matrix."""
    label = col("label")
    actual = col("segment")
    predicted = col("predicted_segment")

    def count_customers(condition: Column) -> Column:
        return F.sum(when(condition, col("customers")).otherwise(0))

    return (
        matrix.withColumn("label", explode(array_distinct(array(actual, predicted))))
        .groupBy(*by, "label")
        .agg(
            count_customers(label == actual).alias("support"),
            count_customers(label == predicted).alias("predictions"),
            count_customers(actual == predicted).alias("hits"),
        )
    )


def macro_scores(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count, correct predictions, and unrounded accuracy and macro-F1 from a confusion matrix."""
    return (
        label_counts(matrix, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("customers"),
            F.sum("hits").alias("hits"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            avg(ratio_or_zero(*_label_ratios()["f1"])).alias("f1"),
        )
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 to four decimals, treating 0/0 as 0."""
    ratios = _label_ratios()

    def macro_average(name: str) -> Column:
        numerator, denominator = ratios[name]
        return rounded_mean_of_quotients(
            numerator, greatest(denominator, lit(1)), METRIC_DIGITS
        )

    return (
        label_counts(confusion_matrix(scored, by), by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("customers"),
            rounded_quotient(F.sum("hits"), F.sum("support"), METRIC_DIGITS).alias(
                "accuracy"
            ),
            macro_average("precision").alias("precision_macro"),
            macro_average("recall").alias("recall_macro"),
            macro_average("f1").alias("f1_score_macro"),
        )
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per segment, plus ``macro avg`` and ``weighted avg`` rows."""
    label = col("label").cast("string")
    row_weights = create_map(
        label, lit(1), lit("macro avg"), lit(1), lit("weighted avg"), "support"
    )
    metric_aggs = [
        (F.sum(col("weight") * ratio_or_zero(*ratio)) / F.sum("weight")).alias(
            f"{name}_score"
        )
        for name, ratio in _label_ratios().items()
    ]
    return (
        label_counts(confusion_matrix(scored))
        .select(
            "support",
            "predictions",
            "hits",
            explode(row_weights).alias("report_row", "weight"),
        )
        .groupBy(col("report_row").alias("label"))
        .agg(*metric_aggs, F.sum("support").alias("support"))
    )


def regression_metric_aggs(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregate expressions for ``test_rows``, ``mse``, ``rmse``, ``mae``, ``mape`` (a fraction) and ``r2``.

    R-squared is null for a single row. For constant actual values it is 1 if there is no error and 0 otherwise.
    """
    actual = col(actual_col).cast("double")
    error = actual - col(predicted_col)
    mse = avg(error * error)
    r2 = (
        when(count("*") < 2, None)
        .when(
            F.min(actual) == F.max(actual),
            (snap_to_zero(sqrt(mse)) == 0).cast("double"),
        )
        .otherwise(1 - try_divide(mse, var_pop(actual)))
    )
    metrics = {
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "mape": avg(F.abs(error) / greatest(F.abs(actual), lit(MAPE_EPSILON))),
        "r2": r2,
    }
    return [
        count("*").alias("test_rows"),
        *[snap_to_zero(value).alias(name) for name, value in metrics.items()],
    ]


def regression_metrics(
    scored: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``regression_metric_aggs`` metrics for each group."""
    return scored.groupBy(*by).agg(*regression_metric_aggs(actual_col, predicted_col))


def _label_ratios() -> dict[str, tuple[Column, Column]]:
    tp = col("hits")
    support = col("support")
    predictions = col("predictions")
    return {
        "precision": (tp, predictions),
        "recall": (tp, support),
        "f1": (2 * tp, support + predictions),
    }

"""Customer churn prediction using logistic regression, trained on one period and tested on the next."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    to_date,
    when,
)

from tillwise.functions.times import days_before, get_max_timestamp, elapsed_days
from tillwise.functions.vectors import class_label, feature_vector
from tillwise.operators.cleaning import filter_purchases
from tillwise.runtime import materialize, repartition_deterministically

HORIZON_DAYS = 90
ACTIVITY_WINDOWS = (90, 180, 365)
PROBABILITY_DIGITS = 9


def predict_churn(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's churn probability and label, where churn is no purchase in the last ``horizon_days``.

    The model is trained on features as of one horizon before the cutoff, with labels observed up to the cutoff, and
    scores features as of the cutoff. To prevent leakage, no later data is used in features or training labels.
    """
    purchases = filter_purchases(lines)
    latest_ts = get_max_timestamp(purchases, "invoice_ts")
    cutoff = days_before(latest_ts, horizon_days)
    train_cutoff = days_before(latest_ts, 2 * horizon_days)
    invoice_ts = col("invoice_ts")
    visits = materialize(
        purchases.groupBy(
            "customer_id",
            to_date(invoice_ts),
            invoice_ts > cutoff,
            invoice_ts > train_cutoff,
        )
        .agg(
            F.max(invoice_ts).alias("invoice_ts"),
            count("*").alias("lines"),
            F.sum("total_spend").alias("spend"),
        )
        .select("customer_id", "invoice_ts", "lines", "spend")
    )
    train_df = repartition_deterministically(
        _build_feature_snapshot(visits.filter(invoice_ts <= cutoff), train_cutoff),
        ["customer_id"],
    )
    return _with_churn_probability(
        train_df, _build_feature_snapshot(visits, cutoff)
    ).select(
        "customer_id",
        "churned",
        F.round("churn_probability", PROBABILITY_DIGITS).alias("churn_probability"),
    )


def _build_feature_snapshot(visits: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time ``features`` for customers known at ``as_of``; those with no later visit are ``churned``."""
    invoice_ts = col("invoice_ts")
    is_observed = invoice_ts <= as_of
    age_days = elapsed_days(invoice_ts, as_of)
    feature_aggs = {
        "days_since_last": F.min(when(is_observed, age_days)),
        "days_since_first": F.max(when(is_observed, age_days)),
        "visits": count_if(is_observed),
        "lines": F.sum(when(is_observed, col("lines"))),
        "spend": greatest(
            F.sum(when(is_observed, col("spend"))).cast("double"), lit(0.0)
        ),
        **{
            f"visits_in_{days}": count_if(is_observed & (age_days < days))
            for days in ACTIVITY_WINDOWS
        },
    }
    return (
        visits.groupBy("customer_id")
        .agg(
            bool_and(is_observed).alias("churned"),
            *[log1p(agg).alias(name) for name, agg in feature_aggs.items()],
        )
        .filter(col("visits") > 0)
        .select("customer_id", "churned", feature_vector(list(feature_aggs)))
    )


def _with_churn_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and score ``test_df``. Falls back to the smoothed training churn rate if a class is absent."""
    num_customers, num_churned = train_df.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_customers):
        return test_df.withColumn(
            "churn_probability", lit((num_churned + 1) / (num_customers + 2))
        )
    estimator = LogisticRegression(regParam=0.01, tol=1e-5)
    model = estimator.fit(train_df.select("features", class_label(col("churned"), 2)))
    return model.transform(test_df).withColumn(
        "churn_probability", vector_to_array(col("probability"))[1]
    )

"""Segment interpretation and model monitoring reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators import importance, metrics, rules, tuning
from tillwise.operators.interpreter import QUICK_SEARCH
from tillwise.operators.segments import drop_small_segments
from tillwise.plans.segment_study import train_classifier, train_rule_tree
from tillwise.queries import inputs
from tillwise.runtime import make_scratch_path
from tillwise.sources.tables import read_table


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the labelled customers."""
    return tuning.holdout_split(inputs.labels(spark, data_dir))


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees with a quick search, save the model and predict each labelled customer's segment."""
    split_df = tuning.holdout_split(inputs.load_labelled_profile(spark, data_dir))
    model, _ = train_classifier(
        split_df, make_scratch_path(spark, "classifier"), QUICK_SEARCH
    )
    return model.predict(split_df).select(
        "customer_id", "segment", "is_test", "predicted_segment"
    )


def segment_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a shallow decision tree and return its leaves as readable segment rules."""
    split_df = tuning.holdout_split(
        drop_small_segments(inputs.load_labelled_profile(spark, data_dir))
    )
    tree, _ = train_rule_tree(split_df)
    return tree.leaves(split_df)


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every customer's segment with each stored version of the interpreter model."""
    predictions_df = rules.score_versions(
        inputs.load_profile(spark, data_dir), _load_stored_models(spark, data_dir)
    )
    return predictions_df.select("model_version", "customer_id", "predicted_segment")


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model on the current labelled customers and flag those that need retraining."""
    return rules.check_retraining_needed(
        inputs.load_labelled_profile(spark, data_dir),
        _load_stored_models(spark, data_dir),
    )


def segment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest stored model's precision, recall and F1 per segment, with macro and weighted averages."""
    model, customers_df = _load_latest_model_and_customers(spark, data_dir)
    return metrics.classification_report(model.predict(customers_df))


def segment_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's permutation feature importance per segment, as the drop in macro-F1."""
    return importance.compute_segment_importance(
        *_load_latest_model_and_customers(spark, data_dir)
    )


def top_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features per segment, flagging segments that no feature explains."""
    return importance.get_top_features(segment_feature_importance(spark, data_dir))


def holdout_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy-based feature importance on the holdout set, overall and per predicted segment."""
    model, customers_df = _load_latest_model_and_customers(spark, data_dir)
    return importance.compute_holdout_importance(
        model, tuning.holdout_split(customers_df).filter("is_test")
    )


def _load_stored_models(
    spark: SparkSession, data_dir: str
) -> dict[int, rules.RuleModel]:
    return rules.load_rule_models(read_table(spark, data_dir, "interpreter_rules"))


def _load_latest_model_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[rules.RuleModel, DataFrame]:
    """Load the latest model version and the labelled customers; both are empty if no model is stored."""
    models = _load_stored_models(spark, data_dir)
    customers_df = inputs.load_labelled_profile(spark, data_dir)
    return (
        (models[max(models)], customers_df)
        if models
        else (rules.RuleModel([]), customers_df.filter(lit(False)))
    )

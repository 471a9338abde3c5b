"""Jobs that score subscriber churn risk using the deployed models or fixed rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import STAYED, newest_uploads
from holdfast.models import rules
from holdfast.models.forest import ForestSettings
from holdfast.models.serving import score_forest, score_logistic, with_prediction
from holdfast.operators.ordering import top_k
from holdfast.plans.training import train_and_evaluate
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.trained import TrainedModels

__all__ = [
    "score_with_saved_logistic",
    "score_with_saved_forest",
    "score_with_trained_models",
    "top_risk_subscribers",
    "rule_based_risk_score",
]


def score_with_saved_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every subscriber with the saved logistic model and write ``logistic_scores``.

    The model includes its own imputation values and scaling, so rows with missing or unparseable values are
    also scored.
    """
    scores = score_logistic(
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "saved_logistic"),
    )
    return _store(scores, Workspace.open(spark, output_dir), "logistic_scores")


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every subscriber with the saved random forest and write ``forest_scores``.

    The trees split on raw values and each node has a default branch for missing values, so no rows are dropped.
    """
    scores = score_forest(
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "saved_forest"),
    )
    return _store(scores, Workspace.open(spark, output_dir), "forest_scores")


def score_with_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each deployment's latest upload with both of the latest trained models and write ``current_scores``.

    If ``output_dir`` has no saved models yet, they are first trained on the subscribers.
    """
    workspace = Workspace.open(spark, output_dir)
    if not TrainedModels.are_saved(workspace):
        train_and_evaluate(spark, data_dir, workspace.root, forest)
    latest_uploads = newest_uploads(read_table(spark, data_dir, "subscriber_uploads"))
    scores = TrainedModels.load(workspace).score(
        latest_uploads, "record_id", "deployment_id", "customer_id"
    )
    return workspace.replace("current_scores", scores)


def top_risk_subscribers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` active customers with the highest churn risk in each deployment.

    This is the call list for retention. A customer is active if their last row in the latest upload is labelled
    as not churned. Risk is scored with the saved logistic model.
    """
    latest_uploads = newest_uploads(
        read_table(spark, data_dir, "subscriber_uploads")
    ).filter(F.isnotnull("customer_id"))
    # Score before deduplicating so that only the score is shuffled, not the full row.
    scores = score_logistic(
        latest_uploads, read_table(spark, data_dir, "saved_logistic")
    ).select(
        "deployment_id",
        "customer_id",
        "record_id",
        "churn",
        F.round("probability", 9).alias("probability"),
    )
    deduplicated = top_k(
        scores, ["customer_id", "deployment_id"], [F.desc("record_id")], 1, "recency"
    )
    active = deduplicated.filter(F.col("churn") == STAYED)
    ranked = top_k(
        active,
        ["deployment_id"],
        [F.desc("probability"), F.asc("record_id")],
        count,
        "risk_rank",
    )
    return ranked.select(
        "deployment_id", "risk_rank", "record_id", "customer_id", "probability"
    )


def rule_based_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with fixed, weighted rules, as a baseline that needs no training.

    A trained model is worth keeping only if it ranks customers better than this baseline. See
    :mod:`holdfast.models.rules`.
    """
    scores = read_table(spark, data_dir, "subscribers").select(
        "customer_id", rules.risk_score().alias("risk_score")
    )
    return scores.withColumn("probability", rules.risk_probability(F.col("risk_score")))


def _store(scores: DataFrame, workspace: Workspace, table_name: str) -> DataFrame:
    return workspace.replace(
        table_name,
        with_prediction(scores).select("customer_id", "probability", "predicted"),
    )

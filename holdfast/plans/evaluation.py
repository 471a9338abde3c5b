"""Jobs that compute evaluation metrics from the holdout scores of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import time_literal, utc_now
from holdfast.operators import metrics
from holdfast.runtime import materialize
from holdfast.sources.schemas import METRIC_COLUMNS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

__all__ = [
    "evaluate_and_log_metrics",
    "confusion_matrix",
    "roc_auc_exact",
    "roc_auc_approx",
]

EVALUATION_KEY = ("run_id", "model_name")


def evaluate_and_log_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the five evaluation metrics for each run and model, and return the full history.

    Run and model pairs not yet in ``evaluation_history`` are appended with a write timestamp, and
    their confusion matrices are appended to ``confusion_matrices``.
    """
    workspace = Workspace.open(spark, output_dir)
    results_df = materialize(
        metrics.evaluate(_load_scores(spark, data_dir), EVALUATION_KEY)
    )
    matrices_df = results_df.select(*EVALUATION_KEY, *metrics.CONFUSION_CELLS)
    workspace.append_new("confusion_matrices", matrices_df, EVALUATION_KEY)
    metrics_df = results_df.select(
        *EVALUATION_KEY,
        "test_rows",
        *METRIC_COLUMNS,
        time_literal(utc_now()).alias("logged_at")
    )
    return workspace.append_new("evaluation_history", metrics_df, EVALUATION_KEY).drop(
        "logged_at"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each run and model, including zero-count cells.

    It separates false negatives (missed churners) from false positives. Churn is predicted for probabilities
    above 0.5, and rows without a valid class or probability are excluded.
    """
    return metrics.unpivot_confusion_counts(
        metrics.confusion_counts(_load_scores(spark, data_dir), EVALUATION_KEY),
        EVALUATION_KEY,
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over the rows of all runs.

    AUC is the probability that a churned customer scores higher than a retained one, so it compares models
    independently of any threshold.
    """
    return metrics.exact_roc_auc(_load_scores(spark, data_dir), ["model_name"])


def roc_auc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each model's monthly ROC AUC, with error guaranteed to be within ``tolerance``.

    A declining trend indicates model drift. AUC is null for months that contain only one
    class.
    """
    month_start = F.make_date(F.year("scored_at"), F.month("scored_at"), F.lit(1))
    scores_df = _load_scores(spark, data_dir).withColumn("month_start", month_start)
    auc_df = metrics.estimate_roc_auc(
        scores_df, ["model_name", "month_start"], tolerance
    )
    return auc_df.withColumnRenamed("roc_auc", "roc_auc_estimate")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_scores(read_table(spark, data_dir, "holdout_scores"))

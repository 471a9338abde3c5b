"""Jobs that report model performance from the metrics history and the monitoring samples."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.cleaning import any_null
from holdfast.operators.log_records import parse_run_end_lines, last_status
from holdfast.operators.monitoring import (
    EXPERIMENT,
    SERIES_KEY,
    model_samples,
    aggregate_by_period,
    tracking_records,
    with_finite_metrics,
)
from holdfast.operators.ordering import (
    counter_blocks,
    get_latest_records,
    with_preceding_aggregates,
)
from holdfast.sources.schemas import FOREST, LOGISTIC, METRIC_NAMES, MODEL_NAMES
from holdfast.sources.tables import read_optional_table, read_table
from holdfast.sources.workspace import Workspace, counter_partition

__all__ = [
    "latest_model_metrics",
    "metric_change_between_runs",
    "model_comparison",
    "dashboard_timeseries",
    "deployment_overview",
    "publish_model_metric_samples",
    "tracking_run_records",
]

logger = logging.getLogger(__name__)

MODEL_KEY = ("deployment_id", "model_name")

# Dashboard charts: model-level metrics are averaged, and each run-level metric has its own aggregation.
_MODEL_CHARTS = ("accuracy", "f1_score", "roc_auc")
_RUN_CHARTS = {
    "run_duration_sec": "Average",
    "rows_processed": "Maximum",
    "run_success": "Sum",
}
_STATISTICS = {"Average": "avg_value", "Maximum": "max_value", "Sum": "sum_value"}

_OVERVIEW_TABLES = ("run_log", "raw_files", "model_metrics")


def latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most recently appended metrics and its deployment's history row count.

    Returns no rows if the history table does not exist yet.
    """
    history = with_finite_metrics(read_optional_table(spark, data_dir, "model_metrics"))
    latest_metrics = get_latest_records(
        history, MODEL_KEY, ["row_no"], total_logged_rows=F.count("*")
    )
    # The window input is already reduced to one row per model.
    total_rows = F.sum("total_logged_rows").over(Window.partitionBy("deployment_id"))
    return latest_metrics.withColumn("total_logged_rows", total_rows).dropna(
        subset="model_name"
    )


def metric_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metric deltas from its previous run, and its running maximum ROC AUC.

    Returns one row per history row. Runs are compared in append order because clocks can be set back. A
    sudden drop identifies the run that introduced a data or model problem.
    """
    delta_cols = {
        "accuracy": "accuracy_change",
        "f1_score": "f1_change",
        "roc_auc": "roc_auc_change",
    }
    history = with_finite_metrics(read_table(spark, data_dir, "model_metrics")).filter(
        F.isnotnull("model_name")
    )
    max_exprs = {
        "previous": F.struct("row_no", *delta_cols),
        "best_before": F.col("roc_auc"),
    }
    return with_preceding_aggregates(
        history, MODEL_KEY, ["row_no"], counter_blocks("row_no"), maxima=max_exprs
    ).select(
        "deployment_id",
        "row_no",
        "model_name",
        F.col("previous.row_no").alias("previous_row_no"),
        *[
            (F.col(metric) - F.col(f"previous.{metric}")).alias(name)
            for metric, name in delta_cols.items()
        ],
        F.greatest("roc_auc", "best_before").alias("best_roc_auc"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five metrics to one row per deployment and model, and flag each deployment's best by ROC AUC.

    Each metric takes the value of its latest sample, so a missing sample falls back to the previous one.
    """
    metric_name = F.col("metric_name")
    samples = read_table(spark, data_dir, "metric_samples").filter(
        F.isnotnull("model_name")
        & metric_name.isin(*METRIC_NAMES.values())
        & finite_or_null(F.col("metric_value")).isNotNull()
    )
    sort_key = F.struct("ts", "received_at", "metric_value")
    latest_exprs = [
        F.max(F.when(metric_name == metric, sort_key))["metric_value"].alias(column)
        for column, metric in METRIC_NAMES.items()
    ]
    is_best = F.col("roc_auc") == F.max("roc_auc").over(
        Window.partitionBy("deployment_id")
    )
    return (
        samples.groupBy(*MODEL_KEY)
        .agg(*latest_exprs)
        .withColumn("is_best", F.coalesce(is_best, F.lit(False)))
    )


def dashboard_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time series for the dashboard's six charts in two-minute periods.

    Accuracy, F1, ROC AUC and duration use the mean, rows processed the maximum, and successes the sum.
    Samples are assigned to periods by event time, and empty periods are omitted.
    """
    metric_name = F.col("metric_name")
    model_name = F.col("model_name")
    is_charted = (metric_name.isin(*_MODEL_CHARTS) & model_name.isin(*MODEL_NAMES)) | (
        metric_name.isin(*_RUN_CHARTS) & model_name.isNull()
    )
    statistic = F.coalesce(
        *[F.when(metric_name == metric, stat) for metric, stat in _RUN_CHARTS.items()],
        F.lit("Average"),
    )
    value = F.coalesce(
        *[
            F.when(F.col("statistic") == stat, F.col(column))
            for stat, column in _STATISTICS.items()
        ]
    )
    period_stats = aggregate_by_period(
        read_table(spark, data_dir, "metric_samples").filter(is_charted)
    )
    return period_stats.withColumn("statistic", statistic).select(
        *SERIES_KEY, "statistic", value.alias("metric_value"), "sample_count"
    )


def deployment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deployment with its last run status, latest file timestamp and latest ROC AUC per model.

    Includes deployments found in any of the three tables, so those that have files but have never run
    are visible.
    """
    log, listing, history = (
        read_optional_table(spark, data_dir, name) for name in _OVERVIEW_TABLES
    )
    roc_auc_exprs = [
        finite_or_null(
            F.max_by("roc_auc", F.when(F.col("model_name") == model, F.col("row_no")))
        ).alias(column)
        for model, column in (
            (LOGISTIC, "logistic_roc_auc"),
            (FOREST, "forest_roc_auc"),
        )
    ]
    summaries = [
        last_status(parse_run_end_lines(log)).select(
            "deployment_id", F.col("status").alias("last_status"), "total_runs_logged"
        ),
        listing.groupBy("deployment_id").agg(
            F.max("modified_at").alias("last_modified")
        ),
        history.groupBy("deployment_id").agg(
            F.count("*").alias("total_logged_rows"), *roc_auc_exprs
        ),
    ]
    overview = log.select("deployment_id").distinct()
    for summary in summaries:
        overview = overview.join(summary, "deployment_id", "full")
    return overview.fillna(0, ["total_runs_logged", "total_logged_rows"])


def publish_model_metric_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append each finite metric in the history to ``model_samples`` and return that table.

    Metrics are unpivoted because monitoring stores accept one named value at a time. Logs a warning with
    the number of values that cannot be published.
    """
    key_cols = ["deployment_id", "row_no", "metric_name"]
    value_cols = ["ts", "model_name", "metric_value"]
    samples = model_samples(read_table(spark, data_dir, "model_metrics")).select(
        *key_cols, *value_cols
    )
    skipped_count = samples.filter(any_null(value_cols)).count()
    if skipped_count:
        logger.warning(
            "%d values were not published: they are not finite or lack a time or model",
            skipped_count,
        )
    return Workspace.open(spark, output_dir).append_new(
        "model_samples", samples.dropna(subset=value_cols), key_cols
    )


def tracking_run_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Idempotently append one record per trained model to ``tracking_runs`` and return the experiment's records.

    Each record uses the model name as its run name and parameter, and lists the model's finite metrics. It
    is ``complete`` if all five metrics are present.
    """
    records = tracking_records(read_table(spark, data_dir, "model_metrics"), experiment)
    key_cols = ["experiment", "deployment_id", "row_no"]
    stored_records = Workspace.open(spark, output_dir).append_new(
        "tracking_runs", records, key_cols, counter_partition("row_no")
    )
    return stored_records.filter(F.col("experiment") == experiment)

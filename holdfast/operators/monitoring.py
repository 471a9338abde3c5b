"""Reshape metrics between history rows, named samples, time series and experiment tracking records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.sources.schemas import METRIC_COLUMNS, METRIC_NAMES

AGGREGATION_PERIOD = "120 seconds"
EXPERIMENT = "churn_prediction"
SERIES_KEY = ("deployment_id", "metric_name", "model_name", "period_start")


def with_finite_metrics(history_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite metric values with null."""
    return history_df.withColumns(
        {column: finite_or_null(F.col(column)) for column in METRIC_COLUMNS}
    )


def model_samples(history_df: DataFrame) -> DataFrame:
    """Unpivot each history row into one row per metric. ``metric_value`` is null if missing or non-finite."""
    id_cols = [column for column in history_df.columns if column not in METRIC_COLUMNS]
    renamed_df = with_finite_metrics(history_df).withColumnsRenamed(METRIC_NAMES)
    return renamed_df.unpivot(
        id_cols, list(METRIC_NAMES.values()), "metric_name", "metric_value"
    )


def run_samples(
    runs_df: DataFrame,
    id_cols: Sequence[str],
    duration: Column,
    row_count: Column,
    succeeded: Column,
) -> DataFrame:
    """Return three samples per finished run: duration, rows processed (0 on failure) and success."""
    metrics = [
        ("run_duration_sec", F.round(duration, 2), "Seconds"),
        (
            "rows_processed",
            F.when(succeeded, F.coalesce(row_count, F.lit(0))).otherwise(0),
            "Count",
        ),
        ("run_success", succeeded, "Count"),
    ]
    stack_args = [
        arg
        for name, value, unit in metrics
        for arg in (F.lit(name), value.cast("double"), F.lit(unit))
    ]
    return runs_df.select(
        *id_cols,
        F.stack(F.lit(len(metrics)), *stack_args).alias(
            "metric_name", "metric_value", "unit"
        )
    )


def tracking_records(history_df: DataFrame, experiment: str = EXPERIMENT) -> DataFrame:
    """Convert history rows to experiment tracking records with a run name, a parameter and a list of metrics."""
    metric_structs = [
        F.struct(F.lit(name).alias("name"), F.col(column).alias("value"))
        for column, name in METRIC_NAMES.items()
    ]
    metrics = F.filter(
        F.array(*metric_structs), lambda metric: metric["value"].isNotNull()
    )
    return (
        with_finite_metrics(history_df.dropna(subset="model_name"))
        .select(
            "deployment_id",
            "row_no",
            F.lit(experiment).alias("experiment"),
            F.col("model_name").alias("run_name"),
            F.col("model_name").alias("model_type"),
            F.col("ts").alias("logged_at"),
            metrics.alias("metrics"),
        )
        .withColumn("complete", F.size("metrics") == len(METRIC_NAMES))
    )


def aggregate_by_period(
    samples_df: DataFrame, period: str = AGGREGATION_PERIOD
) -> DataFrame:
    """Compute the count, average, maximum and sum of finite samples per series and period.

    Supports streaming DataFrames. Run-level samples have no model, so their series use an empty ``model_name``.
    """
    valid_df = samples_df.filter(
        finite_or_null(F.col("metric_value")).isNotNull()
    ).fillna({"model_name": ""})
    totals = valid_df.groupBy(
        "deployment_id", "metric_name", "model_name", F.window("ts", period)
    ).agg(
        F.count("*").alias("sample_count"),
        F.max("metric_value").alias("max_value"),
        F.sum("metric_value").alias("sum_value"),
    )
    return _with_average(totals.withColumn("period_start", F.col("window.start")))


def merge_period_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_by_period` into one row per series and period."""
    merged_df = totals.groupBy(*SERIES_KEY).agg(
        F.sum("sample_count").alias("sample_count"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    )
    return _with_average(merged_df)


def _with_average(totals: DataFrame) -> DataFrame:
    average = (F.col("sum_value") / F.col("sample_count")).alias("avg_value")
    return totals.select(*SERIES_KEY, "sample_count", average, "max_value", "sum_value")

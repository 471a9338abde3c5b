"""Streaming jobs that update the monitoring tables from samples, metrics, log lines and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.operators import metrics
from holdfast.operators.joins import join_lookup
from holdfast.operators.log_records import LINE_KEY, parse_run_end_lines, last_status
from holdfast.operators.monitoring import (
    AGGREGATION_PERIOD,
    SERIES_KEY,
    merge_period_totals,
    aggregate_by_period,
    with_finite_metrics,
)
from holdfast.operators.ordering import get_latest_records
from holdfast.plans.evaluation import EVALUATION_KEY
from holdfast.plans.monitoring import MODEL_KEY
from holdfast.runtime import materialize, create_small_dataframe
from holdfast.sources.tables import stream_table
from holdfast.sources.workspace import Workspace, hash_partition, counter_partition
from holdfast.streaming.runner import for_each_batch, upsert_to_table

__all__ = [
    "stream_dashboard_timeseries",
    "stream_closed_periods",
    "stream_latest_model_metrics",
    "stream_run_status",
    "stream_classification_metrics",
]

# Run IDs increase over time, so a batch touches only the last few partitions of this size.
_RUNS_PER_PARTITION = 100_000


def stream_dashboard_timeseries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each metric's two-minute count, average, maximum and sum in ``metric_series``.

    Samples can arrive arbitrarily late, so no period could ever be evicted from a state store. The
    stream is therefore stateless: each batch's totals are merged into the matching daily partitions.
    """
    workspace = Workspace.open(spark, output_dir)
    table_name = "metric_series"
    samples = stream_table(spark, data_dir, "metric_samples")
    period_date = F.col("period_start").cast("date")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.upsert(
            table_name,
            aggregate_by_period(batch),
            SERIES_KEY,
            period_date,
            batch_id,
            combine=merge_period_totals,
        )

    for_each_batch(samples, workspace, table_name, interval, merge_batch)
    return workspace.read(table_name, aggregate_by_period(samples).schema)


def stream_closed_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    patience: str = "3 days",
) -> DataFrame:
    """Append each two-minute period to ``closed_periods`` exactly once, when it is final.

    This table feeds alerts and archives, which must never see a value revised. ``patience`` is the
    allowed lateness: a period closes once its deployment has a period starting at least that long after
    its end. Event time is tracked per deployment, so clock skew in one does not affect the others.
    Samples for closed periods and samples without a finite value go to ``refused_samples``.
    Returns both open and closed periods, with an ``is_closed`` flag.
    """
    workspace = Workspace.open(spark, output_dir)
    table_name = "closed_periods"
    samples = stream_table(spark, data_dir, "metric_samples")
    schema = aggregate_by_period(samples).schema
    period_date = F.col("period_start").cast("date")
    close_delay = F.lit(AGGREGATION_PERIOD).cast("interval") + F.lit(patience).cast(
        "interval"
    )
    is_closed = F.coalesce(
        F.col("period_start") + close_delay <= F.col("newest"), F.lit(False)
    )

    def with_latest_period_start(df: DataFrame, periods: DataFrame) -> DataFrame:
        latest_starts = periods.groupBy("deployment_id").agg(
            F.max("period_start").alias("newest")
        )
        return join_lookup(df, latest_starts, ["deployment_id"], "left")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = workspace.published("open_periods")
        if state.read("progress", "batch_id bigint").first() == (batch_id,):
            return
        stored_periods = state.read("periods", schema)
        incoming = materialize(
            with_latest_period_start(
                batch.withColumn(
                    "period_start", F.window("ts", AGGREGATION_PERIOD)["start"]
                ),
                stored_periods,
            )
        )
        reject_reason = F.when(
            finite_or_null(F.col("metric_value")).isNull(), "not finite"
        ).when(is_closed, "period closed")
        rejected = incoming.groupBy(
            *batch.columns,
            reject_reason.alias("reason"),
            F.lit(batch_id).alias("batch_id"),
        )
        rejected = rejected.agg(F.count("*").alias("copies")).dropna(subset="reason")
        workspace.append_new(
            "refused_samples",
            rejected,
            [*batch.columns, "batch_id"],
            F.shiftright("batch_id", 10),
        )

        batch_totals = aggregate_by_period(incoming.filter(reject_reason.isNull()))
        periods = materialize(
            merge_period_totals(stored_periods.unionByName(batch_totals))
        )
        periods_with_latest = with_latest_period_start(periods, periods)
        workspace.append_new(
            table_name,
            periods_with_latest.filter(is_closed).select(*schema.names),
            SERIES_KEY,
            F.trunc(period_date, "week"),
        )
        # Commit the state last and atomically, so an earlier interruption only replays idempotent appends.
        with workspace.replacing("open_periods") as staged:
            staged.replace(
                "periods", periods_with_latest.filter(~is_closed).select(*schema.names)
            )
            staged.replace(
                "progress",
                create_small_dataframe(spark, [(batch_id,)], "batch_id bigint"),
            )

    for_each_batch(samples, workspace, table_name, interval, process_batch)
    closed_periods = workspace.read(table_name, schema).withColumn(
        "is_closed", F.lit(True)
    )
    open_periods = (
        workspace.published("open_periods")
        .read("periods", schema)
        .withColumn("is_closed", F.lit(False))
    )
    return closed_periods.unionByName(open_periods)


def stream_latest_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each model's most recently appended metrics in ``latest_metrics``.

    Late rows only increase ``rows_seen``. A status page can read this small table instead of the
    full history. The state is one row per deployment and model.
    """
    history = with_finite_metrics(
        stream_table(spark, data_dir, "model_metrics")
    ).filter(F.isnotnull("model_name"))
    latest_metrics = get_latest_records(
        history, MODEL_KEY, ["row_no"], rows_seen=F.count("*")
    )
    workspace = Workspace.open(spark, output_dir)
    return upsert_to_table(
        latest_metrics,
        workspace,
        "latest_metrics",
        interval,
        MODEL_KEY,
        hash_partition("deployment_id"),
    )


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each deployment's latest run status in ``run_status``, reading each log line only once.

    The keys of processed run-end lines are stored in ``counted_end_lines``, so duplicates are detected
    however late they arrive. Each batch reads and rewrites only the partitions containing its own lines.
    """
    workspace = Workspace.open(spark, output_dir)
    table_name = "run_status"
    log = stream_table(spark, data_dir, "run_log")

    def merge_statuses(statuses: DataFrame) -> DataFrame:
        return get_latest_records(
            statuses,
            ["deployment_id"],
            ["line_no"],
            total_runs_logged=F.sum("total_runs_logged"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        end_lines = materialize(parse_run_end_lines(batch))
        line_keys = end_lines.select(
            *LINE_KEY, F.lit(batch_id).cast("long").alias("batch_id")
        )
        partition_expr = counter_partition("line_no")
        seen_keys = workspace.read_beside(
            "counted_end_lines", line_keys, partition_expr
        ).filter(F.col("batch_id") < batch_id)
        new_lines = (
            materialize(end_lines.join(seen_keys, list(LINE_KEY), "left_anti"))
            if batch_id
            else end_lines
        )
        workspace.upsert(
            "counted_end_lines",
            line_keys.join(new_lines, list(LINE_KEY), "left_semi"),
            LINE_KEY,
            partition_expr,
            batch_id,
        )
        workspace.upsert(
            table_name,
            last_status(new_lines),
            ["deployment_id"],
            hash_partition("deployment_id"),
            batch_id,
            merge_statuses,
        )

    for_each_batch(log, workspace, table_name, interval, process_batch)
    return workspace.read(
        table_name, last_status(parse_run_end_lines(log)).schema
    ).drop("line_no")


def stream_classification_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain confusion counts and derived metrics per run and model in ``classification_metrics``.

    There is no watermark, because late rows must never be dropped. The state is four counts per
    run and model.
    """
    scores = metrics.usable_scores(stream_table(spark, data_dir, "holdout_scores"))
    run_metrics = metrics.with_classification_metrics(
        metrics.confusion_counts(scores, EVALUATION_KEY)
    )
    partition_expr = F.floor(F.col("run_id") / _RUNS_PER_PARTITION)
    workspace = Workspace.open(spark, output_dir)
    return upsert_to_table(
        run_metrics,
        workspace,
        "classification_metrics",
        interval,
        EVALUATION_KEY,
        partition_expr,
    )

"""Jobs that analyse pipeline runs from the deployments' text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import log_text
from holdfast.functions.numbers import parse_decimal, ratio_or_zero
from holdfast.functions.times import seconds_between
from holdfast.operators import log_records
from holdfast.operators.joins import join_lookup, with_total
from holdfast.operators.log_records import (
    LINE_KEY,
    RUN_MARKERS,
    parse_with_preceding_max,
    parse_timestamped_lines,
)
from holdfast.operators.monitoring import run_samples
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.schemas import METRIC_NAMES
from holdfast.sources.tables import read_optional_table, read_table
from holdfast.sources.workspace import Workspace, counter_partition

__all__ = [
    "last_run_status",
    "recent_log_events",
    "parse_run_log",
    "run_history",
    "publish_run_metric_samples",
    "daily_run_counts",
    "failure_reasons",
    "stage_durations",
    "schedule_gaps",
    "logged_confusion_matrices",
    "logged_model_metrics",
]

SCHEDULE_SECONDS = 120
SCHEDULE_SLACK_SECONDS = 5

_RUN_KEY = ("deployment_id", "start_line_no")
_METRICS_HEADER_PATTERN = r"\AEVALUATION \[([^\]]*+)\]: \{"


def last_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, status and duration of each deployment's last finished run, if any.

    Backs the status page. The last run is determined by line number rather than timestamp, and lines
    delivered more than once are deduplicated.
    """
    end_lines = log_records.parse_run_end_lines(
        read_optional_table(spark, data_dir, "run_log")
    )
    return log_records.last_status(end_lines).drop("line_no")


def recent_log_events(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return each deployment's ``count`` most recent events, including their continuation lines.

    Events are selected by timestamp only. Their lines are then looked up from the earliest selected line
    onwards, which is normally just the tail of the log.
    """
    log = _log(spark, data_dir)
    latest_lines = materialize(log_records.get_latest_timestamped_lines(log, count))
    lower_bounds = latest_lines.groupBy("deployment_id").agg(
        F.min("line_no").alias("earliest")
    )
    tail = (
        join_lookup(log, lower_bounds, ["deployment_id"])
        .filter(F.col("line_no") >= F.col("earliest"))
        .drop("earliest")
    )
    record_keys = latest_lines.select(
        "deployment_id", F.col("line_no").alias("record_no")
    )
    lines = join_lookup(
        log_records.with_record_numbers(tail),
        record_keys,
        record_keys.columns,
        "left_semi",
    )
    events = log_records.assemble_records(
        materialize(log_records.build_record_fragments(lines))
    ).join(latest_lines, list(LINE_KEY))
    return events.select(
        "deployment_id", "recency", "line_no", "ts", F.col("text").alias("event_text")
    )


def parse_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the log into ``log_records``, merging tracebacks and printed tables into multiline records.

    Lines before a deployment's first timestamped line have no parent record and are written to ``orphan_lines``.
    """
    workspace = Workspace.open(spark, output_dir)
    text = F.col("text")
    lines = log_records.with_record_numbers(_log(spark, data_dir))
    fragments = materialize(log_records.build_record_fragments(lines))
    records = (
        log_records.assemble_records(fragments)
        .withColumn("message", log_text.message_of(text))
        .select(
            *LINE_KEY,
            "ts",
            log_text.level_of(text).alias("log_level"),
            log_text.parse_stage(F.col("message")).alias("stage"),
            "message",
            "line_count",
        )
    )
    orphan_lines = fragments.filter(F.isnull("record_no")).select(
        *LINE_KEY, text.alias("line_text")
    )
    stored_records, _ = run_concurrently(
        spark,
        lambda: workspace.replace("log_records", records),
        lambda: workspace.replace("orphan_lines", orphan_lines),
    )
    return stored_records


def run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct all runs from the log, including unfinished ones, and upsert them into ``runs``.

    A run spans from its start marker to the first end marker before the next start. A run with no end
    marker (e.g. after a crash) is ``unfinished`` until one arrives. Only new and changed runs are written.
    """
    workspace = Workspace.open(spark, output_dir)
    runs = log_records.runs(_log(spark, data_dir)).select(
        *_RUN_KEY,
        "started_at",
        "ended_at",
        "status",
        F.col("duration_sec").cast("double"),
        F.col("rows_text").try_cast("long").alias("rows_read"),
        "error",
    )
    changed_runs = (
        runs.subtract(workspace.read("runs", runs.schema))
        if workspace.has("runs")
        else runs
    )
    workspace.upsert("runs", changed_runs, _RUN_KEY, counter_partition("start_line_no"))
    return workspace.read("runs", runs.schema)


def publish_run_metric_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append each finished run's duration, row count and success flag to ``run_samples``.

    These samples feed the dashboard's three run-level charts. Failed runs report 0 rows processed.
    """
    status = F.col("status")
    key_cols = [*_RUN_KEY, "metric_name"]
    finished_runs = (
        log_records.runs(_log(spark, data_dir))
        .filter(status != "unfinished")
        .withColumnRenamed("ended_at", "ts")
    )
    metric_exprs = (
        F.col("duration_sec"),
        F.col("rows_text").try_cast("double"),
        status == "success",
    )
    samples = run_samples(finished_runs, [*_RUN_KEY, "ts"], *metric_exprs).select(
        *key_cols, "ts", "metric_value", "unit"
    )
    return Workspace.open(spark, output_dir).append_new(
        "run_samples", samples, key_cols
    )


def daily_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, completed and failed runs per deployment and day, with the reported durations.

    Each message is counted on the date it was logged. More starts than ends indicate crashed runs or a run
    that spanned midnight.
    """
    message = F.col("message")
    marker = F.col("marker")
    reported_duration = F.regexp_extract(
        message, r" in ([0-9]++(?:\.[0-9]++)?+)s\z", 1
    ).try_cast("double")
    lines = parse_timestamped_lines(_log(spark, data_dir), *RUN_MARKERS).select(
        *LINE_KEY,
        F.col("ts").cast("date").alias("run_date"),
        log_text.parse_run_status(message).alias("marker"),
        F.when(message.startswith(log_text.RUN_COMPLETED), reported_duration).alias(
            "duration"
        ),
    )
    completed_count = F.count_if(marker == "success")
    failed_count = F.count_if(marker == "failed")
    return (
        lines.distinct()
        .groupBy("deployment_id", "run_date")
        .agg(
            F.count_if(marker == "started").alias("started"),
            completed_count.alias("completed"),
            failed_count.alias("failed"),
            F.try_divide(completed_count, completed_count + failed_count).alias(
                "success_rate"
            ),
            F.avg("duration").alias("mean_duration_sec"),
            F.max("duration").alias("max_duration_sec"),
        )
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs across all deployments by normalized error message.

    Numbers are replaced with ``#``, so that errors differing only in row counts or IDs are grouped together.
    Frequency, affected deployments and first and last occurrence help prioritize fixes.
    """
    reason = F.regexp_replace(
        log_text.parse_error_message(F.col("message")), "[0-9]+", "#"
    ).alias("reason")
    lines = parse_timestamped_lines(
        _log(spark, data_dir), f"{log_text.RUN_FAILED}:"
    ).select(*LINE_KEY, "ts", reason)
    reason_stats = (
        lines.distinct()
        .groupBy("reason")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("deployment_id").alias("deployments"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    stats_with_total = with_total(reason_stats, "failures", "all_failures")
    return stats_with_total.select(
        *reason_stats.columns,
        (F.col("failures") / F.col("all_failures")).alias("failure_share"),
    )


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stage durations of successful runs by deployment and stage.

    The time since the previous timestamped line is attributed to the stage named in the message. The mean
    and maximum cover only the runs that include the stage.
    """
    return (
        log_records.compute_stage_durations(_log(spark, data_dir))
        .groupBy("deployment_id", "stage")
        .agg(
            F.count("*").alias("run_count"),
            (F.sum("seconds").cast("double") / F.count("*")).alias("mean_sec"),
            F.max("seconds").cast("double").alias("max_sec"),
        )
    )


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that did not start two minutes after the previous start, and count the missed runs.

    The tolerance is five seconds in either direction. A ``late`` start suggests an outage or a long-running
    job, and an ``early`` start suggests a restart or a clock rollback.
    """
    starts = parse_timestamped_lines(_log(spark, data_dir), log_text.RUN_STARTED).drop(
        "message"
    )
    gap = seconds_between(F.col("previous.ts"), F.col("ts"))
    missed_runs = (
        F.floor((gap + SCHEDULE_SECONDS // 2) / SCHEDULE_SECONDS).cast("long") - 1
    )
    starts_with_previous = parse_with_preceding_max(
        starts, previous=F.struct("line_no", "ts")
    )
    return starts_with_previous.filter(
        F.abs(gap - SCHEDULE_SECONDS) > SCHEDULE_SLACK_SECONDS
    ).select(
        *LINE_KEY,
        F.col("ts").alias("started_at"),
        F.col("previous.ts").alias("previous_started_at"),
        gap.cast("double").alias("gap_sec"),
        F.when(gap < SCHEDULE_SECONDS, "early").otherwise("late").alias("kind"),
        F.greatest(missed_runs, F.lit(0)).alias("missed_runs"),
    )


def logged_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the confusion matrices, which are stored only in the log, and compute precision and recall.

    Counts and ratios are null unless the two lines after the header are the two rows of the matrix.
    """
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    return log_records.confusion_matrices(_log(spark, data_dir)).withColumns(
        {
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
        }
    )


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each evaluation's five metrics from the log, to recover runs missing from the metrics history.

    Values formatted as ``np.float64(0.83)`` are supported; ``nan`` and missing metrics become null.
    """
    message = F.col("message")
    metric_exprs = [
        parse_decimal(
            F.regexp_extract(
                message, rf"'{name}': (?:np\.float64\()?+([^,)}}]*+)[,)}}]", 1
            )
        ).alias(column)
        for column, name in METRIC_NAMES.items()
    ]
    model_name = F.regexp_extract(message, _METRICS_HEADER_PATTERN, 1).alias(
        "model_name"
    )
    lines = parse_timestamped_lines(_log(spark, data_dir), "EVALUATION [").filter(
        message.rlike(_METRICS_HEADER_PATTERN)
    )
    return lines.select(*LINE_KEY, "ts", model_name, *metric_exprs).distinct()


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")

"""Training run tracking: logs, metrics, metric samples and outcomes.

The tables use the schemas that the monitoring and log jobs read, so those jobs can run directly on a
run's workspace. All writes are keyed by run number, which makes retries idempotent.
"""

import logging
import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import log_text
from holdfast.functions.times import time_literal, utc_now
from holdfast.operators.monitoring import model_samples, run_samples, tracking_records
from holdfast.runtime import run_concurrently, create_small_dataframe
from holdfast.sources.schemas import METRIC_COLUMNS, METRIC_NAMES, MODEL_NAMES, SCHEMAS
from holdfast.sources.workspace import Workspace, counter_partition

logger = logging.getLogger(__name__)

# Deployment ID for pooled runs, which cover all customers together.
POOLED_DEPLOYMENT_ID = 0

_RUN_START_SCHEMA = "run_no bigint, trigger string, started_at timestamp_ntz"
_OUTCOME_SCHEMA = "deployment_id bigint, status string, rows_processed bigint, error string, duration_sec double"
# Line numbers reserved per run. The final message has a fixed offset, regardless of what earlier attempts logged.
_LINES_PER_RUN = 4096
_END_LINE = 256
_RUNS_PER_PART = 1024


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run: either ``metrics``, with one row per model, or a ``failure``."""

    rows_processed: int = 0
    metrics: DataFrame | None = None
    failure: Exception | None = None

    @property
    def error(self) -> str | None:
        """The error message, or None if the run succeeded."""
        return (
            None
            if self.failure is None
            else str(self.failure) or type(self.failure).__name__
        )

    def metrics_or_raise(self) -> DataFrame:
        """Return the metrics, or re-raise the exception if the run failed."""
        if self.failure is not None:
            raise self.failure
        return self.metrics


@dataclass
class Run:
    """A numbered run in a workspace. Log lines are written immediately, so a killed run shows its last stage."""

    workspace: Workspace
    number: int
    is_repeated: bool
    _began: float = field(default_factory=time.monotonic)
    _next_line: int = 0

    @classmethod
    def begin(cls, workspace: Workspace, trigger: str | None = None) -> "Run":
        """Start a run with the next run number, or reuse the number of an earlier attempt for ``trigger``."""
        trigger = trigger or uuid.uuid4().hex
        existing_run_no = max_run_no = None
        if workspace.has("run_starts"):
            trigger_run_no = F.when(F.col("trigger") == trigger, F.col("run_no"))
            existing_run_no, max_run_no = (
                workspace.read("run_starts", _RUN_START_SCHEMA)
                .agg(F.max(trigger_run_no), F.max("run_no"))
                .first()
            )
        run = cls(
            workspace,
            existing_run_no or (max_run_no or 0) + 1,
            is_repeated=existing_run_no is not None,
        )
        run.append(
            "run_starts",
            create_small_dataframe(
                workspace.spark, [(run.number, trigger, utc_now())], _RUN_START_SCHEMA
            ),
            ["run_no"],
        )
        return run

    def append(
        self,
        table_name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        """Append to a history table, partitioned by ``run_no`` range by default. Only retries check for existing keys."""
        partition = (
            F.floor(F.col("run_no") / _RUNS_PER_PART)
            if partition is None
            else partition
        )
        if self.is_repeated:
            self.workspace.append_new(table_name, df, keys, partition)
        else:
            self.workspace.append(table_name, df, partition)

    def has_ended(self) -> bool:
        """Return whether an earlier attempt already recorded this run's outcome."""
        outcomes = self.workspace.read("run_outcomes", "run_no bigint")
        return (
            self.is_repeated
            and not outcomes.filter(F.col("run_no") == self.number).isEmpty()
        )

    def attempt(self, run_fn: Callable[[], tuple[int, DataFrame]]) -> RunOutcome:
        """Log the start, call ``run_fn`` and record the outcome. Its exceptions are recorded, not raised.

        ``run_fn`` returns its input row count and its metrics.
        """
        self.log(log_text.RUN_STARTED)
        try:
            outcome = RunOutcome(*run_fn())
            final_entry = (
                f"{log_text.RUN_COMPLETED} SUCCESSFULLY in {self.seconds():.2f}s",
                logging.INFO,
            )
        except Exception as exc:
            outcome = RunOutcome(failure=exc)
            final_entry = (
                f"{log_text.RUN_FAILED}: {outcome.error}\n{traceback.format_exc().rstrip()}",
                logging.ERROR,
            )
        self._next_line = _END_LINE
        self.log(*final_entry)
        status = "success" if outcome.error is None else "failed"
        outcome_rows = [
            (
                POOLED_DEPLOYMENT_ID,
                status,
                outcome.rows_processed,
                outcome.error,
                self.seconds(),
            )
        ]
        self._record_outcomes(
            create_small_dataframe(self.workspace.spark, outcome_rows, _OUTCOME_SCHEMA)
        )
        return outcome

    def end_each(self, outcomes: DataFrame) -> None:
        """Log and record the outcome of each deployment in ``outcomes``, which must be materialized.

        ``outcomes`` has ``status``, ``rows_processed``, ``error`` and ``duration_sec``, the value of :meth:`seconds`
        when a deployment stopped early. A null duration means it ran all stages and defaults to the elapsed time.
        """
        outcomes = outcomes.fillna({"duration_sec": self.seconds()})
        is_failed = F.col("status") == "failed"
        message = F.when(
            is_failed,
            F.concat(
                F.lit(f"{log_text.RUN_FAILED}: "), F.translate("error", "\n", " ")
            ),
        )
        message = message.otherwise(
            F.format_string(
                f"{log_text.RUN_COMPLETED} SUCCESSFULLY in %.2fs", "duration_sec"
            )
        )
        self._next_line = _END_LINE
        self.log_each(outcomes, message, F.when(is_failed, "ERROR").otherwise("INFO"))
        self._record_outcomes(outcomes)

    def log(self, message: str, level: int = logging.INFO) -> None:
        """Write a message to the pooled run log and to the Python logger."""
        logger.log(level, message)
        text = log_text.format_line(utc_now(), logging.getLevelName(level), message)
        lines = [
            line.replace("\n", " ")
            for line in text.split("\n", _LINES_PER_RUN - _END_LINE - 1)
        ]
        log_rows = [
            (POOLED_DEPLOYMENT_ID, offset, line) for offset, line in enumerate(lines)
        ]
        self._store_lines(
            create_small_dataframe(
                self.workspace.spark, log_rows, SCHEMAS["run_log"]
            ).coalesce(1),
            len(lines),
        )

    def log_each(
        self, deployments: DataFrame, message: Column, level: Column | None = None
    ) -> None:
        """Write one line to the log of each deployment in ``deployments``."""
        line = _format_log_line(message, level).alias("line_text")
        self._store_lines(
            deployments.select("deployment_id", F.lit(0).alias("line_no"), line), 1
        )

    def log_ingestion(self, raw_df: DataFrame, source: str) -> int:
        """Log the input's shape and source, and return its row count."""
        row_count = raw_df.count()
        self.log(
            f"{log_text.ROWS_READ}{row_count} cols={len(raw_df.columns)} | source={source}"
        )
        return row_count

    def record_metrics(self, metrics: DataFrame) -> None:
        """Log each model's metrics and append them to the history, samples and tracking tables."""
        if "deployment_id" not in metrics.columns:
            metrics = metrics.withColumn(
                "deployment_id", F.lit(POOLED_DEPLOYMENT_ID).cast("long")
            )
        model_no = F.array_position(F.lit(list(MODEL_NAMES)), F.col("model_name"))
        row_no = (self.number - 1) * len(MODEL_NAMES) + model_no
        report = _evaluation_lines()
        lines = metrics.select(
            "*", F.posexplode(F.array(*report)).alias("offset", "line_text")
        )
        lines = lines.withColumn(
            "line_no", (model_no - 1) * len(report) + F.col("offset")
        )
        history = metrics.select(
            "deployment_id",
            row_no.alias("row_no"),
            time_literal(utc_now()).alias("ts"),
            "model_name",
            *METRIC_COLUMNS,
        )
        keys = ["deployment_id", "row_no"]
        samples = (
            model_samples(history)
            .dropna(subset="metric_value")
            .withColumn("unit", _null_string())
        )
        run_concurrently(
            self.workspace.spark,
            lambda: self._store_lines(lines, len(MODEL_NAMES) * len(report)),
            lambda: self.append(
                "model_metrics", history, keys, counter_partition("row_no")
            ),
            lambda: self.append(
                "tracking_runs",
                tracking_records(history),
                keys,
                counter_partition("row_no"),
            ),
            lambda: self._store_samples(samples),
        )
        self.log_each(
            metrics.filter(model_no == 1),
            F.lit("MLOPS: metrics appended to the history"),
        )

    def seconds(self) -> float:
        """Return the seconds elapsed since this attempt started."""
        return round(time.monotonic() - self._began, 2)

    def _record_outcomes(self, outcomes: DataFrame) -> None:
        outcomes = outcomes.select(
            F.lit(self.number).cast("long").alias("run_no"),
            "deployment_id",
            time_literal(utc_now()).alias("ts"),
            "status",
            "duration_sec",
            "rows_processed",
            "error",
        )
        metric_cols = (
            F.col("duration_sec"),
            F.col("rows_processed"),
            F.col("status") == "success",
        )
        samples = run_samples(outcomes, ["deployment_id", "ts"], *metric_cols)
        self._store_samples(samples.withColumn("model_name", _null_string()))
        # Write the outcome last because it marks the run as finished.
        self.append("run_outcomes", outcomes, ["run_no", "deployment_id"])

    def _store_samples(self, samples: DataFrame) -> None:
        samples = samples.withColumn("received_at", F.col("ts")).select(
            *SCHEMAS["metric_samples"].names,
            F.lit(self.number).cast("long").alias("run_no"),
        )
        self.append(
            "metric_samples",
            samples,
            ["run_no", "deployment_id", "metric_name", "model_name"],
        )

    def _store_lines(self, lines: DataFrame, n_lines: int) -> None:
        """Append up to ``n_lines`` lines per deployment, offsetting ``line_no`` by the next available line number."""
        offset, self._next_line = (
            self.number * _LINES_PER_RUN + self._next_line,
            self._next_line + n_lines,
        )
        numbered_lines = lines.select(
            "deployment_id",
            (F.col("line_no").cast("long") + offset).alias("line_no"),
            "line_text",
        )
        self.append(
            "run_log",
            numbered_lines,
            ["deployment_id", "line_no"],
            counter_partition("line_no"),
        )


def _format_log_line(message: Column, level: Column | None = None) -> Column:
    level = F.lit("INFO") if level is None else level
    return F.format_string(log_text.format_line(utc_now(), "%s", "%s"), level, message)


def _evaluation_lines() -> list[Column]:
    """Build log lines that format a model's metrics as a dictionary and its confusion matrix as an array."""
    metrics_format = ", ".join(f"'{name}': %s" for name in METRIC_NAMES.values())
    values = [
        F.coalesce(F.col(column).cast("string"), F.lit("nan"))
        for column in METRIC_COLUMNS
    ]
    metrics_text = F.format_string(
        f"{{'model': '%s', {metrics_format}}}", "model_name", *values
    )
    return [
        _format_log_line(
            F.format_string("EVALUATION [%s]: %s", "model_name", metrics_text)
        ),
        _format_log_line(
            F.format_string("EVALUATION [%s]: confusion matrix=", "model_name")
        ),
        F.format_string("[[%d %d]", "tn", "fp"),
        F.format_string(" [%d %d]]", "fn", "tp"),
    ]


def _null_string() -> Column:
    return F.lit(None).cast("string")

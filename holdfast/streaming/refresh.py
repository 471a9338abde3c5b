"""Scheduled retraining of both models on the latest uploaded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.journal import Run
from holdfast.models.forest import ForestSettings
from holdfast.operators.split import SEED, TEST_FRACTION
from holdfast.plans.encoding import IMPORTANCE_FOREST
from holdfast.plans.full_run import run_all_stages
from holdfast.sources.schemas import METRIC_COLUMNS, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runner import for_each_batch, with_heartbeats
from holdfast.streaming.uploads import SNAPSHOT_TABLE, SNAPSHOT_SCHEMA, update_snapshot

__all__ = ["scheduled_refresh_runs"]

_RESULTS_TABLE = "refresh_results"
_RESULT_SCHEMA = ", ".join(
    [
        "run_no bigint, model_name string, deployments bigint, rows_processed bigint, train_rows bigint, test_rows bigint"
    ]
    + [f"{column} double" for column in METRIC_COLUMNS]
)


def scheduled_refresh_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    forest: ForestSettings = ForestSettings(),
    importance_forest: ForestSettings = IMPORTANCE_FOREST,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Retrain and evaluate both models on the latest uploads of all deployments, at every interval.

    Each micro-batch of the upload stream updates the snapshot and runs the full pipeline, including
    profiling, quarantine and exploratory analysis. A failed run is recorded without stopping the schedule.
    Returns one row per model for the last run, or no rows if that run failed.
    """
    workspace = Workspace.open(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A failure here must stop the stream, or the batch's rows would be lost.
        update_snapshot(workspace, batch.filter(F.isnotnull("record_id")))
        run = Run.begin(workspace, trigger=f"refresh {batch_id}")
        if not run.has_ended():
            run.attempt(
                lambda: _retrain(run, forest, importance_forest, test_share, seed)
            )

    uploads = with_heartbeats(stream_table(spark, data_dir, "subscriber_uploads"))
    for_each_batch(uploads, workspace, "refresh", interval, process_batch)
    last_run_no = (
        workspace.read("run_outcomes", "run_no bigint").agg(F.max("run_no")).scalar()
    )
    return (
        workspace.read(_RESULTS_TABLE, _RESULT_SCHEMA)
        .filter(F.col("run_no") == last_run_no)
        .drop("run_no")
    )


def _retrain(
    run: Run,
    forest: ForestSettings,
    importance_forest: ForestSettings,
    test_share: float,
    seed: int,
) -> tuple[int, DataFrame]:
    workspace = run.workspace
    snapshot = workspace.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)
    raw = snapshot.select(*SUBSCRIBER_COLUMNS)
    row_count, metrics = run_all_stages(
        raw,
        workspace.path(SNAPSHOT_TABLE),
        run,
        forest,
        importance_forest,
        test_share,
        seed,
    )
    results = metrics.select(
        F.lit(run.number).cast("long").alias("run_no"),
        "model_name",
        F.lit(snapshot.select("deployment_id").distinct().count())
        .cast("long")
        .alias("deployments"),
        F.lit(row_count).cast("long").alias("rows_processed"),
        "train_rows",
        "test_rows",
        *METRIC_COLUMNS,
    )
    run.append(_RESULTS_TABLE, results, ["run_no", "model_name"])
    return row_count, metrics

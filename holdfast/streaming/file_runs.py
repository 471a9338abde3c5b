"""Scheduled end-to-end pipeline runs on each deployment's latest raw CSV file."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.file_features import PreparedFiles
from holdfast.functions import log_text
from holdfast.journal import Run
from holdfast.models.forest import ForestSettings, importances_per_group
from holdfast.operators.csv_records import validate_csv_files, with_validation_results
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import get_latest_records
from holdfast.operators.split import SEED, TEST_FRACTION
from holdfast.plans.deployments import DeploymentTraining
from holdfast.plans.encoding import IMPORTANCE_FOREST
from holdfast.plans.file_reports import Reports, exploration_reports, profile_reports
from holdfast.plans.training import MIN_ROWS_PER_LABEL
from holdfast.runtime import run_concurrently, materialize, create_small_dataframe
from holdfast.sources.imports import import_exports
from holdfast.sources.schemas import METRIC_COLUMNS, MODEL_NAMES, SCHEMAS
from holdfast.sources.tables import glob_exists, read_raw_lines, stream_table
from holdfast.sources.workspace import Workspace, hash_partition
from holdfast.streaming.runner import for_each_batch, heartbeat_stream, with_heartbeats

__all__ = ["scheduled_file_runs"]

logger = logging.getLogger(__name__)

_KEY = "deployment_id"
_METRICS_SCHEMA = ", ".join(
    ["deployment_id bigint, model_name string, test_rows bigint"]
    + [f"{name} double" for name in METRIC_COLUMNS]
)
_RESULT_SCHEMA = ", ".join(
    [
        "deployment_id bigint, model_name string, file_id bigint, status string, failed_stage string"
    ]
    + ["rows_processed bigint, feature_count int, train_rows bigint, test_rows bigint"]
    + [f"{name} double" for name in METRIC_COLUMNS]
)
# Files with up to this many features are trained in one batch; wider files are bucketed by powers of two.
_TYPICAL_FEATURE_COUNT = 32


def scheduled_file_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    exports: Mapping[int, str] | None = None,
    forest: ForestSettings = ForestSettings(),
    importance_forest: ForestSettings = IMPORTANCE_FOREST,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Run profiling, EDA, training and evaluation on each deployment's latest raw file at every interval.

    Files are discovered from the tables in ``data_dir`` or, if given, from ``exports``, which maps deployments
    to paths or globs. Features are selected as in ``features_by_type``. If a deployment's file fails a stage,
    the failure is recorded, its previous tables and models are retained, and other deployments continue.

    Each stage is logged to ``run_log`` on completion. Profiling and EDA reports go to the ``file_*`` tables,
    partitioned by run; ``deployment_preprocessed``, ``deployment_encoded`` and ``deployment_file_models`` are
    partitioned by deployment. Returns the latest run's results, with one row per deployment and model.
    """
    workspace = Workspace.open(spark, output_dir)
    lines_dir = workspace.root if exports else data_dir

    def get_latest_files(files_df: DataFrame) -> DataFrame:
        return get_latest_records(files_df, [_KEY], ["modified_at", "file_id"])

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if exports:
            for deployment_id, path in exports.items():
                if glob_exists(spark, path):
                    import_exports(workspace, path, deployment_id)
            files_df = workspace.read("raw_files", SCHEMAS["raw_files"])
        latest_files_df = get_latest_files(files_df.dropna(subset="file_id"))
        workspace.upsert(
            "newest_files",
            latest_files_df,
            [_KEY],
            hash_partition(_KEY),
            batch_id,
            get_latest_files,
        )
        run = Run.begin(workspace, trigger=f"files {batch_id}")
        if workspace.has("newest_files") and not run.has_ended():
            pipeline = _PipelineRun(
                run, workspace.read("newest_files", SCHEMAS["raw_files"])
            )
            training = DeploymentTraining(
                run, "deployment_file_models", forest, test_share, seed
            )
            pipeline.run_all(lines_dir, importance_forest, training)

    stream_df = (
        heartbeat_stream(spark)
        if exports
        else with_heartbeats(stream_table(spark, data_dir, "raw_files"))
    )
    for_each_batch(stream_df, workspace, "file_runs", interval, process_batch)
    return workspace.read("file_run_results", _RESULT_SCHEMA)


class _DeploymentBatch(NamedTuple):
    """Deployments with similar feature counts: their IDs, rows in wide format, and feature column names."""

    members: DataFrame
    rows: DataFrame
    features: list[str]


@dataclass
class _PipelineRun:
    """State of a pipeline run. ``deployments`` has one row per deployment, with ``failed_stage`` set on failure."""

    run: Run
    deployments: DataFrame
    _stage: str = "ingestion"

    def run_all(
        self,
        lines_dir: str,
        importance_forest: ForestSettings,
        training: DeploymentTraining,
    ) -> None:
        """Run all stages. An error not specific to one file fails all active deployments and is not re-raised."""
        spark = self.run.workspace.spark
        self.deployments = _add_missing_columns(
            self.deployments, "failed_stage string, error string, duration_sec double"
        )
        self._log(F.lit(log_text.RUN_STARTED))
        try:
            metrics_df = self._measure(
                read_raw_lines(spark, lines_dir, self.deployments),
                importance_forest,
                training,
            )
        except Exception as exc:
            logger.exception("run %d failed in %s", self.run.number, self._stage)
            self._judge(self.deployments.withColumn("reason", F.lit(str(exc))))
            metrics_df = create_small_dataframe(spark, [], _METRICS_SCHEMA)
        self._end(metrics_df)

    def _measure(
        self,
        lines_df: DataFrame,
        importance_forest: ForestSettings,
        training: DeploymentTraining,
    ) -> DataFrame:
        validation_df = self._ingest(lines_df)
        self._stage = "preparation"
        prepared, records_df = self._prepare(lines_df, validation_df)
        self._store(exploration_reports(records_df))
        self._stage = "training"
        self._require_two_labels(records_df)
        batches = list(self._waves(records_df))
        feature_names_df = self._of_running(prepared.feature_names)
        self._store(
            {
                "feature_importances": partial(
                    _compute_feature_importances,
                    batches,
                    feature_names_df,
                    importance_forest,
                )
            }
            if batches
            else {}
        )
        self._log(F.lit("EDA: findings written"))

        encoding_tables = {"feature_names": feature_names_df} | {
            name: self._of_running(df)
            for name, df in (("columns", prepared.columns), ("codes", prepared.codes))
        }
        metrics_df = create_small_dataframe(lines_df.sparkSession, [], _METRICS_SCHEMA)
        for deployment_ids_df, batch_df, feature_columns in batches:
            batch_tables = {
                name: df.join(deployment_ids_df, _KEY, "left_semi")
                for name, df in encoding_tables.items()
            }
            metrics_df = metrics_df.unionByName(
                training.train(batch_df, "line_no", feature_columns, batch_tables),
                allowMissingColumns=True,
            )
        if batches:
            self.run.record_metrics(metrics_df)
        return metrics_df

    def _ingest(self, lines_df: DataFrame) -> DataFrame:
        validation_df = materialize(validate_csv_files(lines_df))
        self._judge(
            with_validation_results(self.deployments, validation_df).drop("status")
        )
        log_format = f"{log_text.ROWS_READ}%d cols=%d | source=%s"
        self._log(
            F.format_string(
                log_format,
                "row_count",
                "column_count",
                F.translate("object_key", "\n", " "),
            )
        )
        return validation_df

    def _prepare(
        self, lines_df: DataFrame, validation_df: DataFrame
    ) -> tuple[PreparedFiles, DataFrame]:
        prepared = PreparedFiles.of(lines_df, validation_df)
        workspace = self.run.workspace
        self._store(profile_reports(prepared))
        feature_counts_df = prepared.feature_names.groupBy("file_id").agg(
            F.max("feature_no").alias("feature_count")
        )
        status_df = self.deployments.join(prepared.refused, "file_id", "left")
        self._judge(status_df.join(feature_counts_df, "file_id", "left"))
        records_df = materialize(
            self._of_running(prepared.records).hint("rebalance", _KEY)
        )
        tables = {
            "deployment_preprocessed": records_df.drop("features", "label"),
            "deployment_encoded": records_df.select(
                _KEY, "file_id", "line_no", "features", "label"
            ),
        }
        write_tasks = [
            partial(workspace.replace_partitions, name, df, _KEY)
            for name, df in tables.items()
        ]
        run_concurrently(workspace.spark, *write_tasks)
        self._log(
            F.format_string(
                "PREPROCESSING: tables written | shape=(%d, %d)",
                "row_count",
                "feature_count",
            )
        )
        return prepared, records_df

    def _require_two_labels(self, records_df: DataFrame) -> None:
        has_valid_labels = (F.count("*") == 2) & (F.min("count") >= MIN_ROWS_PER_LABEL)
        reason = F.when(
            ~has_valid_labels,
            f"churn must have two values, each in at least {MIN_ROWS_PER_LABEL} records",
        )
        validation_df = (
            records_df.groupBy("file_id", "label")
            .count()
            .groupBy("file_id")
            .agg(reason.alias("reason"))
        )
        self._judge(self.deployments.join(validation_df, "file_id", "left"))

    def _waves(self, records_df: DataFrame) -> Iterator[_DeploymentBatch]:
        """Batch active deployments by feature count. Narrower files are zero-padded, which affects neither model."""
        bucket = F.ceil(
            F.log2(F.greatest("feature_count", F.lit(_TYPICAL_FEATURE_COUNT)))
        )
        for bucket_id, max_features in (
            self._running().groupBy(bucket).agg(F.max("feature_count")).collect()
        ):
            deployment_ids_df = self._running().filter(bucket == bucket_id).select(_KEY)
            feature_exprs = {
                f"feature_{i + 1}": F.coalesce(F.get("features", i), F.lit(0.0))
                for i in range(max_features)
            }
            batch_df = join_lookup(
                records_df, deployment_ids_df, [_KEY], "left_semi"
            ).withColumns(feature_exprs)
            yield _DeploymentBatch(
                deployment_ids_df,
                batch_df.select(_KEY, "line_no", *feature_exprs, "label"),
                list(feature_exprs),
            )

    def _end(self, metrics_df: DataFrame) -> None:
        succeeded = F.isnull("failed_stage")
        summary_exprs = {
            "status": F.when(succeeded, "success").otherwise("failed"),
            "rows_processed": F.when(succeeded, F.col("row_count")).otherwise(0),
            "feature_count": F.when(succeeded, F.col("feature_count")),
        }
        summary_df = _add_missing_columns(
            self.deployments, "row_count bigint, feature_count int"
        ).withColumns(summary_exprs)
        per_model_df = summary_df.withColumn(
            "model_name", F.explode(F.lit(list(MODEL_NAMES)))
        )
        results_df = per_model_df.join(metrics_df, [_KEY, "model_name"], "left")
        results_df = results_df.withColumn(
            "train_rows", F.col("rows_processed") - F.col("test_rows")
        )
        self.run.workspace.replace("file_run_results", results_df)
        self.run.end_each(summary_df)

    def _judge(self, deployments_df: DataFrame) -> None:
        """Mark active deployments with a non-null ``reason`` as failed at the current stage."""
        is_new_failure = F.isnull("failed_stage") & F.isnotnull("reason")
        stage = F.lit(self._stage)
        elapsed_seconds = F.lit(self.run.seconds())
        failure_exprs = {
            "failed_stage": stage,
            "error": F.col("reason"),
            "duration_sec": elapsed_seconds,
        }
        update_exprs = {
            name: F.when(is_new_failure, value).otherwise(F.col(name))
            for name, value in failure_exprs.items()
        }
        updated_df = deployments_df.withColumns(update_exprs)
        self.deployments = materialize(updated_df.drop("reason"))

    def _running(self) -> DataFrame:
        return self.deployments.filter(F.isnull("failed_stage"))

    def _of_running(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._running().select("file_id", _KEY), ["file_id"])

    def _log(self, message: Column) -> None:
        self.run.log_each(self._running(), message)

    def _store(self, reports: Reports) -> None:
        def write_report(name: str) -> None:
            report_df = reports[name]().withColumn("run_no", F.lit(self.run.number))
            self.run.workspace.replace_partitions(f"file_{name}", report_df, "run_no")

        run_concurrently(
            self.run.workspace.spark, *[partial(write_report, name) for name in reports]
        )


def _add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add any ``schema`` columns missing from ``df``, filled with nulls."""
    return df.unionByName(
        create_small_dataframe(df.sparkSession, [], schema), allowMissingColumns=True
    )


def _compute_feature_importances(
    waves: list[_DeploymentBatch], names: DataFrame, forest: ForestSettings
) -> DataFrame:
    importance_dfs = [
        importances_per_group(batch.rows, _KEY, batch.features, forest)
        for batch in waves
    ]
    feature_no = (
        F.substring_index("feature_name", "_", -1).cast("int").alias("feature_no")
    )
    combined_df = reduce(DataFrame.unionByName, importance_dfs).select(
        _KEY, feature_no, "importance"
    )
    return names.join(combined_df, [_KEY, "feature_no"], "left").fillna(
        {"importance": 0.0}
    )

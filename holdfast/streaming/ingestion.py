"""Incremental ingestion of CSV files as they are added to ``raw_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.csv_records import (
    validate_csv_files,
    read_records,
    with_validation_results,
)
from holdfast.runtime import materialize
from holdfast.sources.schemas import STORED_NUMERIC_COLUMNS, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import read_raw_lines, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runner import for_each_batch

__all__ = ["stream_ingest_files"]

_VALIDATION_SCHEMA = "file_id bigint, deployment_id bigint, modified_at timestamp_ntz, status string, row_count bigint"


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each new CSV file exactly once and return ingestion statistics per deployment.

    Records are written to ``loaded_subscribers`` and per-file validation results to ``loaded_files``.
    Both are partitioned by ``batch_id``, so a replayed batch overwrites its own partition.
    """
    workspace = Workspace.open(spark, output_dir)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        files_df = materialize(files_df)
        if files_df.isEmpty():
            return
        lines_df = read_raw_lines(spark, data_dir, files_df)
        validation_df = materialize(validate_csv_files(lines_df))
        records_df = read_records(
            lines_df, validation_df, SUBSCRIBER_COLUMNS, STORED_NUMERIC_COLUMNS
        )
        for name, df in (
            ("loaded_subscribers", records_df),
            ("loaded_files", with_validation_results(files_df, validation_df)),
        ):
            workspace.replace_partitions(
                name, df.withColumn("batch_id", F.lit(batch_id)), "batch_id"
            )

    for_each_batch(
        stream_table(spark, data_dir, "raw_files"),
        workspace,
        "loaded_files",
        interval,
        process_batch,
    )
    is_loaded = F.col("status") == "success"
    return (
        workspace.read("loaded_files", _VALIDATION_SCHEMA)
        .groupBy("deployment_id")
        .agg(
            F.count_if(is_loaded).alias("files_loaded"),
            F.count_if(~is_loaded).alias("files_failed"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows_loaded"),
            F.max(F.when(is_loaded, F.struct("modified_at", "file_id")))[
                "file_id"
            ].alias("current_file_id"),
        )
    )

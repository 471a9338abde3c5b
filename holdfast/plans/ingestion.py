"""Jobs that ingest the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.file_features import PreparedFiles
from holdfast.operators.csv_records import (
    VALIDATION_COLUMNS,
    validate_csv_files,
    file_shapes,
    infer_types,
    read_headers,
    read_records,
    with_validation_results,
)
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import get_latest_records
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.schemas import STORED_NUMERIC_COLUMNS, SUBSCRIBER_COLUMNS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

__all__ = [
    "ingest_raw_csv",
    "ingest_file_report",
    "infer_column_types",
    "latest_file_summary",
    "features_by_type",
]


def ingest_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV files into typed subscriber rows, rejecting malformed files entirely.

    Returns one row per file and line. Columns are resolved from each file's header, regardless of order
    and case. Total charges remain a string because the column is known to contain dirty data.

    Writes the rows to ``ingested_subscribers``, and each file's shape or error to ``file_verdicts``.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_table(spark, data_dir, "raw_lines")
    validation_results = workspace.replace("file_verdicts", validate_csv_files(lines))
    records = read_records(
        lines, validation_results, SUBSCRIBER_COLUMNS, STORED_NUMERIC_COLUMNS
    )
    return workspace.replace("ingested_subscribers", records)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every listed file and report its shape or rejection reason.

    This is a dry run for data providers. Invalid files report a ``reason`` and the first malformed line.
    Valid files report their row count, column count and number of rows with too few fields.
    """
    validation_results = validate_csv_files(read_table(spark, data_dir, "raw_lines"))
    listing = read_table(spark, data_dir, "raw_files")
    return with_validation_results(listing, validation_results).select(
        "file_id", "deployment_id", *VALIDATION_COLUMNS
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file, to detect numeric columns that contain non-numeric values.

    As in pandas, a single non-numeric or blank string makes a column ``text``, and a single missing value
    promotes ``integer`` to ``float``. Rejected files are excluded.
    """
    lines = read_table(spark, data_dir, "raw_lines")
    return infer_types(
        lines, materialize(read_headers(lines, materialize(validate_csv_files(lines))))
    )


def latest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's latest file with its size and shape. Only those files are parsed.

    Use this to check input freshness and completeness. Ties on modification time are broken by the highest
    file ID. The files are not validated.
    """
    listing = read_table(spark, data_dir, "raw_files")
    latest_files = get_latest_records(
        listing,
        ["deployment_id"],
        ["modified_at", "file_id"],
        file_versions=F.count("*"),
    )
    lines = join_lookup(
        read_table(spark, data_dir, "raw_lines"),
        latest_files.select("file_id"),
        ["file_id"],
        "left_semi",
    )
    shape_cols = ["size_bytes", "row_count", "column_count"]
    return (
        latest_files.join(file_shapes(lines), "file_id", "left")
        .fillna(0, shape_cols)
        .select(*latest_files.columns, *shape_cols)
    )


def features_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features from each raw file's inferred schema, so that extra numeric columns are included.

    Returns one row per record and feature; see :mod:`holdfast.file_features` for the preprocessing steps.
    Overwrites ``file_features``, and writes files that yield no rows to ``refused_files`` with the reason.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_table(spark, data_dir, "raw_lines")
    validation_results = materialize(validate_csv_files(lines))
    prepared = PreparedFiles.of(lines, validation_results)
    invalid_files = validation_results.where(F.col("status") == "failed").select(
        "file_id", "reason"
    )
    stored_features, _ = run_concurrently(
        spark,
        lambda: workspace.replace("file_features", prepared.feature_values),
        lambda: workspace.replace(
            "refused_files", invalid_files.unionByName(prepared.refused)
        ),
    )
    return stored_features

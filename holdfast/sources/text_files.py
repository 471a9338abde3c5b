"""I/O for CSV exports, text logs and CSV metrics histories in a directory or object store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.times import as_utc, parse_iso_time
from holdfast.operators.csv_records import validate_csv_files, read_records
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import with_preceding_aggregates
from holdfast.runtime import materialize
from holdfast.sources.schemas import (
    METRIC_NAMES,
    STORED_NUMERIC_COLUMNS,
    SUBSCRIBER_COLUMNS,
)

# Without a limit, two stray quotes could pull much of a file into a single task.
MAX_RECORD_LINES = 100_000

_LINE_COLUMNS = ("file_id", "line_no", "line_text")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MalformedFileError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously."""


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id``, ``object_key``, ``modified_at`` and ``size_bytes`` for files matching a path or glob."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            _file_id(),
            F.col("_metadata.file_path").alias("object_key"),
            as_utc(F.col("modificationTime")).alias("modified_at"),
            F.col("length").alias("size_bytes"),
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files matching a path or glob as ``file_id``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits, with line numbers offset by the line counts of preceding splits.
    """
    return _read_numbered_lines(spark, path).select(*_LINE_COLUMNS)


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Like :func:`read_lines`, but merge each multiline CSV record into one row, numbered by its first line.

    A multiline record spans from one line with an odd quote count to the next, so a running count of those
    lines identifies it without reading the file in a single task. If a quote is not closed within
    :data:`MAX_RECORD_LINES`, the lines are left unmerged and the file fails validation.
    """
    text = F.col("line_text")
    quote_parity = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2
    lines_df = materialize(_read_numbered_lines(spark, path, odd_before=quote_parity))
    is_multiline = (F.col("odd_before") % 2 == 1) | (quote_parity == 1)
    fragments_df = lines_df.filter(is_multiline).withColumn(
        "record", F.shiftright("odd_before", 1)
    )
    record_key = ["file_id", "record"]
    quote_status_df = fragments_df.groupBy(*record_key).agg(
        ((F.sum(quote_parity) == 2) & (F.count("*") <= MAX_RECORD_LINES)).alias(
            "is_closed"
        )
    )
    fragments_df = join_lookup(fragments_df, quote_status_df, record_key)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"], "\n"
    )
    merged_df = (
        fragments_df.filter("is_closed")
        .groupBy(*record_key)
        .agg(F.min("line_no").alias("line_no"), record_text.alias("line_text"))
    )
    unmerged_df = (
        lines_df.filter(~is_multiline)
        .select(*_LINE_COLUMNS)
        .unionByName(fragments_df.filter("NOT is_closed").select(*_LINE_COLUMNS))
    )
    return unmerged_df.unionByName(merged_df.select(*_LINE_COLUMNS))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    numeric_columns: Sequence[str] = (),
) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``columns`` from CSV files at a path or glob. Raise if any is malformed."""
    lines_df = read_csv_lines(spark, path)
    validation_df = materialize(validate_csv_files(lines_df))
    failed_file = (
        validation_df.filter(F.col("status") == "failed")
        .join(list_files(spark, path), "file_id")
        .first()
    )
    if failed_file:
        line_suffix = (
            f" in line {failed_file.bad_line_no}" if failed_file.bad_line_no else ""
        )
        raise MalformedFileError(
            f"{failed_file.object_key}: {failed_file.reason}{line_suffix}"
        )
    return read_records(lines_df, validation_df, columns, numeric_columns)


def read_subscriber_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read subscribers from CSV files at a path or glob, materializing the result to avoid reparsing."""
    records_df = read_csv(spark, path, SUBSCRIBER_COLUMNS, STORED_NUMERIC_COLUMNS)
    return materialize(records_df.select(*SUBSCRIBER_COLUMNS))


def read_log(spark: SparkSession, path: str, deployment_id: int) -> DataFrame:
    """Read a deployment's log file into the ``run_log`` schema."""
    _require_one_file(spark, path)
    return read_lines(spark, path).select(
        _deployment_id_column(deployment_id), "line_no", "line_text"
    )


def read_metrics_csv(spark: SparkSession, path: str, deployment_id: int) -> DataFrame:
    """Read a deployment's CSV of ``timestamp``, ``model`` and the five metrics into the ``model_metrics`` schema."""
    _require_one_file(spark, path)
    metric_names = list(METRIC_NAMES.values())
    return read_csv(
        spark, path, ["timestamp", "model", *metric_names], metric_names
    ).select(
        _deployment_id_column(deployment_id),
        F.col("line_no").alias("row_no"),
        parse_iso_time(F.col("timestamp")).alias("ts"),
        F.col("model").alias("model_name"),
        *[F.col(name).alias(column) for column, name in METRIC_NAMES.items()],
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers and RFC 4180 quoting, preserving whitespace."""
    df.write.mode(mode).csv(path, **_CSV_OPTIONS)


def describe_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return :func:`list_files` for :func:`write_csv` output, plus ``status``, shape and a ``checksum`` of the values.

    Each file is parsed in place and marked ``failed`` if any record does not match ``schema``.
    """
    read_schema = StructType(list(schema)).add("_corrupt_record", "string")
    records_df = spark.read.csv(
        path, read_schema, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    checksum = F.sum(F.hash(*schema.names)).alias("checksum")
    matches_schema = F.bool_and(F.isnull("_corrupt_record")).alias("fits")
    file_stats_df = materialize(
        records_df.groupBy(_file_id()).agg(
            F.count("*").alias("records"), matches_schema, checksum
        )
    )
    files_df = (
        list_files(spark, path)
        .join(file_stats_df, "file_id", "left")
        .fillna({"records": 0, "fits": True})
    )
    validation_exprs = {
        "status": F.when(F.col("fits"), "success").otherwise("failed"),
        "row_count": F.when(F.col("fits"), F.col("records")),
        "column_count": F.when(F.col("fits"), len(schema)),
    }
    return files_df.withColumns(validation_exprs).drop("records", "fits")


def _read_numbered_lines(
    spark: SparkSession, path: str | list[str], **sums: Column
) -> DataFrame:
    """Read numbered lines, with running totals of ``sums`` over the preceding lines of each file."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        _file_id(),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_preceding_aggregates(
        lines_df,
        ["file_id"],
        ["position"],
        [F.col("piece")],
        sums={"before": F.lit(1), **sums},
    )
    return numbered_df.select(
        "file_id", (F.col("before") + 1).alias("line_no"), "line_text", *sums
    )


def _require_one_file(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` matches multiple files: a deployment's rows are keyed by line number, so keys would collide."""
    if list_files(spark, path).count() > 1:
        raise ValueError(f"{path} names more than one file")


def _file_id() -> Column:
    """Hash the path and modification time, so an overwritten file gets a new ID."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "file_id"
    )


def _deployment_id_column(deployment_id: int) -> Column:
    return F.lit(deployment_id).cast("long").alias("deployment_id")

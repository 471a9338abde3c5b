"""Validate CSV files and parse records from their lines (``file_id``, ``line_no``, ``line_text``).

Lines are never shuffled. They are aggregated into a small validation result per file, which is joined
back to them, so a single large file is read with the same parallelism as any other data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import csv_text
from holdfast.functions.numbers import INTEGER_PATTERN, parse_decimal
from holdfast.operators.joins import fits_broadcast, join_lookup

VALIDATION_COLUMNS = (
    "status",
    "reason",
    "bad_line_no",
    "row_count",
    "column_count",
    "short_rows",
)


def validate_csv_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no`` and :data:`VALIDATION_COLUMNS`, aggregating only numeric values.

    The first non-empty line is the header. A file fails with the first reason that applies:
    it is ``empty``, a line has malformed ``quoting``, or a record has ``too_many_fields``.
    """
    text = F.col("line_text")
    width = F.col("width")
    first_line = F.col("first_line")
    # Width is the field count: 0 for empty lines and null for lines with malformed quoting.
    line_width = F.when(text == "", 0).when(
        csv_text.is_well_quoted(text), csv_text.field_count(text)
    )
    widths_df = (
        _trim_lines(lines_df)
        .groupBy("file_id", line_width.alias("width"))
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
    )
    nonempty_line = F.when(~width.eqNullSafe(0), first_line)
    widths_df = widths_df.withColumn(
        "header_width",
        F.min_by(width, nonempty_line).over(Window.partitionBy("file_id")),
    )
    header_width = F.col("header_width")
    file_stats_df = widths_df.groupBy("file_id", "header_width").agg(
        F.min(nonempty_line).alias("header_line_no"),
        F.min(F.when(width.isNull(), first_line)).alias("broken_line"),
        F.min(F.when(width > header_width, first_line)).alias("long_line"),
        (F.sum(F.when(width > 0, F.col("lines"))) - 1).alias("records"),
        F.sum(
            F.when((width > 0) & (width < header_width), F.col("lines")).otherwise(0)
        ).alias("short_records"),
    )
    reason = (
        F.when(F.isnull("header_line_no"), "empty")
        .when(F.isnotnull("broken_line"), "quoting")
        .when(F.isnotnull("long_line"), "too_many_fields")
    )
    is_valid = reason.isNull()
    return file_stats_df.select(
        "file_id",
        "header_line_no",
        F.when(is_valid, "success").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.coalesce("broken_line", "long_line").alias("bad_line_no"),
        F.when(is_valid, F.col("records")).alias("row_count"),
        F.when(is_valid, header_width).alias("column_count"),
        F.when(is_valid, F.col("short_records")).alias("short_rows"),
    )


def with_validation_results(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join :func:`validate_csv_files` results to a file listing. Files with no lines fail as ``empty``."""
    joined_df = listing_df.join(
        files_df.select("file_id", *VALIDATION_COLUMNS), "file_id", "left"
    )
    reason = F.when(F.isnull("status"), "empty").otherwise(F.col("reason"))
    return joined_df.withColumn("reason", reason).fillna({"status": "failed"})


def read_headers(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``header_line_no``, ``row_count`` and ``header`` for valid files in a stored ``files_df``."""
    valid_df = files_df.filter(F.col("status") == "success").select(
        "file_id", "header_line_no", "row_count"
    )
    keyed_lines_df = lines_df.withColumnRenamed("line_no", "header_line_no")
    headers_df = join_lookup(
        keyed_lines_df,
        valid_df,
        ["file_id", "header_line_no"],
        small=fits_broadcast(valid_df),
    )
    return _trim_lines(headers_df).select(
        *valid_df.columns, csv_text.split_fields(F.col("line_text")).alias("header")
    )


def with_column_indexes(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``indexes``: the zero-based index of each column's first occurrence in ``header``, or -1 if absent."""
    keys = F.transform("header", csv_text.header_key)
    indexes = F.array(
        *[
            F.array_position("_keys", csv_text.header_key(F.lit(column))) - 1
            for column in columns
        ]
    )
    return headers_df.withColumn("_keys", keys).select(
        *headers_df.columns, indexes.cast("array<int>").alias("indexes")
    )


def read_fields(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join lines to ``files_df`` and split each non-empty line after ``header_line_no`` into ``fields``."""
    text = F.col("line_text")
    joined_df = join_lookup(
        _trim_lines(lines_df).filter(text != ""), files_df, ["file_id"]
    )
    return joined_df.filter(F.col("line_no") > F.col("header_line_no")).withColumn(
        "fields", csv_text.split_fields(text)
    )


def read_records(
    lines_df: DataFrame,
    files_df: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Parse records from the valid files into ``columns``, regardless of each file's column order.

    Absent columns, missing trailing fields and null tokens become null. ``numeric`` columns are parsed
    as doubles; all other fields remain untrimmed strings.
    """
    layouts_df = with_column_indexes(read_headers(lines_df, files_df), columns).select(
        "file_id", "header_line_no", "indexes"
    )
    fields = [
        F.get("fields", F.get("indexes", position)).alias(column)
        for position, column in enumerate(columns)
    ]
    records_df = read_fields(lines_df, layouts_df).select("file_id", "line_no", *fields)
    # Null tokens never parse as decimals, so numeric columns need no separate check for them.
    parsers = {
        column: parse_decimal if column in numeric else csv_text.field_value
        for column in columns
    }
    return records_df.withColumns(
        {column: parse(F.col(column)) for column, parse in parsers.items()}
    )


def infer_types(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Infer each column's type (integer, float or text) for the files returned by :func:`read_headers`."""
    field = F.col("field")
    fields_df = read_fields(
        lines_df, headers_df.select("file_id", "header_line_no")
    ).select("file_id", F.posexplode("fields").alias("index", "field"))
    stats_df = (
        fields_df.filter(csv_text.field_value(field).isNotNull())
        .groupBy("file_id", "index")
        .agg(
            F.count("*").alias("present"),
            F.bool_or(parse_decimal(field).isNull()).alias("any_text"),
            F.bool_and(field.rlike(INTEGER_PATTERN)).alias("all_integers"),
        )
    )
    columns_df = headers_df.select(
        "file_id", "row_count", F.posexplode("header").alias("index", "column_name")
    )
    missing_count = F.col("row_count") - F.coalesce("present", F.lit(0))
    inferred_type = (
        F.when((F.col("row_count") == 0) | F.col("any_text"), "text")
        .when((missing_count == 0) & F.col("all_integers"), "integer")
        .otherwise("float")
    )
    return columns_df.join(stats_df, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        missing_count.alias("missing_count"),
    )


def file_shapes(lines_df: DataFrame) -> DataFrame:
    """Compute each file's ``size_bytes``, ``row_count`` and ``column_count`` without validating it."""
    text = F.col("line_text")
    line_sizes_df = _trim_lines(
        lines_df.withColumn("stored_bytes", F.octet_length(text) + 1)
    )
    nonempty_line = F.when(text != "", F.col("line_no"))
    return line_sizes_df.groupBy("file_id").agg(
        F.sum("stored_bytes").alias("size_bytes"),
        F.greatest(F.count(nonempty_line) - 1, F.lit(0)).alias("row_count"),
        F.coalesce(F.min_by(csv_text.field_count(text), nonempty_line), F.lit(0)).alias(
            "column_count"
        ),
    )


def _trim_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_text", csv_text.trim_line(F.col("line_text")))

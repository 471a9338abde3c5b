"""Jobs that profile the raw data before preprocessing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.features import cast_numeric_columns
from holdfast.functions.numbers import parse_decimal
from holdfast.operators import profile
from holdfast.sources.schemas import (
    NUMERIC_COLUMNS,
    STORED_NUMERIC_COLUMNS,
    STRING_COLUMNS,
    SUBSCRIBER_COLUMNS,
    UPLOAD_KEY,
)
from holdfast.sources.tables import read_table

__all__ = [
    "describe_numeric_columns",
    "describe_text_columns",
    "missing_value_report",
    "coerce_total_charges",
    "upload_profile_history",
    "describe_numeric_approx",
    "distinct_counts_approx",
]


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of columns stored as numbers.

    Returns one row per column, using finite values only. Run it first on a new table to catch invalid values
    before scaling hides them.
    """
    return profile.describe_numeric(
        cast_numeric_columns(read_table(spark, data_dir, "subscribers")),
        STORED_NUMERIC_COLUMNS,
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the string columns.

    Returns one row per column. Strings are compared exactly, so case and whitespace variants count as distinct.
    """
    return profile.describe_text(
        read_table(spark, data_dir, "subscribers"), STRING_COLUMNS
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values. Unparseable and non-finite numbers count as missing.

    Shows how many values will be imputed and which text columns will cause rows to be quarantined. Blank text
    does not count as missing, and complete columns are omitted.
    """
    return profile.missing_counts(
        cast_numeric_columns(read_table(spark, data_dir, "subscribers")),
        SUBSCRIBER_COLUMNS,
    )


def coerce_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded ``total_charges`` as numbers, classifying each null result as missing, blank or unreadable.

    Exports leave the total blank until a customer's first bill, and the column sometimes contains notes or
    formatted amounts. Only plain decimals are accepted, and malformed values never fail the job.
    """
    raw_total = F.col("total_charges")
    outcome = (
        F.when(F.isnotnull("amount"), "number")
        .when(raw_total.isNull(), "missing")
        .when(F.trim(raw_total) == "", "blank")
        .otherwise("unreadable")
    )
    uploads = read_table(spark, data_dir, "subscriber_uploads").withColumn(
        "amount", parse_decimal(raw_total)
    )
    return uploads.select("record_id", "amount", outcome.alias("outcome"))


def upload_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's numeric columns, including the mean from the deployment's previous upload.

    Returns one row per upload and numeric column. The median is the imputation value for a run on that upload.
    A jump in the mean or in the missing values suggests that the export has changed.
    """
    uploads = cast_numeric_columns(read_table(spark, data_dir, "subscriber_uploads"))
    # Each window partition has one row per upload, not one per customer.
    history_window = Window.partitionBy("deployment_id", "column_name").orderBy(
        "uploaded_at"
    )
    profiles = profile.profile_groups(uploads, NUMERIC_COLUMNS, UPLOAD_KEY)
    return profiles.withColumn(
        "previous_mean", F.lag("mean_value").over(history_window)
    )


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of all uploaded rows in a single pass, using approximate quartiles.

    Count, mean, min and max are exact. The quartiles have a relative rank error of at most 1/5,000.
    """
    uploads = cast_numeric_columns(read_table(spark, data_dir, "subscriber_uploads"))
    return profile.describe_numbers_approximately(uploads, NUMERIC_COLUMNS)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to distinguish categorical columns from identifiers.

    The estimates come from fixed-size sketches with a standard error of 0.8%; ``value_count`` is exact.
    """
    return profile.estimate_distinct(
        read_table(spark, data_dir, "subscriber_uploads"), STRING_COLUMNS
    )

"""Preprocessing jobs that quarantine, impute, scale and merge subscriber rows."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    ENCODED_COLUMNS,
    SCALED_COLUMNS,
    Preparation,
    complete_rows,
    cast_numeric_columns,
)
from holdfast.operators import profile
from holdfast.operators.cleaning import (
    FITTED_QUANTILES,
    any_null,
    summarize_completeness,
    impute_and_scale,
    fit_numeric_stats,
    null_column_names,
    validate_fitted_stats,
    require_no_nulls,
)
from holdfast.operators.joins import (
    fits_broadcast,
    join_lookup,
    materialize_and_measure,
)
from holdfast.operators.ordering import top_k
from holdfast.operators.quantiles import (
    APPROXIMATE_ACCURACY,
    column_quantiles,
    exact_quantiles,
)
from holdfast.runtime import run_concurrently, materialize, create_small_dataframe
from holdfast.sources.schemas import (
    NUMERIC_COLUMNS,
    STORED_NUMERIC_COLUMNS,
    STRING_COLUMNS,
    SUBSCRIBER_COLUMNS,
    TEXT_COLUMNS,
    UPLOAD_KEY,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

__all__ = [
    "preprocess_subscribers",
    "missing_value_gate",
    "preprocess_each_upload",
    "merge_uploads_into_subscribers",
    "apply_fitted_preprocessing",
    "median_impute_approx",
]

logger = logging.getLogger(__name__)


def preprocess_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the raw subscribers into the imputed and scaled table that downstream stages read.

    Text cannot be imputed, so rows with a null text column are quarantined. In the remaining rows, missing numbers
    are imputed with the exact column median, and tenure and both charges are scaled to [0, 1]. Duplicates are kept.
    The job fails if a numeric column is entirely null. See :func:`preprocess` for the output tables.
    """
    return preprocess(
        read_table(spark, data_dir, "subscribers"), Workspace.open(spark, output_dir)
    )


def preprocess(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the preprocessing stage, overwriting and returning the ``preprocessed`` table.

    The unmodified raw rows are profiled in ``column_types``, ``numeric_summary``,
    ``text_summary`` and ``missing_values``. Rows with missing text are written to ``quarantine``, and the
    medians and ranges of the remaining rows to ``fitted_numbers``.

    The raw data is scanned four times: for numeric counts, text counts, ``quarantine`` and ``preprocessed``.
    """
    group_key = ["column_name"]
    is_complete = ~any_null(TEXT_COLUMNS)
    melted = profile.melt(
        cast_numeric_columns(raw).withColumn("is_complete", is_complete),
        NUMERIC_COLUMNS,
        ["is_complete"],
    )
    counts = melted.groupBy(*group_key, "value").agg(
        F.count("*").alias("copies"), F.count_if("is_complete").alias("kept")
    )
    quarantined = raw.filter(~is_complete).withColumn(
        "missing_columns", null_column_names(TEXT_COLUMNS)
    )
    counts, *_ = run_concurrently(
        workspace.spark,
        partial(materialize, counts),
        lambda: workspace.replace(
            "column_types", profile.column_types(raw).coalesce(1)
        ),
        lambda: workspace.replace("quarantine", quarantined),
    )
    valid_counts = counts.filter("kept > 0").select(
        *group_key, "value", F.col("kept").alias("copies")
    )
    preprocessed, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.replace(
            "preprocessed",
            _impute_and_validate(
                raw,
                exact_quantiles(valid_counts, group_key, FITTED_QUANTILES),
                workspace,
            ),
        ),
        lambda: workspace.replace(
            "numeric_summary",
            profile.describe_numeric_from_counts(counts, STORED_NUMERIC_COLUMNS),
        ),
        partial(_write_text_and_missing_reports, raw, counts, workspace),
    )
    return preprocessed


def preprocess_without_reports(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the preprocessed rows, validated to contain no nulls. Only ``fitted_numbers`` is written."""
    return _impute_and_validate(
        raw,
        column_quantiles(complete_rows(raw), NUMERIC_COLUMNS, FITTED_QUANTILES),
        workspace,
    )


def _write_text_and_missing_reports(
    raw: DataFrame, number_counts: DataFrame, workspace: Workspace
) -> None:
    """Write ``text_summary``, then derive ``missing_values`` from the numeric and text non-null counts."""
    text_summary = workspace.replace(
        "text_summary", profile.describe_text(raw, STRING_COLUMNS)
    )
    non_null_count = F.when(F.isnull("value"), 0).otherwise(F.col("copies"))
    value_counts = number_counts.groupBy("column_name").agg(
        F.sum(non_null_count).alias("value_count")
    )
    value_counts = value_counts.unionByName(
        text_summary.filter(F.col("column_name").isin(*TEXT_COLUMNS)).select(
            *value_counts.columns
        )
    )
    row_count = (
        number_counts.filter(F.col("column_name") == NUMERIC_COLUMNS[0])
        .agg(F.sum("copies"))
        .scalar()
    )
    workspace.replace(
        "missing_values", profile.missing_counts_from_summary(value_counts, row_count)
    )


def _impute_and_validate(
    raw: DataFrame, fitted_stats: DataFrame, workspace: Workspace
) -> DataFrame:
    # The statistics have one row per column. Collect them so that later steps need no Spark job to read them.
    fitted_stats = create_small_dataframe(
        workspace.spark, fitted_stats.collect(), fitted_stats.schema
    )
    validate_fitted_stats(fitted_stats, NUMERIC_COLUMNS)
    workspace.replace("fitted_numbers", fitted_stats.coalesce(1))
    return require_no_nulls(
        impute_and_scale(
            complete_rows(raw), fitted_stats, NUMERIC_COLUMNS, SCALED_COLUMNS
        )
    )


def validate_upload_completeness(uploads: DataFrame, **aggregates: Column) -> DataFrame:
    """Report whether each upload will be complete after imputation. Numeric columns must already be cast."""
    return summarize_completeness(
        uploads, UPLOAD_KEY, NUMERIC_COLUMNS, TEXT_COLUMNS, **aggregates
    )


def rejection_reason() -> Column:
    """Return the reason an upload failed :func:`validate_upload_completeness`, or null if it passed."""
    return F.when(
        ~F.col("passed"),
        F.concat(F.lit("values are still missing in: "), "bad_columns"),
    )


def missing_value_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data quality gate on each upload: it passes only if no values are missing after imputation.

    Writes the results to ``upload_gate``, and each failing record and column to ``violations``.
    """
    workspace = Workspace.open(spark, output_dir)
    uploads = cast_numeric_columns(read_table(spark, data_dir, "subscriber_uploads"))
    validation = workspace.replace("upload_gate", validate_upload_completeness(uploads))
    failed = validation.filter("NOT passed").select(*UPLOAD_KEY, "bad_columns")
    failed_columns = F.array_intersect(
        null_column_names(SUBSCRIBER_COLUMNS), F.split("bad_columns", ",")
    )
    incomplete = uploads.filter(any_null(SUBSCRIBER_COLUMNS))
    violations = join_lookup(incomplete, failed, UPLOAD_KEY).withColumn(
        "column_name", F.explode(failed_columns)
    )
    workspace.replace(
        "violations", violations.select(*UPLOAD_KEY, "record_id", "column_name")
    )
    return validation


def preprocess_each_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and scale each upload using its own statistics, rejecting uploads that remain incomplete.

    Overwrites ``preprocessed_uploads``, so a rerun replaces each upload's rows. Rejected uploads
    are written to ``refused_uploads`` with the reason.
    """
    workspace = Workspace.open(spark, output_dir)
    uploads = cast_numeric_columns(
        read_table(spark, data_dir, "subscriber_uploads").drop("received_at")
    )
    validation = materialize(validate_upload_completeness(uploads))
    rejected = validation.filter("NOT passed").select(
        *UPLOAD_KEY, rejection_reason().alias("reason")
    )
    accepted = join_lookup(
        uploads,
        rejected.drop("reason"),
        UPLOAD_KEY,
        "left_anti",
        fits_broadcast(rejected),
    )
    fitted_stats, _ = run_concurrently(
        spark,
        lambda: fit_numeric_stats(
            accepted, NUMERIC_COLUMNS, UPLOAD_KEY, validation.filter("passed")
        ),
        lambda: workspace.replace("refused_uploads", rejected),
    )
    scaled = impute_and_scale(
        accepted, fitted_stats, NUMERIC_COLUMNS, SCALED_COLUMNS, UPLOAD_KEY
    )
    return workspace.replace(
        "preprocessed_uploads", require_no_nulls(scaled.select(*uploads.columns))
    )


def merge_uploads_into_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into the subscribers: each customer's latest uploaded row replaces all their existing rows.

    Overwrites ``merged_subscribers`` without modifying the input, so the job is idempotent.
    Uploaded rows without a customer id are written to ``uploads_without_customer``.
    """
    workspace = Workspace.open(spark, output_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    uploads = read_table(spark, data_dir, "subscriber_uploads")
    versioned = uploads.filter(F.isnotnull("customer_id")).withColumn(
        "version", F.struct("uploaded_at", "record_id")
    )
    latest, _, can_broadcast = materialize_and_measure(
        _get_latest_versions(versioned, subscribers)
    )
    join_key = ["customer_id", "version"]
    duplicate_versions = latest.filter("is_repeated")
    upserts = join_lookup(
        versioned,
        latest.filter("NOT is_repeated"),
        join_key,
        small=can_broadcast,
        wide=True,
    )
    if not duplicate_versions.isEmpty():
        duplicates = join_lookup(versioned, duplicate_versions, join_key, wide=True)
        upserts = upserts.unionByName(
            top_k(duplicates, ["customer_id"], [F.desc("version")], 1, "copy").drop(
                "copy"
            )
        )
    unchanged = join_lookup(
        subscribers,
        latest.select("customer_id"),
        ["customer_id"],
        "left_anti",
        can_broadcast,
        wide=True,
    )
    merged = upserts.unionByName(
        unchanged.withColumn("action", F.lit("kept")), allowMissingColumns=True
    )
    stored, _ = run_concurrently(
        spark,
        lambda: workspace.replace(
            "merged_subscribers",
            merged.select(*SUBSCRIBER_COLUMNS, "action", "uploaded_at"),
        ),
        lambda: workspace.replace(
            "uploads_without_customer", uploads.filter(F.isnull("customer_id"))
        ),
    )
    return stored


def _get_latest_versions(uploads: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return each customer's latest ``version``, its duplicate flag ``is_repeated``, and the upsert ``action``.

    Only ids and versions are sorted, because full rows are several times larger.
    """
    version = F.col("version")
    latest_two = top_k(
        uploads.select("customer_id", version),
        ["customer_id"],
        [version.desc()],
        2,
        "recency",
    )
    is_duplicate = (F.count("*") > 1) & (F.min(version) == F.max(version))
    latest = latest_two.groupBy("customer_id").agg(
        F.max(version).alias("version"), is_duplicate.alias("is_repeated")
    )
    existing_customers = (
        subscribers.select("customer_id")
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    return latest.join(existing_customers, "customer_id", "left").fillna(
        {"action": "inserted"}
    )


def apply_fitted_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit medians, ranges and category codes on the subscribers, save them, and apply them to all uploads.

    New rows must be preprocessed exactly like the training data, so each uploaded row is transformed
    independently. Values outside the fitted range are not clipped, and an unseen category gets a null code.
    """
    workspace = Workspace.open(spark, output_dir)
    Preparation.fit(complete_rows(read_table(spark, data_dir, "subscribers"))).save(
        workspace
    )
    prepared = Preparation.load(workspace).apply(
        cast_numeric_columns(read_table(spark, data_dir, "subscriber_uploads"))
    )
    return prepared.select(
        "record_id", *NUMERIC_COLUMNS, *[f"{column}_enc" for column in ENCODED_COLUMNS]
    )


def median_impute_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the numeric columns of all uploads with approximate medians, which are saved to ``fill_values``.

    Use this when exact medians are too expensive: it takes one pass and does not shuffle the values.
    ``missing_count`` is the number of values imputed across a record's four numeric columns.
    """
    uploads = cast_numeric_columns(
        read_table(spark, data_dir, "subscriber_uploads")
    ).select("record_id", *NUMERIC_COLUMNS)
    medians = profile.aggregate_per_column(
        uploads,
        NUMERIC_COLUMNS,
        median_value=lambda column: F.percentile_approx(
            column, 0.5, APPROXIMATE_ACCURACY
        ),
    )
    medians = Workspace.open(spark, output_dir).replace("fill_values", medians)
    logger.info("fill values: %s", dict(medians.collect()))
    with_missing_count = uploads.withColumn(
        "missing_count", sum(F.isnull(column).cast("int") for column in NUMERIC_COLUMNS)
    )
    return impute_and_scale(with_missing_count, medians, NUMERIC_COLUMNS)

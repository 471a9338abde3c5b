"""Jobs that encode categorical columns and publish the training table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    ENCODED_COLUMNS,
    FEATURES,
    ONE_HOT_COLUMNS,
    ONE_HOT_FEATURES,
    SCALED_COLUMNS,
    TENURE_GROUPS,
    build_features,
    complete_rows,
    labelled_features,
)
from holdfast.models.forest import ForestSettings, feature_importances
from holdfast.operators import association, distributions
from holdfast.operators.encoding import (
    apply_category_codes,
    bin_counts,
    fit_category_codes,
    sparse_one_hot,
    with_indicator_columns,
)
from holdfast.plans.preprocessing import preprocess_without_reports
from holdfast.runtime import run_concurrently
from holdfast.sources.schemas import CATEGORY_COLUMNS
from holdfast.sources.tables import describe_stored_table, read_table
from holdfast.sources.text_files import describe_csv, write_csv
from holdfast.sources.workspace import Workspace

__all__ = [
    "explore_and_encode",
    "dataset_summary",
    "export_encoded_csv",
    "feature_matrix",
    "label_encode_columns",
    "one_hot_encode_columns",
]

IMPORTANCE_FOREST = ForestSettings(trees=200)

_CODED_WITH_LABEL = (*ENCODED_COLUMNS, "churn")
# Scaling the bin edges assumes that the maximum tenure equals the last edge.
SCALED_TENURE_GROUPS = TENURE_GROUPS.divided_by(TENURE_GROUPS.edges[-1])


def explore_and_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = IMPORTANCE_FOREST,
) -> DataFrame:
    """Run exploratory analysis on the preprocessed subscribers and publish the 30-column encoded table.

    Adds the tenure group, label-encodes gender, partner, dependents and churn, and replaces contract,
    payment method and internet service with seven indicator columns. See :func:`explore` for the reports
    that are also written.
    """
    workspace = Workspace.open(spark, output_dir)
    preprocessed_df = preprocess_without_reports(
        read_table(spark, data_dir, "subscribers"), workspace
    )
    return explore(
        workspace.replace("preprocessed", preprocessed_df), workspace, forest
    )


def explore(
    preprocessed_df: DataFrame,
    workspace: Workspace,
    forest: ForestSettings = IMPORTANCE_FOREST,
) -> DataFrame:
    """Run the exploration stage, overwriting and returning the ``encoded`` table.

    Also writes the statistics, the ten most important features and the chart data.
    """
    encoded_df = workspace.replace(
        "encoded",
        _encode(preprocessed_df, _fit_and_write_codes(preprocessed_df, workspace)),
    )
    features_df = labelled_features(encoded_df)
    report_builders = {
        "top_features": lambda: feature_importances(
            features_df, FEATURES, forest
        ).filter("in_top_ten"),
        "correlations": lambda: association.correlations(
            preprocessed_df, SCALED_COLUMNS
        ),
        "contract_test": lambda: association.chi_square(
            preprocessed_df, "contract", "churn"
        ),
        "tenure_groups": lambda: bin_counts(
            preprocessed_df, "tenure", SCALED_TENURE_GROUPS, "tenure_group"
        ),
        "chart_class_counts": lambda: distributions.value_frequencies(
            preprocessed_df, "churn", "class_share"
        ),
        "chart_charges_histogram": lambda: distributions.histogram(
            preprocessed_df, "monthly_charges"
        ),
        "chart_charges_density": lambda: distributions.density_curve(
            preprocessed_df, "monthly_charges", "charge"
        ),
        "chart_charges_by_churn": lambda: distributions.boxplot(
            preprocessed_df, "monthly_charges", ["churn"]
        ),
        "chart_churn_by_contract": lambda: association.crosstab(
            preprocessed_df, "contract", "churn"
        ),
    }

    def write_report(name: str) -> None:
        workspace.replace(name, report_builders[name]())

    run_concurrently(
        workspace.spark, *[partial(write_report, name) for name in report_builders]
    )
    return encoded_df


def write_encoded(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``encoded`` directly from raw subscriber rows, skipping the stage reports."""
    return workspace.replace("encoded", _encode_raw(raw_df, workspace))


def dataset_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded table and report its shape, size and freshness.

    The single-row summary is read from the written files, so it reflects what training would load.
    """
    workspace = Workspace.open(spark, output_dir)
    write_encoded(read_table(spark, data_dir, "subscribers"), workspace)
    return describe_stored_table(spark, workspace.path("encoded"))


def export_encoded_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded table to the ``encoded_csv`` directory, for tools that cannot read Parquet.

    Returns the export manifest, with each file's size and its shape as determined by reading it back.
    """
    workspace = Workspace.open(spark, output_dir)
    export_dir = workspace.folder("encoded_csv")
    encoded_df = _encode_raw(read_table(spark, data_dir, "subscribers"), workspace)
    write_csv(encoded_df, export_dir, "overwrite")
    manifest_df = describe_csv(spark, export_dir, encoded_df.schema)
    return manifest_df.select(
        "object_key",
        "modified_at",
        "size_bytes",
        "status",
        "row_count",
        "column_count",
        "checksum",
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 numeric features and the 0/1 label used to train both models.

    Includes every subscriber row that has no missing text values and is labelled Yes or No. See
    :mod:`holdfast.features` for the feature definitions.
    """
    return build_features(read_table(spark, data_dir, "subscribers"), "customer_id")


def label_encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table mapping the categories of each categorical column to integer codes.

    Codes start at 0 in code-point order, so they are independent of frequency and row order. Each
    category's ``row_count`` helps identify rare spellings that shift the other codes.
    """
    return fit_category_codes(
        read_table(spark, data_dir, "subscribers"), CATEGORY_COLUMNS
    )


def one_hot_encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode contract, payment method and internet service using the categories in the uploads.

    Unlike the models' seven fixed indicators, these are derived from the data. Each column's first category
    is dropped as redundant, and each record lists the names and indices of its active indicators.
    """
    uploads_df = read_table(spark, data_dir, "subscriber_uploads").select(
        "record_id", *ONE_HOT_COLUMNS
    )
    return sparse_one_hot(
        uploads_df, fit_category_codes(uploads_df, ONE_HOT_COLUMNS), ONE_HOT_COLUMNS
    ).drop(*ONE_HOT_COLUMNS)


def _encode(preprocessed_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the tenure group and four label-encoded columns, and replace three columns with seven indicators."""
    binned_df = preprocessed_df.withColumn(
        "tenure_group", SCALED_TENURE_GROUPS.label_of(F.col("tenure"))
    )
    return with_indicator_columns(
        apply_category_codes(binned_df, codes_df, _CODED_WITH_LABEL), ONE_HOT_FEATURES
    ).drop(*ONE_HOT_COLUMNS)


def _encode_raw(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    preprocessed_df, codes_df = run_concurrently(
        workspace.spark,
        lambda: preprocess_without_reports(raw_df, workspace),
        lambda: _fit_and_write_codes(complete_rows(raw_df), workspace),
    )
    return _encode(preprocessed_df, codes_df)


def _fit_and_write_codes(complete_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit category codes and write them to ``fitted_codes``, so that new rows can be encoded consistently."""
    return workspace.replace(
        "fitted_codes", fit_category_codes(complete_df, _CODED_WITH_LABEL)
    )

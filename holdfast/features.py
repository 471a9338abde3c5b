"""Feature engineering: build the 14 model features and the label from raw subscriber rows.

Rows with null text columns are dropped; numeric columns are median-imputed and scaled; three columns
are label-encoded and three are one-hot encoded. With ``keys``, each group is fitted independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.cleaning import (
    coerce_numeric_columns,
    impute_and_scale,
    fit_numeric_stats,
    validate_fitted_stats,
)
from holdfast.operators.encoding import (
    Bins,
    apply_category_codes,
    fit_category_codes,
    with_indicator_columns,
)
from holdfast.operators.joins import join_lookup
from holdfast.runtime import run_concurrently
from holdfast.sources.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS
from holdfast.sources.workspace import Workspace

CHURNED, STAYED = "Yes", "No"
SCALED_COLUMNS = ("tenure", "monthly_charges", "total_charges")
ENCODED_COLUMNS = ("gender", "partner", "dependents")

# Maps each indicator name to its (column, value). Each column's first category is dropped.
ONE_HOT_FEATURES = {
    "contract_one_year": ("contract", "One year"),
    "contract_two_year": ("contract", "Two year"),
    "payment_credit_card": ("payment_method", "Credit card (automatic)"),
    "payment_electronic_check": ("payment_method", "Electronic check"),
    "payment_mailed_check": ("payment_method", "Mailed check"),
    "internet_fiber_optic": ("internet_service", "Fiber optic"),
    "internet_no": ("internet_service", "No"),
}
ONE_HOT_COLUMNS = tuple(
    dict.fromkeys(column for column, _ in ONE_HOT_FEATURES.values())
)
FEATURES = (
    *NUMERIC_COLUMNS,
    *(f"{column}_enc" for column in ENCODED_COLUMNS),
    *ONE_HOT_FEATURES,
)

# Tenure bins, in months.
TENURE_GROUPS = Bins(
    edges=(-1, 12, 36, 60, 72),
    labels=(
        "New (0-12mo)",
        "Established (13-36mo)",
        "Loyal (37-60mo)",
        "Veteran (60mo+)",
    ),
)


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the four numeric subscriber columns to double. Invalid and non-finite values become null."""
    return coerce_numeric_columns(df, NUMERIC_COLUMNS)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with null text columns, which cannot be imputed, then apply :func:`cast_numeric_columns`."""
    return cast_numeric_columns(df.dropna(subset=TEXT_COLUMNS))


def has_label() -> Column:
    """Return whether ``churn`` is exactly ``Yes`` or ``No``."""
    return F.col("churn").isin(CHURNED, STAYED)


def churned() -> Column:
    """Return whether ``churn`` is exactly ``Yes``."""
    return F.col("churn") == CHURNED


def flag_latest_upload(uploads: DataFrame) -> DataFrame:
    """Add ``is_newest``: whether a row belongs to its deployment's latest upload."""
    latest = uploads.groupBy("deployment_id").agg(F.max("uploaded_at").alias("_newest"))
    joined = join_lookup(uploads, latest, ["deployment_id"])
    return joined.select(
        *uploads.columns, (F.col("uploaded_at") == F.col("_newest")).alias("is_newest")
    )


def newest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rows of each deployment's latest upload."""
    return flag_latest_upload(uploads).filter("is_newest").drop("is_newest")


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters (medians, ranges and category codes) that can be applied to new data."""

    numbers: DataFrame
    codes: DataFrame
    keys: Sequence[str] = ()

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str] = ()) -> "Preparation":
        """Fit on the output of :func:`complete_rows`. Without keys, raise if a numeric column has no values."""
        numeric_stats, codes = run_concurrently(
            df.sparkSession,
            lambda: fit_numeric_stats(df, NUMERIC_COLUMNS, keys),
            lambda: fit_category_codes(df, ENCODED_COLUMNS, keys),
        )
        if not keys:
            validate_fitted_stats(numeric_stats, NUMERIC_COLUMNS)
        return cls(numeric_stats, codes, keys)

    def save(self, workspace: Workspace, prefix: str = "") -> "Preparation":
        """Write the fitted parameters to the ``fitted_numbers`` and ``fitted_codes`` tables."""
        run_concurrently(
            workspace.spark,
            lambda: workspace.replace(f"{prefix}fitted_numbers", self.numbers),
            lambda: workspace.replace(f"{prefix}fitted_codes", self.codes),
        )
        return self

    @classmethod
    def load(
        cls, workspace: Workspace, prefix: str = "", keys: Sequence[str] = ()
    ) -> "Preparation":
        """Load fitted parameters saved by this or another session."""
        stats_path, codes_path = (
            workspace.path(f"{prefix}fitted_{suffix}")
            for suffix in ("numbers", "codes")
        )
        return cls(
            workspace.spark.read.parquet(stats_path),
            workspace.spark.read.parquet(codes_path),
            keys,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute, scale and encode the output of :func:`cast_numeric_columns`. Unseen categories get a null code."""
        scaled = impute_and_scale(
            df, self.numbers, NUMERIC_COLUMNS, SCALED_COLUMNS, self.keys
        )
        return with_indicator_columns(
            apply_category_codes(scaled, self.codes, ENCODED_COLUMNS, self.keys),
            ONE_HOT_FEATURES,
        )


def labelled_features(encoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, the features as doubles and the 0/1 ``label`` from the labelled rows."""
    feature_cols = [F.col(name).cast("double") for name in FEATURES]
    return encoded_df.filter(has_label()).select(
        *passthrough_cols, *feature_cols, churned().cast("int").alias("label")
    )


def build_features(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Fit and apply preprocessing on raw subscriber rows, and return their :func:`labelled_features`."""
    complete_df = complete_rows(raw_df)
    return labelled_features(
        Preparation.fit(complete_df).apply(complete_df), *passthrough_cols
    )


def label_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the rows with label 0 and label 1."""
    return [F.count_if(F.col("label") == label) for label in (0, 1)]


def label_counts(features: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(features.agg(*label_count_aggregates()).first())

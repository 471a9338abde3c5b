"""Exploratory analysis jobs that measure associations with churn and compute chart data."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    SCALED_COLUMNS,
    TENURE_GROUPS,
    churned,
    has_label,
    cast_numeric_columns,
)
from holdfast.operators import association, distributions
from holdfast.operators.cleaning import impute_and_scale, fit_numeric_stats
from holdfast.operators.encoding import bin_counts
from holdfast.operators.profile import column_names, melt
from holdfast.sources.schemas import PREDICTOR_COLUMNS, UPLOAD_KEY
from holdfast.sources.tables import read_table

__all__ = [
    "correlation_matrix",
    "correlation_by_upload",
    "contract_churn_crosstab",
    "chi_square_by_column",
    "association_by_upload",
    "tenure_group_counts",
    "churn_class_shares",
    "monthly_charges_histogram",
    "monthly_charges_density",
    "charges_boxplot_by_churn",
    "charges_boxplot_approx",
    "churn_rate_by_category",
    "churn_by_tenure_and_contract",
]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of tenure, monthly charges and total charges for the heatmap.

    Returns one row for each of the nine ordered pairs, using pairwise-complete observations. The
    coefficient is null if either column is constant.
    """
    return association.correlations(_load_subscribers(spark, data_dir), SCALED_COLUMNS)


def correlation_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of tenure, monthly charges and total charges after per-upload median imputation.

    Returns one row per upload, rounded to three decimals to match what a run on that upload would report.
    A correlation that deviates sharply from other uploads suggests swapped columns.
    """
    uploads = _load_uploads(spark, data_dir).select(*UPLOAD_KEY, *SCALED_COLUMNS)
    imputed = impute_and_scale(
        uploads,
        fit_numeric_stats(uploads, SCALED_COLUMNS, UPLOAD_KEY),
        SCALED_COLUMNS,
        keys=UPLOAD_KEY,
    )
    corr_exprs = [
        F.round(association.pearson_correlation(x, y), 3).alias(
            f"{x}_{y}".replace("_charges", "")
        )
        for x, y in combinations(SCALED_COLUMNS, 2)
    ]
    return imputed.groupBy(*UPLOAD_KEY).agg(
        F.count("*").alias("row_count"), *corr_exprs
    )


def contract_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate contract and churn, with proportions per contract, for the stacked bar chart.

    Unobserved combinations of contract and label are included with a count of 0, so that all bars have the
    same segments.
    """
    return association.crosstab(
        read_table(spark, data_dir, "subscribers"), "contract", "churn"
    )


def chi_square_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical predictor and churn in a single scan.

    Returns one row per predictor. A small ``p_value`` indicates a column worth encoding as a feature.
    Untestable columns, such as those with a single category, get a ``p_value`` of 1.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    results = association.chi_square(
        melt(subscribers, PREDICTOR_COLUMNS, ["churn"]),
        "value",
        "churn",
        ["column_name"],
    )
    defaults = {"row_count": 0, "dof": 0, "chi_square": 0.0, "p_value": 1.0}
    return (
        column_names(subscribers, PREDICTOR_COLUMNS)
        .join(results, "column_name", "left")
        .fillna(defaults)
    )


def association_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between contract and churn for each upload.

    Returns one row per upload that has at least one record with both values. Shows whether the strongest
    categorical predictor is stable across markets and over time.
    """
    return association.chi_square(
        read_table(spark, data_dir, "subscriber_uploads"),
        "contract",
        "churn",
        UPLOAD_KEY,
    )


def tenure_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the four tenure groups of each upload, including empty groups.

    Shows how the tenure distribution of each customer base changes. Tenures that are null or outside 0 to
    72 months are excluded. Ties are broken in favour of the shorter tenure.
    """
    uploads = read_table(spark, data_dir, "subscriber_uploads")
    return bin_counts(uploads, "tenure", TENURE_GROUPS, "tenure_group", UPLOAD_KEY)


def churn_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of subscribers per churn label for the class balance chart.

    The majority class proportion is the baseline accuracy. Misspelt labels are counted as separate classes.
    """
    return distributions.value_frequencies(
        read_table(spark, data_dir, "subscribers"), "churn", "class_share"
    )


def monthly_charges_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of monthly charges.

    Equal-width bins span the minimum to the maximum finite charge. Empty bins are included for the
    chart.
    """
    return distributions.histogram(
        _load_subscribers(spark, data_dir), "monthly_charges"
    )


def monthly_charges_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve overlaid on the monthly charges histogram.

    Returns 200 points between the minimum and maximum, or no rows if all charges are equal.
    """
    return distributions.density_curve(
        _load_subscribers(spark, data_dir), "monthly_charges", "charge"
    )


def charges_boxplot_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of monthly charges for each churn label.

    Shows whether churned customers pay more. Whiskers extend to the furthest charge within 1.5 times the
    interquartile range (IQR) of the box, and outliers are counted on each side.
    """
    return distributions.boxplot(
        _load_subscribers(spark, data_dir), "monthly_charges", ["churn"]
    )


def charges_boxplot_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of monthly charges per deployment and churn label.

    With a group for every market, quantile sketches are much cheaper than exact ranking. Outlier counts
    are still exact with respect to the reported quartiles.
    """
    return distributions.approximate_boxplot(
        _load_uploads(spark, data_dir), "monthly_charges", ["deployment_id", "churn"]
    )


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each category of each predictor, and its lift over the overall rate.

    A lift above 1 indicates above-average churn. Only rows labelled Yes or No are included.
    """
    labelled = read_table(spark, data_dir, "subscribers").filter(has_label())
    rates = association.outcome_rates(labelled, PREDICTOR_COLUMNS, churned())
    return rates.withColumnsRenamed({"hits": "churned", "rate": "churn_rate"})


def churn_by_tenure_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and lost monthly revenue by tenure group and contract.

    Returns one row per observed combination. ``lost_monthly_charges`` sums the monthly charges of churned
    customers, which shows where retention is most valuable.
    """
    charges = F.col("monthly_charges")
    group_keys = ["tenure_group", "contract"]
    labelled = _load_subscribers(spark, data_dir).filter(has_label())
    labelled = labelled.withColumn(
        "tenure_group", TENURE_GROUPS.label_of(F.col("tenure"))
    ).dropna(subset=group_keys)
    return labelled.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(churned()).alias("churned"),
        (F.count_if(churned()) / F.count("*")).alias("churn_rate"),
        F.avg(charges).alias("mean_monthly_charges"),
        F.coalesce(F.sum(F.when(churned(), charges)), F.lit(0.0)).alias(
            "lost_monthly_charges"
        ),
    )


def _load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numeric_columns(read_table(spark, data_dir, "subscribers"))


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_numeric_columns(read_table(spark, data_dir, "subscriber_uploads"))

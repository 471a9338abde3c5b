"""Reports on a run's raw input files: a data profile before preprocessing and exploratory analysis after it.

Every report has a ``file_id`` column and is computed for all files at once.
"""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features import SCALED_COLUMNS
from holdfast.file_features import COLUMN_KEY, PreparedFiles
from holdfast.operators.association import chi_square, pearson_correlation
from holdfast.operators.distributions import CURVE_POINTS, HISTOGRAM_BINS, boxplot
from holdfast.operators.encoding import bin_counts
from holdfast.operators.joins import join_lookup
from holdfast.operators.profile import QUARTILES, summarise_text_counts
from holdfast.operators.quantiles import column_quantiles
from holdfast.plans.encoding import SCALED_TENURE_GROUPS

Reports = dict[str, Callable[[], DataFrame]]

_FILE, _COLUMN = ["file_id"], list(COLUMN_KEY)


def profile_reports(prepared: PreparedFiles) -> Reports:
    """Return report builders for column types, missing counts, summary statistics and rows with null text values."""
    columns, cells = prepared.columns, prepared.cells
    names = columns.select(*_COLUMN, "name")
    numeric_cells = cells.filter("is_numeric")
    text_cells = cells.filter("NOT is_numeric")

    def build_numeric_summary() -> DataFrame:
        mean = F.avg("number").alias("mean_value")
        stddev = F.stddev_samp("number").alias("std_value")
        moments = numeric_cells.groupBy(*_COLUMN).agg(mean, stddev)
        probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
        quartiles = column_quantiles(
            numeric_cells, ["number"], probabilities, _COLUMN, columns
        ).drop("column_name")
        return names.join(moments, _COLUMN).join(quartiles, _COLUMN, "left")

    def build_text_summary() -> DataFrame:
        counts = (
            text_cells.dropna(subset="text")
            .groupBy(*_COLUMN, F.col("text").alias("value"))
            .count()
        )
        return names.join(summarise_text_counts(counts, _COLUMN), _COLUMN)

    def find_incomplete_rows() -> DataFrame:
        nulls_by_row = join_lookup(
            text_cells.filter(F.isnull("text")), names, _COLUMN
        ).groupBy("file_id", "line_no")
        return nulls_by_row.agg(
            F.sort_array(F.collect_list("name")).alias("missing_columns")
        )

    numeric_null_count = F.col("row_count") - F.coalesce("value_count", F.lit(0))
    missing_count = (
        F.when(F.col("is_numeric"), numeric_null_count)
        .otherwise(F.col("missing_count"))
        .alias("missing_count")
    )
    return {
        "column_types": lambda: columns.select(
            *_COLUMN, "name", "inferred_type", "is_numeric", missing_count
        ),
        "numeric_summary": build_numeric_summary,
        "text_summary": build_text_summary,
        "incomplete_rows": find_incomplete_rows,
    }


def exploration_reports(records: DataFrame) -> Reports:
    """Return report builders for exploratory statistics and chart data.

    ``records`` must be preprocessed, with charges scaled to [0, 1], and either stored or materialized.
    """
    corr_exprs = [
        pearson_correlation(x, y).alias(f"{x}_with_{y}")
        for x, y in combinations(SCALED_COLUMNS, 2)
    ]
    bin_no = F.least(
        F.floor(F.col("monthly_charges") * HISTOGRAM_BINS) + 1, F.lit(HISTOGRAM_BINS)
    ).alias("bin_no")
    row_count = F.count("*").alias("row_count")
    return {
        "correlations": lambda: records.groupBy("file_id").agg(*corr_exprs),
        "contract_test": lambda: chi_square(records, "contract", "churn", _FILE),
        "tenure_groups": lambda: bin_counts(
            records, "tenure", SCALED_TENURE_GROUPS, "tenure_group", _FILE
        ),
        "chart_class_counts": lambda: records.groupBy("file_id", "churn").agg(
            row_count
        ),
        "chart_churn_by_contract": lambda: records.groupBy(
            "file_id", "contract", "churn"
        ).agg(row_count),
        "chart_charges_histogram": lambda: records.groupBy("file_id", bin_no).agg(
            row_count
        ),
        "chart_charges_density": lambda: _density_curves(records),
        "chart_charges_by_churn": lambda: boxplot(
            records, "monthly_charges", ["file_id", "churn"]
        ),
    }


def _density_curves(records: DataFrame) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) for each file with non-constant monthly charges."""
    bandwidth = (F.stddev_samp("monthly_charges") * F.pow(F.count("*"), -0.2)).alias(
        "bandwidth"
    )
    file_stats = (
        records.groupBy("file_id")
        .agg(F.count("*").alias("n"), bandwidth)
        .filter("bandwidth > 0")
    )
    value_counts = join_lookup(
        records.groupBy("file_id", "monthly_charges").count(), file_stats, _FILE
    )
    grid = value_counts.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
    )
    charge = F.col("point_no") / (CURVE_POINTS - 1)
    distance = (charge - F.col("monthly_charges")) / F.col("bandwidth")
    kernel = F.exp(-distance * distance / 2) / math.sqrt(2 * math.pi)
    weighted_kernel = F.col("count") * kernel / (F.col("n") * F.col("bandwidth"))
    return grid.groupBy("file_id", "point_no", charge.alias("charge")).agg(
        F.sum(weighted_kernel).alias("density")
    )

"""Summary statistics for bar charts, histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import rounded_fraction
from holdfast.operators.joins import join_lookup, with_total
from holdfast.operators.quantiles import (
    approximate_quartiles,
    exact_quantiles,
    value_counts,
)
from holdfast.runtime import create_small_dataframe

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

_BOXPLOT_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_FENCE_TOLERANCE = 1e-9
_NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def value_frequencies(
    df: DataFrame, column: str, output_col: str, digits: int = 3
) -> DataFrame:
    """Return the row count for each non-null value, with its relative frequency in ``output_col``."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    fraction = rounded_fraction(F.col("row_count"), F.col("_total"), digits)
    return with_total(counts_df, "row_count", "_total").select(
        column, "row_count", fraction.alias(output_col)
    )


def histogram(df: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over a double column's range. The last bin includes the maximum."""
    spark, value = df.sparkSession, F.col(column)
    non_null_df = df.filter(value.isNotNull())
    low, high = non_null_df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return create_small_dataframe(
            spark, [], "bin_no int, bin_start double, bin_end double, row_count bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_no = F.least(
        F.floor(F.try_divide(value - low, F.lit(high - low)) * num_bins) + 1,
        F.lit(num_bins),
    )
    counts_df = non_null_df.groupBy(bin_no.alias("id")).count()

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / num_bins

    return (
        spark.range(1, num_bins + 1, numPartitions=1)
        .join(counts_df, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin_no"),
            bin_edge(F.col("id") - 1).alias("bin_start"),
            bin_edge(F.col("id")).alias("bin_end"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def density_curve(
    df: DataFrame,
    column: str,
    grid_col: str,
    num_points: int = CURVE_POINTS,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid, using Scott's rule for the bandwidth.

    Each distinct value is processed once and contributes only to grid points within the kernel cutoff.
    ``grid_col`` holds the grid positions, and ``scaled_count`` is the density scaled to overlay a
    histogram with ``num_bins`` bins.
    """
    spark, value = df.sparkSession, F.col(column)
    non_null_df = df.filter(value.isNotNull())
    n, low, high, stddev = non_null_df.agg(
        F.count("*"), F.min(value), F.max(value), F.stddev_samp(value)
    ).first()
    if low == high:
        return create_small_dataframe(
            spark,
            [],
            f"point_no int, {grid_col} double, density double, scaled_count double",
        )
    bandwidth = stddev * n**-0.2
    step = (high - low) / (num_points - 1)
    radius = math.ceil(min(_KERNEL_CUTOFF * bandwidth / step + 1, num_points))

    nearest = F.round((value - low) / step).cast("long")
    grid_indices = F.sequence(
        F.greatest(nearest - radius, F.lit(0)),
        F.least(nearest + radius, F.lit(num_points - 1)),
    )
    position = low + F.col("id") * (high - low) / (num_points - 1)
    distance = (position - value) / bandwidth
    kernel_sums_df = (
        non_null_df.groupBy(column)
        .count()
        .withColumn("id", F.explode(grid_indices))
        .groupBy("id")
        .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("_kernels"))
    )
    raw_density = F.col("_kernels") / (n * bandwidth * math.sqrt(2 * math.pi))
    density = F.when(raw_density >= _NEGLIGIBLE_DENSITY, raw_density).otherwise(0.0)
    return (
        spark.range(0, num_points, numPartitions=1)
        .join(kernel_sums_df, "id", "left")
        .select(
            F.col("id").cast("int").alias("point_no"),
            position.alias(grid_col),
            density.alias("density"),
            (density * n * (high - low) / num_bins).alias("scaled_count"),
        )
    )


def boxplot(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of a double column per group."""
    counts_df = value_counts(df.dropna(subset=[*keys, column]), keys, column)
    quartiles_df = exact_quantiles(
        counts_df, keys, _BOXPLOT_QUARTILES
    ).withColumnRenamed("value_count", "row_count")
    value, frequency = F.col("value"), F.col("copies")
    is_low_outlier, is_high_outlier = _outlier_conditions(value)
    return (
        join_lookup(counts_df, quartiles_df, keys)
        .groupBy(*keys, "row_count", *_BOXPLOT_QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), F.col("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(~is_high_outlier, value)), F.col("q3")).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_low_outlier, frequency).otherwise(0)).alias("outliers_low"),
            F.sum(F.when(is_high_outlier, frequency).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def approximate_boxplot(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles per group, an outlier count based on them, and the exact min and max."""
    non_null_df = df.dropna(subset=[*keys, column]).select(*keys, column)
    quartiles = approximate_quartiles(column)
    quartiles_df = non_null_df.groupBy(*keys).agg(
        *[quartiles[i].alias(name) for i, name in enumerate(_BOXPLOT_QUARTILES)]
    )
    is_low_outlier, is_high_outlier = _outlier_conditions(F.col(column))
    stats_df = (
        join_lookup(non_null_df, quartiles_df, keys)
        .groupBy(*keys, *_BOXPLOT_QUARTILES)
        .agg(
            F.count("*").alias("row_count"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            F.count_if(is_low_outlier | is_high_outlier).alias("outlier_count"),
        )
    )
    return stats_df.select(
        *keys,
        "row_count",
        "min_value",
        *_BOXPLOT_QUARTILES,
        "max_value",
        "outlier_count",
    )


def _outlier_conditions(value: Column) -> tuple[Column, Column]:
    fence_offset = (
        WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    )
    return value < F.col("q1") - fence_offset, value > F.col("q3") + fence_offset

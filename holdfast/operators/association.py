"""Measures of association: correlation, contingency tables, the chi-square test and outcome rates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import chi_square_tail
from holdfast.operators.profile import melt
from holdfast.runtime import materialize


def pearson_correlation(x: str, y: str) -> Column:
    """Compute Pearson's correlation over rows where both columns are non-null; null if either is constant there.

    Avoids ``F.corr``, which raises a division error for a constant column in ANSI mode.
    """
    both_non_null = F.col(x).isNotNull() & F.col(y).isNotNull()
    left = F.when(both_non_null, F.col(x))
    right = F.when(both_non_null, F.col(y))
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    if x == y:
        return F.when(has_variance, 1.0)
    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(
        has_variance,
        F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of double columns in a single pass."""
    pairs = [
        F.struct(
            F.lit(x).alias("column_x"),
            F.lit(y).alias("column_y"),
            F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias("pair_count"),
            pearson_correlation(*sorted([x, y])).alias("correlation"),
        )
        for x, y in product(columns, repeat=2)
    ]
    return df.agg(F.array(*pairs).alias("_pairs")).select(F.inline("_pairs"))


def crosstab(df: DataFrame, category: str, label: str) -> DataFrame:
    """Count rows per category and label, with their share of the category total. Absent combinations get 0."""
    counts_df = materialize(
        df.dropna(subset=[category, label]).groupBy(category, label).count()
    )
    totals_df = counts_df.groupBy(category).agg(F.sum("count").alias("_total"))
    # The cross join pairs only distinct values, so it is no larger than the output at any cardinality.
    combinations_df = totals_df.crossJoin(counts_df.select(label).distinct())
    count = F.coalesce("count", F.lit(0))
    return combinations_df.join(counts_df, [category, label], "left").select(
        category,
        label,
        count.alias("row_count"),
        (count / F.col("_total")).alias("row_share"),
    )


def chi_square(
    df: DataFrame, category: str, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test of independence per group, with Yates' correction for 2 x 2 tables.

    With cell counts O, category totals r and label totals c, the statistic is
    ``n * (sum(O^2 / (r * c)) - 1)``. Empty cells contribute nothing to the sum, so the contingency
    table stays sparse and supports any number of categories.
    """
    observed = F.col("count").cast("double")
    category_total = F.col("_line_total")
    window = Window.partitionBy(*keys, category)
    counts_df = (
        df.dropna(subset=[category, label]).groupBy(*keys, category, label).count()
    )
    counts_df = counts_df.withColumns(
        {
            "_line_total": F.sum(observed).over(window),
            "_opens_line": F.col(label) == F.min(label).over(window),
        }
    )
    label_stats_df = counts_df.groupBy(*keys, label).agg(
        F.sum("count").alias("total"),
        F.sum(observed * observed / category_total).alias("squares"),
        F.count_if("_opens_line").alias("lines"),
        F.sum(F.when(F.col("_opens_line"), 1 / category_total)).alias("line_inverses"),
    )
    n = F.sum("total")
    group_stats_df = label_stats_df.groupBy(*keys).agg(
        n.alias("row_count"),
        ((F.sum("lines") - 1) * (F.count("*") - 1)).alias("dof"),
        F.greatest(
            n * (F.sum(F.col("squares") / F.col("total")) - 1), F.lit(0.0)
        ).alias("plain"),
        (n * F.sum("line_inverses") * F.sum(1 / F.col("total"))).alias(
            "inverse_expected"
        ),
    )
    # In a 2 x 2 table, |observed - expected| is the same for every cell.
    deviation = F.sqrt(F.col("plain") / F.col("inverse_expected"))
    yates_statistic = F.pow(F.greatest(deviation - 0.5, F.lit(0.0)), 2) * F.col(
        "inverse_expected"
    )
    dof = F.col("dof")
    statistic = (
        F.when(dof == 1, yates_statistic).when(dof > 1, F.col("plain")).otherwise(0.0)
    )
    return group_stats_df.select(
        *keys,
        "row_count",
        "dof",
        F.round(statistic, 6).alias("chi_square"),
        F.round(chi_square_tail(statistic, dof), 6).alias("p_value"),
    )


def outcome_rates(df: DataFrame, columns: Sequence[str], outcome: Column) -> DataFrame:
    """Compute ``row_count``, positive outcomes (``hits``), ``rate`` and ``lift`` per column and category."""
    long_df = melt(df.withColumn("_hit", outcome), columns, ["_hit"], "category")
    counts_df = materialize(
        long_df.groupBy("column_name", "category").agg(
            F.count("*").alias("row_count"), F.count_if("_hit").alias("hits")
        )
    )
    # Null categories are included, so the counts for any single column sum to the table totals.
    overall_df = counts_df.filter(F.col("column_name") == columns[0]).agg(
        F.sum("hits") / F.sum("row_count")
    )
    rate = F.col("hits") / F.col("row_count")
    return counts_df.dropna(subset="category").withColumns(
        {"rate": rate, "lift": F.try_divide(rate, overall_df.scalar())}
    )

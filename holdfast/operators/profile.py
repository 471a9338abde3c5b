"""Column profiling. Each statistic is computed for all columns in one pass and returned as a row per column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.quantiles import (
    approximate_quartiles,
    column_quantiles,
    exact_quantiles,
    value_counts,
)
from holdfast.runtime import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2**14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format, so that one aggregation by ``column_name`` covers all of them."""
    return df.unpivot(list(keys), list(columns), "column_name", value_col)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    **statistics: Callable[[str], Column]
) -> DataFrame:
    """Compute ``statistics`` for each column. Without keys, an empty input still yields one row per column."""
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[agg_fn(column).alias(name) for name, agg_fn in statistics.items()]
        )
        for column in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*summaries).alias("_columns"))
        .select(*keys, F.inline("_columns"))
    )


def column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per column, used to keep all-null columns in a report."""
    return create_small_dataframe(
        df.sparkSession, [[column] for column in columns], "column_name string"
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    fields = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return create_small_dataframe(
        df.sparkSession,
        fields,
        "column_position int, column_name string, data_type string",
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null fraction of each column that contains nulls."""
    counts_df = aggregate_per_column(
        df, columns, value_count=F.count, row_count=lambda _: F.count("*")
    )
    return missing_counts_from_summary(counts_df, F.col("row_count"))


def missing_counts_from_summary(summary_df: DataFrame, row_count: Column) -> DataFrame:
    """Compute :func:`missing_counts` from a summary containing each column's ``value_count``."""
    missing_count = row_count - F.col("value_count")
    return summary_df.filter(missing_count > 0).select(
        "column_name",
        missing_count.alias("missing_count"),
        (missing_count / row_count).alias("missing_share"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of double columns in one pass."""
    return describe_numeric_from_counts(
        value_counts(melt(df, columns), ["column_name"], "value"), columns
    )


def describe_numeric_from_counts(
    counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`describe_numeric` from :func:`value_counts` grouped by ``column_name``."""
    keys = ["column_name"]
    value = F.col("value")
    frequency = F.col("copies")
    counts_df = counts_df.select(*keys, value, frequency).dropna(subset="value")
    means_df = counts_df.groupBy(*keys).agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value")
    )
    variance = F.try_divide(
        F.sum(frequency * F.pow(value - F.col("mean_value"), 2)), F.sum(frequency) - 1
    )
    moments_df = (
        counts_df.join(F.broadcast(means_df), keys)
        .groupBy(*keys, "mean_value")
        .agg(F.sqrt(variance).alias("std_value"))
    )
    quantiles_df = exact_quantiles(
        counts_df, keys, {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    )
    summary_df = (
        column_names(counts_df, columns)
        .join(quantiles_df.join(moments_df, keys), keys, "left")
        .fillna({"value_count": 0})
    )
    return summary_df.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def describe_numbers_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`describe_numeric`, in a single pass, but with approximate quartiles and no standard deviation."""
    summary_df = aggregate_per_column(
        df,
        columns,
        value_count=F.count,
        mean_value=F.avg,
        min_value=F.min,
        max_value=F.max,
        quartiles=approximate_quartiles,
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(
        "column_name", "value_count", "mean_value", "min_value", *quartiles, "max_value"
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, exact distinct count and mode, breaking ties by the smallest value."""
    counts_df = (
        melt(df, columns).dropna(subset="value").groupBy("column_name", "value").count()
    )
    summary_df = summarise_text_counts(counts_df, ["column_name"])
    return (
        column_names(df, columns)
        .join(summary_df, "column_name", "left")
        .fillna(0, ["value_count", "distinct_count"])
    )


def summarise_text_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe_text` statistics per group from the ``count`` of each ``value``."""
    return counts_df.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, without shuffling the values."""

    def approx_distinct(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return aggregate_per_column(
        df, columns, value_count=F.count, distinct_estimate=approx_distinct
    )


def profile_groups(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute counts, exact median, mean, min and max of double columns, per group and column."""
    group_keys = [*keys, "column_name"]
    summary_df = aggregate_per_column(
        df,
        columns,
        keys,
        value_count=F.count,
        missing_count=lambda column: F.count_if(F.isnull(column)),
        mean_value=F.avg,
        min_value=F.min,
        max_value=F.max,
    )
    medians_df = column_quantiles(df, columns, {"median_value": 0.5}, keys).drop(
        "value_count"
    )
    return summary_df.join(medians_df, group_keys, "left").select(
        *group_keys,
        "value_count",
        "missing_count",
        "median_value",
        "mean_value",
        "min_value",
        "max_value"
    )

"""Numeric coercion, imputation, scaling and null checks.

Fitting the fill values and ranges is separate from applying them, so they can be persisted,
fitted per group, or fitted on the training set only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import as_number, ratio_or_zero
from holdfast.operators.joins import with_group_values
from holdfast.operators.quantiles import column_quantiles
from holdfast.runtime import materialize

FITTED_QUANTILES = {"min_value": 0.0, "median_value": 0.5, "max_value": 1.0}


class IncompleteDataError(ValueError):
    """Raised when missing values cannot be imputed."""


def coerce_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing unparseable and non-finite values with null."""
    return rows.withColumns({column: as_number(rows, column) for column in columns})


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array of the names in ``columns`` whose value is null in each row."""
    return F.array_compact(
        F.array(*[F.when(F.isnull(column), column) for column in columns])
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def fit_numeric_stats(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    group_sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median, min and max of double columns, one row per group and column with non-null values."""
    return materialize(
        column_quantiles(rows, columns, FITTED_QUANTILES, keys, group_sizes_df)
    )


def validate_fitted_stats(stats_df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if an ungrouped :func:`fit_numeric_stats` run found no non-null values for any one of the columns."""
    empty_columns = set(columns) - {row.column_name for row in stats_df.collect()}
    if empty_columns:
        raise IncompleteDataError(
            f"no value to fill with in: {', '.join(sorted(empty_columns))}"
        )


def impute_and_scale(
    rows: DataFrame,
    stats_df: DataFrame,
    impute: Sequence[str],
    scale: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in the ``impute`` columns with the fitted median, then min-max scale the ``scale`` columns to [0, 1].

    Values outside the fitted range are not clipped, and a constant column becomes 0.
    """
    required_stats = [(column, "median_value") for column in impute]
    required_stats += [
        (column, bound) for column in scale for bound in ("min_value", "max_value")
    ]
    aliases = {
        (column, statistic): f"_{column}_{statistic}"
        for column, statistic in required_stats
    }
    pivoted_stats_df = stats_df.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("column_name") == column, F.col(statistic))).alias(name)
            for (column, statistic), name in aliases.items()
        ]
    )

    def min_max_scale(column: str) -> Column:
        min_value = F.col(aliases[column, "min_value"])
        max_value = F.col(aliases[column, "max_value"])
        return F.when(
            F.col(column).isNotNull(),
            ratio_or_zero(F.col(column) - min_value, max_value - min_value),
        )

    return (
        with_group_values(rows, pivoted_stats_df, keys)
        .withColumns(
            {
                column: F.coalesce(column, aliases[column, "median_value"])
                for column in impute
            }
        )
        .withColumns({column: min_max_scale(column) for column in scale})
        .select(*rows.columns)
    )


def require_no_nulls(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a lazy assertion that fails the job on the first row containing a null.

    The assertion runs as part of the staged write, so it needs no extra pass over the data.
    """
    message = F.concat(
        F.lit("values are still missing in: "),
        F.array_join(null_column_names(rows.columns), ", "),
    )
    return rows.filter(F.assert_true(~any_null(rows.columns), message).isNull())


def summarize_completeness(
    rows: DataFrame,
    keys: Sequence[str],
    imputable: Sequence[str],
    required: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Report per group how many nulls median imputation would fill, how many would remain, and in which columns.

    An ``imputable`` column can be imputed if it has at least one non-null value in the group; ``required``
    columns are never imputed. ``extra_aggs`` are additional aggregates computed in the same pass.
    """
    columns = sorted([*imputable, *required])
    counts_df = rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *[F.count(column).alias(column) for column in columns],
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    missing = {column: F.col("row_count") - F.col(column) for column in columns}
    remaining = missing | {
        column: F.when(F.col(column) == 0, missing[column]).otherwise(0)
        for column in imputable
    }
    return counts_df.select(
        *keys,
        "row_count",
        sum(missing[column] - remaining[column] for column in imputable).alias(
            "values_filled"
        ),
        sum(remaining.values()).alias("values_left"),
        F.concat_ws(
            ",", *[F.when(remaining[column] > 0, column) for column in columns]
        ).alias("bad_columns"),
        *extra_aggs,
    ).withColumn("passed", F.col("values_left") == 0)

"""Numeric binning, label encoding and one-hot encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import fits_broadcast, join_lookup
from holdfast.operators.ordering import with_row_index
from holdfast.operators.profile import melt
from holdfast.runtime import materialize

# Treat values this close to a bin edge as equal to it, so rounding errors from scaling cannot change their bin.
_EDGE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Bins:
    """Labelled right-closed intervals. MLlib's ``Bucketizer`` uses left-closed intervals."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def label_of(self, value: Column) -> Column:
        """Return the label of the bin containing ``value``, or null if it is out of range."""
        intervals = pairwise(edge + _EDGE_TOLERANCE for edge in self.edges)
        return F.coalesce(
            *[
                F.when((value > low) & (value <= high), label)
                for (low, high), label in zip(intervals, self.labels)
            ]
        )

    def divided_by(self, divisor: float) -> "Bins":
        """Return the bins rescaled for a column that was divided by ``divisor``."""
        return Bins(tuple(edge / divisor for edge in self.edges), self.labels)


def bin_counts(
    df: DataFrame, column: str, bins: Bins, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and size rank of each bin per group, including empty bins."""
    bin_label = bins.label_of(F.col(column))
    count_exprs = [
        F.struct(
            F.lit(label).alias(label_col),
            F.count_if(bin_label == label).alias("row_count"),
        )
        for label in bins.labels
    ]
    counts_df = df.groupBy(*keys).agg(F.array(*count_exprs).alias("_bins"))
    counts_df = counts_df.select(
        *keys, F.posexplode("_bins").alias("_position", "_bin")
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_bin.row_count"), "_position")
    )
    return counts_df.select(*keys, "_bin.*", rank.alias("size_rank"))


def fit_category_codes(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Assign zero-based codes to each column's categories in code-point order, with no cardinality limit."""
    group_cols = [*keys, "column_name"]
    categories_df = melt(df, columns, keys, "category").dropna(subset="category")
    counts_df = categories_df.groupBy(*group_cols, "category").agg(
        F.count("*").alias("row_count")
    )
    indexed_df = with_row_index(counts_df, group_cols, "category", "code")
    return materialize(
        indexed_df.select(
            *group_cols, "category", F.col("code").cast("int"), "row_count"
        )
    )


def apply_category_codes(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_enc`` with each column's code from :func:`fit_category_codes`, or null if unmatched."""
    can_broadcast = fits_broadcast(codes_df)
    encoded_df = df
    for column in columns:
        lookup_df = codes_df.filter(F.col("column_name") == column).select(
            *keys, F.col("category").alias(column), F.col("code").alias(f"{column}_enc")
        )
        # Above the broadcast limit, the join scans its input several times, so materialize it first.
        encoded_df = join_lookup(
            encoded_df if can_broadcast else materialize(encoded_df),
            lookup_df,
            [*keys, column],
            "left",
            can_broadcast,
        )
    return encoded_df.select(*df.columns, *[f"{column}_enc" for column in columns])


def flag(column: str, value: str) -> Column:
    """Return whether the column, cast to string, equals ``value``. Nulls evaluate to false."""
    return F.col(column).cast("string").eqNullSafe(value)


def with_indicator_columns(
    df: DataFrame, indicators: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add boolean columns from ``indicators``, a mapping of output name to ``(column, value)``."""
    return df.withColumns(
        {name: flag(column, value) for name, (column, value) in indicators.items()}
    )


def count_indicator_columns(codes_df: DataFrame) -> dict[str, int]:
    """Count each column's categories in the output of :func:`fit_category_codes`, excluding the first."""
    return dict(codes_df.groupBy("column_name").agg(F.max("code")).collect())


def sparse_one_hot(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode using codes from :func:`fit_category_codes`, dropping each column's first category.

    Adds ``flag_count``, ``active_flags`` and ``active_positions``. Storing only the active
    indicators keeps rows narrow regardless of cardinality.
    """
    indicator_counts = count_indicator_columns(codes_df)
    names, positions, offset = [], [], 0
    for column in columns:
        code = F.col(f"{column}_enc")
        names.append(F.when(code > 0, F.concat(F.lit(f"{column}_"), column)))
        positions.append(F.when(code > 0, code - 1 + offset))
        offset += indicator_counts.get(column, 0)
    return apply_category_codes(df, codes_df, columns).select(
        *df.columns,
        F.lit(offset).alias("flag_count"),
        F.array_compact(F.array(*names)).alias("active_flags"),
        F.array_compact(F.array(*positions)).alias("active_positions"),
    )

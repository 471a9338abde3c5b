"""Exact, interpolated quantiles that never load a large group into a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory, and
``percentile_approx`` does not interpolate. Here, only groups measured to be small are sorted in a
single task. Larger groups are reduced to value counts. If a group still has too many distinct
values, those near each target rank are kept and the rest are merged into one row per log-scale
bucket, which preserves every rank.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import log_scale_bucket
from holdfast.operators.joins import join_lookup, materialize_and_measure
from holdfast.operators.ordering import max_group_size
from holdfast.runtime import materialize, rows_per_task

# Bucket resolutions, from coarse to fine. At the finest, a bucket spans only a few thousand distinct doubles.
_CELLS_PER_DOUBLING = (2**8, 2**24, 2**40)

# The relative rank error of an approximate quantile is at most 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 5_000


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`exact_quantiles` of double columns, one row per group and ``column_name`` with non-null values.

    Pass each group's ``row_count`` in ``sizes_df``, if already known, to save a pass over the data.
    """
    keys, columns = list(keys), list(columns)
    group_keys = [*keys, "column_name"]

    def compute_by_counting(subset_df: DataFrame) -> DataFrame:
        values_df = subset_df.unpivot(keys, columns, "column_name", "value")
        return exact_quantiles(
            value_counts(values_df, group_keys, "value"), group_keys, probabilities
        )

    def compute_by_sorting(subset_df: DataFrame) -> DataFrame:
        sorted_arrays = F.array(
            *[F.sort_array(F.collect_list(column)) for column in columns]
        )
        return (
            subset_df.groupBy(*keys)
            .agg(
                F.explode(F.map_from_arrays(F.lit(columns), sorted_arrays)).alias(
                    "column_name", "_sorted"
                )
            )
            .withColumn("value_count", F.size("_sorted").cast("long"))
            .filter("value_count > 0")
            .select(
                *group_keys,
                "value_count",
                *_interpolate_quantiles(
                    probabilities, lambda rank: F.get("_sorted", rank.cast("int"))
                ),
            )
        )

    if not keys:
        return compute_by_counting(df)
    if sizes_df is None:
        sizes_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    large_keys_df, n_large, can_broadcast = materialize_and_measure(
        sizes_df.filter(F.col("row_count") > rows_per_task(df.sparkSession)).select(
            *keys
        )
    )
    if not n_large:
        return compute_by_sorting(df)
    small_groups_df, large_groups_df = (
        join_lookup(df, large_keys_df, keys, how, can_broadcast)
        for how in ("left_anti", "left_semi")
    )
    return compute_by_sorting(small_groups_df).unionByName(
        compute_by_counting(large_groups_df)
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the materialized frequency table (``keys``, ``value``, ``copies``) used to compute quantiles."""
    return materialize(
        df.groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("copies"))
    )


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``value_count`` and one column per entry of ``probabilities`` from :func:`value_counts`.

    Quantile ``p`` is linearly interpolated at zero-based position ``p * (n - 1)`` of the ``n`` sorted
    values. Nulls are ignored, and groups with only nulls are omitted.
    """
    has_target_rank = reduce(
        or_,
        [
            _contains_rank(round_fn(_position(p)))
            for p in probabilities.values()
            for round_fn in (F.floor, F.ceil)
        ],
    )
    counts_df = _compact_value_counts(
        counts_df.filter(F.col("value").isNotNull()), keys, has_target_rank
    )
    quantiles = _interpolate_quantiles(
        probabilities, lambda rank: F.max(F.when(_contains_rank(rank), F.col("value")))
    )
    return _with_ranks(counts_df, keys).groupBy(*keys, "value_count").agg(*quantiles)


def equal_count_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the sorted ``edges`` between up to ``max_bins`` roughly equal-frequency bins, per group and column.

    Each value is binned by its exact midrank, and each edge is the midpoint of the two adjacent values.
    Unlike sketch-based edges, these depend only on the values, which must not be null.
    """
    group_keys = [*keys, "column_name"]
    value = F.col("value")
    end_rank = F.col("_end")
    frequency = F.col("copies")

    def bin_at(rank: Column) -> Column:
        return F.floor(rank / F.col("value_count") * max_bins)

    counts_df = value_counts(
        df.unpivot(list(keys), list(columns), "column_name", "value"),
        group_keys,
        "value",
    )
    counts_df = _compact_value_counts(
        counts_df,
        group_keys,
        bin_at(end_rank - frequency + 0.5) != bin_at(end_rank - 0.5),
    )
    bins_df = (
        _with_ranks(counts_df, group_keys)
        .groupBy(*group_keys, bin_at(end_rank - frequency / 2))
        .agg(*_merge_aggregates())
    )
    edge = (
        F.lag("highest").over(Window.partitionBy(*group_keys).orderBy(value)) / 2
        + value / 2
    )
    return (
        bins_df.withColumn("edge", edge)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )


def approximate_quartiles(value: Column | str) -> Column:
    """Estimate the three quartiles as an array, using a mergeable sketch (one pass, minimal shuffle)."""
    return F.percentile_approx(value, [0.25, 0.5, 0.75], APPROXIMATE_ACCURACY)


def _interpolate_quantiles(
    probabilities: Mapping[str, float], value_at: Callable[[Column], Column]
) -> list[Column]:
    """Build one quantile column per probability. ``value_at`` returns the value at a zero-based rank."""

    def interpolate(probability: float) -> Column:
        position = _position(probability)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        fraction = position - F.floor(position)
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return [
        interpolate(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def _compact_value_counts(
    counts_df: DataFrame, keys: Sequence[str], keep_condition: Column
) -> DataFrame:
    """Merge adjacent values until every group fits in a task, skipping buckets that match ``keep_condition``.

    A merged row holds its bucket's minimum (``value``), maximum (``highest``) and total count, so ranks are preserved.
    """
    counts_df = counts_df.withColumn("highest", F.col("value"))
    for resolution in _CELLS_PER_DOUBLING:
        if max_group_size(counts_df, keys) <= rows_per_task(counts_df.sparkSession):
            break
        bucketed_df = counts_df.withColumn(
            "_cell", log_scale_bucket(F.col("value"), resolution)
        )
        summary_df = bucketed_df.groupBy(*keys, "_cell").agg(*_merge_aggregates())
        summary_df = materialize(
            _with_ranks(summary_df, keys).withColumn("_wanted", keep_condition)
        )
        unmerged_df = join_lookup(
            bucketed_df,
            summary_df.filter("_wanted").select(*keys, "_cell"),
            [*keys, "_cell"],
            "left_semi",
        )
        merged_df = summary_df.filter("NOT _wanted").select(*counts_df.columns)
        counts_df = materialize(
            unmerged_df.select(*counts_df.columns).unionByName(merged_df)
        )
    return counts_df


def _merge_aggregates() -> list[Column]:
    return [
        F.min("value").alias("value"),
        F.max("highest").alias("highest"),
        F.sum("copies").alias("copies"),
    ]


def _with_ranks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_end": F.sum("copies").over(running_window),
            "value_count": F.sum("copies").over(full_window),
        }
    )


def _position(probability: float) -> Column:
    return (F.col("value_count") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (F.col("_end") - F.col("copies") <= rank) & (rank < F.col("_end"))

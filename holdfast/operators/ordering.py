"""Ordered operations within groups that tolerate heavily skewed group sizes.

A window partitioned only by the group keys sorts the whole group in one task. To avoid that, each
group is split into ordered blocks. Windows are partitioned by block, and aggregates over preceding
blocks come from a summary with one row per block.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.runtime import materialize, materialize_with_aggregates, rows_per_task


def counter_blocks(counter_col: str) -> list[Column]:
    """Return coarse and fine block IDs for a counter: 16,384 values per fine block, 2**20 of those per coarse block."""
    return [F.shiftright(counter_col, 34), F.shiftright(counter_col, 14)]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows in each group.

    Rows are ordered by ``blocks``, listed from coarse to fine, and then by ``order_by``, which must
    be unique within a block. Keys and blocks must not be null. For the first row of a group, sums
    are 0 and maxima are null.

    The maximum of a struct whose first field is the ordering column is the latest such struct,
    which callers use to get the previous row or forward-fill a value.

    ``df`` is read twice, so it should be materialized if it is expensive to compute.
    """
    sums = dict(sums or {})
    maxima = dict(maxima or {})
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    df = df.withColumns({**dict(zip(block_cols, blocks)), **sums, **maxima})
    return _prefix_scan(
        df, list(keys), block_cols, list(order_by), list(sums), list(maxima)
    ).drop(*block_cols)


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    block_cols: list[str],
    order_by: list[str],
    sums: list[str],
    maxima: list[str],
) -> DataFrame:
    """Replace each column in ``sums`` and ``maxima`` with its aggregate over the group's preceding rows."""
    block_keys = keys + block_cols
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block_df = df.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        }
        | {name: F.max(name).over(preceding_window) for name in maxima}
    )
    if not block_cols:
        return within_block_df

    summary_df = df.groupBy(*block_keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    if len(block_cols) > 1:
        summary_df = materialize(summary_df)
    carry_cols = {name: f"_carried_{name}" for name in sums + maxima}
    carry_df = _prefix_scan(
        summary_df, keys, block_cols[:-1], block_cols[-1:], sums, maxima
    ).withColumnsRenamed(carry_cols)
    return (
        within_block_df.join(carry_df, block_keys)
        .withColumns(
            {name: F.col(name) + F.col(carry_cols[name]) for name in sums}
            | {name: F.greatest(name, carry_cols[name]) for name in maxima}
        )
        .drop(*carry_cols.values())
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: str, index_col: str
) -> DataFrame:
    """Add a zero-based row index per group. ``order_by`` can be of any type but must have no ties."""
    df, (row_count,) = materialize_with_aggregates(df, F.count("*"))
    max_task_rows = rows_per_task(df.sparkSession)
    row_counter = {index_col: F.lit(1)}
    if row_count <= max_task_rows or max_group_size(df, keys) <= max_task_rows:
        return with_preceding_aggregates(df, keys, [order_by], [], sums=row_counter)
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned_df = df.repartitionByRange(
        math.ceil(row_count / max_task_rows), *keys, order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    return with_preceding_aggregates(
        partitioned_df, keys, [order_by], [F.col("_range")], sums=row_counter
    ).drop("_range")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` in each group, plus any group-level ``aggregates``.

    This is an aggregation, so each task emits one row per group regardless of group size.
    """
    value_cols = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    grouped_df = df.groupBy(*keys).agg(
        latest_record, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped_df.select(*keys, "_last.*", *aggregates)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark turns a filter on the row number into a limit that each task applies before the shuffle
    (for ``k`` up to 1,000), so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

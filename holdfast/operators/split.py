"""Deterministic train/test splits."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import uniform
from holdfast.functions.numbers import LARGE_INTEGER_TYPE, integer_divide
from holdfast.operators.joins import (
    join_lookup,
    materialize_and_measure,
    estimate_row_bytes,
)
from holdfast.operators.ordering import with_preceding_aggregates
from holdfast.runtime import (
    broadcast_bytes,
    materialize,
    materialize_with_aggregates,
    rows_per_task,
    task_count,
)

SEED = 42
TEST_FRACTION = 0.3

# Heavily duplicated rows are repartitioned in batches before being exploded back into individual rows.
_SMALL_DUPLICATE_COUNT = 16
_DUPLICATE_BATCH_SIZE = 2**16
_STRATUM_BLOCKS = 4096


def in_test_set(key: Column, share: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return whether a key belongs to the test set. This is independent of other rows and needs no shuffle."""
    return uniform(key, seed, "test side") < share


def stratify(
    df: DataFrame,
    stratum_col: str,
    keys: Sequence[str] = (),
    share: float = TEST_FRACTION,
    seed: int = SEED,
    row_id: str | None = None,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(share * n)`` of each group's ``n`` rows.

    Each row gets a pseudorandom sort key, hashed from its content or from a ``row_id`` that is unique in
    its group. Each stratum's proportional test quota, rounded down or up, is filled by its lowest sort keys.
    The result is materialized and independent of row order and partitioning. ``stratum_col`` must not be null.

    Only hashes and duplicate rows are shuffled, and a stratum is never fully sorted. Its sort keys are
    counted in about ``sqrt(n)`` ranges, and only the range containing the cutoff is ranked.
    """
    group_keys = [*keys, stratum_col]
    count = F.col("count")
    sort_key = F.xxhash64(F.lit(seed), "_hash")
    hashed_df = df.withColumn(
        "_hash", _row_hash([*keys, row_id] if row_id else df.columns)
    )
    hash_index_df = hashed_df.groupBy(*group_keys, "_hash").count()
    duplicate_aggs = (
        F.sum(F.when(count > 1, expr))
        for expr in (count, estimate_row_bytes(hash_index_df))
    )
    hash_index_df, (row_count, max_copies, duplicate_count, duplicate_bytes) = (
        materialize_with_aggregates(
            hash_index_df, F.sum(count), F.max(count), *duplicate_aggs
        )
    )
    if duplicate_count:
        # Rehash duplicate rows with a copy index so that each gets its own sort key.
        duplicate_hashes_df = hash_index_df.filter(count > 1)
        join_keys = [*group_keys, "_hash"]
        can_broadcast = duplicate_bytes <= broadcast_bytes(df.sparkSession)
        unique_df, duplicates_df = (
            join_lookup(hashed_df, duplicate_hashes_df, join_keys, how, can_broadcast)
            for how in ("left_anti", "left_semi")
        )
        duplicates_df = _with_duplicate_index(
            duplicates_df.select(*df.columns), duplicate_count, max_copies
        )
        duplicates_df = duplicates_df.select(
            *df.columns, _row_hash(["_copy", *df.columns]).alias("_hash")
        )
        hashed_df = unique_df.unionByName(duplicates_df)
        hash_index_df = (
            hash_index_df.filter(count == 1)
            .select(*join_keys)
            .unionByName(duplicates_df.select(*join_keys))
        )

    sort_keys_df = hash_index_df.select(
        *group_keys,
        sort_key.alias("_lot"),
        F.floor(sort_key / 2.0**64 * math.isqrt(row_count or 0)).alias("_range")
    )
    ranges_df, range_count, can_broadcast_ranges = materialize_and_measure(
        sort_keys_df.groupBy(*group_keys, "_range").count()
    )
    if range_count <= rows_per_task(df.sparkSession):
        # A single partition avoids shuffles in the many small operations on these counts.
        ranges_df = ranges_df.coalesce(1)
    # Both lookups below have one row per stratum, so they can be broadcast whenever the ranges can.
    can_broadcast = can_broadcast_ranges or None
    cutoff_ranges_df = _find_cutoff_ranges(
        ranges_df, stratum_col, keys, Fraction(str(share)), row_count or 0
    )
    candidates_df = join_lookup(
        sort_keys_df, cutoff_ranges_df, [*group_keys, "_range"], small=can_broadcast
    )
    ranked_df = candidates_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group_keys).orderBy("_lot"))
    )
    cutoffs_df = ranked_df.filter(F.col("_rank") == F.col("_places")).select(
        *group_keys, F.col("_lot").alias("_cutoff")
    )
    is_test = F.coalesce(sort_key <= F.col("_cutoff"), F.lit(False)).alias("is_test")
    return materialize(
        join_lookup(hashed_df, cutoffs_df, group_keys, "left", can_broadcast).select(
            *df.columns, is_test
        )
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash a row. Each column is hashed first, because a single ``xxhash64`` would ignore the position of nulls."""
    return F.xxhash64(*map(F.xxhash64, columns))


def _with_duplicate_index(df: DataFrame, row_count: int, max_copies: int) -> DataFrame:
    """Add ``_copy``, a zero-based index among identical rows. Of the ``row_count`` rows, at most ``max_copies`` are identical."""
    spark = df.sparkSession
    copies = F.col("_copies")
    batch_start = F.col("_first")
    batches_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    batches_df = batches_df.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_DUPLICATE_BATCH_SIZE))),
    )
    if max_copies > _SMALL_DUPLICATE_COUNT:
        batches_df = batches_df.repartition(
            task_count(spark, row_count / rows_per_task(spark)), "_first", *df.columns
        )
    copy_index = F.explode(
        F.sequence(
            batch_start, F.least(copies, batch_start + _DUPLICATE_BATCH_SIZE) - 1
        )
    )
    return materialize(batches_df).select(*df.columns, copy_index.alias("_copy"))


def _find_cutoff_ranges(
    ranges_df: DataFrame,
    stratum_col: str,
    keys: Sequence[str],
    share: Fraction,
    row_count: int,
) -> DataFrame:
    """Return each stratum's last ``_range`` containing test rows and the number to take from it (``_places``)."""
    group_keys = [*keys, stratum_col]
    size = F.col("count")

    # Round the running total so that the quotas sum to the test size. Use blocks, as there may be very many strata.
    strata_df = ranges_df.groupBy(*group_keys).agg(F.sum(size).alias("count"))
    block = F.pmod(F.xxhash64(stratum_col), F.lit(_STRATUM_BLOCKS))
    strata_df = with_preceding_aggregates(
        strata_df, keys, [stratum_col], [block], sums={"_before": size}
    )
    if keys:
        strata_df = strata_df.join(
            ranges_df.groupBy(*keys).agg(F.sum(size).alias("_n")), list(keys)
        )
    n = F.col("_n") if keys else F.lit(row_count)
    stratum_offset = F.col("_before").cast(LARGE_INTEGER_TYPE)
    test_count = integer_divide(
        n.cast(LARGE_INTEGER_TYPE) * share.numerator + share.denominator - 1,
        F.lit(share.denominator),
    )
    quota = integer_divide((stratum_offset + size) * test_count, n) - integer_divide(
        stratum_offset * test_count, n
    )
    quotas_df = strata_df.select(*group_keys, quota.alias("_quota"))

    range_offset = (
        F.sum(size).over(Window.partitionBy(*group_keys).orderBy("_range")) - size
    )
    test_ranges_df = (
        ranges_df.join(quotas_df, group_keys)
        .withColumn("_places", F.col("_quota") - range_offset)
        .filter("_places > 0")
    )
    return test_ranges_df.groupBy(*group_keys).agg(
        F.max("_range").alias("_range"), F.min("_places").alias("_places")
    )

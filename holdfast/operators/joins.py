"""Skew-aware joins between a large table and a lookup table."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from holdfast.runtime import (
    broadcast_bytes,
    materialize,
    materialize_with_aggregates,
    rows_per_task,
)

# Excluding this many of the most frequent keys from the shuffle guarantees that no remaining key
# accounts for more than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# If the lookup rows for the hot keys exceed this size, fall back to Spark's own skew join handling.
MAX_HOT_KEY_BYTES = 64 * 2**20

_WORD_BYTES = 8
# This many keys per word gives the Bloom filter a false positive rate of about 5%.
_KEYS_PER_WORD = 8
# Broadcasting every bucket ID takes only 4 MiB.
_GROUP_BUCKETS = 2**18


class MeasuredTable(NamedTuple):
    """A materialized DataFrame, its row count, and whether it is ``small`` enough to broadcast."""

    rows: DataFrame
    row_count: int
    small: bool


def materialize_and_measure(df: DataFrame) -> MeasuredTable:
    """Materialize a DataFrame, counting its rows and estimating its size in the same pass."""
    materialized_df, (row_count, size_bytes) = materialize_with_aggregates(
        df, F.count("*"), F.sum(estimate_row_bytes(df))
    )
    return MeasuredTable(
        materialized_df,
        row_count,
        (size_bytes or 0) <= broadcast_bytes(df.sparkSession),
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes."""
    return _estimate_value_bytes(F.struct("*"), df.schema)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a stored or materialized table fits within the broadcast limit."""
    return _estimate_table_bytes(lookup_df) <= broadcast_bytes(lookup_df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    wide: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, without shuffling a hot key into a single task.

    A small lookup table is broadcast. Otherwise, rows with hot keys are broadcast-joined to just their
    lookup rows and only the remaining rows are shuffled, which scans ``df`` up to three times.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup table is sized with :func:`materialize_and_measure`, unless ``small`` supplies a
    precomputed result from that function or :func:`fits_broadcast`.

    Set ``wide`` to avoid sorting wide rows, which would spill. For inner and semi joins, this also
    filters out most unmatched rows before the shuffle.
    """
    join_keys = list(join_keys)
    if small is None:
        lookup_df, _, small = materialize_and_measure(lookup_df)
    if small:
        return df.join(F.broadcast(lookup_df), join_keys, how)

    if wide and how in ("inner", "left_semi"):
        df = _bloom_filter_rows(df, lookup_df, join_keys)
    # Identify keys by their hash, which has a fixed size and also handles null keys.
    key_hash = F.xxhash64(*join_keys)
    key_counts_df = df.groupBy(key_hash.alias("_hot_key")).count()
    key_counts_df = key_counts_df.filter(
        F.col("count") > rows_per_task(df.sparkSession)
    )
    hot_keys_df, hot_key_count, _ = materialize_and_measure(
        key_counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select("_hot_key")
    )

    def filter_by_hot_keys(input_df: DataFrame, join_type: str) -> DataFrame:
        return input_df.join(
            F.broadcast(hot_keys_df), key_hash == hot_keys_df["_hot_key"], join_type
        )

    def shuffle_join(input_df: DataFrame) -> DataFrame:
        if not wide:
            return input_df.join(lookup_df, join_keys, how)
        # The hash table cannot spill, so repartition the lookup table until each partition fits in a task.
        spark = df.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(lookup_df.count() / rows_per_task(spark)),
        )
        return input_df.join(
            lookup_df.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
            how,
        )

    if not hot_key_count:
        return shuffle_join(df)
    if (
        _estimate_table_bytes(filter_by_hot_keys(lookup_df, "left_semi"))
        > MAX_HOT_KEY_BYTES
    ):
        return df.join(lookup_df, join_keys, how)
    hot_joined_df = filter_by_hot_keys(df, "left_semi").join(
        F.broadcast(filter_by_hot_keys(lookup_df, "left_semi")), join_keys, how
    )
    return hot_joined_df.unionByName(shuffle_join(filter_by_hot_keys(df, "left_anti")))


def with_group_values(
    df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group values onto ``df``. With no keys, add the single row of ``values_df`` as literals."""
    if keys:
        return join_lookup(df, values_df, keys, "left")
    row = values_df.first()
    return df.withColumns(
        {
            field.name: F.lit(row[field.name]).cast(field.dataType)
            for field in values_df.schema
        }
    )


def flag_large_groups(
    df: DataFrame, group_counts_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows whose group's ``count`` in ``group_counts_df`` exceeds the per-task limit, without shuffling them.

    Large groups are looked up by hash bucket, which bounds the broadcast size regardless of their number.
    If a small group hashes to the same bucket as a large one, all of its rows are flagged too.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_GROUP_BUCKETS))
    large_groups_df = group_counts_df.filter(
        F.col("count") > rows_per_task(df.sparkSession)
    )
    buckets_df, bucket_count, _ = materialize_and_measure(
        large_groups_df.select(bucket.alias("_bucket")).distinct()
    )
    if not bucket_count:
        return df.withColumn(output_col, F.lit(False))
    joined_df = df.join(F.broadcast(buckets_df), bucket == F.col("_bucket"), "left")
    return joined_df.withColumn(output_col, F.isnotnull("_bucket")).drop("_bucket")


def with_total(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the grand total of ``column`` to each row of an aggregated DataFrame."""
    df = materialize(df)
    return df.withColumn(output_col, df.agg(F.sum(column)).scalar())


def _bloom_filter_rows(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus some false positives, using a broadcastable Bloom filter."""
    max_words = broadcast_bytes(df.sparkSession) // (2 * _WORD_BYTES)
    num_words = max(1, min(lookup_df.count() // _KEYS_PER_WORD, max_words))
    key_hash = F.xxhash64(*join_keys)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return word_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, word_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    return word_bytes

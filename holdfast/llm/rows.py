"""Row numbering and replication that avoid single-task bottlenecks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import temp_column_name
from holdfast.runtime import materialize, create_small_dataframe, task_count

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_REPEATS_PER_BATCH = 10_000


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in ``order_by`` order, using a range sort and per-partition counts."""
    partition_col = temp_column_name()
    index_col = temp_column_name()
    offset_col = temp_column_name()
    position_cols = {
        partition_col: F.spark_partition_id(),
        index_col: F.monotonically_increasing_id() % 2**_ROW_OFFSET_BITS,
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    counts = dict(sorted(sorted_df.groupBy(partition_col).count().collect()))
    offsets = zip(counts, accumulate(counts.values(), initial=0))
    offsets = create_small_dataframe(
        df.sparkSession, offsets, f"{partition_col} int, {offset_col} long"
    )
    numbered_df = sorted_df.join(F.broadcast(offsets), partition_col).withColumn(
        output_col, F.col(offset_col) + F.col(index_col)
    )
    return numbered_df.drop(partition_col, index_col, offset_col)


def repeat_rows(
    df: DataFrame, count_col: str, max_count: int, index_col: str
) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0 in ``index_col``. ``max_count`` is the largest expected count."""
    batch_start_col = temp_column_name()
    last_index = F.col(count_col) - 1
    batches = df.filter(last_index >= 0).withColumn(
        batch_start_col,
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEATS_PER_BATCH))),
    )
    if max_count > _REPEATS_PER_BATCH:
        batches = batches.repartition(task_count(df.sparkSession, max_count))
    indices = F.sequence(
        batch_start_col,
        F.least(F.col(batch_start_col) + _REPEATS_PER_BATCH - 1, last_index),
    )
    return batches.withColumn(index_col, F.explode(indices)).drop(batch_start_col)

"""Helpers for computing text metrics and joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.kernels.arrays import to_struct_array
from holdfast.llm.kernels.text import SLICE_BYTES, iter_text_slices
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize_with_aggregates

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and hashes of ``text`` and ``extra_cols``, as IDs may be null or duplicated."""
    hashes = [
        F.xxhash64(name).alias(f"hash_{index}")
        for index, name in enumerate(["text", *extra_cols])
    ]
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), *hashes)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: TextMetricsFn,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to each slice of texts, without a shuffle."""
    struct_type = StructType.fromDDL(schema)
    names = struct_type.names
    arrow_type = to_arrow_type(struct_type)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        slice_metrics = (
            metrics_fn(text_slice)
            for _, text_slice in iter_text_slices(texts, slice_bytes)
        )
        chunks = [
            to_struct_array(**{name: columns[name] for name in names}).cast(arrow_type)
            for columns in slice_metrics
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    metrics_udf = F.arrow_udf(compute_metrics, struct_type).asNondeterministic()
    metrics_col = temp_column_name()
    docs_with_metrics = docs.withColumn(
        metrics_col, metrics_udf(F.col("text").cast("string"))
    )
    return docs_with_metrics.withColumns(
        {name: F.col(metrics_col)[name] for name in names}
    ).drop(metrics_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs``. ``results`` must be unique on its ``key`` column."""
    key_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, key).drop(*results.drop("key").columns)
    return join_lookup(
        keyed_docs, results.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def select_one_row_per_key(
    docs: DataFrame, selected: DataFrame, key: Column
) -> DataFrame:
    """Return one row of ``docs`` per key in ``selected``, joined with the other columns of ``selected``.

    ``selected`` identifies documents by ``key`` and holds each key's row count in ``n_rows``. Only rows
    with duplicate keys are ranked, keeping the row that sorts first when cast to a string.
    """
    count_col = temp_column_name()
    rank_col = temp_column_name()
    is_duplicate = F.col(count_col) > 1
    selected, (n_duplicate_keys,) = materialize_with_aggregates(
        selected.withColumnRenamed("n_rows", count_col), F.count_if(is_duplicate)
    )
    result = join_document_results(docs, selected.where(~is_duplicate), key, "inner")
    if n_duplicate_keys:
        duplicates = join_document_results(
            docs, selected.where(is_duplicate), key, "inner"
        )
        dedup_window = Window.partitionBy(key).orderBy(
            F.struct(*quoted_columns(duplicates)).cast("string")
        )
        result = result.union(
            duplicates.withColumn(rank_col, F.row_number().over(dedup_window))
            .where(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return result.drop(count_col)


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]

"""Deterministic, size-bounded samples of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.draws import uniform
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize

# Minimum size counted per text, so that the byte limit also bounds the row count.
_MIN_TEXT_BYTES = 64
_OVERSAMPLE_TEXTS = 50


def hashed_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select only what sampling needs from each row: ``text_hash``, ``size`` and ``columns``."""
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)).alias("size")
    return docs.select(F.xxhash64("text").alias("text_hash"), size, *columns)


def distinct_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate :func:`hashed_texts` so that duplicate texts carry no extra weight."""
    return materialize(hashed_texts(docs, *columns).distinct())


def sample_per_label(
    docs: DataFrame, texts: DataFrame, max_bytes: int, seed: int
) -> DataFrame:
    """Randomly sample whole texts for each ``label`` of :func:`distinct_texts` until they reach ``max_bytes``.

    The result has the columns of ``texts`` plus ``text`` from ``docs``. Each label is pre-sampled,
    so only about twice the target amount is sorted.
    """
    fraction = 2 * max_bytes / F.sum("size") + _OVERSAMPLE_TEXTS / F.count("*")
    random_value = uniform(F.col("text_hash"), seed, "sample")
    candidates = join_lookup(
        texts, texts.groupBy("label").agg(fraction.alias("share")), ["label"]
    ).filter(random_value < F.col("share"))
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(random_value, "text_hash")
    ) - F.col("size")
    sampled_df = (
        candidates.withColumn("before", preceding_bytes)
        .filter(F.col("before") < max_bytes)
        .drop("before", "share")
    )
    content_df = docs.select(
        F.xxhash64("text").alias("text_hash"), F.col("text").cast("string")
    )
    return join_lookup(content_df, sampled_df, ["text_hash"]).distinct()


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a two-label sample to the driver, in an order that is independent of partitioning."""
    return sample.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )

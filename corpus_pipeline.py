"""Build a training mix: quality filtering, near-duplicate and substring deduplication, decontamination, mixing.

Each stage takes a Spark session, the previous stage's output and the data directory. Stages
preserve all input columns, regardless of name, and return an empty DataFrame for empty
input. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jobs import TRAINING_MIX
from holdfast.llm.mixing import mix_sources
from holdfast.llm.quality import QualityModel
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tables import read_table
from holdfast.runtime import SESSION_SETTINGS
from holdfast.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on ``docs``. Also drops null and empty texts."""
    return QualityModel.fit(docs).drop_junk(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the lowest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings of ``text`` that also occur in a document with a lower ID, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Those with nothing removed are kept as is, even if the text is null.
    """
    deduped = remove_repeats(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_modified = F.array_size("removed_spans") > 0
    row = F.col("row").withField(
        "text", F.when(is_modified, F.col("kept_text")).otherwise(F.col("text"))
    )
    row = row.withField(
        "n_chars",
        F.when(is_modified, F.length("kept_text")).otherwise(F.col("row.n_chars")),
    )
    return (
        deduped.filter(~is_modified | F.col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, either verbatim or with different numbers and names."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times to match the target source weights. Adds ``copy_no``."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mix. Each stage's output is saved under its name."""
    workspace = Workspace.open(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate(), *sys.argv[1:])

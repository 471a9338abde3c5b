"""Jobs that apply the corpus operators to tables in a data directory. Each returns a report covering every input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import mark_contaminated
from holdfast.llm.language import LanguageModel
from holdfast.llm.line_rules import remove_frequent_lines, with_text_counts
from holdfast.llm.mixing import MixConfig, mixing_report
from holdfast.llm.quality import QualityModel
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.tables import read_table
from holdfast.llm.toxicity import ToxicityModel
from holdfast.llm.warc import read_archive, write_archive
from holdfast.sources.workspace import Workspace

__all__ = [
    "line_rule_verdicts",
    "archive_pages",
    "source_mix",
    "benchmark_leaks",
    "toxicity_scores",
    "predicted_languages",
    "quality_scores",
    "simhash_groups",
    "repeated_strings",
]

# Target 1.5x the corpus word count, using each document at most twice.
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_repeats=2)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split excluded from training. Null IDs are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text counts and removed boilerplate. A document is ``kept`` unless it is ``base_failed`` or ``depleted``."""
    # Compute the counts first so the text doesn't have to pass through the join with the filter results.
    results = remove_frequent_lines(
        with_text_counts(read_table(spark, data_dir, "documents"))
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        F.array_size("removed_lines").cast("long").alias("n_removed_lines"),
        F.col("removed_words").alias("n_removed_words"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to the ``archive`` directory in WARC format, then read back and list the records."""
    archive_dir = Workspace.open(spark, output_dir).folder("archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    report = mixing_report(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and report the matching benchmark items and their offsets."""
    marked_docs = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_docs.select("doc_id", "contaminated", "leaks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans, using a model fitted on the labelled training split.

    A document with multiple labels is considered toxic if any of them is toxic.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", is_held_out().alias("held_out")
    )
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    scored_docs = ToxicityModel.fit(docs, labels=labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_docs.select("doc_id", "held_out", "score", predicted, "toxic_spans")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being prose rather than junk, and whether it is kept. No labels are needed."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs).score(docs).select("doc_id", "score", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of earlier ones, with a SHA-256 of the remainder."""
    deduplicated_docs = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )

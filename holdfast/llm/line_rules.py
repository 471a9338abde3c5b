"""Rule-based quality filters: per-text counts and per-host boilerplate line removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    document_key,
    join_document_results,
    with_text_metrics,
)
from holdfast.llm.kernels.arrays import (
    SpanHasher,
    sizes_to_offsets,
    to_list_array,
    hash_columns,
    occurrences,
    offsets_to_row_indices,
    to_struct_array,
    find_true_runs,
    unpack_binary_column,
)
from holdfast.llm.kernels.text import DIGIT, SPACE, Characters, split_words
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES_SCHEMA = "n_words long, lines array<struct<hash: long, n_words: long>>"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text remaining.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents or, for small
    hosts, in more than ``max_share`` of them and at least ``min_documents``. A document with removed lines
    is flagged as ``depleted`` if it retains fewer than ``min_words`` words or less than ``min_kept_share`` of them.
    """

    max_documents: int = 20
    max_share: float = 0.1
    min_documents: int = 3
    min_words: int = 10
    min_kept_share: float = 0.2


def with_text_counts(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add five count columns (0 for null text) and ``base_failed``, which flags short or repetitive texts.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points in
    those words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by any 8-gram that occurs more than once in the text.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = with_text_metrics(docs, _compute_text_counts, _COUNTS_SCHEMA)
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``removed_lines`` (zero-based), ``removed_words``, ``depleted`` and ``kept_text``, the text without boilerplate.

    Lines are compared by their lowercased letters, with all numbers normalized to the same value. Lines
    with no letters or digits are never removed. Document frequency counts distinct texts, so duplicates
    of a page cannot turn its content into boilerplate. A null host forms its own group. A null text
    stays null and is not flagged as ``depleted``.
    """
    hashed_df = with_text_metrics(
        docs.select(document_key(host_col).alias("key"), "text"),
        _hash_lines,
        _LINES_SCHEMA,
    )
    lines_df = materialize(hashed_df.drop("text")).select(
        "key", "n_words", F.posexplode("lines").alias("line_no", "line")
    )
    key_columns = {
        "text_hash": F.col("key.hash_0"),
        "host": F.col("key.hash_1"),
        "hash": F.col("line.hash"),
    }
    lines_df = lines_df.filter(F.col("line.hash").isNotNull()).withColumns(key_columns)

    doc_count = F.count_distinct("text_hash")
    frequencies_df = lines_df.groupBy("host", "hash").agg(doc_count.alias("holders"))
    frequencies_df = frequencies_df.filter(
        F.col("holders") >= min(limits.min_documents, limits.max_documents + 1)
    )
    frequencies_df = join_lookup(
        frequencies_df,
        lines_df.groupBy("host").agg(doc_count.alias("host_size")),
        ["host"],
    )
    max_doc_count = F.least(
        F.lit(limits.max_documents), F.col("host_size") * limits.max_share
    )
    boilerplate_df = frequencies_df.filter(F.col("holders") > max_doc_count).select(
        "host", "hash"
    )

    removed_lines_df = (
        join_lookup(lines_df, boilerplate_df, ["host", "hash"])
        .select("key", "n_words", "line_no", "line")
        .distinct()
    )
    removals_df = removed_lines_df.groupBy("key", "n_words").agg(
        F.array_sort(F.collect_list("line_no")).alias("removed_lines"),
        F.sum("line.n_words").alias("removed_words"),
    )
    min_kept_words = F.greatest(
        F.lit(limits.min_words), F.col("n_words") * limits.min_kept_share
    )
    removals_df = removals_df.withColumn(
        "depleted", F.col("n_words") - F.col("removed_words") < min_kept_words
    ).drop("n_words")

    annotated_df = join_document_results(docs, removals_df, document_key(host_col))
    defaults = {
        "removed_lines": F.array(),
        "removed_words": F.lit(0),
        "depleted": F.lit(False),
    }
    annotated_df = annotated_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    return annotated_df.withColumn(
        "kept_text",
        F.get(F.transform(F.array(F.split("text", "\n")), _without_removed_lines), 0),
    )


def _without_removed_lines(lines: Column) -> Column:
    keep_idx = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "removed_lines"
    )
    return F.array_join(F.transform(keep_idx, lambda line_no: lines[line_no]), "\n")


def _hash_lines(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    characters = Characters(texts)
    line_offsets = np.append(0, np.flatnonzero(characters.folded == ord("\n")) + 1)
    is_digit = characters.kinds == DIGIT
    keep_idx = np.flatnonzero(
        (characters.kinds > DIGIT) | (is_digit & ~np.roll(is_digit, 1))
    )
    span_offsets = np.searchsorted(keep_idx, line_offsets)
    hashes = SpanHasher(np.where(is_digit, ord("0"), characters.folded)[keep_idx])(
        span_offsets[:-1], span_offsets[1:]
    )
    word_starts, _ = find_true_runs(characters.kinds != SPACE)
    lines = to_struct_array(
        hash=pa.array(hashes.view(np.int64), mask=np.diff(span_offsets) == 0),
        n_words=np.diff(np.searchsorted(word_starts, line_offsets)),
    )
    return {
        "n_words": np.diff(np.searchsorted(word_starts, characters.bounds)),
        "lines": to_list_array(np.searchsorted(line_offsets, characters.bounds), lines),
    }


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_offsets, words = split_words(texts)
    byte_offsets, data = unpack_binary_column(texts, np.uint8)
    symbol_idx = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(
            sizes_to_offsets(pc.utf8_length(words).to_numpy())[word_offsets]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_idx, byte_offsets)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(word_offsets, words),
    }


def _count_repeated_words(offsets: np.ndarray, words: pa.Array) -> np.ndarray:
    text_idx = offsets_to_row_indices(offsets)
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + REPEAT_WINDOW <= offsets[1:][text_idx]
    )
    window_hashes = SpanHasher(
        hash_columns(pc.dictionary_encode(words).indices.to_numpy(), text_idx)
    )(starts, starts + REPEAT_WINDOW)
    repeat_starts = starts[occurrences(window_hashes) > 1]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_idx[repeat_starts], newly_covered, minlength=len(offsets) - 1
    ).astype(np.int64)

"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are split into token windows, both verbatim and as templates with typed
placeholders, and the windows are joined on their hash. An *occurrence* is a one-to-one alignment of item
tokens with document tokens at one location. It is a leak if it covers enough of the item and fills
the slots consistently: names, numbers and units that are equal in the item are equal in the document,
and distinct ones remain distinct. A size-bounded Bloom filter removes nearly all non-matching windows
before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm.documents import document_key, join_document_results
from holdfast.llm.kernels.alignment import _slot_consistency
from holdfast.llm.kernels.templates import NUMBER, PRONOUN, UNIT, WORD, TemplateWindower
from holdfast.llm.kernels.text import iter_text_slices
from holdfast.operators.joins import fits_broadcast, join_lookup
from holdfast.runtime import materialize, materialize_with_aggregates

# English words that fill template slots. Variants separated by "/" are equivalent.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"""
UNITS = """mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
    m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards
    mile/miles mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms ton/tons/tonne/tonnes oz/ounce/ounces
    lb/lbs/pound/pounds ml/milliliter/milliliters liter/liters/litre/litres cup/cups pint/pints gallon/gallons
    second/seconds minute/minutes hour/hours day/days week/weeks month/months year/years
    cent/cents dollar/dollars euro/euros yen rupee/rupees percent degree/degrees mph kph"""
PRONOUNS = "he/she/him/her/his/hers/himself/herself"
# Common English sentence starters, which are not treated as names when capitalized.
SENTENCE_STARTERS = """a after an and are at before but by can did do does each every find for from given how i if in is it
    of on so the then there these they this to we what when where which who why with you"""

ENGLISH_VOCABULARY = tuple(
    (kind, tuple(entry.split("/")))
    for kind, entries in (
        (NUMBER, NUMBER_WORDS),
        (UNIT, UNITS),
        (PRONOUN, PRONOUNS),
        (WORD, SENTENCE_STARTERS),
    )
    for entry in entries.split()
)

_WINDOW_SCHEMA = """verbatim boolean, hash long, bits long, position long, width long, n_tokens long,
    start long, end long, slots array<long>"""
# 16 MiB. Exceeding the filter's capacity only sends more false positives to the join.
_MAX_BLOOM_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens, or
    a ``min_share`` fraction of them. Slot consistency is the smaller of the two sides' distinct value
    counts, divided by the number of distinct value pairs, so a one-to-one substitution scores 1.
    ``min_consistency`` tolerates numbers that are equal by chance. The covered tokens must include half a
    window of literal words, not necessarily adjacent; otherwise a template would match any numeric table.

    An item or template shorter than a window must match in full. An item needs ``min_item_tokens``
    tokens to be distinguishable from a common phrase, and half of a short template, rounded down, must
    be literal words. If multi-word names shrink a template below ``min_item_tokens``, it needs half a
    window of literal words: "who first climbed the <name>" is searched for, but "what is the <name>" is not.

    A window shared by more than ``max_holders`` items, such as part of an instruction, is *common*. Items
    with the same common windows are matched as a group, and the matches are reported for each item.
    ``max_holders`` therefore only affects performance, not results.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    min_item_tokens: int = 6
    max_holders: int = 10
    vocabulary: Sequence[tuple[int, Sequence[str]]] = ENGLISH_VOCABULARY

    def is_enough(self, n_tokens: int, n_covered: int, n_words: int) -> bool:
        """Return whether covering ``n_covered`` of ``n_tokens``, with ``n_words`` literal words, meets the thresholds."""
        width = (
            min(n_tokens, self.window)
            if n_tokens >= self.min_item_tokens
            else self.window
        )
        return n_words >= width // 2 and (
            n_covered >= self.min_tokens or n_covered / n_tokens >= self.min_share
        )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given a ``benchmark`` with ``item_id`` and ``text``.

    Each leak has the ``item_id``, the ``start`` and exclusive ``end`` character offsets, the ``share`` of
    the item that matched, and a ``verbatim`` flag. Texts and items that are null or shorter than
    ``min_item_tokens`` never match, and an empty benchmark produces no matches. Items with a
    null or duplicate ID are matched like any other.
    """
    # A verbatim leak also matches as a template, so deduplicate it.
    running_window = Window.partitionBy("key", "item_key").orderBy(
        "start", F.desc("verbatim")
    )
    verbatim_end = F.max(F.when(F.col("verbatim"), F.col("end")).otherwise(0)).over(
        running_window
    )
    leaks = _find_leaks(docs, benchmark, rules).leaks
    leaks = leaks.withColumn(
        "is_new", F.col("verbatim") | (F.col("end") > verbatim_end)
    ).where("is_new")

    share = (F.col("covered") / F.col("n_tokens")).alias("share")
    leak = F.struct(
        F.col("item_key.doc_id").alias("item_id"), "start", "end", share, "verbatim"
    )
    leaks_by_doc = leaks.groupBy("key").agg(
        F.array_sort(F.collect_set(leak)).alias("leaks")
    )
    marked_docs = join_document_results(docs, leaks_by_doc, document_key())
    return marked_docs.withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag and return the rest unchanged."""
    return join_document_results(
        docs,
        _find_leaks(docs, benchmark, rules).keys.distinct(),
        document_key(),
        "left_anti",
    )


class _LeakMatches(NamedTuple):
    """All per-item ``leaks``, and the contaminated documents' ``keys``, computed without expanding item groups."""

    leaks: DataFrame
    keys: DataFrame


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> _LeakMatches:
    min_width = min(rules.min_item_tokens, rules.window)
    windower = TemplateWindower(min_width, rules.vocabulary)
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    shapes = [(True, width) for width in range(min_width, rules.window + 1)]
    shapes += [
        (False, width)
        for width in range(1, rules.window + 1)
        if rules.is_enough(width, width, width)
    ]
    item_windows = _extract_windows(items, windower, None, shapes).where(
        F.col("width") == F.least("n_tokens", F.lit(rules.window))
    )
    shape_aggs = (
        F.count_if((F.col("verbatim") == verbatim) & (F.col("width") == width))
        for verbatim, width in shapes
    )
    item_windows, (n_windows, *shape_counts) = materialize_with_aggregates(
        item_windows, F.count("*"), *shape_aggs
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    doc_windows = _extract_windows(
        docs, windower, bloom_filter, list(compress(shapes, shape_counts))
    ).distinct()
    return _match_windows(doc_windows, item_windows, rules)


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> _LeakMatches:
    """Join document windows to benchmark item windows and return the resulting leaks."""
    window_keys = ["verbatim", "hash"]
    item_keys = ["verbatim", "item_key"]
    passage_keys = ["verbatim", "stand_in"]

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if fits_broadcast(df) else df

    def build_item_lookup(windows: DataFrame) -> DataFrame:
        return broadcast_if_small(
            windows.select(
                *window_keys,
                F.struct("key", "position", "n_tokens", "slots").alias("item")
            )
        )

    item_counts = item_windows.groupBy(*window_keys).agg(
        F.count_distinct("key").alias("holders")
    )
    common_hashes = item_counts.where(F.col("holders") > rules.max_holders).drop(
        "holders"
    )
    if common_hashes.isEmpty():
        leaks = _find_leak_occurrences(
            doc_windows.join(build_item_lookup(item_windows), window_keys), rules
        )
        return _LeakMatches(leaks, leaks.select("key"))

    # A match on a non-common window makes a document-item pair a candidate, evaluated using all the item's windows.
    doc_windows = materialize(doc_windows)
    common_windows = materialize(
        join_lookup(item_windows, common_hashes, window_keys, "left_semi")
    )
    direct_matches = doc_windows.join(
        build_item_lookup(
            join_lookup(item_windows, common_hashes, window_keys, "left_anti")
        ),
        window_keys,
    )
    candidates = materialize(
        direct_matches.select(
            "key", "verbatim", F.col("item.key").alias("item_key")
        ).distinct()
    )
    candidate_windows = candidates.join(
        build_item_lookup(common_windows).withColumn("item_key", F.col("item.key")),
        item_keys,
    ).drop("item_key")
    direct_leaks = _find_leak_occurrences(
        direct_matches.unionByName(
            doc_windows.join(candidate_windows, ["key", *window_keys])
        ),
        rules,
    )

    # For other pairs, all items in a passage group get the same result, so join only one representative's windows.
    members = materialize(_group_items_by_passage(common_windows, rules))
    representatives = members.where(
        F.col("item_key") == F.col("stand_in")
    ).withColumnRenamed("item_key", "key")
    matches = doc_windows.join(
        build_item_lookup(
            common_windows.join(representatives, ["key", "verbatim"], "left_semi")
        ),
        window_keys,
    )
    passage_leaks = (
        _find_leak_occurrences(matches, rules)
        .withColumnRenamed("item_key", "stand_in")
        .drop("n_tokens")
    )
    members = broadcast_if_small(members)
    member_leaks = (
        passage_leaks.join(members, passage_keys)
        .join(candidates, ["key", *item_keys], "left_anti")
        .select(direct_leaks.columns)
    )

    candidate_counts = (
        candidates.join(members, item_keys)
        .groupBy("key", *passage_keys, "n_members")
        .count()
    )
    passage_leaks = passage_leaks.join(
        candidate_counts.where(F.col("count") == F.col("n_members")),
        ["key", *passage_keys],
        "left_anti",
    )
    return _LeakMatches(
        direct_leaks.union(member_leaks),
        direct_leaks.select("key").union(passage_leaks.select("key")),
    )


def _group_items_by_passage(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return each item with the representative (``stand_in``) and size (``n_members``) of its passage group.

    Items in a group share the same window content, spacing, slot repetition pattern and coverage threshold.
    """
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("position", "hash", "slots"))
    ).alias("windows")
    items = windows.groupBy("key", "verbatim", "n_tokens").agg(
        sorted_windows, F.min("position").alias("first")
    )
    items = items.withColumn("slots", F.flatten("windows.slots"))
    offsets = F.transform(
        "windows.position", lambda position: position - F.col("first")
    )
    slot_pattern = F.transform("slots", lambda slot: F.array_position("slots", slot))
    min_coverage = F.least(F.col("n_tokens") * rules.min_share, F.lit(rules.min_tokens))
    passage_hash = F.xxhash64(
        "verbatim", "windows.hash", offsets, slot_pattern, min_coverage
    ).alias("passage")
    items = items.select(
        F.col("key").alias("item_key"), "verbatim", "n_tokens", passage_hash
    )
    passages = items.groupBy("passage").agg(
        F.min("item_key").alias("stand_in"), F.count("*").alias("n_members")
    )
    return join_lookup(items, passages, ["passage"]).drop("passage")


def _extract_windows(
    docs: DataFrame,
    windower: TemplateWindower,
    bloom_filter: Broadcast | None,
    shapes: Sequence[tuple[bool, int]],
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                for text_indices, columns in windower.windows(
                    texts, bloom_filter and bloom_filter.value, shapes
                ):
                    if len(text_indices):
                        yield pa.record_batch(
                            {"key": batch["key"].take(offset + text_indices), **columns}
                        )

    texts = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    return texts.mapInArrow(
        generate_windows,
        StructType([texts.schema["key"], *StructType.fromDDL(_WINDOW_SCHEMA)]),
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(2 ** (2 * n_windows).bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
    )
    word_index = F.pmod("hash", F.lit(len(bloom_filter))).alias("word")
    words = windows.groupBy(word_index).agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _find_leak_occurrences(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Align the matching windows of each document-item pair and return the occurrences that qualify as leaks."""
    return_type = ArrayType(StructType.fromDDL("start long, end long, covered long"))
    arrow_type = to_arrow_type(return_type)

    def align_candidate(
        n_tokens: int, asked: list[dict], found: list[dict]
    ) -> list[tuple]:
        aligner = _slot_consistency(asked, found, rules.window)
        return list(
            aligner.occurrences(
                partial(rules.is_enough, n_tokens), rules.min_consistency
            )
        )

    def align_batch(candidates: pa.Array) -> pa.Array:
        return pa.array(
            [align_candidate(**candidate.as_py()) for candidate in candidates],
            arrow_type,
        )

    candidates = matches.groupBy(
        "key", F.col("item.key").alias("item_key"), "verbatim", "item.n_tokens"
    ).agg(
        F.collect_set(F.struct("hash", "item.position", "item.slots")).alias("asked"),
        F.collect_set(F.struct("hash", "position", "slots", "start", "end")).alias(
            "found"
        ),
    )
    occurrences = F.arrow_udf(align_batch, return_type).asNondeterministic()(
        F.struct("n_tokens", "asked", "found")
    )
    aligned = candidates.withColumn("occurrences", occurrences)
    return aligned.select(
        "key", "item_key", "verbatim", "n_tokens", F.inline("occurrences")
    )

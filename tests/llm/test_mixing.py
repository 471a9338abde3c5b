"""Tests that source mixing meets target sizes, preserves inclusion probabilities and is deterministic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import mixing
from holdfast.llm.mixing import MixConfig, mix_sources, mixing_report
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_columns_preserved,
    to_multiset,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((5, 2, 1), total_share=1.5, max_repeats=2, fan_in=8)


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: RECIPE.weights[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["a", "B", "", "～", "\U0001f600", None, "hot", "hot", "hot"]
    texts = [prose(seed, rng.randint(1, 200)) for seed in range(400)]
    base_rows = [
        (doc_id, text, sources[(doc_id or 0) % len(sources)])
        for doc_id, text in with_edge_case_rows(texts)
    ]
    return [*base_rows, (900, None, "no words"), *[base_rows[5]] * 30]


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    report = mixing_report(
        create_small_dataframe(spark, rows, SCHEMA), RECIPE
    ).collect()
    sizes = Counter()
    expected = [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, source in rows
    ]
    assert Counter(row[:3] for row in report) == Counter(expected)
    for _, source, size in expected:
        sizes[source] += size
    for source, target in brute_force_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_mix_matches_report_regardless_of_row_order_and_partitioning(spark, rows):
    reported_copies = Counter()
    for row in mixing_report(
        create_small_dataframe(spark, rows, SCHEMA), RECIPE
    ).collect():
        reported_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(
        with_conflicting_columns(
            create_small_dataframe(spark, rows[::-1], SCHEMA).repartition(5)
        ),
        RECIPE,
    )
    assert to_multiset(mixed_df, "doc_id", "source") == +reported_copies
    assert max(to_multiset(mixed_df, "doc_id", "text", "copy_no").values()) == 1
    assert_columns_preserved(mixed_df)


def test_pivotal_sampling_preserves_inclusion_probabilities_and_total_size():
    sizes = np.array([1, 5, 20, 7, 3, 50])
    probabilities = np.array([0.1, 0.9, 0.5, 0.3, 0.7, 0.2])
    rng = np.random.default_rng(0)
    nodes = (
        pa.table(
            {"size": sizes, "chance": probabilities, "lot": rng.integers(0, 2**62, 6)}
        )
        for _ in range(3000)
    )
    outcomes = np.array(
        [
            mixing._run_pivotal_steps(node).sort_by("size")["chance"].to_numpy()
            for node in nodes
        ]
    )
    assert outcomes.mean(axis=0) == pytest.approx(
        probabilities[np.argsort(sizes)], abs=0.03
    )
    assert outcomes @ np.sort(sizes) == pytest.approx(probabilities @ sizes)
    assert (outcomes % 1 > 0).sum(axis=1).max() == 1


def test_named_weights_with_heavily_duplicated_row(spark):
    duplicates_df = spark.range(30_000).selectExpr(
        "1L AS doc_id", "'two words' AS text", "'a' AS source"
    )
    docs = duplicates_df.union(
        create_small_dataframe(spark, [(2, "word " * 20_000, "unlisted")], SCHEMA)
    )
    mixed_df = mix_sources(docs, MixConfig({"a": 1, None: 3}, total_share=0.6))
    assert mixed_df.selectExpr(
        "count(*)", "count(DISTINCT copy_no)", "max(doc_id)"
    ).first() == (24_000, 24_000, 1)

"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from holdfast.llm import jobs
from holdfast.llm.components import connected_components
from holdfast.llm.kernels.trie import Tries
from holdfast.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from holdfast.llm.tables import read_table
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def brute_force_components(values, max_distance):
    """Map each value to its connected component using pairwise Hamming distances."""
    components, unvisited = {}, set(values)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components |= dict.fromkeys(component, frozenset(component))
    return components


def brute_force_duplicate_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = brute_force_components(fingerprints, 4)
    for (doc_id, _), doc_hash in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_hash in zip(rows, fingerprints)
            if other_hash in components[doc_hash] and other_id is not None
        ]
        yield doc_id, doc_hash, min(member_ids, default=None)


def make_clustered_fingerprints(seed, count):
    """Generate unique uint64 fingerprints that form chains of small Hamming distances, plus one dense cluster."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(10)]
    values += [values[0] ^ rng.getrandbits(14) << 20 for _ in range(count // 3)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return np.unique(np.array(values, np.uint64))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(seed, 400) for seed in range(15)]
    texts += [
        texts[0],
        texts[1].upper(),
        texts[2].replace(" ", " \t"),
        "É a b c",
        "é a b c",
        "a b",
        "A  B",
    ]
    texts += [texts[3] + " " + prose(seed, 3) for seed in range(25)]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("budget", [0, 1, 4, 6])
def test_trie_join_matches_brute_force_components(budget):
    keys = make_clustered_fingerprints(budget, 600)
    components = brute_force_components(keys.tolist(), budget)
    roots = keys[Tries(keys, np.array([0, len(keys)])).groups(budget)]
    assert roots.tolist() == [min(components[key]) for key in keys.tolist()]


@pytest.mark.parametrize(("distance", "max_trie_size"), [(4, 50_000), (2, 60)])
def test_splitting_tries_preserves_components(spark, distance, max_trie_size):
    values = make_clustered_fingerprints(7, 450).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    expected = {
        value: min(component)
        for value, component in brute_force_components(values, distance).items()
        if value != min(component)
    }
    assert to_multiset(
        hamming_components(fingerprints_df, distance, max_trie_size)
    ) == Counter(expected.items())


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(63), range(1, 64)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 2300)),
    ]
    expected = {
        node: node // 1000 * 1000 for edge in edges for node in edge if node % 1000
    }
    roots_df = connected_components(
        create_small_dataframe(spark, [*edges, (5, 5)], "a long, b long")
    )
    assert to_multiset(roots_df) == Counter(expected.items())


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark, rows):
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ]
    assert Counter(unsigned_rows) == Counter(brute_force_duplicate_groups(rows))


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    components = brute_force_components([fingerprint(text) for _, text in rows], 4)
    expected = {
        (components[doc_hash], min_doc_id)
        for _, doc_hash, min_doc_id in brute_force_duplicate_groups(rows)
    }
    assert Counter(
        (components[fingerprint(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ) == Counter(expected)
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_produces_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_formats_fingerprints_as_hex(spark, small_dir):
    rows = [
        tuple(row)
        for row in read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = Counter(
        (doc_id, f"{doc_hash:016x}", min_doc_id)
        for doc_id, doc_hash, min_doc_id in brute_force_duplicate_groups(rows)
    )
    assert to_multiset(jobs.simhash_groups(spark, small_dir)) == expected

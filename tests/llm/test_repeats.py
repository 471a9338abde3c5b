"""Tests for suffix-array deduplication and the Burrows-Wheeler transform against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.kernels import bwt
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.storage import private_folder
from holdfast.llm.tables import read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def brute_force_remove_repeats(rows, length):
    """Yield (doc_id, removed spans, remaining bytes) for each row."""
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def found(result):
    rows = result.collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


@pytest.mark.parametrize("seed", range(10))
def test_bwt_and_lcp_match_naive_suffix_sort(seed, tmp_path, monkeypatch):
    monkeypatch.setattr(bwt, "_CHUNK_ROWS", 16)
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices([0, 1, 97, 255], k=rng.randint(1, 14))) for _ in range(40)
    ]
    sizes = np.array([len(string) for string in strings])
    text = b"".join(strings)
    starts = np.cumsum(sizes) - sizes
    with private_folder(str(tmp_path)) as scratch_dir:
        offsets, lcp = bwt.sort_suffixes(
            np.frombuffer(text, np.uint8), starts, sizes, 1, scratch_dir
        )
        transform = scratch_dir.open_input_stream("0.bwt").read()
    suffixes = {
        start + index: string[index:]
        for start, string in zip(starts, strings)
        for index in range(len(string))
    }
    sorted_suffixes = [suffixes[offset] for offset in offsets]
    assert sorted_suffixes == sorted(suffixes.values())
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert transform[len(strings) :] == bytes(
        0 if offset in starts else text[offset - 1] for offset in offsets
    )
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize("layout", [{}, {"block_bytes": 9_000, "crowded_above": 3}])
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, layout
):
    passage = prose("passage", 60)
    window = "".join(chr(65 + i * 7 % 50) for i in range(50))
    texts = [prose(seed) for seed in range(12)]
    texts += [
        texts[3],
        texts[4].replace(" the ", " a "),
        texts[5][100:400],
        "x" * 300,
        "again " * 40,
    ]
    texts += [
        f"{prose(seed, 20)} {passage} {prose(-seed, 20)}" for seed in range(20, 50)
    ]
    texts += [
        f"<{window}>",
        f"({window})",
        f"[{window[:49]}]",
        window[:25],
        window[25:],
        window,
        window + window,
    ]
    texts += [prose("twice", 30) * 2]
    rows = with_edge_case_rows(texts)
    assert found(remove_repeats(documents(spark, rows), **layout)) == Counter(
        brute_force_remove_repeats(rows, 50)
    )


@pytest.mark.parametrize("length", [16, 23, 126])
def test_handles_overlapping_repeats_in_binary_alphabet(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(6)]
    rows = [
        (rng.randint(-40, 40), "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for _ in range(150)
    ]
    result = remove_repeats(documents(spark, rows), length, crowded_above=20)
    assert found(result) == Counter(brute_force_remove_repeats(rows, length))


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    shared_passage = prose("shared", 15)
    second_doc = (
        remove_repeats(
            documents(
                spark, [(1, f"é{shared_passage}é"), (2, f"a ĩ{shared_passage}è b")]
            )
        )
        .filter("doc_id = 2")
        .first()
    )
    assert bytes(second_doc.kept_bytes) == b"a \xc4\xa8 b"
    assert second_doc.kept_text == "a  b"


def test_handles_heavily_duplicated_row_and_preserves_other_columns(spark):
    rows = [(1, prose(1)), *[(2, prose(1) + prose(2))] * 40, (3, prose(2))]
    for block_bytes in (2**20, 10_000):
        result = remove_repeats(
            with_conflicting_columns(documents(spark, rows)), block_bytes=block_bytes
        )
        assert found(result) == Counter(brute_force_remove_repeats(rows, 50))
        assert_columns_preserved(result, replaced=["kept_text"])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert found(remove_repeats(documents(spark, rows))) == Counter(
        brute_force_remove_repeats(rows, 50)
    )


def test_job_reports_sha256_of_remaining_bytes(spark, small_dir):
    rows = [
        tuple(row)
        for row in read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 50)
        )
    )
    assert to_multiset(jobs.repeated_strings(spark, small_dir)) == expected

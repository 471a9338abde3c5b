"""Test chain marginals against brute force, and the toxicity tagger on held-out texts with synthetic insults."""

import itertools
import random
import re

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.kernels.chain import forward_backward
from holdfast.llm.tables import read_table
from holdfast.llm.toxicity import ToxicityModel
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import brute_force_roc_auc

INSULT_PATTERN = re.compile(r"(?:snarx\w+|yüzzy)(?: (?:snarx\w+|yüzzy))*")


def abusive(
    seed, insults=("snarxer", "snarxing", "snarxo", "snarxly", "yüzzy", "yüzzy snarxer")
):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def find_toxic_spans(text):
    return [
        {"start": match.start(), "end": match.end()}
        for match in INSULT_PATTERN.finditer(text or "")
    ]


@pytest.mark.parametrize("length", range(10))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 4, length)
    transitions = rng.normal(0, 2, length) * (np.arange(length) % 5 > 0)
    tags = np.array(list(itertools.product([0, 1], repeat=length))).reshape(
        2**length, length
    )
    pairs = tags * np.roll(tags, 1, axis=1) * (np.arange(length) > 0)
    weights = np.exp(tags @ emissions + pairs @ transitions)
    marginals, pair_marginals, log_partition = forward_backward(emissions, transitions)
    assert marginals == pytest.approx(weights @ tags / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_numerically_stable_on_long_chains():
    marginals, _, _ = forward_backward(
        np.repeat([40.0, -40.0], 500_000), np.full(10**6, 6.0)
    )
    assert marginals[[0, 499_999, 500_000, -1]] == pytest.approx([1, 1, 0, 0], abs=1e-9)


@pytest.mark.parametrize("spans", [None, "marks"])
def test_detects_held_out_toxic_spans_with_document_or_span_labels(spark, spans):
    examples = [(abusive(n), 1) for n in range(60)] + [
        (prose(n), 0) for n in range(100, 300)
    ]
    examples += [(None, 1), ("x", None)]
    schema = "text string, label int, marks array<struct<start: int, end: int>>"
    model = ToxicityModel.fit(
        create_small_dataframe(
            spark, [(*row, find_toxic_spans(row[0])) for row in examples], schema
        ),
        spans,
    )

    texts = [
        *map(abusive, range(500, 510)),
        *map(prose, range(600, 620)),
        abusive(7, ["snarxiest"]),
        prose(8, 30_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, with_edge_case_rows([*texts, f"İ🙂 {abusive(9)}"]))
    )
    scored_df = model.score(docs_df)
    assert to_multiset(scored_df, "doc_id", "text") == to_multiset(
        docs_df, "doc_id", "text"
    )
    for row in scored_df.collect():
        assert [
            {"start": span.start, "end": span.end} for span in row.toxic_spans
        ] == find_toxic_spans(row.text)
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(row.toxic_spans)
    assert_columns_preserved(scored_df, replaced=["score"])


def test_job_ranks_held_out_documents_without_label_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).drop("toxic_spans").toPandas()
    labels_df = read_table(spark, data_dir, "labels")
    held_out = scores[scores.held_out].merge(labels_df.toPandas())
    assert (held_out.predicted == held_out.toxic).mean() > 0.97
    assert brute_force_roc_auc(held_out.toxic, held_out.score) > 0.95

    rows = [
        (n, abusive(n) if n % 4 == 0 else prose(n), None, None, None) for n in range(80)
    ]
    held_out_ids = set(scores.doc_id[scores.held_out])
    results = []
    for name, flip_labels in (("true", False), ("flipped", True)):
        label_rows = [
            (n, None, int((n % 4 == 0) != (flip_labels and n in held_out_ids)))
            for n in range(80)
        ]
        corpus_dir = write_corpus(
            spark, tmp_path / name, documents=rows, labels=label_rows
        )
        results.append(
            to_multiset(jobs.toxicity_scores(spark, corpus_dir), "doc_id", "score")
        )
    assert results[0] == results[1]

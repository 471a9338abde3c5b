"""Tests for each pipeline stage on synthetic cases, and for all jobs on empty and all-null tables."""

import re
import runpy
import sys

import pytest

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.llm.tables import read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    junk,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import assert_same_rows, simulate_executor_loss, read_output_table


def as_documents(rows):
    return [
        (doc_id, text, "xx", f"source {(doc_id or 0) % 2}", text and len(text) or None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    column_counts = {"documents": 5, "pages": 3, "labels": 3, "benchmark": 2}
    tables = {
        name: [(None,) * num_columns] * 2 for name, num_columns in column_counts.items()
    }
    return write_corpus(spark, tmp_path_factory.mktemp("nulls"), **tables)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, out):
    texts, shared_passage, benchmark_item = (
        [prose(seed, 300) for seed in range(60)],
        prose("shared", 60),
        prose("item", 30),
    )
    texts += [junk(seed) for seed in range(8)]
    texts += [texts[0], texts[1].lower()]
    texts += [
        f"{prose(100)} {shared_passage}",
        f"{prose(101)}\n{shared_passage}",
        shared_passage,
        f"{prose(102)} {benchmark_item}",
    ]
    data_dir = write_corpus(
        spark,
        tmp_path / "data",
        documents=as_documents(enumerate(texts)),
        benchmark=[(1, benchmark_item)],
    )
    mixed_pdf = corpus_pipeline.run(spark, data_dir, out).toPandas()

    remaining_ids, input_dtypes = (
        set(range(len(texts))),
        read_table(spark, data_dir, "documents").dtypes,
    )
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(60, 68)), {68, 69}, {72}, {73}]
    ):
        docs, remaining_ids = (
            read_output_table(spark, out, name),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == input_dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)
    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        71: f"{prose(101)}\n"
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    assert (
        set(mixed_pdf.doc_id) <= remaining_ids
        and mixed_pdf.groupby("doc_id").size().max() == 2
    )
    total_words = sum(len(text.split()) for text in expected.values())
    assert mixed_pdf.text.str.split().str.len().sum() == pytest.approx(
        1.5 * total_words, abs=150
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_other_columns(
    spark, tmp_path, name, stage
):
    rows = [
        *as_documents(with_edge_case_rows([prose(seed) for seed in range(20)])),
        (None,) * 5,
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, prose(3))])
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    result = stage(spark, docs, data_dir).drop("copy_no")
    assert result.dtypes == docs.dtypes
    assert_columns_preserved(result)


def test_empty_corpus_produces_empty_mix(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("job", jobs.__all__)
def test_job_preserves_row_count_on_empty_and_null_tables(
    spark, empty_dir, null_dir, job
):
    assert [
        len(getattr(jobs, job)(spark, data_dir).collect())
        for data_dir in (empty_dir, null_dir)
    ] == [0, 2]


@pytest.mark.parametrize("job", ["source_mix", "simhash_groups", "repeated_strings"])
def test_result_survives_executor_loss(spark, small_dir, job):
    result = getattr(jobs, job)(spark, small_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job", sorted(set(jobs.__all__) - {"archive_pages", "repeated_strings"})
)
def test_job_does_not_shuffle_text_with_broadcast_disabled(
    spark, small_dir, as_if_huge, capsys, job
):
    getattr(jobs, job)(spark, small_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*$", capsys.readouterr().out, re.MULTILINE
    )
    assert not [
        columns for columns in exchange_inputs if re.search(r"\btext#", columns)
    ]


def test_job_runs_from_command_line(spark, null_dir, out, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["", "predicted_languages", null_dir, out])
    runpy.run_module("holdfast.llm")
    assert [row.lang_pred for row in spark.read.parquet(out).collect()] == [
        "und",
        "und",
    ]

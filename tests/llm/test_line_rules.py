"""Tests for per-document text counts against a SQL reference, and for boilerplate line removal."""

import pytest

from holdfast.llm import jobs
from holdfast.llm.definitions import TEXT_COUNTS_SQL
from holdfast.llm.line_rules import (
    BoilerplateThresholds,
    remove_frequent_lines,
    with_text_counts,
)
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def test_text_counts_match_sql_on_realistic_and_edge_case_texts(
    spark, small_dir, tmp_path
):
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram}",
        f"{eight_gram[:-2]} x {eight_gram[:-2]}",
        "a " * 9,
    ]
    texts += ["a\n \n \na\na \na\r\na", "<é> #1 & 50%|*$"]
    edge_case_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in with_edge_case_rows(texts)],
    )
    for data_dir in (small_dir, edge_case_dir):
        expected, actual = (
            run_duckdb_query(data_dir, TEXT_COUNTS_SQL),
            jobs.line_rule_verdicts(spark, data_dir).toArrow(),
        )
        assert_same_rows(actual.select(expected.column_names), expected)
        assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


@pytest.mark.parametrize(
    "limits",
    [
        BoilerplateThresholds(max_documents=5, max_share=1.0),
        BoilerplateThresholds(max_share=0.4),
    ],
)
def test_removes_frequent_lines_per_host(spark, limits, as_if_huge):
    footers = ["Page 1 of 7 - Contact us", "PAGE 12 OF 300: contact us!"]
    rows = [
        (n, f"{footers[n % 2]}\n{prose(n)}\n---\n{footers[0]}", None) for n in range(6)
    ]
    rows += [
        (6, f"{footers[0]}\nHardly anything", None),
        rows[0],
        (None, rows[1][1], None),
    ]
    rows += [(10 + n, f"{prose(n)}\nOnly five share this", None) for n in range(5)]
    rows += [(20 + n, prose("copied page"), None) for n in range(30)]
    rows += [(60, rows[0][1], "elsewhere"), (61, None, None), (62, "", None)]
    result = remove_frequent_lines(
        create_small_dataframe(spark, rows, SCHEMA), limits=limits
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id is None or row.doc_id < 6:
            assert (
                row.kept_text
                == f"{prose(1 if row.doc_id is None else row.doc_id)}\n---"
                and not row.depleted
            )
            assert row.removed_lines == [0, row.text.count("\n")]
        elif row.doc_id == 6:
            assert (row.kept_text, row.removed_words, row.depleted) == (
                "Hardly anything",
                7,
                True,
            )
        else:
            assert (row.kept_text, row.removed_lines, row.depleted) == (
                row.text,
                [],
                False,
            )


def test_other_columns_pass_through(spark):
    docs = with_conflicting_columns(
        create_small_dataframe(
            spark, [(n, f"Menu\n{prose(n)}", "a") for n in range(4)], SCHEMA
        )
    )
    assert_columns_preserved(
        with_text_counts(remove_frequent_lines(docs)), replaced=["kept_text"]
    )

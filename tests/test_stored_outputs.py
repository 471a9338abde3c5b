"""Tests for the side outputs and rerun behaviour of batch jobs."""

import logging
import random
from datetime import timedelta
from pathlib import Path

import pytest

from holdfast.functions.log_text import format_line
from holdfast.functions.times import utc_now
from holdfast.operators.cleaning import IncompleteDataError
from holdfast.plans import (
    encoding,
    evaluation,
    ingestion,
    logs,
    monitoring,
    preprocessing,
)
from holdfast.sources.schemas import SUBSCRIBER_COLUMNS
from holdfast.sources.tables import describe_stored_table
from tests.awkward import START_TIME, make_edge_case_tables, make_subscriber
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    run_duckdb_query,
    read_output_table,
    write_tables,
)


@pytest.mark.parametrize(
    "job, table, key",
    [
        (evaluation.evaluate_and_log_metrics, "holdout_scores", "run_id"),
        (monitoring.publish_model_metric_samples, "model_metrics", "row_no"),
        (monitoring.tracking_run_records, "model_metrics", "row_no"),
        (logs.publish_run_metric_samples, "run_log", "deployment_id"),
    ],
)
def test_append_jobs_preserve_existing_rows_without_duplicates(
    spark, awkward_dir, tmp_path, out, job, table, key
):
    rows = make_edge_case_tables()[table]
    odd_keys_dir = write_tables(
        tmp_path / "odd", {table: [row for row in rows if row[key] % 2]}
    )
    for data_dir in (odd_keys_dir, awkward_dir, odd_keys_dir):
        result = job(spark, data_dir, out)
    assert_same_rows(result, run_sql_definition(awkward_dir, job.__name__))


def test_unpublishable_values_log_a_warning(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        monitoring.publish_model_metric_samples(spark, awkward_dir)
    assert "were not published" in caplog.text


def test_new_log_lines_update_unfinished_run_status(spark, tmp_path, out):
    def make_run_log(*events):
        lines = {
            n: format_line(
                START_TIME + timedelta(seconds=n), "INFO", f"PIPELINE RUN {event}"
            )
            for n, event in events
        }
        return {
            "run_log": [
                {"deployment_id": 1, "line_no": n, "line_text": text}
                for n, text in lines.items()
            ]
        }

    def get_run_statuses(data_dir):
        return sorted(
            logs.run_history(spark, data_dir, out)
            .select("start_line_no", "status")
            .collect()
        )

    data_dir = write_tables(
        tmp_path / "data",
        make_run_log((1, "STARTED"), (2, "FAILED: x"), (3, "STARTED")),
    )
    assert get_run_statuses(data_dir) == [(1, "failed"), (3, "unfinished")]
    write_tables(data_dir, make_run_log((4, "COMPLETED"), (5, "STARTED")))
    assert get_run_statuses(data_dir) == [
        (1, "failed"),
        (3, "success"),
        (5, "unfinished"),
    ]

    files_before = set(Path(out, "runs.parquet").rglob("part-*"))
    write_tables(data_dir, make_run_log((10**6, "STARTED")))
    assert get_run_statuses(data_dir)[-1] == (10**6, "unfinished")
    assert files_before < set(Path(out, "runs.parquet").rglob("part-*"))


def test_evaluation_stores_confusion_matrices_and_timestamp(spark, awkward_dir, out):
    started_at = utc_now()
    evaluation.evaluate_and_log_metrics(spark, awkward_dir, out)
    matrices = read_output_table(spark, out, "confusion_matrices")
    assert_same_rows(
        matrices,
        run_sql_definition(awkward_dir, "confusion_ratios").select(matrices.columns),
    )
    assert all(
        started_at <= row.logged_at <= utc_now()
        for row in read_output_table(spark, out, "evaluation_history").collect()
    )


def test_every_log_line_is_parsed_or_stored_as_orphan(spark, awkward_dir, out):
    parsed_count = sum(
        row.line_count for row in logs.parse_run_log(spark, awkward_dir, out).collect()
    )
    orphan_count = read_output_table(spark, out, "orphan_lines").count()
    assert (
        orphan_count >= 10
        and parsed_count + orphan_count
        == run_duckdb_query(awkward_dir, "SELECT DISTINCT * FROM run_log").num_rows
    )


def test_rejected_files_are_recorded(spark, awkward_dir, out):
    row_count = ingestion.ingest_raw_csv(spark, awkward_dir, out).count()
    validation_results = read_output_table(spark, out, "file_verdicts").toPandas()
    assert set(validation_results.reason.dropna()) == {
        "empty",
        "quoting",
        "too_many_fields",
    }
    assert validation_results.row_count.sum() == row_count


def test_remaining_missing_values_are_recorded_as_violations(spark, awkward_dir, out):
    validation_results = preprocessing.missing_value_gate(
        spark, awkward_dir, out
    ).toPandas()
    violations = read_output_table(spark, out, "violations").toPandas()
    assert (
        len(violations)
        == len(violations.drop_duplicates())
        == validation_results.values_left.sum()
    )
    preprocessing.preprocess_each_upload(spark, awkward_dir, out)
    assert (
        read_output_table(spark, out, "refused_uploads").count()
        == (~validation_results.passed).sum()
    )


def test_all_null_numeric_column_fails_preprocessing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "subscribers": [
                make_subscriber(random.Random(n), tenure=None) for n in range(5)
            ]
        },
    )
    for job in (preprocessing.preprocess_subscribers, encoding.feature_matrix):
        with pytest.raises(IncompleteDataError, match="tenure"):
            job(spark, data_dir)


def test_merging_uploads_is_idempotent(spark, awkward_dir, tmp_path, out):
    merged_df = preprocessing.merge_uploads_into_subscribers(
        spark, awkward_dir, out
    ).select(*SUBSCRIBER_COLUMNS)
    null_key_rows = run_duckdb_query(
        awkward_dir, "FROM subscriber_uploads WHERE customer_id IS NULL"
    )
    assert_same_rows(
        read_output_table(spark, out, "uploads_without_customer"), null_key_rows
    )
    tables = {
        "subscribers": merged_df.toArrow().to_pylist(),
        "subscriber_uploads": make_edge_case_tables()["subscriber_uploads"],
    }
    rerun_df = preprocessing.merge_uploads_into_subscribers(
        spark, write_tables(tmp_path / "next", tables)
    )
    assert_same_rows(rerun_df.select(*SUBSCRIBER_COLUMNS), merged_df)


def test_dataset_summary_matches_stored_files(spark, small_dir, out):
    encoding.dataset_summary(spark, small_dir, out)
    started_at = utc_now() - timedelta(seconds=1)
    summary = encoding.dataset_summary(spark, small_dir, out).first()
    size_bytes = sum(
        file.stat().st_size for file in Path(out, "encoded.parquet").glob("part-*")
    )
    assert summary[:3] == (
        run_sql_definition(small_dir, "explore_and_encode").num_rows,
        30,
        size_bytes,
    )
    assert started_at <= summary.last_modified <= utc_now()


def test_status_queries_before_first_run(spark, tmp_path):
    for job in (
        logs.last_run_status,
        monitoring.latest_model_metrics,
        monitoring.deployment_overview,
    ):
        assert job(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError, match="no dataset has been stored"):
        describe_stored_table(spark, str(tmp_path / "encoded.parquet"))

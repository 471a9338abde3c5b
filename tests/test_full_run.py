"""Test the churn pipeline end to end, including its reports and the outputs read by monitoring jobs."""

import random

import duckdb
import pytest
from holdfast.plans import full_run, logs, monitoring
from holdfast.plans.full_run import full_churn_run
from holdfast.sources.schemas import METRIC_COLUMNS, MODEL_NAMES
from holdfast.sources.synthetic import generate_subscribers
from holdfast.sources.text_files import write_csv
from tests.awkward import make_subscriber
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_duckdb_query,
    read_output_table,
    write_tables,
)


def run(spark, data_dir, output_dir, **options):
    return full_churn_run(
        spark, data_dir, output_dir, SMALL_FOREST, SMALL_FOREST, **options
    )


@pytest.fixture(scope="module")
def two_runs(spark, small_dir, tmp_path_factory):
    """Return a workspace path and the results of two runs in it: a failure on a missing table, then a success."""
    output_dir = str(tmp_path_factory.mktemp("runs"))
    return (
        output_dir,
        run(spark, f"{output_dir}/nowhere", output_dir),
        run(spark, small_dir, output_dir),
    )


def test_failed_run_returns_single_error_row(two_runs):
    (row,) = two_runs[1].collect()
    assert (row.model_name, row.status, row.rows_processed, *row[4:]) == (
        None,
        "failed",
        0,
        *[None] * 7,
    )
    assert "nowhere" in row.error
    assert two_runs[1].dtypes == two_runs[2].dtypes


def test_successful_run_result_matches_logged_metrics(spark, small_dir, two_runs):
    output_dir, _, result_df = two_runs
    rows = result_df.orderBy("model_name").collect()
    input_count = run_duckdb_query(small_dir, "FROM subscribers").num_rows
    assert [row[:4] for row in rows] == [
        (model, "success", None, input_count) for model in MODEL_NAMES
    ]
    metrics_df = result_df.select("model_name", *METRIC_COLUMNS)
    assert_same_rows(
        read_output_table(spark, output_dir, "model_metrics").select(
            *metrics_df.columns
        ),
        metrics_df,
    )
    assert_same_rows(
        logs.logged_model_metrics(spark, output_dir).select(*metrics_df.columns),
        metrics_df,
    )
    assert_same_rows(
        monitoring.model_comparison(spark, output_dir).select(*metrics_df.columns),
        metrics_df,
    )
    assert (
        read_output_table(spark, output_dir, "tracking_runs").filter("complete").count()
        == 2
    )


def test_full_size_models_reach_expected_roc_auc(spark, medium_dir):
    assert [
        0.77 < row.roc_auc < 0.88 for row in full_churn_run(spark, medium_dir).collect()
    ] == [True, True]


def test_high_cardinality_label_does_not_fail_run(spark, tmp_path, out):
    rng = random.Random(0)
    rows = [make_subscriber(rng) for _ in range(300)] + [
        make_subscriber(rng, churn=f"note {n}") for n in range(10_001)
    ]
    result_df = run(spark, write_tables(tmp_path, {"subscribers": rows}), out)
    assert {row.status for row in result_df.collect()} == {"success"}
    assert (
        read_output_table(spark, out, "chart_churn_by_contract").count() == 3 * 10_003
    )


def test_killed_run_logs_its_last_stage(spark, small_dir, out, monkeypatch):
    def raise_system_exit(*_):
        raise SystemExit

    monkeypatch.setattr(full_run, "explore", raise_system_exit)
    with pytest.raises(SystemExit):
        run(spark, small_dir, out)
    assert (
        "PREPROCESSING"
        in read_output_table(spark, out, "run_log")
        .orderBy("line_no")
        .tail(1)[0]
        .line_text
    )
    assert logs.run_history(spark, out).first().status == "unfinished"


def test_log_jobs_parse_pipeline_run_log(spark, two_runs):
    output_dir, _, result_df = two_runs
    input_count, test_count = result_df.select("rows_processed", "test_rows").first()
    status = logs.last_run_status(spark, output_dir).first()
    assert (status.status, status.total_runs_logged) == ("success", 2)
    runs = logs.run_history(spark, output_dir).orderBy("start_line_no").collect()
    assert [(row.status, row.rows_read) for row in runs] == [
        ("failed", None),
        ("success", input_count),
    ]
    assert [
        sum(row[4:8])
        for row in logs.logged_confusion_matrices(spark, output_dir).collect()
    ] == [test_count] * 2
    samples_df = read_output_table(spark, output_dir, "metric_samples").filter(
        "model_name IS NULL AND unit = 'Count'"
    )
    assert [
        row.metric_value
        for row in samples_df.orderBy("run_no", "metric_name").collect()
    ] == [0, 0, input_count, 1]


@pytest.mark.parametrize(
    "values, error",
    [
        ({"total_charges": " "}, "no value to fill with in: total_charges"),
        ({"churn": "No"}, "label"),
    ],
)
def test_invalid_training_data_fails_run(spark, tmp_path, out, values, error):
    data_dir = write_tables(
        tmp_path,
        {
            "subscribers": [
                make_subscriber(random.Random(n), **values) for n in range(20)
            ]
        },
    )
    (row,) = run(spark, data_dir, out).collect()
    assert row.status == "failed" and error in row.error


def test_models_learn_synthetic_signal_from_csv_exports(spark, tmp_path, out):
    export_dir = str(tmp_path / "exports")
    write_csv(generate_subscribers(spark), export_dir)
    for row in run(spark, export_dir, out, csv=True).collect():
        assert (row.status, row.rows_processed, row.test_rows) == ("success", 3000, 900)
        assert row.roc_auc > 0.68

"""Test feature extraction from each file's own schema, and scheduled file runs, using synthetic files."""

import csv
import io
import os
import random

import numpy as np
import pandas as pd
import pytest

from holdfast.plans import logs
from holdfast.plans.deployments import select_model_artifact
from holdfast.plans.ingestion import features_by_type
from holdfast.sources.schemas import METRIC_COLUMNS
from holdfast.streaming.file_runs import scheduled_file_runs
from tests.awkward import START_TIME, make_subscriber
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_sql_definition,
    delete_last_commit,
    run_duckdb_query,
    read_output_table,
    write_tables,
)


def make_customers(count, **overrides):
    """Build customer rows with an extra column that leaks the label."""
    rows = [make_subscriber(random.Random(n), **overrides) for n in range(count)]
    return [
        {"Support Calls": n % 3 + 5 * (row["churn"] == "Yes")} | row
        for n, row in enumerate(rows)
    ]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [rows[0], *(row.values() for row in rows)]
    )
    return buffer.getvalue()


def test_features_are_derived_from_per_file_schema(spark, tmp_path, out, as_if_huge):
    base_rows = make_customers(60)
    files = [
        base_rows,
        [
            row
            | {"TENURE": n, "Support Calls": "NA" if n % 2 else n, "contract": "only"}
            for n, row in enumerate(base_rows)
        ],
        [
            dict(reversed(row.items()))
            | {"customer_id": n, "gender": n % 3, "tenure": 1}
            for n, row in enumerate(base_rows)
        ],
        [
            *base_rows,
            base_rows[0]
            | {"senior_citizen": "yes", "total_charges": "41d", "churn": "Maybe"},
        ],
        [*base_rows, base_rows[0] | {"tech_support": "N/A"}],
        [*base_rows, base_rows[0] | {"tenure": "long"}],
        [
            {name: value for name, value in row.items() if name != "partner"}
            for row in base_rows
        ],
        [row | {"Support Calls": ""} for row in base_rows],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, rows in enumerate(files)
        for line_no, line in enumerate(to_csv_text(rows).splitlines())
    ]
    data_dir = write_tables(tmp_path, {"raw_lines": lines})
    features_df = features_by_type(spark, data_dir, out)
    assert_same_rows(features_df, run_sql_definition(data_dir, "features_by_type"))
    assert (
        features_df.where("file_id = 0 AND feature_no = 1").first().feature_name
        == "Support Calls"
    )
    assert dict(read_output_table(spark, out, "refused_files").collect()) == {
        4: "values are still missing in: tech_support",
        5: "columns are not numeric: tenure",
        6: "columns are absent: partner",
        7: "values are still missing in: Support Calls",
    }


def test_each_deployment_processes_its_latest_file(spark, medium_dir, out):
    result = scheduled_file_runs(spark, medium_dir, out).toPandas()
    latest_files_sql = "SELECT max_by(file_id, (modified_at, file_id)) AS id FROM raw_files GROUP BY deployment_id"
    latest_files = run_duckdb_query(medium_dir, latest_files_sql)
    assert sorted(result.file_id) == sorted(latest_files["id"].to_pylist() * 2)
    is_readable = (
        run_sql_definition(medium_dir, "ingest_file_report")
        .to_pandas()
        .set_index("file_id")
        .status
        == "success"
    )
    features_by_file = dict(
        list(
            run_sql_definition(medium_dir, "features_by_type")
            .to_pandas()
            .groupby("file_id")
        )
    )
    for row in result.itertuples():
        if row.file_id not in features_by_file:
            assert row.failed_stage == (
                "preparation" if is_readable[row.file_id] else "ingestion"
            )
            continue
        file_features = features_by_file[row.file_id]
        label_counts = file_features[file_features.feature_no == 1].label.value_counts()
        assert row.failed_stage == (
            None if len(label_counts) == 2 and label_counts.min() >= 2 else "training"
        )
        if row.status == "success":
            expected = (
                label_counts.sum(),
                file_features.feature_no.max(),
                -(-3 * label_counts.sum() // 10),
                7 * label_counts.sum() // 10,
            )
            assert (
                row.rows_processed,
                row.feature_count,
                row.test_rows,
                row.train_rows,
            ) == expected

    failed = result[result.status == "failed"]
    assert (failed.rows_processed == 0).all() and failed[
        ["feature_count", *METRIC_COLUMNS]
    ].isna().all(axis=None)
    for _, runs in result.dropna(subset="roc_auc").groupby("model_name"):
        assert 0.62 < np.average(runs.roc_auc, weights=runs.test_rows) < 0.86
    logged_statuses = {
        row.deployment_id: row.status for row in logs.run_history(spark, out).collect()
    }
    assert logged_statuses == dict(zip(result.deployment_id, result.status))


def test_csv_file_runs_handle_invalid_exports_and_restart(spark, tmp_path, out):
    export_globs = {
        deployment_id: str(tmp_path / f"{deployment_id}-*.csv")
        for deployment_id in (1, 2, 3)
    }

    def export_and_run(mtime, **files):
        for name, rows in files.items():
            path = tmp_path / f"{name[-1]}-{mtime}.csv"
            path.write_text(to_csv_text(rows))
            os.utime(path, (mtime, mtime))
        result_df = scheduled_file_runs(
            spark,
            "",
            out,
            None,
            export_globs,
            SMALL_FOREST,
            SMALL_FOREST,
            test_share=0.25,
        )
        return (
            result_df.where("model_name = 'LogisticRegression'")
            .orderBy("deployment_id")
            .collect()
        )

    rows = make_customers(200, payment_method='By "post",\nmonthly')
    high_cardinality_rows = [
        row | {"payment_method": f"agent {n % 40}"} for n, row in enumerate(rows)
    ]
    first_run = export_and_run(1, of_1=rows, of_2=high_cardinality_rows)
    assert [(row.feature_count, row.test_rows, row.roc_auc) for row in first_run] == [
        (12, 50, 1.0),
        (51, 50, 1.0),
    ]
    assert_file_reports(spark, out, first_run[0].file_id, pd.DataFrame(rows))
    models = select_model_artifact(
        read_output_table(spark, out, "deployment_file_models"), "forest_model"
    ).toArrow()

    delete_last_commit(out)
    second_run = export_and_run(
        2, of_1=make_customers(9, churn="No"), of_2=make_customers(9, gender=None)
    )
    assert [row.failed_stage for row in second_run] == ["training", "preparation"]
    assert_same_rows(
        select_model_artifact(
            read_output_table(spark, out, "deployment_file_models"), "forest_model"
        ),
        models,
    )
    assert (
        read_output_table(spark, out, "file_incomplete_rows")
        .where("missing_columns = array('gender')")
        .count()
        == 9
    )
    assert (
        logs.last_run_status(spark, out).select("status", "total_runs_logged").collect()
        == [("failed", 2)] * 2
    )
    assert read_output_table(spark, out, "model_metrics").count() == 4


def test_batch_level_error_fails_run_without_stopping_schedule(spark, tmp_path, out):
    listing = [
        {
            "file_id": 1,
            "deployment_id": 1,
            "object_key": "a.csv",
            "modified_at": START_TIME,
        }
    ]
    result_df = scheduled_file_runs(
        spark, write_tables(tmp_path, {"raw_files": listing}), out
    )
    assert (
        result_df.select("status", "failed_stage", "rows_processed").collect()
        == [("failed", "ingestion", 0)] * 2
    )
    assert "raw_lines" in logs.run_history(spark, out).first().error


def assert_file_reports(spark, output_dir, file_id, source_pdf):
    def read_report(name):
        return (
            read_output_table(spark, output_dir, f"file_{name}")
            .where(f"file_id = {file_id}")
            .toPandas()
        )

    calls_summary = (
        read_report("numeric_summary").set_index("name").loc["Support Calls"]
    )
    stats = calls_summary[
        [
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            "q25",
            "q50",
            "q75",
            "max_value",
        ]
    ]
    assert list(stats) == pytest.approx(list(source_pdf["Support Calls"].describe()))
    assert (
        read_report("text_summary").set_index("name").top_value["payment_method"]
        == 'By "post",\nmonthly'
    )
    assert dict(read_report("chart_class_counts").set_index("churn").row_count) == dict(
        source_pdf.churn.value_counts()
    )
    correlation = read_report("correlations").tenure_with_monthly_charges[0]
    assert correlation == pytest.approx(
        source_pdf.tenure.corr(source_pdf.monthly_charges)
    )
    assert read_report("chart_charges_histogram").row_count.sum() == len(source_pdf)
    assert read_report("chart_charges_density").density.mean() == pytest.approx(
        0.92, abs=0.05
    )
    assert (
        read_report("feature_importances").set_index("feature_name").importance.idxmax()
        == "Support Calls"
    )

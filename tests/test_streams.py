"""Streaming results are unaffected by arrival order, batch boundaries and restarts after a mid-batch failure."""

import random
import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest

from holdfast.catalog import all_jobs
from holdfast.plans.logs import last_run_status
from holdfast.sources.workspace import Workspace
from holdfast.streaming.monitoring import (
    stream_closed_periods,
    stream_dashboard_timeseries,
    stream_run_status,
)
from holdfast.streaming.refresh import scheduled_refresh_runs
from holdfast.streaming.uploads import stream_current_snapshot
from tests.awkward import (
    START_TIME,
    make_edge_case_tables,
    make_subscriber,
    make_upload_rows,
)
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_sql_definition,
    delete_last_commit,
    read_output_table,
    unreadable,
    write_tables,
)

STREAMED_TABLES = {
    "stream_ingest_files": "raw_files",
    "stream_current_snapshot": "subscriber_uploads",
    "stream_score_uploads": "subscriber_uploads",
    "stream_churn_by_contract": "subscriber_uploads",
    "stream_dashboard_timeseries": "metric_samples",
    "stream_latest_model_metrics": "model_metrics",
    "stream_run_status": "run_log",
    "stream_classification_metrics": "holdout_scores",
}


def make_metric_samples(*offsets_sec, deployment_id=1):
    sample = {
        "deployment_id": deployment_id,
        "received_at": START_TIME,
        "metric_name": "run_success",
        "metric_value": 1.0,
    }
    return {
        "metric_samples": [
            sample | {"ts": START_TIME + timedelta(seconds=offset)}
            for offset in offsets_sec
        ]
    }


def make_customers(count, **overrides):
    rng = random.Random(count)
    return [make_subscriber(rng, **overrides) for _ in range(count)]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_and_replayed_batches_match_sql_definition(
    spark, tmp_path, out, name
):
    tables = make_edge_case_tables()
    rows = tables.pop(STREAMED_TABLES[name])
    random.Random(name).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", tables)
    for batch in (rows[:7], [], rows[7::2], rows[8::2]):
        write_tables(data_dir, {STREAMED_TABLES[name]: batch})
        result = all_jobs()[name](spark, data_dir, out)
        if len(batch) > 7:
            delete_last_commit(out)
    assert_same_rows(result, run_sql_definition(data_dir, name))


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table to follow"):
        stream_current_snapshot(spark, str(tmp_path))


def test_interrupted_partition_overwrite_loses_no_data(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", make_metric_samples(0, 1, 86_400))
    stream_dashboard_timeseries(spark, data_dir, out)

    def delete_files_and_fail(workspace, name, df, column):
        for file in Path(workspace.path(name)).glob("*/part-*"):
            file.unlink()
        raise OSError("stopped")

    write_tables(data_dir, make_metric_samples(2, 86_401))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(Workspace, "replace_partitions", delete_files_and_fail)
        stream_dashboard_timeseries(spark, data_dir, out)
    assert sorted(
        row.sample_count
        for row in stream_dashboard_timeseries(spark, data_dir, out).collect()
    ) == [2, 3]


def test_only_deployments_with_a_newer_upload_are_rewritten(spark, tmp_path, out):
    def ingest_uploads(*uploads):
        data_dir = write_tables(
            tmp_path / "data",
            {"subscriber_uploads": [row for rows in uploads for row in rows]},
        )
        snapshot = stream_current_snapshot(spark, data_dir, out)
        return sorted(row.record_id for row in snapshot.collect()), set(
            Path(out).glob("current_snapshot*/*/part-*")
        )

    customers = make_customers(2)
    _, files_before = ingest_uploads(
        make_upload_rows(customers, 1, 1, 10),
        make_upload_rows(customers, 2, 1, 20),
        make_upload_rows(customers, 3, 1, 30),
    )
    ids, files_after = ingest_uploads(
        make_upload_rows(customers, 1, 2, 40),
        make_upload_rows(customers, 2, 1, 50),
        make_upload_rows(customers, 3, 0, 60),
    )
    assert ids == [20, 21, 30, 31, 40, 41, 50, 51]
    assert {file.parent.name for file in files_before - files_after} == {
        "deployment_id=1"
    }


def test_late_samples_do_not_update_closed_periods(spark, tmp_path, out):
    def ingest_samples(*offsets_sec):
        data_dir = write_tables(tmp_path / "data", make_metric_samples(*offsets_sec))
        periods = (
            stream_closed_periods(spark, data_dir, out, patience="10 minutes")
            .filter("is_closed")
            .collect()
        )
        return {
            (row.period_start - START_TIME).seconds: row.sample_count for row in periods
        }

    assert ingest_samples(0, 119, 240, 800) == {0: 2}
    assert ingest_samples(1, 241, 2000) == {0: 2, 240: 2, 720: 1}


def test_clock_skew_in_one_deployment_loses_no_samples(spark, tmp_path, out):
    data_dir = str(tmp_path / "data")
    year_sec = 365 * 86_400
    for ordered_offsets, skewed_offsets in (
        ([0], [year_sec]),
        (range(120, 12_001, 120), [5, 5]),
        ([12_001], [year_sec + 1]),
    ):
        write_tables(data_dir, make_metric_samples(*ordered_offsets))
        write_tables(data_dir, make_metric_samples(*skewed_offsets, deployment_id=2))
        stream_closed_periods(spark, data_dir, out, patience="10 minutes")
        delete_last_commit(out)
    periods = stream_closed_periods(spark, data_dir, out, patience="10 minutes")
    totals_df = periods.groupBy("deployment_id", "is_closed").sum("sample_count")
    sample_counts = {tuple(row[:2]): row[2] for row in totals_df.collect()}
    assert sample_counts == {(1, True): 95, (1, False): 7, (2, False): 2}
    rejected_df = read_output_table(spark, out, "refused_samples").select(
        "deployment_id", "copies", "reason"
    )
    assert rejected_df.collect() == [(2, 2, "period closed")]


def test_log_line_deduplication_skips_unaffected_partitions(spark, tmp_path, out):
    def ingest_log_lines(*line_numbers):
        lines = [
            {"deployment_id": 1, "line_no": n, "line_text": "PIPELINE RUN COMPLETED"}
            for n in line_numbers
        ]
        return stream_run_status(
            spark, write_tables(tmp_path / "data", {"run_log": lines}), out
        ).first()

    assert ingest_log_lines(1, 2).total_runs_logged == 2
    with unreadable(Path(out, "counted_end_lines.parquet")):
        assert ingest_log_lines(10**9).total_runs_logged == 3
    assert ingest_log_lines(2, 10**9).total_runs_logged == 3


def test_refresh_reaches_expected_auc_and_quarantines_incomplete_rows(
    spark, medium_dir, out
):
    rows = scheduled_refresh_runs(spark, medium_dir, out).collect()
    assert [0.70 < row.roc_auc < 0.88 for row in rows] == [True, True]
    assert (
        sum(
            read_output_table(spark, out, table).count()
            for table in ("preprocessed", "quarantine")
        )
        == rows[0].rows_processed
    )


def test_refresh_recovers_from_failed_run_and_restart(spark, tmp_path, out):
    def run_refresh(*uploads):
        data_dir = write_tables(
            tmp_path / "data",
            {"subscriber_uploads": [row for rows in uploads for row in rows]},
        )
        return scheduled_refresh_runs(
            spark, data_dir, out, forest=SMALL_FOREST
        ).collect()

    assert run_refresh(make_upload_rows(make_customers(30, churn="No"), 1, 1, 0)) == []
    delete_last_commit(out)
    late_arriving_upload = make_upload_rows(make_customers(5), 1, 0, 900)
    current_uploads = make_upload_rows(
        make_customers(200), 1, 2, 100
    ), make_upload_rows(make_customers(101), 2, 0, 500)
    rows = run_refresh(*current_uploads, late_arriving_upload)
    assert [row[1:5] for row in rows] == [(2, 301, 210, 91)] * 2

    outcomes = read_output_table(spark, out, "run_outcomes").orderBy("run_no").collect()
    assert [(row.run_no, row.status) for row in outcomes] == [
        (1, "failed"),
        (2, "success"),
    ]
    assert last_run_status(spark, out).first().total_runs_logged == 2
    assert read_output_table(spark, out, "model_metrics").count() == 2


def test_scheduled_refresh_runs_without_new_data(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data",
        {
            "subscriber_uploads": make_upload_rows(
                make_customers(3, tenure=None), 1, 0, 0
            )
        },
    )
    refresh_thread = threading.Thread(
        target=scheduled_refresh_runs,
        args=(spark, data_dir, out, "1 second"),
        daemon=True,
    )
    refresh_thread.start()
    deadline = time.monotonic() + 120
    while (
        not Path(out, "progress/refresh/commits/1").exists()
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    for query in spark.streams.active:
        query.stop()
    refresh_thread.join(60)
    assert read_output_table(spark, out, "run_outcomes").count() >= 2

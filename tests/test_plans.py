"""Check physical query plans for performance problems that would only appear at scale."""

import re

import pytest

from holdfast.catalog import all_jobs
from holdfast.features import newest_uploads
from holdfast.operators.csv_records import validate_csv_files
from holdfast.operators.log_records import get_latest_timestamped_lines
from holdfast.operators.split import stratify
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows, simulate_executor_loss


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures the physical plan of a DataFrame or of a named job's result."""

    def explain(df_or_job):
        df_or_job = (
            all_jobs()[df_or_job](spark, small_dir)
            if isinstance(df_or_job, str)
            else df_or_job
        )
        capsys.readouterr()
        df_or_job.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job, columns",
    [
        ("association_by_upload", "deployment_id uploaded_at contract churn"),
        ("coerce_total_charges", "record_id total_charges"),
        ("correlation_matrix", "tenure monthly_charges total_charges"),
        ("roc_auc_exact", "model_name actual probability"),
    ],
)
def test_job_uses_single_scan_with_column_pruning(plan_of, job, columns):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "job, condition",
    [
        ("last_run_status", "StringContains(line_text,PIPELINE RUN FAILED)"),
        ("dashboard_timeseries", "In(metric_name"),
        ("confusion_matrix", "In(actual"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, condition):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of(job))
    assert condition in pushed_filters


@pytest.mark.parametrize(
    "job",
    [
        "feature_matrix",
        "apply_fitted_preprocessing",
        "one_hot_encode_columns",
        "stable_customer_split",
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert count_shuffles(plan) == 0 and not re.search(
        "Python|NestedLoop|Cartesian", plan
    )


def test_stratified_split_is_read_without_sort_or_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        stratify(
            read_table(spark, small_dir, "subscribers").dropna(subset="churn"), "churn"
        )
    )
    assert count_shuffles(plan) == 0 and "Sort" not in plan


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_risk_subscribers")


def test_recent_events_are_limited_before_single_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        get_latest_timestamped_lines(read_table(spark, small_dir, "run_log"), 50)
    )
    assert count_shuffles(plan) == 1 and plan.index("50, Partial") < plan.index(
        ") Exchange\n"
    )


def test_csv_validation_does_not_sort_or_shuffle_line_text(spark, small_dir, plan_of):
    plan = plan_of(validate_csv_files(read_table(spark, small_dir, "raw_lines")))
    assert (
        "SortAggregate" not in plan
        and "line_text" not in plan[plan.index(") Exchange\n") :]
    )


def test_lookup_above_broadcast_limit_uses_sort_merge_join(
    spark, small_dir, plan_of, as_if_huge
):
    plan = plan_of(newest_uploads(read_table(spark, small_dir, "subscriber_uploads")))
    assert "SortMergeJoin" in plan and count_shuffles(plan) == 2


@pytest.mark.parametrize(
    "job", ["stratified_split", "stage_durations", "charges_boxplot_by_churn"]
)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, job):
    result_df = all_jobs()[job](spark, small_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)

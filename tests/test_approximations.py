"""Test that approximate jobs keep estimates within their error bounds and compute all other values exactly."""

import numpy as np
import pytest

from holdfast.plans.evaluation import roc_auc_approx
from holdfast.plans.exploration import charges_boxplot_approx
from holdfast.plans.preprocessing import median_impute_approx
from holdfast.plans.profiling import describe_numeric_approx, distinct_counts_approx
from holdfast.sources.schemas import NUMERIC_COLUMNS, STRING_COLUMNS
from tests.support import (
    brute_force_roc_auc,
    run_sql_definition,
    run_duckdb_query,
    read_output_table,
)

RANK_ERROR = 0.001


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(values, quantile, estimate):
    assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values) - 1


def test_approx_numeric_profile(spark, data_dir):
    uploads = run_sql_definition(data_dir, "numeric_uploads").to_pandas()
    rows = describe_numeric_approx(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(NUMERIC_COLUMNS)
    for row in rows:
        values = uploads[row.column_name].dropna()
        exact_stats = (len(values), values.mean(), values.min(), values.max())
        assert (
            row.value_count,
            row.mean_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact_stats)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert_quantile(values, quantile, estimate)


def test_approx_distinct_counts(spark, data_dir):
    uploads = run_duckdb_query(data_dir, "FROM subscriber_uploads").to_pandas()
    rows = distinct_counts_approx(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(STRING_COLUMNS)
    for row in rows:
        assert row.value_count == uploads[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(
            uploads[row.column_name].nunique(), rel=0.05
        )


def test_approx_median_imputes_only_missing_values(spark, data_dir, out):
    before = (
        run_sql_definition(data_dir, "numeric_uploads")
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    after = (
        median_impute_approx(spark, data_dir, out)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    fill_values = dict(read_output_table(spark, out, "fill_values").collect())
    assert (
        after.missing_count == before[list(NUMERIC_COLUMNS)].isna().sum(axis=1)
    ).all()
    for column in NUMERIC_COLUMNS:
        assert (after[column] == before[column].fillna(fill_values[column])).all()
        assert_quantile(before[column].dropna(), 0.5, fill_values[column])


def test_approx_boxplot_statistics(spark, data_dir):
    uploads = (
        run_sql_definition(data_dir, "numeric_uploads")
        .to_pandas()
        .dropna(subset="monthly_charges")
    )
    groups = dict(list(uploads.groupby(["deployment_id", "churn"])["monthly_charges"]))
    rows = charges_boxplot_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:2]]
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert (row.row_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (
            row.outlier_count
            == (~values.between(row.q1 - iqr_margin, row.q3 + iqr_margin)).sum()
        )
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row.median_value),
            (0.75, row.q3),
        ):
            assert_quantile(values, quantile, estimate)


def test_approx_monthly_roc_auc(spark, data_dir):
    scores = run_sql_definition(data_dir, "usable_scores").to_pandas()
    groups = dict(
        list(
            scores.groupby(
                [
                    "model_name",
                    scores.scored_at.map(lambda ts: ts.date().replace(day=1)),
                ]
            )
        )
    )
    rows = roc_auc_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row[:2]]
        assert [row.negatives, row.positives] == list(
            np.bincount(group.actual, minlength=2)
        )
        assert row.roc_auc_estimate == pytest.approx(
            brute_force_roc_auc(group.actual, group.probability), abs=0.002
        )

"""Test that every job with a reference SQL definition returns the same result as that query."""

from contextlib import nullcontext

import pytest

from holdfast.catalog import all_jobs
from holdfast.definitions import list_sql_jobs
from holdfast.operators.cleaning import IncompleteDataError
from tests.awkward import make_edge_case_tables
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_sql_definition,
    write_tables,
)

# The forest only produces feature importances for a separate table; the encoded rows do not depend on it.
JOB_OPTIONS = {"explore_and_encode": {"forest": SMALL_FOREST}}
JOBS_REQUIRING_MEDIANS = {
    "preprocess_subscribers",
    "explore_and_encode",
    "feature_matrix",
    "apply_fitted_preprocessing",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name.startswith("saved_") else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


def assert_matches_sql_definition(spark, name, data_dir):
    assert_same_rows(
        all_jobs()[name](spark, data_dir, **JOB_OPTIONS.get(name, {})),
        run_sql_definition(data_dir, name),
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_matches_sql_on_realistic_tables(spark, medium_dir, name):
    assert_matches_sql_definition(spark, name, medium_dir)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_matches_sql_on_edge_cases_with_large_table_settings(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql_definition(spark, name, awkward_dir)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    with (
        pytest.raises(IncompleteDataError)
        if name in JOBS_REQUIRING_MEDIANS
        else nullcontext()
    ):
        assert_matches_sql_definition(spark, name, empty_dir)

"""Failed writes leave the previous version intact, and incremental writes avoid scanning the full history."""

from pathlib import Path

import pytest

from holdfast.operators.cleaning import require_no_nulls
from holdfast.sources import workspace as workspace_module
from holdfast.sources.imports import import_exports
from holdfast.sources.workspace import Workspace, counter_partition
from holdfast.streaming.ingestion import stream_ingest_files
from tests.support import read_output_table, unreadable


@pytest.fixture
def workspace(spark, out):
    return Workspace.open(spark, out)


def read_sorted_ids(workspace, name):
    return sorted(row.id for row in workspace.read(name, "id bigint").collect())


def test_failed_validation_preserves_existing_table(spark, workspace):
    workspace.replace("table", spark.range(3))
    with pytest.raises(Exception, match="values are still missing"):
        workspace.replace(
            "table", require_no_nulls(spark.range(9).selectExpr("nullif(id, 7) AS id"))
        )
    assert read_sorted_ids(workspace, "table") == [0, 1, 2]
    for step in (1, 2):
        workspace.replace(
            "table", workspace.read("table", "id bigint").selectExpr("id + 1 AS id")
        )
        assert read_sorted_ids(workspace, "table") == [step, step + 1, step + 2]


def test_related_tables_are_published_atomically(spark, workspace):
    def publish_tables(row_count, fail=False):
        with workspace.replacing("set") as staged:
            staged.replace("first", spark.range(row_count))
            if fail:
                raise OSError("stopped")
            staged.replace("second", spark.range(row_count))

    publish_tables(1)
    with pytest.raises(OSError):
        publish_tables(2, fail=True)
    assert [
        read_sorted_ids(workspace.published("set"), name)
        for name in ("first", "second")
    ] == [[0], [0]]
    publish_tables(2)
    assert [
        read_sorted_ids(workspace.published("set"), name)
        for name in ("first", "second")
    ] == [[0, 1], [0, 1]]


@pytest.mark.parametrize("renames_done, expected", [(0, [0]), (1, [0]), (2, [0, 1])])
def test_interrupted_swap_leaves_a_complete_table(
    spark, workspace, monkeypatch, renames_done, expected
):
    workspace.replace("table", spark.range(1))
    remaining_renames = [workspace_module.rename] * renames_done
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(
            workspace_module, "rename", lambda *paths: remaining_renames.pop()(*paths)
        )
        workspace.replace("table", spark.range(2))
    assert read_sorted_ids(workspace, "table") == expected
    workspace.replace("table", spark.range(3))
    assert read_sorted_ids(workspace, "table") == [0, 1, 2]


def test_append_scans_only_affected_partitions(spark, workspace):
    def append_ids(start, end):
        df = spark.range(start, end).selectExpr("1L AS deployment_id", "id")
        workspace.append_new(
            "history", df, ["deployment_id", "id"], counter_partition("id")
        )

    append_ids(0, 2)
    with unreadable(workspace.path("history")):
        append_ids(10**9, 10**9 + 1)
        append_ids(10**9, 10**9 + 2)
    assert read_sorted_ids(workspace, "history") == [0, 1, 10**9, 10**9 + 1]


def test_incremental_load_skips_previously_ingested_lines(spark, workspace, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "loaded")
    exports_dir.mkdir()

    def ingest_files(*names):
        for name in names:
            (exports_dir / f"{name}.csv").write_text(
                f'customerID,Churn\n"{name}\nLtd",No\n'
            )
        import_exports(workspace, str(exports_dir), 1)
        return (
            stream_ingest_files(spark, workspace.root, output_dir).first().rows_loaded
        )

    assert ingest_files("a", "b [é] 100%", "c") == 3
    with unreadable(Path(workspace.path("raw_lines"))):
        assert ingest_files("d", "e", "f") == 6
    assert "a\nLtd" in {
        row.customer_id
        for row in read_output_table(spark, output_dir, "loaded_subscribers").collect()
    }

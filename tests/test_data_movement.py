"""Test that jobs avoid shuffling and sorting their largest rows, even with broadcast joins disabled."""

from datetime import datetime

import pytest

from holdfast import file_features
from holdfast.operators.csv_records import validate_csv_files
from holdfast.operators.metrics import evaluate
from holdfast.plans import ingestion, logs, preprocessing, service
from holdfast.runtime import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING, materialize
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    settings,
    read_output_table,
    write_tables,
)


@pytest.fixture
def no_broadcasts(spark):
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def shuffled_rows(spark, no_broadcasts, monkeypatch):
    """Return a list that records the row count of each shuffle run to materialize or replace a table."""
    dataframe_cls, counts = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint
    replace = Workspace.replace

    def checkpoint_spy(df):
        result_df = checkpoint(df)
        counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in find_plan_nodes(df, "Exchange")
        )
        return result_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        Workspace,
        "replace",
        lambda workspace, name, df: replace(workspace, name, materialize(df)),
    )
    return counts


def find_plan_nodes(df, node_name):
    """Yield all nodes named ``node_name``, such as ``Sort``, in the physical plan of ``df``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == node_name:
            yield node


def get_plan_node_columns(df, node_name):
    """Return the output column names of all ``node_name`` nodes in the physical plan of ``df``."""
    return {
        name
        for node in find_plan_nodes(df, node_name)
        for name in node.schema().fieldNames()
    }


def test_lines_are_shuffled_before_parsing_into_fields_and_features(
    spark, small_dir, no_broadcasts
):
    lines_df = read_table(spark, small_dir, "raw_lines")
    prepared = file_features.PreparedFiles.of(
        lines_df, materialize(validate_csv_files(lines_df))
    )
    for table in ("cells", "feature_values"):
        shuffled_columns = get_plan_node_columns(getattr(prepared, table), "Exchange")
        assert "line_text" in shuffled_columns and not shuffled_columns & {
            "field",
            "fields",
            "features",
            "feature_value",
        }


def test_high_cardinality_encoding_matches_sql_definition(spark, tmp_path):
    header = "gender,Partner,Dependents,Contract,PaymentMethod,InternetService,tenure,MonthlyCharges,TotalCharges,Churn"
    # Synthetic records.
    records = [
        f"g{n},Yes,No,c{n % 3},Cash,i{n % 2},{n},{n % 7}.5,{n},{'Yes' if n % 4 else 'No'}"
        for n in range(300)
    ]
    files = {1: [header, *records], 2: [header, *records[:12]]}
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    data_dir = write_tables(tmp_path, {"raw_lines": lines})
    features = ingestion.features_by_type(spark, data_dir).toArrow()
    assert features.num_rows == 312 * 9
    assert_same_rows(features, run_sql_definition(data_dir, "features_by_type"))


def run_upload_merge(spark, base_dir, customer_ids, uploads):
    """Upsert synthetic ``(record_id, customer_id, day)`` uploads. ``tenure`` identifies the source record."""
    subscribers = [
        {"customer_id": customer_id, "tenure": 0} for customer_id in customer_ids
    ]
    rows = [
        {
            "record_id": record_id,
            "customer_id": customer_id,
            "uploaded_at": day and datetime(2024, 1, day),
            "tenure": record_id,
        }
        for record_id, customer_id, day in uploads
    ]
    data_dir = write_tables(
        base_dir, {"subscribers": subscribers, "subscriber_uploads": rows}
    )
    merged_df = preprocessing.merge_uploads_into_subscribers(spark, data_dir)
    return (
        merged_df.select("customer_id", "tenure", "action")
        .orderBy("customer_id")
        .collect()
    )


def test_merge_does_not_sort_full_rows(spark, tmp_path, no_broadcasts, monkeypatch):
    replace, sorted_columns = Workspace.replace, set()

    def replace_spy(workspace, name, df):
        sorted_columns.update(get_plan_node_columns(df, "Sort"))
        return replace(workspace, name, df)

    monkeypatch.setattr(Workspace, "replace", replace_spy)
    uploads = [(9, "a", 1), (1, "a", 2), (2, "a", 2), (5, "d", None), (6, None, 1)]
    rows = run_upload_merge(spark, tmp_path, ["a", "a", "c", "c", None], uploads)
    assert rows == [
        (None, 0, "kept"),
        ("a", 2, "updated"),
        ("c", 0, "kept"),
        ("c", 0, "kept"),
        ("d", 5, "inserted"),
    ]
    assert "tenure" not in sorted_columns


def test_merge_deduplicates_latest_record(spark, tmp_path):
    rows = run_upload_merge(
        spark,
        tmp_path,
        ["a"],
        [(1, "a", 1), (1, "a", 1), (2, "a", 1), (4, "b", 1), *[(3, "b", 2)] * 3],
    )
    assert rows == [("a", 2, "updated"), ("b", 3, "inserted")]


def test_deployed_model_scores_are_shuffled_once(spark, medium_dir, shuffled_rows):
    score_count = sum(
        row.labelled_rows
        for row in service.evaluate_models_in_service(spark, medium_dir).collect()
    )
    assert score_count <= sum(shuffled_rows) < 1.2 * score_count


def test_large_group_is_shuffled_once_and_skewed_score_is_preaggregated(
    spark, shuffled_rows
):
    probability_expr = "IF(id < 30000, 0.25D, 0.5D + id / 1e7) AS probability"
    scores_df = spark.range(50_000).selectExpr(
        "'all' AS key", "INT(id % 2) AS actual", probability_expr
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "15000"}):
        (result,) = materialize(
            evaluate(scores_df, ["key"], scores_df.groupBy("key").count())
        ).collect()
    assert (result.test_rows, result.roc_auc) == (50_000, 0.5)
    assert 20_000 <= sum(shuffled_rows) < 22_000


def write_log(data_dir, lines):
    """Write synthetic ``(deployment_id, line_no, line_text)`` tuples to the ``run_log`` table."""
    rows = [
        dict(zip(("deployment_id", "line_no", "line_text"), line)) for line in lines
    ]
    return write_tables(data_dir, {"run_log": rows})


def make_log_line(second, message):
    return f"2024-01-01 10:00:{second:02d},000 | INFO | {message}"


@pytest.mark.parametrize("copies", [0, 5000])
def test_log_lines_are_shuffled_once_excluding_bulk_duplicates(
    spark, tmp_path, shuffled_rows, copies
):
    lines = [
        (1, 20 * n, "table row" if n % 2 else make_log_line(0, "EDA: table"))
        for n in range(3000)
    ]
    data_dir = write_log(tmp_path, lines + lines[-1:] * copies)
    with settings(spark, {ROWS_PER_TASK_SETTING: "4000"}):
        records_df = logs.parse_run_log(spark, data_dir)
    assert records_df.groupBy("message", "line_count").count().collect() == [
        ("EDA: table\ntable row", 2, 1500)
    ]
    assert len(lines) <= sum(shuffled_rows) < 1.25 * len(lines)


def test_log_records_span_blocks_with_nulls_and_duplicates(spark, tmp_path, out):
    block_size = 2**14
    orphans = [(1, 1, None), (1, 2, ""), (1, 3, "a"), (1, 3, "b"), (2, 1, "alone")]
    cross_block = [
        (1, block_size - 1, make_log_line(2, "long")),
        (1, block_size, None),
        (1, 2 * block_size, ""),
        (1, 2**35, "end"),
    ]
    single_block = [
        (1, 4, make_log_line(1, "short")),
        (1, 5, "y"),
        (1, 5, "x"),
        (1, 6, None),
        (1, 2**35 + 1, make_log_line(3, "last")),
    ]
    null_key_lines = [
        (None, 7, make_log_line(4, "lost")),
        (1, None, make_log_line(5, "lost")),
        (1, None, None),
    ]
    records_df = logs.parse_run_log(
        spark,
        write_log(
            tmp_path, (orphans + cross_block + single_block + null_key_lines) * 2
        ),
        out,
    )
    assert records_df.select("line_no", "message", "line_count").orderBy(
        "line_no"
    ).collect() == [
        (4, "short\nx\ny", 4),
        (block_size - 1, "long\n\nend", 4),
        (2**35 + 1, "last", 1),
    ]
    orphans_df = read_output_table(spark, out, "orphan_lines")
    assert (
        orphans_df.orderBy("deployment_id", "line_no", "line_text").collect() == orphans
    )


@pytest.mark.parametrize("copies", [0, 5000])
def test_stage_durations_shuffle_timestamped_lines_once(
    spark, tmp_path, shuffled_rows, copies
):
    messages = ["PIPELINE RUN STARTED", *["EDA: step"] * 58, "PIPELINE RUN COMPLETED"]
    lines = [(1, 20 * n, make_log_line(n % 60, messages[n % 60])) for n in range(3000)]
    data_dir = write_log(tmp_path, lines + lines[-2:-1] * copies)
    with settings(spark, {ROWS_PER_TASK_SETTING: "4000"}):
        assert materialize(logs.stage_durations(spark, data_dir)).collect() == [
            (1, "EDA", 50, 58.0, 58.0)
        ]
    assert len(lines) <= sum(shuffled_rows) < 1.25 * len(lines)


def test_stage_durations_span_blocks_with_nulls_and_duplicates(spark, tmp_path):
    block_size = 2**14
    lines = [
        (1, block_size - 1, make_log_line(10, "PIPELINE RUN STARTED")),
        (1, block_size, make_log_line(13, "EDA: one wording")),
        (1, block_size, make_log_line(13, "EDA: another wording")),
        (1, block_size + 1, None),
        (1, 2 * block_size, ""),
        (1, 3 * block_size, make_log_line(20, "no stage")),
        (1, 2**35, make_log_line(18, "TRAINING: clock set back")),
        (1, 2**35 + 1, make_log_line(22, "EDA: again")),
        (1, 2**35 + 2, make_log_line(23, "PIPELINE RUN COMPLETED")),
        (1, 2**35 + 3, make_log_line(24, "MLOPS: after the end")),
        (1, None, make_log_line(15, "INGESTION: no number")),
    ]
    null_key_lines = [(None, line_no, text) for _, line_no, text in lines]
    durations_df = logs.stage_durations(
        spark, write_log(tmp_path, lines * 2 + null_key_lines)
    )
    assert durations_df.orderBy("stage").collect() == [
        (1, "EDA", 1, 7.0, 7.0),
        (1, "TRAINING", 1, -2.0, -2.0),
    ]

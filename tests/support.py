"""Test helpers for building small tables, querying them with DuckDB, and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.definitions import sql_definition
from holdfast.features import FEATURES
from holdfast.models.forest import ForestSettings
from holdfast.sources.schemas import SCHEMAS

SMALL_FOREST = ForestSettings(trees=12, max_depth=4)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tables(data_dir, tables) -> str:
    """Append a Parquet file to each named table under ``data_dir``. Rows are dicts; omitted columns are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output_dir).glob("progress/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@contextmanager
def unreadable(table):
    """Temporarily corrupt a table's existing files to verify that a job neither reads nor rewrites them."""
    contents = {file: file.read_bytes() for file in Path(table).rglob("part-*")}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as if every executor had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_duckdb_query(data_dir, sql) -> pa.Table:
    """Run DuckDB SQL over the input tables under ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in SCHEMAS:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.sql(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir, name) -> pa.Table:
    return run_duckdb_query(data_dir, sql_definition(name))


def read_output_table(spark, output_dir, name) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/{name}.parquet")


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring order. Floats may differ by the relative ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )

    def sort_rows(table):
        rows = zip(*[table[name].to_pylist() for name in columns])
        return sorted(rows, key=lambda row: [_sort_key(value) for value in row])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair, tolerance)
        }
        assert (
            not mismatches
        ), f"(got, wanted) {mismatches} in {dict(zip(columns, expected_row))}"


def _sort_key(value):
    return f"{value + 0.0:+.7e}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)


def feature_arrays(pdf, feature_names=FEATURES):
    return pdf[list(feature_names)].to_numpy(float), pdf["label"].to_numpy(float)


def brute_force_logistic(features, labels):
    """Return the intercept and weights that minimise log loss plus an L2 penalty (half the squared weight norm)."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = logistic_probability(weights, features)
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def logistic_probability(weights, features):
    return 1 / (1 + np.exp(-weights[0] - (features * weights[1:]).sum(axis=1)))


def brute_force_forest_probability(nodes, row):
    """Compute the forest's predicted probability for one row by traversing each tree."""
    nodes_by_id = {node.node_id: node for node in nodes.itertuples()}
    leaf_probabilities = []
    for node in (node for node in nodes_by_id.values() if node.node_depth == 0):
        while not node.is_leaf:
            node = nodes_by_id[
                (
                    node.left_id
                    if row[node.feature_name] <= node.threshold
                    else node.right_id
                )
            ]
        leaf_probabilities.append(node.churn_share)
    return np.mean(leaf_probabilities)


def brute_force_roc_auc(labels, scores):
    """Compute ROC AUC by comparing every positive row with every negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
        if score_diffs.size
        else None
    )

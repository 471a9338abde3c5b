"""Test that published models produce the same scores on raw rows as the trained models."""

import random

import numpy as np
import pytest

from holdfast.features import newest_uploads
from holdfast.models.serving import score_forest, score_logistic
from holdfast.plans import scoring, service
from holdfast.sources.schemas import NUMERIC_COLUMNS
from holdfast.sources.tables import read_table
from tests.awkward import make_subscriber
from tests.support import (
    SMALL_FOREST,
    brute_force_roc_auc,
    assert_same_rows,
    read_output_table,
    write_tables,
)


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Train both models on data with many edge-case categories and publish them to a temporary directory."""
    model_dir = str(tmp_path_factory.mktemp("service"))
    weights = service.publish_logistic_model(spark, awkward_dir, model_dir).toArrow()
    return (
        model_dir,
        weights,
        service.publish_forest_model(
            spark, awkward_dir, model_dir, SMALL_FOREST
        ).collect(),
    )


def test_published_models_match_trained_models_on_new_data(
    spark, awkward_dir, published
):
    df = newest_uploads(read_table(spark, awkward_dir, "subscriber_uploads"))
    for model_type, score_fn in (
        ("logistic", score_logistic),
        ("forest", score_forest),
    ):
        df = score_fn(df, read_table(spark, published[0], f"saved_{model_type}"))
        df = df.withColumnRenamed("probability", f"{model_type}_probability")
    expected_df = scoring.score_with_trained_models(
        spark, awkward_dir, forest=SMALL_FOREST
    )
    assert_same_rows(df.select(*expected_df.columns), expected_df)


def test_published_trees_are_well_formed_and_split_on_raw_columns(published):
    trees = published[2]
    assert sorted(tree.tree_id for tree in trees) == list(
        range(1, SMALL_FOREST.trees + 1)
    )
    nodes = {node.node_id: node for tree in trees for node in tree.nodes}
    assert len(nodes) == sum(len(tree.nodes) for tree in trees)
    internal_nodes = [node for node in nodes.values() if not node.is_leaf]
    children = [
        (child, node.node_depth + 1)
        for node in internal_nodes
        for child in (node.left_id, node.right_id)
    ]
    assert sorted(children) == sorted(
        (node.node_id, node.node_depth) for node in nodes.values() if node.node_depth
    )
    assert all(
        node.feature_name in NUMERIC_COLUMNS or "=" in node.feature_name
        for node in internal_nodes
    )
    assert all(
        None not in node and 0 <= node.churn_share <= 1 for node in nodes.values()
    )


def test_model_failing_parity_check_is_not_published(
    spark, small_dir, published, monkeypatch
):
    original_fn = service.logistic_for_raw_rows
    monkeypatch.setattr(
        service,
        "logistic_for_raw_rows",
        lambda *args: original_fn(*args).where("weight > 0"),
    )
    with pytest.raises(service.ModelParityError):
        service.publish_logistic_model(spark, small_dir, published[0])
    assert_same_rows(
        read_output_table(spark, published[0], "saved_logistic"), published[1]
    )


def test_nothing_is_published_when_minority_class_is_too_small(spark, tmp_path):
    records = [
        make_subscriber(random.Random(n), churn="No" if n else "Yes") for n in range(9)
    ]
    data_dir = write_tables(tmp_path, {"subscribers": records})
    assert service.publish_logistic_model(spark, data_dir).isEmpty()
    assert service.publish_forest_model(spark, data_dir).isEmpty()


def test_published_full_size_forest_has_expected_auc_and_is_calibrated(
    spark, medium_dir, out
):
    assert service.publish_forest_model(spark, medium_dir, out).count() == 300
    labeled_df = read_table(spark, medium_dir, "subscribers").where(
        "churn IN ('Yes', 'No')"
    )
    scores = (
        score_forest(labeled_df, read_table(spark, out, "saved_forest"))
        .select("churn", "probability")
        .toPandas()
    )
    assert 0.77 < brute_force_roc_auc(scores.churn == "Yes", scores.probability) < 0.92
    assert scores.probability.mean() == pytest.approx(
        np.mean(scores.churn == "Yes"), abs=0.02
    )


def test_each_evaluation_appends_to_metrics_history(spark, awkward_dir, out):
    counts = [
        service.evaluate_models_in_service(spark, awkward_dir, out).count()
        for _ in range(2)
    ]
    history_df = (
        read_output_table(spark, out, "service_metrics").groupBy("logged_at").count()
    )
    assert [row["count"] for row in history_df.collect()] == counts

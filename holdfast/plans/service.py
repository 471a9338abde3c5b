"""Jobs that publish newly trained models and monitor the deployed ones.

A model is published to ``output_dir`` under the table name that the scoring jobs read from their ``data_dir``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    FEATURES,
    Preparation,
    churned,
    complete_rows,
    has_label,
    label_counts,
    labelled_features,
)
from holdfast.functions.times import time_literal, utc_now
from holdfast.models.forest import ForestSettings, fit_forest
from holdfast.models.logistic import fit_logistic
from holdfast.models.publishing import forest_for_raw_rows, logistic_for_raw_rows
from holdfast.models.serving import score_forest, score_logistic
from holdfast.operators.metrics import evaluate
from holdfast.operators.split import SEED, TEST_FRACTION
from holdfast.plans.training import MIN_ROWS_PER_LABEL, split_features
from holdfast.runtime import materialize, create_small_dataframe
from holdfast.sources.schemas import (
    FOREST,
    LOGISTIC,
    METRIC_COLUMNS,
    MODEL_NAMES,
    SCHEMAS,
    UPLOAD_KEY,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

__all__ = [
    "publish_logistic_model",
    "publish_forest_model",
    "evaluate_models_in_service",
]

# Maximum absolute difference allowed between the probabilities of the published and trained models.
TOLERANCE = 1e-9


class ModelParityError(RuntimeError):
    """Raised when the model to be published does not reproduce the trained model's scores."""


def publish_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train the logistic model and publish it as ``saved_logistic``, which scores raw rows.

    The existing table is replaced only if the new one matches the trained model's probability for every labelled
    subscriber. If a class has too few rows to train on, nothing is published and the result is empty.
    """
    steps = fit_logistic, logistic_for_raw_rows, score_logistic
    return _publish(
        Workspace.open(spark, output_dir),
        "saved_logistic",
        data_dir,
        test_share,
        seed,
        *steps,
    )


def publish_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train the random forest and publish it as ``saved_forest``, which scores raw rows.

    It is validated and replaced like the logistic model. Returns one row per published tree with its ``nodes``.
    """
    steps = partial(fit_forest, settings=forest), forest_for_raw_rows, score_forest
    nodes = _publish(
        Workspace.open(spark, output_dir),
        "saved_forest",
        data_dir,
        test_share,
        seed,
        *steps,
    )
    node = F.struct(*nodes.drop("tree_id").columns)
    return nodes.groupBy("tree_id").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )


def evaluate_models_in_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate both deployed models against the labels of each upload to detect model drift.

    Retrain if ``mean_probability`` drifts away from ``churn_rate`` or ROC AUC drops. Each call appends
    timestamped results to ``service_metrics``, because late-arriving rows can change an upload.
    """
    labelled = read_table(spark, data_dir, "subscriber_uploads").filter(has_label())
    for model_name, score, table_name in (
        (LOGISTIC, score_logistic, "saved_logistic"),
        (FOREST, score_forest, "saved_forest"),
    ):
        labelled = score(labelled, read_table(spark, data_dir, table_name)).withColumn(
            model_name, F.round("probability", 9)
        )
    scores = materialize(
        labelled.select(
            *UPLOAD_KEY, churned().cast("int").alias("actual"), *MODEL_NAMES
        )
    )
    scores = scores.unpivot(
        [*UPLOAD_KEY, "actual"], MODEL_NAMES, "model_name", "probability"
    )
    group_key = [*UPLOAD_KEY, "model_name"]
    means = scores.groupBy(*group_key).agg(
        F.count("*").alias("labelled_rows"),
        F.avg("actual").alias("churn_rate"),
        F.avg("probability").alias("mean_probability"),
    )
    means = materialize(means)
    group_sizes = means.select(*group_key, F.col("labelled_rows").alias("count"))
    results = materialize(
        means.join(
            evaluate(scores, group_key, group_sizes).select(
                *group_key, *METRIC_COLUMNS
            ),
            group_key,
        )
    )
    timestamped = results.withColumn("logged_at", time_literal(utc_now()))
    Workspace.open(spark, output_dir).append("service_metrics", timestamped)
    return results


def _publish(
    workspace: Workspace,
    name: str,
    data_dir: str,
    test_share: float,
    seed: int,
    fit: Callable[..., DataFrame],
    to_serving_model: Callable[[DataFrame, Preparation], DataFrame],
    score: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    subscribers = complete_rows(read_table(workspace.spark, data_dir, "subscribers"))
    labelled = subscribers.filter(has_label())
    if (
        min(label_counts(labelled.select(churned().cast("int").alias("label"))))
        < MIN_ROWS_PER_LABEL
    ):
        return create_small_dataframe(workspace.spark, [], SCHEMAS[name])
    preparation = Preparation.fit(subscribers)
    split = split_features(
        labelled_features(preparation.apply(subscribers), "customer_id"),
        test_share,
        seed,
    )
    trained_model = materialize(fit(split.rows.filter("NOT is_test"), FEATURES))
    serving_model = materialize(to_serving_model(trained_model, preparation))

    scores = score(
        preparation.apply(
            score(labelled, serving_model).withColumnRenamed("probability", "published")
        ),
        trained_model,
    )
    max_diff = scores.agg(
        F.max(F.abs(F.col("published") - F.col("probability")))
    ).first()[0]
    if not max_diff <= TOLERANCE:
        raise ModelParityError(f"{name} would miss a trained probability by {max_diff}")
    return workspace.replace(name, serving_model)

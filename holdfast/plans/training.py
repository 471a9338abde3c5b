"""Jobs that split the labelled data, then train and evaluate both models."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    ENCODED_COLUMNS,
    FEATURES,
    ONE_HOT_COLUMNS,
    Preparation,
    build_features,
    churned,
    complete_rows,
    has_label,
    label_counts,
    label_count_aggregates,
    labelled_features,
    flag_latest_upload,
)
from holdfast.functions.numbers import sigmoid
from holdfast.journal import Run
from holdfast.models.forest import ForestSettings, feature_importances, fit_forest
from holdfast.models.logistic import fit_and_score_sparse, fit_logistic
from holdfast.models.serving import (
    log_odds,
    score_forest,
    score_logistic,
    with_prediction,
)
from holdfast.operators.encoding import (
    apply_category_codes,
    fit_category_codes,
    count_indicator_columns,
)
from holdfast.operators.metrics import CONFUSION_CELLS, evaluate, exact_roc_auc
from holdfast.operators.split import SEED, TEST_FRACTION, in_test_set, stratify
from holdfast.plans.encoding import IMPORTANCE_FOREST, write_encoded
from holdfast.runtime import (
    run_concurrently,
    materialize,
    materialize_with_aggregates,
    create_small_dataframe,
)
from holdfast.sources.schemas import FOREST, LOGISTIC, METRIC_COLUMNS, PREDICTOR_COLUMNS
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.trained import TrainedModels

__all__ = [
    "stratified_split",
    "stable_customer_split",
    "logistic_fit",
    "logistic_holdout_scores",
    "forest_holdout_scores",
    "forest_feature_importance",
    "train_and_evaluate",
    "train_with_all_predictors",
    "validate_on_newest_upload",
]

logger = logging.getLogger(__name__)

# A class with fewer rows would be missing from either the training set or the test set.
MIN_ROWS_PER_LABEL = 2

_UNUSED_PREDICTORS = tuple(
    name for name in PREDICTOR_COLUMNS if name not in ENCODED_COLUMNS + ONE_HOT_COLUMNS
)


class TooFewRowsError(ValueError):
    """Raised when a class has too few rows for a train/test split."""


class TrainTestSplit(NamedTuple):
    """Materialized rows flagged with ``is_test``, plus the training and test row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create an exact, deterministic 70/30 stratified split of the labelled subscribers.

    Returns every row with a non-null churn value, flagged with ``is_test``. Each distinct value is a separate
    class, and changing ``seed`` changes the split.
    """
    labelled = read_table(spark, data_dir, "subscribers").filter(F.isnotnull("churn"))
    split = stratify(
        labelled.select("customer_id", "tenure", "contract", "churn"),
        "churn",
        seed=seed,
    )
    split_counts = split.agg(
        F.count_if(~F.col("is_test")), F.count_if("is_test")
    ).first()
    logger.info("split into %d training and %d test rows", *split_counts)
    return split


def stable_customer_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign about 30% of customers to the test set by id alone, so that assignments are stable across uploads.

    Customers recur in every upload. A row-level split would leak the same customers into both sets and inflate
    the metrics.
    """
    uploads = read_table(spark, data_dir, "subscriber_uploads").filter(
        F.isnotnull("customer_id")
    )
    return uploads.select(
        "record_id",
        "customer_id",
        in_test_set(F.col("customer_id"), seed=seed).alias("is_test"),
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model on all labelled rows and return each feature's odds ratio.

    The model and its convergence status are written to ``full_logistic_model``. If either class is missing,
    no model is fitted and the result is empty.
    """
    workspace = Workspace.open(spark, output_dir)
    features, class_counts = materialize_with_aggregates(
        _prepare_model_features("full_logistic", data_dir, workspace),
        *label_count_aggregates(),
    )
    if not all(class_counts):
        return create_small_dataframe(
            spark, [], "feature_name string, odds_ratio double, train_rows bigint"
        )
    model = workspace.replace("full_logistic_model", fit_logistic(features, FEATURES))
    return model.select(
        "feature_name",
        F.exp("weight").alias("odds_ratio"),
        _train_rows_column(sum(class_counts)),
    )


def logistic_holdout_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic model on 70% of the rows, save it, and score all rows with the saved model.

    Rows keep their features, label and ``is_test``, so that individual errors can be traced and the training and
    test sets compared. The weights are written to ``holdout_logistic_model``.
    """
    workspace = Workspace.open(spark, output_dir)
    split = split_features(
        _prepare_model_features("holdout_logistic", data_dir, workspace, "customer_id")
    ).rows
    model = workspace.replace(
        "holdout_logistic_model", fit_logistic(_filter_training_rows(split), FEATURES)
    )
    return _select_holdout_columns(score_logistic(split, model))


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the random forest on 70% of the rows, save it, and score all rows with the saved model.

    Rows keep their features, label and ``is_test``. ``probability`` is the mean churn rate of the
    leaves that the row reaches. The tree nodes are written to ``holdout_forest_model``.
    """
    workspace = Workspace.open(spark, output_dir)
    split = split_features(
        _prepare_model_features("holdout_forest", data_dir, workspace, "customer_id")
    ).rows
    model = workspace.replace(
        "holdout_forest_model",
        fit_forest(_filter_training_rows(split), FEATURES, forest),
    )
    return _select_holdout_columns(score_forest(split, model))


def forest_feature_importance(
    spark: SparkSession, data_dir: str, forest: ForestSettings = IMPORTANCE_FOREST
) -> DataFrame:
    """Rank the features by their importance in a forest fitted on all rows, and flag the top ten.

    Importance is a feature's share of the decrease in Gini impurity. Unlike correlation, it also captures
    nonlinear effects.
    """
    features = build_features(read_table(spark, data_dir, "subscribers"))
    return feature_importances(materialize(features), FEATURES, forest)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the encoded subscribers, train both models on 70% of them, and evaluate on the rest.

    Returns one row per model with its confusion matrix counts and five metrics on the same test set. Both models
    are saved, the metrics are appended to ``model_metrics``, and the run is logged. ``test_share`` and ``seed``
    control the split.
    """
    run = Run.begin(Workspace.open(spark, output_dir))

    def run_stages() -> tuple[int, DataFrame]:
        raw = read_table(spark, data_dir, "subscribers")
        return run.log_ingestion(raw, data_dir), train(
            write_encoded(raw, run.workspace), run, forest, test_share, seed
        )

    return run.attempt(run_stages).metrics_or_raise()


def train(
    encoded: DataFrame, run: Run, forest: ForestSettings, test_share: float, seed: int
) -> DataFrame:
    """Run the training stage and return each model's counts and metrics, also appending them to the run's history.

    The workspace's :class:`TrainedModels` are replaced only after both new models have been fitted.
    Evaluation uses the saved models.
    """
    spark = run.workspace.spark
    workspace = run.workspace
    split, train_rows, test_rows = split_features(
        labelled_features(encoded, "customer_id"), test_share, seed
    )
    run.log(f"TRAINING: split complete | train={train_rows} | test={test_rows}")

    logistic_model, forest_model = run_concurrently(
        spark,
        partial(fit_logistic, _filter_training_rows(split), FEATURES),
        partial(fit_forest, _filter_training_rows(split), FEATURES, forest),
    )
    models = TrainedModels(
        Preparation.load(workspace), logistic_model, forest_model
    ).save(workspace)
    run.log(f"TRAINING: both models fitted and saved under {workspace.root}")

    test_set = split.filter("is_test").withColumnRenamed("label", "actual")
    logistic_scores = score_logistic(test_set, models.logistic).withColumn(
        "model_name", F.lit(LOGISTIC)
    )
    forest_scores = score_forest(test_set, models.forest).withColumn(
        "model_name", F.lit(FOREST)
    )
    metrics = materialize(
        evaluate(logistic_scores.unionByName(forest_scores), ["model_name"])
    )
    run.record_metrics(metrics)
    return metrics.select(
        "model_name",
        _train_rows_column(train_rows),
        "test_rows",
        *CONFUSION_CELLS,
        *METRIC_COLUMNS,
    )


def train_with_all_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model with and without the nine predictors excluded from the standard features.

    Returns one row for the ``standard`` feature set and one for ``all``, which adds those predictors one-hot
    encoded with the first category dropped. Both use the same train/test split and the same sparse solver,
    which logs a warning if it does not converge.
    """
    features = build_features(
        read_table(spark, data_dir, "subscribers"), "customer_id", *_UNUSED_PREDICTORS
    )
    split, train_rows, _ = split_features(features)
    codes = fit_category_codes(split, _UNUSED_PREDICTORS)
    encoded = apply_category_codes(split, codes, _UNUSED_PREDICTORS)

    def fit_and_score(
        feature_set: str, df: DataFrame, indicator_counts: dict[str, int]
    ) -> DataFrame:
        scores = fit_and_score_sparse(
            df,
            FEATURES,
            {f"{column}_enc": count for column, count in indicator_counts.items()},
        )
        feature_count = F.lit(len(FEATURES) + sum(indicator_counts.values())).alias(
            "feature_count"
        )
        key_columns = F.lit(feature_set).alias("feature_set"), feature_count
        return scores.filter("is_test").select(
            *key_columns, F.col("label").alias("actual"), "probability"
        )

    standard_scores, extended_scores = run_concurrently(
        spark,
        partial(fit_and_score, "standard", split, {}),
        partial(fit_and_score, "all", encoded, count_indicator_columns(codes)),
    )
    group_key = ["feature_set", "feature_count"]
    metrics = evaluate(standard_scores.unionByName(extended_scores), group_key)
    return metrics.select(
        *group_key, _train_rows_column(train_rows), "test_rows", "accuracy", "roc_auc"
    )


def validate_on_newest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation of the logistic model on the latest upload.

    To avoid leakage, both the preprocessing and the model are fitted on earlier uploads only. Categories unseen
    in training get code 0. The result is empty if the training set is missing a class.
    """
    uploads = flag_latest_upload(read_table(spark, data_dir, "subscriber_uploads"))
    labelled = (
        complete_rows(uploads)
        .filter(has_label())
        .withColumnRenamed("is_newest", "is_test")
    )
    class_counts = label_counts(
        _filter_training_rows(labelled).select(churned().cast("int").alias("label"))
    )
    if not all(class_counts):
        metrics_ddl = "churn_rate double, mean_probability double, log_loss double, roc_auc double"
        return create_small_dataframe(
            spark, [], f"train_rows bigint, test_rows bigint, {metrics_ddl}"
        )

    prepared = Preparation.fit(_filter_training_rows(labelled)).apply(labelled)
    features = materialize(labelled_features(prepared, "is_test").fillna(0.0))
    model = fit_logistic(_filter_training_rows(features), FEATURES)
    logit, actual = F.col("log_odds"), F.col("actual")
    scores = features.filter("is_test").select(
        F.lit(LOGISTIC).alias("model_name"),
        F.col("label").alias("actual"),
        log_odds(features, model).alias("log_odds"),
    )
    scores = scores.withColumn("probability", sigmoid(logit))
    # Compute the loss from the log odds, which is numerically stable even when the probability rounds to 0 or 1.
    loss = (
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))) - actual * logit
    )
    metrics = scores.agg(
        _train_rows_column(sum(class_counts)),
        F.count("*").alias("test_rows"),
        F.avg(actual).alias("churn_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg(loss).alias("log_loss"),
    )
    return metrics.withColumn(
        "roc_auc", exact_roc_auc(scores, ["model_name"]).select("roc_auc").scalar()
    )


def split_features(
    features: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Return a stratified split of the labelled features, 70/30 by default. Raises if a class has too few rows."""
    split = stratify(features, "label", share=test_share, seed=seed)
    total, churners, test_rows = split.agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.count_if("is_test")
    ).first()
    minority_count = min(churners, total - churners)
    if minority_count < MIN_ROWS_PER_LABEL:
        raise TooFewRowsError(
            f"each label needs at least {MIN_ROWS_PER_LABEL} rows, but one has {minority_count}"
        )
    return TrainTestSplit(split, total - test_rows, test_rows)


def _prepare_model_features(
    model_name: str, data_dir: str, workspace: Workspace, *passthrough_columns: str
) -> DataFrame:
    """Build the subscriber features and save the fitted preprocessing, which the model needs for scoring."""
    subscribers = complete_rows(read_table(workspace.spark, data_dir, "subscribers"))
    return labelled_features(
        Preparation.fit(subscribers)
        .save(workspace, f"{model_name}_")
        .apply(subscribers),
        *passthrough_columns,
    )


def _filter_training_rows(split: DataFrame) -> DataFrame:
    return split.filter("NOT is_test")


def _train_rows_column(count: int) -> Column:
    return F.lit(count).cast("long").alias("train_rows")


def _select_holdout_columns(scores: DataFrame) -> DataFrame:
    return with_prediction(scores).select(
        "customer_id", "label", *FEATURES, "is_test", "probability", "predicted"
    )

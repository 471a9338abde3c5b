"""Jobs that train separate models for each deployment, processing all deployments together.

A deployment whose data fails validation is recorded with the reason and does not affect the others.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.features import (
    CHURNED,
    FEATURES,
    STAYED,
    Preparation,
    labelled_features,
    newest_uploads,
    cast_numeric_columns,
)
from holdfast.functions import log_text
from holdfast.journal import Run
from holdfast.models.forest import ForestSettings, fit_forest_per_group
from holdfast.models.logistic import fit_logistic_per_group
from holdfast.models.serving import score_forest_per_group, score_logistic_per_group
from holdfast.operators.cleaning import any_null
from holdfast.operators.joins import join_lookup
from holdfast.operators.metrics import evaluate
from holdfast.operators.split import SEED, TEST_FRACTION, stratify
from holdfast.plans.preprocessing import validate_upload_completeness, rejection_reason
from holdfast.plans.training import MIN_ROWS_PER_LABEL
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.schemas import (
    FOREST,
    LOGISTIC,
    METRIC_COLUMNS,
    MODEL_NAMES,
    NUMERIC_COLUMNS,
    SUBSCRIBER_COLUMNS,
    TEXT_COLUMNS,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.trained import FOREST_MODEL, LOGISTIC_MODEL

__all__ = ["logistic_per_deployment", "run_each_deployment"]

_KEY = "deployment_id"


def logistic_per_deployment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression model for each deployment on the complete rows of its latest upload.

    Writes the models to ``deployment_logistic_models`` and any skipped deployments, with the
    reason, to ``skipped_deployments``.
    """
    workspace = Workspace.open(spark, output_dir)
    uploads_df = _load_latest_uploads(spark, data_dir)
    is_complete = ~any_null(TEXT_COLUMNS)
    min_value_count = F.least(
        *[F.count(F.when(is_complete, F.col(column))) for column in NUMERIC_COLUMNS]
    )
    churned_count, retained_count = (
        F.count_if(is_complete & (F.col("churn") == label))
        for label in (CHURNED, STAYED)
    )
    skip_reason = F.when(
        F.least(churned_count, retained_count) == 0, "a label is absent"
    ).when(min_value_count == 0, "a number is absent")
    validation_df = materialize(
        uploads_df.groupBy(_KEY).agg(
            (churned_count + retained_count).alias("train_rows"),
            skip_reason.alias("reason"),
        )
    )
    skipped_df = workspace.replace(
        "skipped_deployments", validation_df.dropna(subset="reason").drop("train_rows")
    )

    valid_df = join_lookup(
        uploads_df.filter(is_complete), skipped_df, [_KEY], "left_anti"
    )
    preprocessor = Preparation.fit(valid_df, [_KEY]).save(workspace, "deployment_")
    features_df = materialize(labelled_features(preprocessor.apply(valid_df), _KEY))
    models_df = fit_logistic_per_group(features_df, _KEY, FEATURES)
    models_df = workspace.replace("deployment_logistic_models", models_df)
    return models_df.join(validation_df, _KEY).select(
        _KEY, "feature_name", F.exp("weight").alias("odds_ratio"), "train_rows"
    )


def run_each_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Preprocess and split each deployment's latest upload, then train and evaluate both models.

    Successful deployments get new models in ``deployment_models``; failed deployments keep their
    existing ones. Each stage is logged to ``run_log`` and metrics are appended to the history. Each
    deployment's outcome, including any failure reason, is written to ``run_outcomes``.
    """
    run = Run.begin(Workspace.open(spark, output_dir))
    run.log_each(
        read_table(spark, data_dir, "subscriber_uploads").select(_KEY).distinct(),
        F.lit(log_text.RUN_STARTED),
    )
    uploads_df = _load_latest_uploads(spark, data_dir)
    label_counts = {
        "churners": F.count_if(F.col("churn") == CHURNED),
        "stayers": F.count_if(F.col("churn") == STAYED),
    }
    has_error = F.isnotnull("error")
    outcomes_df = (
        validate_upload_completeness(uploads_df, **label_counts)
        .withColumn("error", _failure_reason())
        .select(
            _KEY,
            F.when(has_error, "failed").otherwise("success").alias("status"),
            F.when(has_error, 0).otherwise(F.col("row_count")).alias("rows_processed"),
            "row_count",
            "error",
        )
    )
    outcomes_df = materialize(outcomes_df).withColumn(
        "duration_sec", F.when(has_error, run.seconds())
    )
    run.log_each(
        outcomes_df,
        F.format_string(
            f"{log_text.ROWS_READ}%d cols={len(SUBSCRIBER_COLUMNS)}", "row_count"
        ),
    )
    passed_df = outcomes_df.filter(~has_error)

    valid_df = join_lookup(
        uploads_df, outcomes_df.filter(has_error).select(_KEY), [_KEY], "left_anti"
    )
    preprocessor = Preparation.fit(valid_df, [_KEY])
    run.log_each(
        passed_df, F.lit("PREPROCESSING: numbers filled and scaled, categories encoded")
    )
    features_df = labelled_features(preprocessor.apply(valid_df), _KEY, "record_id")
    preprocessing_artifacts = {
        "fitted_numbers": preprocessor.numbers,
        "fitted_codes": preprocessor.codes,
    }
    trainer = DeploymentTraining(run, "deployment_models", forest, test_share, seed)
    metrics_df = trainer.train(
        features_df, "record_id", FEATURES, preprocessing_artifacts
    )
    run.record_metrics(metrics_df)
    run.end_each(outcomes_df)

    model_outcomes_df = outcomes_df.withColumn(
        "model_name", F.explode(F.lit(list(MODEL_NAMES)))
    )
    return model_outcomes_df.join(metrics_df, [_KEY, "model_name"], "left").select(
        _KEY,
        "model_name",
        "status",
        "rows_processed",
        (F.col("rows_processed") - F.col("test_rows")).alias("train_rows"),
        "test_rows",
        *METRIC_COLUMNS,
    )


@dataclass(frozen=True)
class DeploymentTraining:
    """The training stage of a run, covering multiple deployments at once.

    The ``models`` table is partitioned by deployment. Each partition holds both models and the fitted
    preprocessing artifacts, so they are all overwritten together. See :func:`select_model_artifact`.
    """

    run: Run
    models: str
    forest: ForestSettings
    test_share: float
    seed: int

    def train(
        self,
        df: DataFrame,
        row_id: str,
        feature_cols: Sequence[str],
        preprocessing_artifacts: Mapping[str, DataFrame],
    ) -> DataFrame:
        """Split the data, then fit, save and evaluate the models. Return materialized metrics per deployment and model."""
        workspace = self.run.workspace
        split_df = stratify(df, "label", [_KEY], self.test_share, self.seed, row_id)
        is_test = F.col("is_test")
        split_counts_df = split_df.groupBy(_KEY).agg(
            F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test")
        )
        self.run.log_each(
            split_counts_df,
            F.format_string(
                "TRAINING: split complete | train=%d | test=%d", "train", "test"
            ),
        )

        train_df = split_df.filter("NOT is_test")
        logistic_df, forest_df = run_concurrently(
            workspace.spark,
            lambda: fit_logistic_per_group(train_df, _KEY, feature_cols),
            lambda: fit_forest_per_group(train_df, _KEY, feature_cols, self.forest),
        )
        artifacts = {
            LOGISTIC_MODEL: logistic_df,
            FOREST_MODEL: forest_df,
            **preprocessing_artifacts,
        }
        nested_dfs = [
            artifact.select(_KEY, F.struct(*artifact.drop(_KEY).columns).alias(name))
            for name, artifact in artifacts.items()
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), nested_dfs
        )
        workspace.replace_partitions(
            self.models, combined_df.hint("rebalance", _KEY), _KEY
        )
        self.run.log_each(
            split_counts_df, F.lit("TRAINING: both models fitted and saved")
        )

        saved_df = workspace.read(self.models, combined_df.schema)
        test_df = split_df.filter(is_test).withColumnRenamed("label", "actual")
        logistic_scores_df = score_logistic_per_group(
            test_df, select_model_artifact(saved_df, LOGISTIC_MODEL), _KEY, feature_cols
        )
        forest_scores_df = score_forest_per_group(
            test_df,
            select_model_artifact(saved_df, FOREST_MODEL),
            _KEY,
            row_id,
            feature_cols,
        )
        scores_df = logistic_scores_df.withColumn("model_name", F.lit(LOGISTIC))
        scores_df = scores_df.unionByName(
            forest_scores_df.withColumn("model_name", F.lit(FOREST))
        )
        return materialize(evaluate(scores_df, [_KEY, "model_name"]))


def select_model_artifact(models_df: DataFrame, artifact_name: str) -> DataFrame:
    """Select one artifact, such as ``forest_model``, from a table written by :class:`DeploymentTraining`."""
    return models_df.filter(F.isnotnull(artifact_name)).select(
        _KEY, f"{artifact_name}.*"
    )


def _load_latest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        cast_numeric_columns(
            newest_uploads(read_table(spark, data_dir, "subscriber_uploads"))
        )
    )


def _failure_reason() -> Column:
    """Return a deployment's failure reason from its completeness check and label counts, or null if it is valid."""
    labelled_count = F.col("churners") + F.col("stayers")
    minority_count = F.least("churners", "stayers")
    return F.coalesce(
        rejection_reason(),
        F.when(
            labelled_count < F.col("row_count"),
            f"churn is not always {CHURNED} or {STAYED}",
        ),
        F.when(
            minority_count < MIN_ROWS_PER_LABEL,
            f"a label has fewer than {MIN_ROWS_PER_LABEL} rows",
        ),
    )

"""Check training jobs against brute-force references where the solution is unique, and on holdout data otherwise."""

import math
import random

import numpy as np
import pytest

from holdfast.definitions import sql_definition
from holdfast.features import FEATURES, ONE_HOT_FEATURES
from holdfast.plans import deployments, logs, scoring, training
from holdfast.plans.monitoring import latest_model_metrics
from holdfast.sources.schemas import METRIC_COLUMNS, MODEL_NAMES
from tests.awkward import make_subscriber, make_upload_rows
from tests.support import (
    SMALL_FOREST,
    brute_force_roc_auc,
    assert_same_rows,
    brute_force_logistic,
    run_sql_definition,
    feature_arrays,
    logistic_probability,
    run_duckdb_query,
    read_output_table,
    brute_force_forest_probability,
    write_tables,
)

COEFFICIENTS = ["intercept", *FEATURES]


def features_by_sql(
    data_dir, raw_sql, fit_sql="FROM complete", transform_sql="FROM complete"
):
    """Return features for ``transform_sql`` with preprocessing fitted on ``fit_sql``; both select from ``complete``."""
    return run_duckdb_query(
        data_dir,
        f"""WITH raw AS ({raw_sql}), complete AS (SELECT 0 AS grp, * FROM ({sql_definition("complete_rows")})),
            fitted AS ({fit_sql}), applied AS ({transform_sql}), encoded AS ({sql_definition("encoded_rows")})
            {sql_definition("labelled_features")}""",
    ).to_pandas()


def assert_odds_ratios(result, train_pdf):
    expected = np.exp(brute_force_logistic(*feature_arrays(train_pdf)))
    assert result.set_index("feature_name").odds_ratio[
        COEFFICIENTS
    ].to_numpy() == pytest.approx(expected, rel=1e-9)
    assert list(result.train_rows) == [len(train_pdf)] * len(COEFFICIENTS)


def assert_holdout(result, data_dir):
    assert_same_rows(
        result.drop("is_test", "probability", "predicted"),
        run_sql_definition(data_dir, "feature_matrix"),
    )
    scores = result.toPandas()
    test_pdf = scores[scores.is_test]
    assert len(test_pdf) == math.ceil(3 * len(scores) / 10)
    assert abs(test_pdf.label.sum() - scores.label.mean() * len(test_pdf)) < 1
    assert (scores.predicted == (scores.probability > 0.5)).all()
    assert 0.77 < brute_force_roc_auc(test_pdf.label, test_pdf.probability) < 0.88
    assert test_pdf.probability.mean() == pytest.approx(test_pdf.label.mean(), abs=0.03)
    return scores


def test_logistic_fit(spark, awkward_dir, out):
    result = training.logistic_fit(spark, awkward_dir, out).toPandas()
    assert_odds_ratios(
        result, run_sql_definition(awkward_dir, "feature_matrix").to_pandas()
    )
    assert (
        read_output_table(spark, out, "full_logistic_model").toPandas().converged.all()
    )


def test_no_model_is_fitted_on_single_class_data(spark, tmp_path):
    rows = [make_subscriber(random.Random(n), churn="No") for n in range(10)]
    uploads = make_upload_rows(rows, 1, 0, 0) + make_upload_rows(rows, 1, 1, 10)
    data_dir = write_tables(
        tmp_path, {"subscribers": rows, "subscriber_uploads": uploads}
    )
    assert training.logistic_fit(spark, data_dir).isEmpty()
    assert training.validate_on_newest_upload(spark, data_dir).isEmpty()
    assert deployments.logistic_per_deployment(spark, data_dir).isEmpty()
    assert {
        row.status for row in deployments.run_each_deployment(spark, data_dir).collect()
    } == {"failed"}
    with pytest.raises(training.TooFewRowsError):
        training.logistic_holdout_scores(spark, data_dir)


def test_logistic_holdout_scores(spark, medium_dir):
    scores = assert_holdout(
        training.logistic_holdout_scores(spark, medium_dir), medium_dir
    )
    weights = brute_force_logistic(*feature_arrays(scores[~scores.is_test]))
    assert scores.probability.to_numpy() == pytest.approx(
        logistic_probability(weights, feature_arrays(scores)[0])
    )


def test_forest_holdout_scores(spark, medium_dir):
    scores = assert_holdout(
        training.forest_holdout_scores(spark, medium_dir), medium_dir
    )
    assert scores.groupby(list(FEATURES)).probability.nunique().max() == 1


def test_feature_importance(spark, medium_dir):
    ranking = (
        training.forest_feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature_name")
    )
    assert sorted(ranking.index) == sorted(FEATURES)
    assert ranking.importance.sum() == pytest.approx(1, abs=1e-3)
    assert ranking.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert (ranking.in_top_ten == (ranking.importance_rank <= 10)).all()
    rank = ranking.importance_rank
    assert (
        rank.tenure <= 3
        and rank.total_charges <= 6
        and min(rank.gender_enc, rank.partner_enc) > 3
    )


def test_retraining_overwrites_models_and_appends_to_history(spark, small_dir, out):
    first_run = training.train_and_evaluate(spark, small_dir, out, SMALL_FOREST)
    second_run = training.train_and_evaluate(spark, small_dir, out, SMALL_FOREST)
    assert_same_rows(first_run, second_run)
    labelled_count = run_sql_definition(small_dir, "feature_matrix").num_rows
    for row in second_run.collect():
        assert (row.train_rows + row.test_rows, row.test_rows) == (
            labelled_count,
            math.ceil(3 * labelled_count / 10),
        )
        assert row.tn + row.fp + row.fn + row.tp == row.test_rows
        assert row.f1_score == pytest.approx(
            2 * row.tp / (2 * row.tp + row.fp + row.fn), abs=5.001e-5
        )
        assert row.roc_auc > 0.7

    assert logs.last_run_status(spark, out).first().total_runs_logged == 2
    latest_metrics = latest_model_metrics(spark, out)
    assert {row.total_logged_rows for row in latest_metrics.collect()} == {4}
    assert_same_rows(
        latest_metrics.select("model_name", *METRIC_COLUMNS),
        second_run.select("model_name", *METRIC_COLUMNS),
    )
    assert read_output_table(spark, out, "models/logistic_model").count() == len(
        COEFFICIENTS
    )


def test_training_respects_test_share_and_reaches_expected_auc(spark, medium_dir):
    labelled_count = run_sql_definition(medium_dir, "feature_matrix").num_rows
    for options, test_tenths in (({}, 3), ({"test_share": 0.5, "seed": 7}, 5)):
        for row in training.train_and_evaluate(spark, medium_dir, **options).collect():
            assert (
                row.test_rows == math.ceil(test_tenths * labelled_count / 10)
                and 0.77 < row.roc_auc < 0.88
            )


def test_high_cardinality_predictor_retains_all_categories(spark, tmp_path):
    rng, category_count = random.Random(0), 250
    churn_by_agent = {
        f"agent {n}": rng.choice(["Yes", "No"]) for n in range(category_count)
    }
    rows = [
        make_subscriber(rng, tech_support=agent, churn=churn)
        for agent, churn in churn_by_agent.items()
        for _ in range(12)
    ]
    result = training.train_with_all_predictors(
        spark, write_tables(tmp_path, {"subscribers": rows})
    )
    standard, extended = result.orderBy("feature_count").collect()
    assert extended.feature_count == 14 + 2 * 1 + 6 * 2 + category_count - 1
    assert standard.roc_auc < 0.6 and extended.roc_auc > 0.99


def test_saved_models_score_new_rows_after_failed_retraining(
    spark, awkward_dir, tmp_path, out
):
    scores = scoring.score_with_trained_models(
        spark, awkward_dir, out, SMALL_FOREST
    ).toArrow()
    preprocessed_pdf = (
        run_sql_definition(awkward_dir, "apply_fitted_preprocessing")
        .to_pandas()
        .fillna(0)
    )
    latest_uploads = run_duckdb_query(
        awkward_dir, sql_definition("newest_uploads")
    ).to_pandas()
    one_hot_pdf = latest_uploads[["record_id"]].assign(
        **{
            name: latest_uploads[column] == value
            for name, (column, value) in ONE_HOT_FEATURES.items()
        }
    )
    scored_pdf = scores.to_pandas().merge(preprocessed_pdf).merge(one_hot_pdf)
    assert len(scored_pdf) == len(latest_uploads) == scores.num_rows

    weights = (
        read_output_table(spark, out, "models/logistic_model")
        .toPandas()
        .set_index("feature_name")
        .weight[COEFFICIENTS]
    )
    expected = logistic_probability(
        weights.to_numpy(), scored_pdf[list(FEATURES)].to_numpy(float)
    )
    assert scored_pdf.logistic_probability.to_numpy() == pytest.approx(expected)
    nodes = read_output_table(spark, out, "models/forest_model").toPandas()
    assert scored_pdf.forest_probability.to_numpy() == pytest.approx(
        [
            brute_force_forest_probability(nodes, row)
            for row in scored_pdf.to_dict("records")
        ]
    )

    non_churners = [make_subscriber(random.Random(n), churn="No") for n in range(9)]
    with pytest.raises(training.TooFewRowsError):
        training.train_and_evaluate(
            spark, write_tables(tmp_path, {"subscribers": non_churners}), out
        )
    assert_same_rows(scoring.score_with_trained_models(spark, awkward_dir, out), scores)


def test_validation_does_not_leak_latest_uploads_into_training(spark, awkward_dir):
    raw_sql = """SELECT *, uploaded_at = max(uploaded_at) OVER (PARTITION BY deployment_id) AS newest
             FROM subscriber_uploads QUALIFY churn IN ('Yes', 'No')"""
    train_sql = "FROM complete WHERE NOT newest"
    test_sql = "FROM complete WHERE newest"
    train_pdf, test_pdf = (
        features_by_sql(awkward_dir, raw_sql, train_sql, transform_sql).fillna(0)
        for transform_sql in (train_sql, test_sql)
    )
    probabilities = logistic_probability(
        brute_force_logistic(*feature_arrays(train_pdf)), feature_arrays(test_pdf)[0]
    )
    log_loss = -np.log(
        np.where(test_pdf.label == 1, probabilities, 1 - probabilities)
    ).mean()
    expected = (
        len(train_pdf),
        len(test_pdf),
        test_pdf.label.mean(),
        probabilities.mean(),
        log_loss,
        brute_force_roc_auc(test_pdf.label, probabilities),
    )
    assert tuple(
        training.validate_on_newest_upload(spark, awkward_dir).first()
    ) == pytest.approx(expected, rel=1e-9)


def test_each_deployment_model_is_fitted_on_its_own_rows(
    spark, awkward_dir, out, as_if_huge
):
    result = deployments.logistic_per_deployment(spark, awkward_dir, out).toPandas()
    skipped = dict(read_output_table(spark, out, "skipped_deployments").collect())
    assert sorted(skipped) == [3, 4, 5]
    assert sorted(result.deployment_id.unique()) == [-9, 1, 2, 6, 7, 8, 2**40]
    for deployment_id, model in result.groupby("deployment_id"):
        raw_sql = f"FROM ({sql_definition('newest_uploads')}) WHERE deployment_id = {deployment_id}"
        assert_odds_ratios(model, features_by_sql(awkward_dir, raw_sql))


def test_deployment_failures_are_isolated(spark, awkward_dir, out, as_if_huge):
    result = deployments.run_each_deployment(
        spark, awkward_dir, out, SMALL_FOREST
    ).toPandas()
    assert (
        result.groupby("deployment_id").model_name.apply(sorted).map(tuple)
        == MODEL_NAMES
    ).all()
    errors = {
        row.deployment_id: row.error
        for row in read_output_table(spark, out, "run_outcomes").collect()
    }
    assert errors[3] == "values are still missing in: total_charges"
    assert errors[6] == "values are still missing in: customer_id,gender"
    assert errors[7] == "churn is not always Yes or No"
    assert errors[8] == "a label has fewer than 2 rows"

    succeeded = result[result.status == "success"]
    failed = result[result.status == "failed"]
    row_counts = {
        row.deployment_id: (row.rows_processed, row.train_rows, row.test_rows)
        for row in succeeded.itertuples()
    }
    assert row_counts == {
        1: (150, 105, 45),
        2: (30, 21, 9),
        -9: (4, 2, 2),
        2**40: (45, 31, 14),
    }
    assert (failed.rows_processed == 0).all() and failed[
        ["train_rows", *METRIC_COLUMNS]
    ].isna().all(axis=None)
    assert read_output_table(spark, out, "model_metrics").count() == len(succeeded)
    for artifact_name in (
        "forest_model",
        "logistic_model",
        "fitted_numbers",
        "fitted_codes",
    ):
        artifact_df = deployments.select_model_artifact(
            read_output_table(spark, out, "deployment_models"), artifact_name
        )
        assert {row.deployment_id for row in artifact_df.collect()} == set(row_counts)

    logged_statuses = {
        row.deployment_id: row.status
        for row in logs.last_run_status(spark, out).collect()
    }
    assert logged_statuses == dict(zip(result.deployment_id, result.status))
    assert logs.logged_confusion_matrices(spark, out).count() == len(succeeded)
    durations = (
        read_output_table(spark, out, "run_outcomes")
        .toPandas()
        .groupby("status")
        .duration_sec.max()
    )
    assert durations.failed < durations.success


def test_deployment_models_reach_expected_holdout_auc(spark, medium_dir):
    result = (
        deployments.run_each_deployment(spark, medium_dir)
        .toPandas()
        .dropna(subset="roc_auc")
    )
    for _, runs in result.groupby("model_name"):
        assert 0.66 < np.average(runs.roc_auc, weights=runs.test_rows) < 0.88

"""Tests for the label model on votes of known accuracy, and for the quality classifier against unseen labels."""

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.kernels.optimize import log_loss, minimize
from holdfast.llm.quality import NO_OPINION, LabelModel, QualityModel
from holdfast.llm.tables import read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import brute_force_logistic


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracy = np.array([[0.9, 0.6, 0.4, 0.8, 0.7], [0.95, 0.99, 0.9, 0.7, 0.85]])
    true_labels = (rng.random(200_000) < 0.8).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracy[true_labels],
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.3] = NO_OPINION
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy == pytest.approx(
        accuracy, abs=0.02
    ) and model.prose_share == pytest.approx(0.8, abs=0.01)


def test_minimize_matches_newtons_method():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 6))
    targets = rng.random(300)
    design_matrix = np.column_stack([np.ones(300), features])
    penalty_mask = np.arange(7) > 0

    def objective(weights):
        loss, logit_gradients = log_loss(design_matrix @ weights, targets, np.ones(300))
        return (
            loss + (weights**2 @ penalty_mask) / 2,
            logit_gradients @ design_matrix + weights * penalty_mask,
        )

    fitted_weights = minimize(objective, np.zeros(7), tolerance=1e-13)
    assert fitted_weights == pytest.approx(
        brute_force_logistic(features, targets), abs=1e-5
    )


def test_drops_junk_and_keeps_prose_despite_many_duplicates(spark):
    prose_texts = [*map(prose, range(150)), "Yes.", prose("long", 30_000)]
    junk_texts = [*map(junk, range(24)), "again " * 30_000]
    docs = with_conflicting_columns(
        documents(
            spark,
            with_edge_case_rows([*prose_texts, *junk_texts, *[junk_texts[0]] * 400]),
        )
    )
    model = QualityModel.fit(docs)
    scored_df = model.score(docs)
    kept_by_text = {row.text: row.kept for row in scored_df.collect()}
    assert all(kept_by_text[text] for text in prose_texts) and not any(
        kept_by_text[text] for text in [*junk_texts, None, ""]
    )
    assert to_multiset(model.drop_junk(docs)) == {
        row: count for row, count in to_multiset(docs).items() if kept_by_text[row[1]]
    }
    assert_columns_preserved(scored_df, replaced=["score"])


@pytest.mark.parametrize("count", [1, 60])
def test_clean_corpus_retains_all_documents(spark, count):
    docs = documents(
        spark, [(seed, prose(seed, 1 + seed**2 % 300)) for seed in range(count)]
    )
    assert QualityModel.fit(docs).drop_junk(docs).count() == count


def test_job_agrees_with_quality_labels(spark, medium_dir):
    scores = (
        jobs.quality_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    retention_rate = scores.groupby("quality").kept.mean()
    assert retention_rate[0] < 0.05 and retention_rate[1] > 0.99

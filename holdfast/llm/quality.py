"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote prose or junk on each text, or abstain. Expectation-maximisation
estimates each function's per-class accuracy from their agreement (Dawid and Skene, 1979), which turns
a text's votes into a posterior label. These soft labels train a linear scorer on hashed word features.
Only the scorer is used at inference time, including for documents on which every function abstains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.documents import temp_column_name, with_text_metrics
from holdfast.llm.kernels.arrays import sizes_to_offsets, offsets_to_row_indices
from holdfast.llm.kernels.optimize import log_loss, minimize, sigmoid
from holdfast.llm.kernels.prose import Words
from holdfast.llm.kernels.text import iter_text_slices
from holdfast.llm.sampling import collect_sample, distinct_texts, sample_per_label
from holdfast.operators.joins import join_lookup
from holdfast.runtime import create_small_dataframe

JUNK, PROSE, NO_OPINION = range(3)

_HASH_BUCKETS = 2**18
_L2_PENALTY = 0.02
# Pseudocount of neutral words added to each text, which keeps the scores of very short texts near the prior.
_SMOOTHING_WORDS = 10
# The prior assumes that a labelling function detects half of all junk and rarely misclassifies prose.
_PRIOR_ACCURACY = np.array([[0.5], [0.99]])
_PRIOR_VOTES = 4
_MAX_EM_STEPS = 200


class LabellingFunction(NamedTuple):
    """Vote junk if a metric is at or beyond ``junk_at``, prose if at or beyond ``prose_at``, and abstain in between."""

    measure: str
    prose_at: float
    junk_at: float
    min_words: int

    def votes(self, metrics: dict[str, np.ndarray], n_words: np.ndarray) -> np.ndarray:
        junk_score = (metrics[self.measure] - self.prose_at) / (
            self.junk_at - self.prose_at
        )
        return np.select(
            [n_words < self.min_words, junk_score >= 1, junk_score <= 0],
            [NO_OPINION, JUNK, PROSE],
            NO_OPINION,
        )


# The overlap is intentional: each common kind of junk triggers several functions, which lets EM estimate their accuracy.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_share", prose_at=0.02, junk_at=0.06, min_words=5),
    LabellingFunction("letter_share", prose_at=0.92, junk_at=0.75, min_words=30),
    LabellingFunction("capital_share", prose_at=0.15, junk_at=0.40, min_words=10),
    LabellingFunction("plain_word_share", prose_at=0.85, junk_at=0.70, min_words=10),
    LabellingFunction("short_word_share", prose_at=0.20, junk_at=0.08, min_words=30),
    LabellingFunction("stray_mark_share", prose_at=0.08, junk_at=0.25, min_words=5),
    LabellingFunction("sentence_end_share", prose_at=0.20, junk_at=0.45, min_words=20),
    LabellingFunction("stutter_share", prose_at=0.08, junk_at=0.25, min_words=10),
    LabellingFunction(
        "repeated_trigram_share", prose_at=0.25, junk_at=0.50, min_words=20
    ),
    LabellingFunction("top_word_share", prose_at=0.15, junk_at=0.30, min_words=30),
    LabellingFunction("single_use_share", prose_at=0.40, junk_at=0.20, min_words=10),
    LabellingFunction("vocabulary_growth", prose_at=0.85, junk_at=0.72, min_words=20),
)


class LabelModel(NamedTuple):
    """Dawid-Skene model with class prior ``prose_share`` and per-class vote accuracies ``accuracy[class, labeller]``."""

    prose_share: float
    accuracy: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM from the distinct vote patterns in ``votes`` and the number of texts with each."""
        model = cls(0.5, np.repeat(_PRIOR_ACCURACY, votes.shape[1], axis=1))
        for _ in range(_MAX_EM_STEPS):
            prose_counts = counts * model.posterior(votes)
            class_counts = np.stack([counts - prose_counts, prose_counts])
            correct_counts = np.stack(
                [class_counts[label] @ (votes == label) for label in (JUNK, PROSE)]
            )
            accuracy = (correct_counts + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                class_counts @ (votes != NO_OPINION) + _PRIOR_VOTES
            )
            model, previous_model = (
                cls((prose_counts.sum() + 1) / (counts.sum() + 2), accuracy),
                model,
            )
            if np.allclose(model.accuracy, previous_model.accuracy, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of ``votes``."""
        junk_log_likelihood, prose_log_likelihood = (
            (votes == label) @ np.log(self.accuracy[label])
            + (votes == 1 - label) @ np.log1p(-self.accuracy[label])
            for label in (JUNK, PROSE)
        )
        return sigmoid(self.prior_log_odds + prose_log_likelihood - junk_log_likelihood)

    @property
    def prior_log_odds(self) -> float:
        return np.log(self.prose_share / (1 - self.prose_share))


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier consisting of a label model and hashed feature weights trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        sample_bytes: int = 2**21,
        seed: int = 42,
    ) -> "QualityModel":
        """Fit the model using only the deduplicated texts of ``docs``.

        The label model is fitted on the votes for all texts, which collects at most ``3 ** len(labellers)``
        distinct patterns to the driver. The scorer is fitted on ``sample_bytes`` per class. An empty
        DataFrame produces a model that keeps every text with at least one word.
        """
        texts_df = distinct_texts(
            with_text_metrics(docs, partial(_encode_votes, labellers), "ballot long"),
            "ballot",
        )
        pattern_counts = texts_df.groupBy("ballot").count().toArrow().sort_by("ballot")
        encoded_votes = pattern_counts["ballot"].to_numpy()
        votes = encoded_votes[:, None] // 3 ** np.arange(len(labellers)) % 3
        label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())

        posterior = label_model.posterior(votes)
        pseudo_labels = zip(
            encoded_votes.tolist(),
            posterior.tolist(),
            (posterior >= 0.5).astype(int).tolist(),
        )
        pseudo_labels = create_small_dataframe(
            docs.sparkSession, pseudo_labels, "ballot long, posterior double, label int"
        )
        sample_df = sample_per_label(
            docs, join_lookup(texts_df, pseudo_labels, ["ballot"]), sample_bytes, seed
        )
        return cls(label_model, _fit_scorer(collect_sample(sample_df), label_model))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability of prose, and the ``kept`` flag. Texts that are null or have no words score 0."""
        scored_df = with_text_metrics(
            docs,
            partial(_score_texts, self.labels, self.weights, "score"),
            "score double",
        )
        return scored_df.withColumn("kept", scored_df.score >= threshold)

    def drop_junk(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` flags as ``kept``, with their columns unchanged."""
        score_col = temp_column_name()
        scored_df = with_text_metrics(
            docs,
            partial(_score_texts, self.labels, self.weights, score_col),
            f"{score_col} double",
        )
        return scored_df.filter(scored_df[score_col] >= threshold).drop(score_col)


def _score_texts(
    labels: LabelModel, weights: np.ndarray, name: str, texts: pa.Array
) -> dict[str, np.ndarray]:
    words = Words(texts)
    raw_scores = words.totals(weights[words.features(_HASH_BUCKETS)].sum(axis=0))
    return {
        name: sigmoid(
            labels.prior_log_odds + raw_scores / (words.n_words + _SMOOTHING_WORDS)
        )
        * (words.n_words > 0)
    }


def _encode_votes(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Encode each text's votes as a base-3 integer with one digit per labelling function."""
    words = Words(texts)
    metrics = words.measures()
    votes = [labeller.votes(metrics, words.n_words) for labeller in labellers]
    return {"ballot": 3 ** np.arange(len(votes)) @ np.array(votes)}


def _fit_scorer(sample: pa.Table, labels: LabelModel) -> np.ndarray:
    if not len(sample):
        return np.zeros(_HASH_BUCKETS)
    batches = map(
        Words, (texts for _, texts in iter_text_slices(sample["text"].combine_chunks()))
    )
    features, n_words = map(
        np.hstack,
        zip(*((words.features(_HASH_BUCKETS), words.n_words) for words in batches)),
    )
    text_idx = offsets_to_row_indices(sizes_to_offsets(n_words))
    scale = 1 / (n_words + _SMOOTHING_WORDS)
    label = sample["label"].to_numpy()
    posterior = sample["posterior"].to_numpy()
    # The sample is class-balanced, so reweight it to match the class distribution of the corpus.
    sample_weights = (
        len(label)
        * np.where(label, labels.prose_share, 1 - labels.prose_share)
        / np.bincount(label)[label]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        raw_scores = np.bincount(
            text_idx,
            sum(weights.take(feature_idx) for feature_idx in features),
            minlength=len(label),
        )
        loss, score_grads = log_loss(
            labels.prior_log_odds + raw_scores * scale, posterior, sample_weights
        )
        score_grads = (score_grads * scale)[text_idx]
        gradient = sum(
            np.bincount(feature_idx, score_grads, minlength=_HASH_BUCKETS)
            for feature_idx in features
        )
        return (
            loss + _L2_PENALTY / 2 * (weights @ weights),
            gradient + _L2_PENALTY * weights,
        )

    return minimize(objective, np.zeros(_HASH_BUCKETS), tolerance=1e-3)

"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import with_text_metrics
from holdfast.llm.kernels.arrays import to_list_array, to_struct_array
from holdfast.llm.kernels.optimize import log_loss, minimize, sigmoid
from holdfast.llm.kernels.tagging import Tagger, Tokens, tags_from_text_labels
from holdfast.llm.sampling import collect_sample, hashed_texts, sample_per_label
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize

# Under the prior, a document is toxic if its maximum token probability exceeds 0.5.
_PRIOR_WEIGHTS = np.array([-4.0, 8.0, 0.0, 0.0])
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that score a document from its aggregated marginals."""

    tagger: Tagger
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        spans_col: str | None = None,
        sample_bytes: int = 2**21,
        seed: int = 42,
        labels: DataFrame | None = None,
    ) -> "ToxicityModel":
        """Train on ``text`` and ``label`` (1 for toxic, else 0), sampling ``sample_bytes`` per class.

        ``spans_col`` optionally names a column of annotations in the format returned by :meth:`score`.
        Without it, token labels are inferred from the words and stems that distinguish toxic texts.
        Rows with a null text or label are ignored, and duplicates count once. If there are no toxic
        examples, the model classifies nothing as toxic.

        If ``labels`` is given (one row per ``doc_id``), labels and spans are read from it. It is joined to
        the text hashes only, because joining it to the documents would shuffle the full texts.
        """
        docs = docs.filter(F.col("text").isNotNull())
        sample = collect_sample(
            sample_per_label(
                docs, _labelled_texts(docs, labels, spans_col), sample_bytes, seed
            )
        )
        tokens = Tokens.of(sample["text"].combine_chunks())
        is_toxic = sample["label"].to_numpy()
        tags = (
            _tags_from_spans(tokens, sample["spans"])
            if spans_col
            else tags_from_text_labels(tokens, is_toxic)
        )
        tagger = Tagger.fit(tokens, tags)
        features = _summarize_token_scores(
            tokens, tagger.marginals(tokens), len(sample)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_grads = log_loss(
                weights @ features, is_toxic, np.ones(len(is_toxic))
            )
            offset = weights - _PRIOR_WEIGHTS
            return (
                loss + _L2_PENALTY / 2 * (offset @ offset),
                features @ logit_grads + _L2_PENALTY * offset,
            )

        return cls(tagger, minimize(objective, _PRIOR_WEIGHTS))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``toxic_spans``, the runs of consecutive tokens with probability above 0.5.

        Each span has ``start`` and exclusive ``end`` character offsets and its maximum token ``probability``.
        Only the text is used. A null or empty text has no spans and is scored as non-toxic.
        """
        spans_ddl = (
            "toxic_spans array<struct<start: int, end: int, probability: double>>"
        )
        return with_text_metrics(
            docs,
            partial(_measure, self.tagger, self.weights),
            f"score double, {spans_ddl}",
        )


def _labelled_texts(
    docs: DataFrame, labels: DataFrame | None, spans_col: str | None
) -> DataFrame:
    """Return distinct rows of ``text_hash``, ``size``, boolean ``label`` and optional ``spans`` for labelled texts."""
    span_cols = [spans_col] if spans_col else []
    if labels is None:
        texts = hashed_texts(docs, "label", *span_cols)
    else:
        texts = join_lookup(
            hashed_texts(docs, "doc_id"),
            labels.select("doc_id", "label", *span_cols),
            ["doc_id"],
        )
    label_cols = (F.col("label") == 1).alias("label"), *(
        F.col(name).alias("spans") for name in span_cols
    )
    return materialize(
        texts.filter(F.col("label").isNotNull())
        .select("text_hash", "size", *label_cols)
        .distinct()
    )


def _measure(
    tagger: Tagger, weights: np.ndarray, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    tokens = Tokens.of(texts)
    marginals = tagger.marginals(tokens)
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.follows[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    max_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = to_struct_array(
        start=tokens.start[first], end=tokens.end[last], probability=max_probs
    )
    return {
        # Round because the last floating-point digits depend on how texts are batched.
        "score": sigmoid(
            weights @ _summarize_token_scores(tokens, marginals, len(texts))
        ).round(9),
        "toxic_spans": to_list_array(
            np.searchsorted(tokens.text[first], np.arange(len(texts) + 1)), spans
        ),
    }


def _summarize_token_scores(
    tokens: Tokens, marginals: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return per-text features: intercept, max token probability, and tanh-scaled toxic token count and density."""
    max_probs = np.zeros(n_texts)
    expected_counts = np.bincount(tokens.text, marginals, minlength=n_texts)
    np.maximum.at(max_probs, tokens.text, marginals)
    toxic_pct = (
        100
        * expected_counts
        / np.maximum(np.bincount(tokens.text, minlength=n_texts), 100)
    )
    return np.stack(
        [np.ones(n_texts), max_probs, np.tanh(expected_counts / 2), np.tanh(toxic_pct)]
    )


def _tags_from_spans(tokens: Tokens, spans: pa.ChunkedArray) -> np.ndarray:
    tags = np.zeros(len(tokens.text), bool)
    offsets = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for doc_slice, doc_spans in zip(
        map(slice, offsets, offsets[1:]), spans.to_pylist()
    ):
        for span in doc_spans or ():
            tags[doc_slice] |= (tokens.start[doc_slice] < span["end"]) & (
                tokens.end[doc_slice] > span["start"]
            )
    return tags

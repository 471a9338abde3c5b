"""Tokenisation, feature extraction and a conditional random field (CRF) for tagging toxic tokens."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.kernels.arrays import (
    SpanHasher,
    hash_columns,
    offsets_to_row_indices,
    find_true_runs,
)
from holdfast.llm.kernels.chain import forward_backward
from holdfast.llm.kernels.optimize import minimize
from holdfast.llm.kernels.text import DIGIT, Characters, iter_text_slices

_PREFIX_LENGTHS = range(3, 9)
_RIDGE = 0.05
_PRIOR_BIAS = -6.0
_CUE_PRECISION = 0.8
_CUE_TEXTS = 2
_CUE_SEARCHES = 2
_COUNTS_PER_TEXT = 4


class Tokens(NamedTuple):
    """The alphanumeric tokens of a batch of texts, with character offsets relative to each text.

    ``word`` indexes a column of ``features``, which holds hashes of the lowercased word and its proper prefixes.
    Prefixes let the model recognise a stem with a suffix unseen in training. 0 marks a missing feature.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        parts = [
            cls(
                *np.zeros((4, 0), np.int32),
                np.zeros((len(_PREFIX_LENGTHS) + 1, 0), np.uint64)
            )
        ]
        vocab_offset = 0
        for text_offset, text_slice in iter_text_slices(texts):
            characters = Characters(text_slice)
            starts, ends = find_true_runs(characters.kinds >= DIGIT)
            text_indices, hash_spans = offsets_to_row_indices(
                np.searchsorted(starts, characters.bounds)
            ), SpanHasher(characters.folded)
            encoded = pc.dictionary_encode(hash_spans(starts, ends))
            word_ids = encoded.indices.to_numpy()
            token_by_word = np.empty(len(encoded.dictionary), np.int64)
            token_by_word[word_ids] = np.arange(len(word_ids))
            word_starts, word_ends = starts[token_by_word], ends[token_by_word]
            prefix_hashes = [
                hash_spans(word_starts, np.minimum(word_starts + n, word_ends))
                * (word_starts + n < word_ends)
                for n in _PREFIX_LENGTHS
            ]
            text_starts = characters.bounds[text_indices]
            columns = np.array(
                [
                    text_offset + text_indices,
                    starts - text_starts,
                    ends - text_starts,
                    vocab_offset + word_ids,
                ],
                np.int32,
            )
            parts.append(
                cls(
                    *columns,
                    np.stack(
                        [hash_columns(encoded.dictionary.to_numpy()), *prefix_hashes]
                    )
                )
            )
            vocab_offset += len(token_by_word)
        return cls(*map(np.hstack, zip(*parts)))

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        return np.diff(self.text, prepend=-1) == 0


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger. ``weights`` holds one weight per feature, then the bias and the toxic-to-toxic transition score."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, tokens: Tokens, is_toxic: np.ndarray) -> "Tagger":
        """Maximise the L2-regularised likelihood of the tags. Features absent from all toxic tokens are dropped."""
        features = np.setdiff1d(
            tokens.features[:, tokens.word[is_toxic]], np.zeros(1, np.uint64)
        )
        feature_indices = _lookup_feature_indices(tokens, features)
        has_previous = tokens.follows
        n_toxic_pairs = (is_toxic & np.roll(is_toxic, 1) & has_previous).sum()
        prior = np.append(np.zeros(len(features)), [_PRIOR_BIAS, 0.0])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = _emission_scores(weights, feature_indices)[tokens.word]
            deviation = weights - prior
            marginals, pair_marginals, log_partition = forward_backward(
                emissions, weights[-1] * has_previous
            )
            residuals = np.bincount(
                tokens.word, marginals - is_toxic, minlength=feature_indices.shape[1]
            )
            feature_gradient = sum(
                np.bincount(indices, residuals, minlength=len(features) + 1)
                for indices in feature_indices
            )
            gradient = np.append(
                feature_gradient[:-1],
                [residuals.sum(), pair_marginals @ has_previous - n_toxic_pairs],
            )
            loss = log_partition - emissions @ is_toxic - weights[-1] * n_toxic_pairs
            return (
                loss + _RIDGE / 2 * (deviation @ deviation),
                gradient + _RIDGE * deviation,
            )

        return cls(features, minimize(objective, prior, tolerance=2e-3))

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic."""
        emissions = _emission_scores(
            self.weights, _lookup_feature_indices(tokens, self.features)
        )[tokens.word]
        return forward_backward(emissions, self.weights[-1] * tokens.follows)[0]


def tags_from_text_labels(tokens: Tokens, is_toxic_text: np.ndarray) -> np.ndarray:
    """Tag the tokens in toxic texts that have a *cue*: a word or prefix that almost never occurs in clean texts.

    A cue must occur in multiple toxic texts, with an association too strong to be chance given the
    number of features. Occurrences are deduplicated by their neighbouring words and capped per text,
    so neither near-duplicates nor one long text can create a cue. Toxic texts with no cue are
    searched again separately to detect rarer kinds of abuse.
    """
    in_toxic_text = is_toxic_text[tokens.text]
    word_hashes = tokens.features[0, tokens.word]
    _, unique_indices = np.unique(
        hash_columns(
            word_hashes,
            np.roll(word_hashes, 1),
            np.roll(word_hashes, -1),
            in_toxic_text,
        ),
        return_index=True,
    )
    toxic_indices = unique_indices[in_toxic_text[unique_indices]]
    clean_indices = unique_indices[~in_toxic_text[unique_indices]]
    tags = np.zeros(len(in_toxic_text), bool)
    for _ in range(_CUE_SEARCHES):
        for feature_hashes in tokens.features:
            tags |= (
                _is_cue(feature_hashes, tokens, toxic_indices, clean_indices)[
                    tokens.word
                ]
                & in_toxic_text
            )
        toxic_indices = toxic_indices[
            ~np.isin(tokens.text[toxic_indices], tokens.text[tags])
        ]
    return tags


def _is_cue(
    feature_hashes: np.ndarray,
    tokens: Tokens,
    toxic_indices: np.ndarray,
    clean_indices: np.ndarray,
) -> np.ndarray:
    """Return, for each word, whether its feature in ``feature_hashes`` separates toxic-text tokens from clean ones."""
    hashes, feature_ids = np.unique(feature_hashes, return_inverse=True)
    feature_text_keys, counts = np.unique(
        feature_ids[tokens.word[toxic_indices]] << 32 | tokens.text[toxic_indices],
        return_counts=True,
    )
    doc_frequency = np.bincount(feature_text_keys >> 32, minlength=len(hashes))
    toxic_counts = np.bincount(
        feature_text_keys >> 32, np.minimum(counts, _COUNTS_PER_TEXT), len(hashes)
    )
    clean_counts = np.bincount(
        feature_ids[tokens.word[clean_indices]], minlength=len(hashes)
    )
    base_rate = (len(toxic_indices) + 1) / (len(toxic_indices) + len(clean_indices) + 2)
    log_likelihood_ratio = toxic_counts * np.log(
        _CUE_PRECISION / base_rate
    ) + clean_counts * np.log((1 - _CUE_PRECISION) / (1 - base_rate))
    meets_precision = toxic_counts >= _CUE_PRECISION * (toxic_counts + clean_counts + 1)
    return (
        meets_precision
        & (log_likelihood_ratio > np.log1p(len(hashes)))
        & (doc_frequency >= _CUE_TEXTS)
        & (hashes != 0)
    )[feature_ids]


def _lookup_feature_indices(tokens: Tokens, features: np.ndarray) -> np.ndarray:
    """Return the index of each word feature in ``features``; unknown features map to ``len(features)``."""
    indices = pc.index_in(tokens.features.ravel(), pa.array(features)).fill_null(
        len(features)
    )
    return indices.to_numpy().reshape(tokens.features.shape)


def _emission_scores(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    feature_weights = np.append(weights[:-2], 0.0)
    return (
        sum(feature_weights.take(indices) for indices in feature_indices) + weights[-2]
    )

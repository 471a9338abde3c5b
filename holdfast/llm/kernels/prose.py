"""Text quality features for separating prose from junk: per-text statistics and hashed word features."""

import numpy as np
import pyarrow as pa

from holdfast.llm.kernels.arrays import (
    SpanHasher,
    hash_columns,
    occurrences,
    offsets_to_row_indices,
    find_true_runs,
)
from holdfast.llm.kernels.text import (
    DIGIT,
    LOWER,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    Characters,
)


class Words:
    """The whitespace-delimited words of a batch of texts.

    ``text`` holds each word's text index, and ``n_words`` holds each text's word count.
    """

    def __init__(self, texts: pa.Array):
        self._characters = characters = Characters(texts)
        starts, ends = find_true_runs(characters.kinds != SPACE)
        offsets = np.searchsorted(starts, characters.bounds)
        self.text = offsets_to_row_indices(offsets)
        self.n_words = np.diff(offsets)
        self._length = ends - starts
        self._hash = SpanHasher(characters.folded)(starts, ends)
        self._first = characters.kinds[starts]
        self._last = characters.kinds[ends - 1]
        self._second = characters.kinds[starts + 1]
        self._last_but_one = characters.kinds[ends - 2]

        self._opens_text = np.diff(self.text, prepend=-1) > 0
        word_keys = hash_columns(self._hash, self.text)
        self._frequency = occurrences(word_keys)
        self._stutters = word_keys == self._previous(word_keys)
        self._echoes = (
            occurrences(
                hash_columns(
                    word_keys,
                    self._previous(word_keys),
                    self._previous(self._previous(word_keys)),
                )
            )
            > 1
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return per-text character and word statistics, keyed by name."""
        characters = self._characters
        n_words = np.maximum(self.n_words, 1)
        bin_indices = (
            offsets_to_row_indices(characters.bounds) * (LOWER + 1) + characters.kinds
        )
        class_counts = (
            np.bincount(bin_indices, minlength=len(n_words) * (LOWER + 1))
            .reshape(len(n_words), -1)
            .T
        )
        n_visible = np.maximum(class_counts[SYMBOL:].sum(axis=0), 1)
        n_letters = class_counts[UPPER:].sum(axis=0)
        has_plain_ending = (self._last >= DIGIT) | (
            (self._last != SYMBOL) & (self._last_but_one >= DIGIT)
        )
        is_plain = (self._first >= DIGIT) & has_plain_ending
        has_stray_punctuation = (self._last < DIGIT) & (self._last_but_one < DIGIT)
        max_frequency = np.zeros(len(n_words), np.int64)
        np.maximum.at(max_frequency, self.text, self._frequency)
        return {
            "symbol_share": class_counts[SYMBOL] / n_visible,
            "letter_share": n_letters / n_visible,
            "capital_share": class_counts[UPPER] / np.maximum(n_letters, 1),
            "plain_word_share": self.totals(is_plain) / n_words,
            "short_word_share": self.totals(is_plain & (self._length <= 3)) / n_words,
            "stray_mark_share": self.totals(has_stray_punctuation) / n_words,
            "sentence_end_share": self.totals(self._last == STOP) / n_words,
            "stutter_share": self.totals(self._stutters) / n_words,
            "repeated_trigram_share": self.totals(self._echoes) / n_words,
            "top_word_share": max_frequency / n_words,
            "single_use_share": self.totals(self._frequency == 1)
            / np.maximum(self.totals(1 / self._frequency), 1),
            "vocabulary_growth": np.log1p(self.totals(1 / self._frequency))
            / np.log1p(n_words),
        }

    def features(self, n_buckets: int) -> np.ndarray:
        """Return one column of hash buckets per word, encoding spelling, shape (alone and in context) and repetition."""
        shape = hash_columns(
            self._first << 3 | self._second, self._last_but_one << 3 | self._last
        )
        feature_hashes = [
            self._hash,
            shape,
            hash_columns(shape, np.minimum(self._length, 24) // 3),
            hash_columns(shape, self._previous(shape)),
            hash_columns(self._stutters + 2 * self._echoes),
            hash_columns(np.minimum(self._frequency, 2) + 4),
        ]
        return np.array(
            [hashes % np.uint64(n_buckets) for hashes in feature_hashes], np.int32
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by text."""
        return np.bincount(self.text, values, minlength=len(self.n_words))

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.where(self._opens_text, 0, np.roll(values, 1))

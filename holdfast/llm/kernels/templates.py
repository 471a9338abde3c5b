"""Tokenize texts into sliding windows, either verbatim or as templates with typed placeholders for variable tokens."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.kernels.arrays import (
    SpanHasher,
    group_offsets,
    to_list_array,
    hash_columns,
)
from holdfast.llm.kernels.text import DIGIT, UPPER, Characters

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

_PLACEHOLDERS = hash_columns(np.arange(5))


class _Tokens(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    value: np.ndarray


class TemplateWindower:
    """Extract token windows from texts with at least ``min_tokens`` tokens, ignoring case, punctuation and whitespace.

    ``vocabulary`` lists (kind, spellings) for words whose kind cannot be inferred from their characters.
    All spellings in an entry normalize to the same slot value. Any other token is classified as a
    number if it is written in digits, and as a name if it is capitalized.
    """

    def __init__(
        self, min_tokens: int, vocabulary: Sequence[tuple[int, Sequence[str]]]
    ):
        self.min_tokens = min_tokens
        entries = [
            (kind, spelling, spellings[0])
            for kind, spellings in vocabulary
            for spelling in spellings
        ]
        kinds, spellings, canonical_forms = zip(*entries)
        self._kinds = np.array(kinds)
        self._spellings = _hash_words(spellings)
        self._meanings = _hash_words(canonical_forms)

    def windows(
        self,
        texts: pa.Array,
        bloom_filter: np.ndarray | None,
        window_specs: Sequence[tuple[bool, int]],
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the text indices and window columns for each (verbatim, width) in ``window_specs``.

        If ``bloom_filter`` is given (see :func:`bloom_filter_bits`), only matching windows are returned.
        ``slots`` holds one value per token, with 0 for a plain word. A text is skipped if none of its
        matching windows contains a plain word, as in a table of numbers.
        """
        characters = Characters(texts)
        raw_tokens = _tokenize(characters)
        typed_tokens = self._typed(characters, raw_tokens)
        is_long_enough = (
            np.diff(np.searchsorted(raw_tokens.start, characters.bounds))
            >= self.min_tokens
        )
        for is_verbatim, width in window_specs:
            tokens = raw_tokens if is_verbatim else typed_tokens
            is_slot = tokens.kind != WORD
            starts = np.arange(len(is_slot) - width + 1)
            hashes = SpanHasher(
                np.where(is_slot, _PLACEHOLDERS[tokens.kind], tokens.value)
            )(starts, starts + width)
            if bloom_filter is not None:
                starts = np.flatnonzero(
                    bloom_filter_bits(hashes)
                    & ~bloom_filter[hashes.view(np.int64) & len(bloom_filter) - 1]
                    == 0
                )
            offsets = np.searchsorted(tokens.start, characters.bounds)
            text_idx = np.searchsorted(offsets[1:], starts, side="right")
            token_idx = starts[:, None] + np.arange(width)
            is_valid = (starts + width <= offsets[text_idx + 1]) & is_long_enough[
                text_idx
            ]
            is_valid &= np.isin(
                text_idx, text_idx[is_valid & ~is_slot[token_idx].all(axis=1)]
            )
            starts = starts[is_valid]
            text_idx = text_idx[is_valid]
            token_idx = token_idx[is_valid]
            slots = np.where(
                is_slot[token_idx], tokens.value.view(np.int64)[token_idx], 0
            )
            columns = {
                "verbatim": np.full(len(starts), is_verbatim),
                "hash": hashes[starts].view(np.int64),
                "bits": bloom_filter_bits(hashes[starts]).view(np.int64),
                "position": starts - offsets[text_idx],
                "width": np.full(len(starts), width),
                "n_tokens": np.diff(offsets)[text_idx],
                "start": tokens.start[starts] - characters.bounds[text_idx],
                "end": tokens.end[starts + width - 1] - characters.bounds[text_idx],
                "slots": to_list_array(
                    np.arange(len(starts) + 1) * width, slots.ravel()
                ),
            }
            yield text_idx, columns

    def _typed(self, characters: Characters, tokens: _Tokens) -> _Tokens:
        first_char_kind = characters.kinds[tokens.start]
        value = tokens.value.copy()
        kind = np.select(
            [first_char_kind == DIGIT, first_char_kind == UPPER], [NUMBER, NAME], WORD
        )
        vocab_idx = (
            pc.index_in(value, pa.array(self._spellings)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(vocab_idx >= 0)
        kind[matched], value[matched] = (
            self._kinds[vocab_idx[matched]],
            self._meanings[vocab_idx[matched]],
        )
        # Merge consecutive name tokens so that "Mary Ann" fills a single slot, like "Tom".
        follows_name = (np.roll(kind, 1) == NAME) & (
            np.roll(tokens.end, 1) + 1 == tokens.start
        )
        continues_name = (
            follows_name
            & (kind == NAME)
            & (characters.folded[tokens.start - 1] == ord(" "))
        )
        is_first = ~continues_name
        is_last = ~np.roll(continues_name, -1)
        return _Tokens(
            tokens.start[is_first], tokens.end[is_last], kind[is_first], value[is_first]
        )


def bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's three-bit mask for the Bloom filter word selected by its lowest bits."""
    one = np.uint64(1)
    return (
        one << (hashes >> 58) | one << (hashes >> 52 & 63) | one << (hashes >> 46 & 63)
    )


def _tokenize(characters: Characters) -> _Tokens:
    """Split into runs of letters and runs of digits. A period or comma between two digits is part of the number."""
    run_kind = np.clip(characters.kinds, DIGIT - 1, UPPER)
    between_digits = (
        np.flatnonzero((run_kind[:-2] == DIGIT) & (run_kind[2:] == DIGIT)) + 1
    )
    run_kind[
        between_digits[np.isin(characters.folded[between_digits], [ord("."), ord(",")])]
    ] = DIGIT
    run_offsets = group_offsets(run_kind)
    token_runs = np.flatnonzero(run_kind[run_offsets[:-1]] >= DIGIT)
    start = run_offsets[token_runs]
    end = run_offsets[token_runs + 1]
    return _Tokens(
        start,
        end,
        np.full(len(token_runs), WORD),
        SpanHasher(characters.folded)(start, end),
    )


def _hash_words(words: Sequence[str]) -> np.ndarray:
    characters = Characters(pa.array(words))
    return SpanHasher(characters.folded)(
        characters.bounds[:-1], characters.bounds[1:] - 1
    )

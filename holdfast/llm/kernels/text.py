"""Convert batches of texts to flat arrays of words or characters."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.kernels.arrays import sizes_to_offsets, group_offsets

SLICE_BYTES = 2**18
_SLICE_ROWS = 512

SPACE, SYMBOL, PUNCTUATION, STOP, DIGIT, UPPER, LOWER = range(7)
# Sentence terminators, and markup characters that Unicode classifies as punctuation but that are rare in prose.
_SENTENCE_TERMINATORS = ".!?。！？؟।"
_MARKUP = "#%&*@\\_{}"


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, slice) pairs sized for the CPU cache, without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), slice_bytes // _SLICE_ROWS)
    for start, end in pairwise(
        group_offsets(sizes_to_offsets(sizes)[:-1] // slice_bytes)
    ):
        yield start, texts[start:end]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return the per-text offsets and the flattened words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return sizes_to_offsets(is_word)[parts.offsets.to_numpy()], words.filter(is_word)


class Characters:
    """Texts concatenated as code points, each followed by a newline so that no token spans two texts.

    ``kinds`` holds the class of each character, with caseless letters treated as ``LOWER``. ``folded``
    holds the lowercased characters, and ``bounds`` the start offset of each text.
    """

    def __init__(self, texts: pa.Array):
        strings = [
            text.decode(errors="replace") + "\n"
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        counts = np.bincount(code_points)
        kinds = np.zeros(len(counts), np.uint8)
        folded = np.zeros(len(counts), np.uint32)
        for code_point in np.flatnonzero(counts).tolist():
            kinds[code_point], folded[code_point] = _classify_character(
                chr(code_point)
            ), ord(chr(code_point).lower()[0])
        self.kinds = kinds.take(code_points)
        self.folded = folded.take(code_points)
        self.bounds = sizes_to_offsets([len(string) for string in strings])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    if character in _SENTENCE_TERMINATORS:
        return STOP
    return PUNCTUATION if category[0] == "P" and character not in _MARKUP else SYMBOL

"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram's vector *binds* its letter vectors by
rotating each by its position and multiplying them. A text's *profile* is the sum of its n-gram
vectors, and a language's *prototype* is the sum of its text profiles. A text is classified as the
language whose prototype has the highest cosine similarity to its profile.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import with_text_metrics
from holdfast.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    hash_columns,
    offsets_to_row_indices,
)
from holdfast.llm.kernels.text import UPPER, Characters, iter_text_slices
from holdfast.llm.sampling import distinct_texts, sample_per_label
from holdfast.runtime import collect_bounded

UNDETERMINED = "und"
# Bounded because prototypes are sent to every task. The limit exceeds the number of spoken languages.
MAX_LANGUAGES = 8192

_SLICE_BYTES = 2**19
_NGRAMS_PER_BATCH = 256
_SIGNS_OF_BYTE = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)


@dataclass(frozen=True)
class ProfileEncoder:
    """Encode texts as profiles. Letter vectors are hashed from the code point and ``seed``, so any script is supported."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64")

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no n-grams.

        Case is ignored and each run of non-letters collapses to one space. An n-gram is weighted by the
        square root of its count, so that a frequently repeated word does not dominate the profile.
        """
        letters, text_idx = _extract_letters(texts)
        ngram_count = max(len(letters) - self.gram_letters + 1, 0)
        letter_slices = [
            slice(position, position + ngram_count)
            for position in range(self.gram_letters)
        ]
        ngram_hashes = np.zeros(len(letters[letter_slices[0]]), np.uint64)
        for letter_slice in letter_slices:
            ngram_hashes = (ngram_hashes + letters[letter_slice]) * GOLDEN_GAMMA
        encoded = pc.dictionary_encode(ngram_hashes)
        ngram_ids = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = np.arange(len(ngram_ids))
        flat_idx = ngram_ids * np.int64(len(texts)) + text_idx[letter_slices[0]]
        flat_idx, counts = np.unique(
            flat_idx[text_idx[letter_slices[0]] == text_idx[letter_slices[-1]]],
            return_counts=True,
        )

        profiles = np.zeros((len(texts), self.dimensions), np.float32)
        for offset in range(0, len(ngram_starts), _NGRAMS_PER_BATCH):
            vectors = self._bind(
                letters, ngram_starts[offset : offset + _NGRAMS_PER_BATCH]
            )
            batch_slice = slice(
                *np.searchsorted(
                    flat_idx,
                    [offset * len(texts), (offset + len(vectors)) * len(texts)],
                )
            )
            weights = np.zeros((len(vectors), len(texts)), np.float32)
            # Integer weights sum exactly, so a profile does not depend on the other texts in the batch.
            weights.ravel()[flat_idx[batch_slice] - offset * len(texts)] = np.rint(
                4 * np.sqrt(counts[batch_slice])
            )
            profiles += weights.T @ vectors
        return _l2_normalize(profiles.astype(float))

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the vectors of the n-grams at ``starts``. Multiplication is implemented as XOR on packed bits."""
        alphabet, ngrams = np.unique(
            letters[starts + np.arange(self.gram_letters)[:, None]], return_inverse=True
        )
        code_points = np.repeat(alphabet[:, None], self.dimensions // 64, axis=1)
        vectors = hash_columns(
            code_points, np.arange(code_points.shape[1]), self.seed
        ).view(np.uint8)
        packed = np.bitwise_xor.reduce(
            [
                np.roll(vectors, position, axis=1)[letter_idx]
                for position, letter_idx in enumerate(ngrams)
            ]
        )
        return _SIGNS_OF_BYTE.take(packed, axis=0).reshape(len(starts), self.dimensions)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier. ``languages`` is sorted by code point, with one row of ``prototypes`` for each."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        encoder: ProfileEncoder = ProfileEncoder(),
        sample_bytes: int = 2**21,
    ) -> "LanguageModel":
        """Fit the model on the ``text`` and ``lang`` columns, sampling ``sample_bytes`` per language.

        Rows with a null language or no letters are ignored, and duplicate texts are counted once.
        """
        train_df = labelled_df.filter(_has_letter() & F.col("lang").isNotNull()).select(
            "text", F.col("lang").alias("label")
        )

        def compute_prototype(sample: pa.Table) -> pa.Table:
            texts = sample.sort_by("text_hash")["text"].combine_chunks()
            profile_sum = sum(
                encoder.profiles(batch).sum(axis=0)
                for _, batch in iter_text_slices(texts, _SLICE_BYTES)
            )
            return pa.table(
                {
                    "label": sample["label"][:1],
                    "prototype": [_l2_normalize(profile_sum).tobytes()],
                }
            )

        sample_df = sample_per_label(
            train_df, distinct_texts(train_df, "label"), sample_bytes, encoder.seed
        )
        prototypes_df = sample_df.groupBy("label").applyInArrow(
            compute_prototype, "label string, prototype binary"
        )
        rows = sorted(collect_bounded(prototypes_df, MAX_LANGUAGES, "languages"))
        prototypes = np.frombuffer(b"".join(row.prototype for row in rows)).reshape(
            -1, encoder.dimensions
        )
        return cls(encoder, tuple(row.label for row in rows), prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

        Only the text is used, and ties resolve to the first language. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        if not self.languages:
            return docs.withColumns(defaults)
        predict_batch = partial(
            _predict_nearest_language, self.encoder, self.languages, self.prototypes
        )
        predictions_df = with_text_metrics(
            docs, predict_batch, "lang_pred string, score double", _SLICE_BYTES
        )
        return predictions_df.withColumns(
            {
                name: F.when(_has_letter(), F.col(name)).otherwise(value)
                for name, value in defaults.items()
            }
        )


def _predict_nearest_language(
    encoder: ProfileEncoder,
    languages: tuple[str, ...],
    prototypes: np.ndarray,
    texts: pa.Array,
) -> dict[str, np.ndarray | pa.Array]:
    similarities = (encoder.profiles(texts) @ prototypes.T).round(9)
    return {
        "lang_pred": pa.array(languages).take(similarities.argmax(axis=1)),
        "score": similarities.max(axis=1).clip(0, 1),
    }


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with a single space around each word, and the text index of each character."""
    characters = Characters(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    )
    is_letter = characters.kinds >= UPPER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.bounds[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return np.where(is_letter, characters.folded, ord(" "))[
        keep_idx
    ], offsets_to_row_indices(np.searchsorted(keep_idx, characters.bounds))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )

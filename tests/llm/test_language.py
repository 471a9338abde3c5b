"""Tests for language profiles against a brute-force reference, and for predictions on held-out texts."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.kernels.arrays import hash_columns
from holdfast.llm.language import ProfileEncoder, LanguageModel
from holdfast.llm.tables import read_table
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_greek_text(seed, num_words=60):
    return prose(seed, num_words, "κα λο μη ται σος ρι δε".split(), ["και", "το"])


def brute_force_profile(text, encoder):
    def encode_letter(letter, position):
        num_hashes = encoder.dimensions // 64
        bits = np.unpackbits(
            hash_columns(
                np.full(num_hashes, ord(letter)), np.arange(num_hashes), encoder.seed
            ).view(np.uint8)
        )
        return np.roll(1.0 - 2 * bits, 8 * position)

    letters = " " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    profile = np.zeros(encoder.dimensions)
    for ngram, count in Counter(
        zip(*(letters[offset:] for offset in range(encoder.gram_letters)))
    ).items():
        profile += round(4 * count**0.5) * np.prod(
            [encode_letter(letter, position) for position, letter in enumerate(ngram)],
            axis=0,
        )
    return profile / (np.linalg.norm(profile) or 1)


@pytest.mark.parametrize(
    "encoder",
    [ProfileEncoder(), ProfileEncoder(dimensions=256, gram_letters=4, seed=1)],
)
def test_batched_profiles_match_brute_force(encoder):
    texts = ["a", prose(1), "", make_greek_text(2), "12 !", "  Mixed, CASE; text 7x"]
    expected = np.array([brute_force_profile(text, encoder) for text in texts])
    assert encoder.profiles(pa.array(texts)) == pytest.approx(expected)
    assert not encoder.profiles(pa.array([""])).any()


def test_model_handles_edge_cases_and_mislabelled_duplicates(spark):
    examples = [(prose(n), "xx") for n in range(20)] + [
        (make_greek_text(n), "el") for n in range(20)
    ]
    examples += [(prose(0), "el")] * 500 + [
        (None, "nil"),
        ("404", "digits"),
        (prose(1), None),
    ]
    model = LanguageModel.fit(
        create_small_dataframe(spark, examples, "text string, lang string")
    )
    assert model.languages == ("el", "xx")

    expected = {
        prose(50, 5): "xx",
        make_greek_text(51, 5): "el",
        prose(52, 40_000): "xx",
        make_greek_text(53).upper(): "el",
        "❤️ 1": "und",
    }
    docs = with_conflicting_columns(
        documents(spark, with_edge_case_rows(list(expected)))
    )
    predictions_df = model.predict(docs)
    assert to_multiset(predictions_df, "doc_id", "text") == to_multiset(
        docs, "doc_id", "text"
    )
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert (
            row.lang_pred == expected.get(row.text, row.lang_pred)
            and 0 <= row.score <= 1
        )
    assert_columns_preserved(predictions_df, replaced=["score"])


def test_job_predicts_language_of_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    predictions = (
        jobs.predicted_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98

"""Tests for hyperdimensional n-gram profiles and language identification."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.llm.language_id import (
    ProfileEncoder,
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["αβγ", "δεζ", "ηθι"],
}


def generate_sentence(rng, language, num_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_sentence(rng, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 9 + ["up"] * 200)
    ]
    rows += [(None, None, "mute"), (None, "1 2", "digits"), (0, "x", None)]
    return train_language_model(documents(spark, rows))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_profile_equals_sum_of_ngram_vectors(order):
    encoder = ProfileEncoder(128, order)
    texts = ["Hello,  Wörld! 42", "a", "", "\x00日本語のtext"]
    profiles = encoder.bundle(texts, np.arange(len(texts)))
    for text, profile in zip(texts, profiles, strict=True):
        letter_vectors = encoder._letter_vectors(
            np.array([*map(ord, re.sub(r"[\W\d]+", " ", f" {text.lower()} "))])
        )
        ngrams = [
            letter_vectors[start : start + order]
            for start in range(len(letter_vectors) - order + 1)
        ]
        ngram_vectors = [
            np.prod(
                [np.roll(vector, order - 1 - i) for i, vector in enumerate(ngram)],
                axis=0,
            )
            for ngram in ngrams
        ]
        assert np.array_equal(profile, sum(ngram_vectors, np.zeros(128)))


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("aBİ 1."), min_size=1, max_size=4),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_profiles_are_independent_of_chunk_size(texts, order, chunk_size):
    encoder = ProfileEncoder(64, order)
    groups = np.arange(len(texts)) // 2
    assert np.array_equal(
        encoder.bundle(texts, groups, chunk_size), encoder.bundle(texts, groups)
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_sentence(rng, language, 2).upper(), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ("down", "greek", "up")
    assert len(predictions) == 60 and all(
        row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in predictions
    )


def test_handles_edge_cases(spark, model):
    rng = random.Random(5)
    mostly_greek = f"{generate_sentence(rng, 'up', 20_000)} {generate_sentence(rng, 'greek', 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "abc"),
        (None, "abc"),
        (4, mostly_greek),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert_extra_columns_preserved(predictions_df)
    expected = [
        *((doc_id, "und", True) for doc_id in (1, 2, 3)),
        *[(None, "up", False)] * 2,
        (4, "greek", False),
    ]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score = 0"), expected
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert_rows_equal(
        identify_languages(docs, train_language_model(docs)).select(
            "lang_pred", "score"
        ),
        [("aa", 1.0)] * 2,
    )
    empty_model = train_language_model(documents(spark, []))
    assert_rows_equal(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )


def test_drops_only_texts_matching_no_known_language(spark, model):
    rows = [
        (1, "abcdef"),
        (2, generate_random_text(random.Random(6), 50, "жзиклмн")),
        (3, "404"),
        (4, None),
    ]
    assert_rows_equal(
        keep_known_languages(documents(spark, rows), model).select("doc_id"), [(1,)]
    )

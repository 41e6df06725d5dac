import re
from collections import Counter

import numpy as np
import pytest

from scorebook.llm.arrays import combine_hashes
from scorebook.llm.language import fit_language_model, build_text_profiles
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"el": "αβγδεζηθ", "xx": "abcdefgh", "yy": "efghijkl"}


def predict_languages(spark, model, texts):
    df = documents(spark, texts).select(
        "doc_id", model.predict("text").alias("nearest")
    )
    return collect_rows(df.orderBy("doc_id").select("nearest.*"))


def test_profile_is_sum_of_bound_and_permuted_letter_vectors():
    def encode_letter(char, shift):
        code_point = np.array([0 if char == " " else ord(char)], np.uint64)
        bits = np.unpackbits(
            combine_hashes(code_point, np.arange(4, dtype=np.uint64)).view(np.uint8)
        )
        return np.roll(2.0 * bits - 1, 64 * shift)

    texts = ["Abab, abab abab!", "", "7 ?", "É", "日本語 ok"]
    for text, profile in zip(
        texts, build_text_profiles([text.encode() for text in texts], 256)
    ):
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = sum(
            round(count**0.5)
            * encode_letter(first, 2)
            * encode_letter(second, 1)
            * encode_letter(third, 0)
            for (first, second, third), count in Counter(
                zip(normalised, normalised[1:], normalised[2:])
            ).items()
        )
        assert (profile == expected).all()


def test_predicts_from_full_text_and_ignores_invalid_training_rows(spark):
    examples = [
        (random_text(seed, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in (1, 1, 2)
    ]
    texts, langs = zip(
        *examples, (None, "zz"), ("123", "zz"), (random_text(3, 50, "mnop"), None)
    )
    model = fit_language_model(
        with_conflicting_columns(documents(spark, texts, lang=langs))
    )
    assert model.languages == ["el", "xx", "yy"]

    mostly_greek = f"{random_text(4, 2000, ALPHABETS['xx'])} {random_text(5, 60_000, ALPHABETS['el'])}"
    inputs = [
        random_text(6, 30, ALPHABETS["xx"]).upper(),
        random_text(7, 30, ALPHABETS["yy"]),
        mostly_greek,
    ]
    predictions = predict_languages(spark, model, [*inputs, *EDGE_CASE_TEXTS])
    assert [lang for lang, _ in predictions[:3]] == ["xx", "yy", "el"]
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions[3:]):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        documents(spark, ["same words"] * 3, lang=["b", "a", "b"])
    )
    assert_rows(predict_languages(spark, model, ["same words"]), [("a", 1.0)])


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, [], lang=[]))
    assert predict_languages(spark, model, ["words"]) == [("und", 0)]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, ["a", "b", "c"], lang=["a", "b", "c"]), max_languages=2
        )

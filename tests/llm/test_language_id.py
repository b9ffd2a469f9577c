"""Test language identification on held-out text in synthetic languages."""

import random

import pytest

from chargegap.llm import language_id
from tests.builders import create_df
from tests.comparing import table_to_tuples
from tests.llm.corpora import SYLLABLES, documents, generate_text, with_extra_columns


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 80, language))
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [rows[0]] * 500 + [(None, "no label"), ("dd", None), ("ee", "12345")]
    labelled_df = with_extra_columns(
        create_df(spark, "lang string, text string", rows), "draw", "LANG"
    )
    return language_id.train_dictionaries(labelled_df, excerpts_per_language=30)


def test_dictionaries_have_bounded_size_and_ignore_duplicates(dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert all(5_000 < len(content) < 30_000 for content in dictionaries.values())


def test_held_out_texts_of_any_length_are_identified(spark, dictionaries):
    rng = random.Random(2)
    cases = [
        (language, length)
        for language in SYLLABLES
        for length in [15] * 20 + [300, 50_000]
    ]
    texts = [generate_text(rng, length, language) for language, length in cases]
    docs = documents(
        spark, [(None, text) for text in texts], "score", "Rejected", "verdict"
    )
    predictions = language_id.identify_language(docs, dictionaries).collect()
    assert [*predictions[0].asDict()][2:] == [
        "score",
        "verdict",
        "lang_pred",
        "rejected",
    ]
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0 < row.score < 1 and not row.rejected for row in predictions)


def test_prediction_uses_full_text(spark, dictionaries):
    rng = random.Random(3)
    docs = documents(
        spark, [(1, generate_text(rng, 2_000, "aa") + generate_text(rng, 9_000, "bb"))]
    )
    assert language_id.identify_language(docs, dictionaries).first().lang_pred == "bb"


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, dictionaries):
    valid_text = generate_text(random.Random(4), 50, "cc")
    texts = [
        None,
        "",
        "12 + 34 😀",
        "駅前の充電器はまだ空いています",
        valid_text,
        valid_text,
    ]
    docs = documents(spark, enumerate(texts), "rejected")
    predictions = language_id.identify_language(docs, dictionaries).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row.rejected for row in predictions] == [True] * 4 + [False] * 2
    accepted_df = language_id.drop_rejected(docs, dictionaries)
    assert table_to_tuples(accepted_df) == [
        (4, valid_text, "extra"),
        (5, valid_text, "extra"),
    ]


def test_handles_tied_scores_single_language_and_no_dictionaries(spark, dictionaries):
    docs = documents(spark, [(1, generate_text(random.Random(5), 50))])

    def predict(candidate_dictionaries):
        row = language_id.identify_language(docs, candidate_dictionaries).first()
        return row.lang_pred, row.rejected

    assert predict(dict.fromkeys(["zz", "yy"], dictionaries["aa"])) == ("yy", True)
    assert predict({"aa": dictionaries["aa"]}) == ("aa", False)
    empty_dictionaries = language_id.train_dictionaries(
        create_df(spark, "lang string, text string", [])
    )
    assert predict(empty_dictionaries) == ("und", True)
    assert (
        language_id.identify_language(documents(spark, []), dictionaries).count() == 0
    )

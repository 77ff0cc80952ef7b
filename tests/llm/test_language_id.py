"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohortscope.errors import InputError
from cohortscope.llm import language_id
from cohortscope.llm.language_id import fit_language_model
from cohortscope.small_tables import create_local_df
from tests.llm.corpora import (
    SYLLABLES,
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en"] * 300 + ["de"] * 30 + ["ru"] * 5
    rows = [
        (generate_text(n, language=language), language)
        for n, language in enumerate(languages)
    ]
    rows += [(None, "xx"), ("", "xx"), ("123", "xx"), ("unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["de", "en", "ru"]
    assert_allclose(np.exp(model.log_priors), np.array([30, 300, 5]) / 335)
    observed_log_probs = model.log_probabilities[:, model.log_probabilities.any(axis=0)]
    assert_allclose(np.exp(observed_log_probs).sum(axis=1), 1, rtol=1e-4)


def test_classifies_short_held_out_texts(spark, model):
    rows = [
        (generate_text(-n, 6, language), language)
        for language in SYLLABLES
        for n in range(1, 201)
    ]
    predictions = model.transform(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert (
        predictions.where("lang = lang_pred AND score BETWEEN 0.5 AND 1").count() >= 594
    )


def test_handles_edge_case_texts(spark, model):
    expected = {
        **dict.fromkeys([None, "", " 12.5 \n😀"], "und"),
        generate_text(1, 1000) + generate_text(2, 400_000, "de"): "de",
        "*** ".join(generate_text(3, 9, "ru").upper().split()): "ru",
    }
    docs = create_local_df(
        spark, [(text, None) for text in expected] * 2, LABELLED_SCHEMA
    ).coalesce(1)
    result = model.transform(with_conflicting_columns(docs, "score"))
    actual = check_passthrough_and_collect(result, "text", "lang_pred", "score")
    assert (
        actual
        == [(text, lang, float(lang != "und")) for text, lang in expected.items()] * 2
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark, monkeypatch):
    docs = create_local_df(spark, [("same", "zz"), ("same", "aa")], LABELLED_SCHEMA)
    assert {row[2:] for row in fit_language_model(docs).transform(docs).collect()} == {
        ("aa", 0.5)
    }
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(InputError, match="languages"):
        fit_language_model(docs)


def test_predicts_undetermined_without_labelled_training_data(spark):
    docs = create_local_df(spark, [("text", None)], LABELLED_SCHEMA)
    assert fit_language_model(docs).transform(docs).first()[2:] == ("und", 0.0)

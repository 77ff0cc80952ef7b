"""Tests for surface metrics, Kneser-Ney perplexity and quality filtering."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from cohortscope.llm import kneser_ney, text_arrays
from cohortscope.llm.quality import evaluate_quality
from cohortscope.llm.surface import compute_surface_metrics
from cohortscope.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)


def test_surface_metrics_match_reference():
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\n",
        " \r",
        "é#",
        "😀|",
        "\xa0",
        "\0",
        "a" * 8,
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "\n\n",
        generate_text(1, 100_000) * 2,
        *["a " * 8] * 2,
        "a " * 9,
    ]
    actual = np.column_stack(list(compute_surface_metrics(pa.array(texts)).values()))
    assert list(map(tuple, actual[:, :5].tolist())) == list(
        map(brute_force.surface, texts)
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["one two"]])
def test_surface_metrics_handle_empty_and_short_batches(texts):
    n_words = compute_surface_metrics(pa.array(texts, pa.string()))["n_words"]
    assert n_words.tolist() == [len(brute_force.split_words(text)) for text in texts]


@pytest.mark.parametrize(("order", "max_entries"), [(5, 2000), (2, 10**6)])
def test_cross_entropy_matches_reference(spark, monkeypatch, order, max_entries):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", max_entries)
    monkeypatch.setattr(text_arrays, "SLICE_BYTES", 1000)
    training_texts = {
        "en": [generate_text(n) for n in range(30)],
        "de": ["ein kurzer, wenn auch nicht ganz kurzer Satz"],
        None: [generate_text(n, language="ru") for n in range(10)],
    }
    unseen_texts = ["", "Zq 😀", "the rean"]
    rows = [
        (lang, text)
        for lang, texts in training_texts.items()
        for text in texts + unseen_texts
    ]
    rows = [(n, *row) for n, row in enumerate([*rows, ("xx", "short")])]
    df = create_local_df(
        spark, rows + rows[:3], "row int, language string, text string"
    )

    def is_long(texts: pa.Array) -> np.ndarray:
        return np.array([len(text) > 20 for text in texts.to_pylist()])

    scored_df = kneser_ney.fit_kneser_ney(df.distinct(), order, is_long).bits_per_byte(
        df
    )
    models = {
        lang: brute_force.KneserNey(texts, order)
        for lang, texts in training_texts.items()
    }
    expected = [models[lang].bits_per_byte(text) for _, lang, text in rows[:-1]]
    assert [row.bits for row in sorted(scored_df.collect())] == pytest.approx(
        [*expected, None]
    )
    context = b"n the"[: order - 1]
    total = sum(
        models["en"].probability(context + bytes([byte])) for byte in range(256)
    )
    assert total == pytest.approx(1)


def test_keeps_prose_and_rejects_junk_outside_perplexity_bounds(spark):
    # The junk text is synthetic.
    rng = random.Random(0)
    words = generate_text("junk").split()
    valid = [
        *((generate_text(n, 200), "en") for n in range(150)),
        *((generate_text(n, 200, "de"), "de") for n in range(80)),
        *((generate_text(n, 200, "ru"), None) for n in range(40)),
        (generate_text("long", 100_000), "en"),
        (generate_text("just enough", 20), "en"),
        (" | ".join(words), "without prose"),
    ]
    above_max = [
        ("*** ".join(words), "en"),
        (" | ".join(words), "en"),
        *[("!! ".join(words).upper(), "en")] * 20,
        ("".join(rng.choices("qwzxjkvb ", k=600)) + " ##########", "en"),
    ]
    below_min = [
        (" ".join("a" * length for length in range(30 + n, 60)), "en") for n in range(3)
    ]
    base_failed = [
        (text, "en")
        for text in (None, "", generate_text("few", 19), generate_text("twice", 30) * 2)
    ]
    rows = [
        (n % 7 or None, *row)
        for n, row in enumerate(valid + above_max + below_min + base_failed)
    ]
    docs = create_local_df(
        spark, rows + rows[:1], "doc_id bigint, text string, lang string"
    )

    result = evaluate_quality(with_conflicting_columns(docs, "kept", "n_words"))
    bound_checks = (
        "perplexity > max_perplexity AS above",
        "perplexity < min_perplexity AS below",
    )
    columns = "text", "lang", "kept", "base_failed", "above", "below"
    actual = check_passthrough_and_collect(
        result.selectExpr("*", *bound_checks), *columns
    )
    verdicts = {row[:2]: row[2:] for row in actual}
    assert len(actual) == len(rows) + 1
    assert {verdicts[row][0] for row in valid} == {True}
    assert {verdicts[row] for row in above_max} == {(False, False, True, False)}
    assert {verdicts[row] for row in below_min} == {(False, False, False, True)}
    assert {verdicts[row][:2] for row in base_failed} == {(False, True)}


def judged(spark, rows):
    """Assign each (text, language) pair a unique ID and return quality results in input order."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    docs = create_local_df(
        spark, rows_with_ids, "doc_id bigint, text string, lang string"
    )
    return sorted(evaluate_quality(docs).collect())


def test_junk_and_duplicates_do_not_affect_perplexity_or_bounds(spark):
    clean = [
        (generate_text(n, 200, language), language)
        for language in ("en", "de")
        for n in range(80)
    ]
    duplicates = [clean[0], clean[-1]] * 40
    # Synthetic junk makes up a third of each language: duplicated in English, distinct in German.
    junk = [("!! ".join(generate_text("junk").split()).upper(), "en")] * 60
    junk += [(" | ".join(generate_text(n, 80, "de").split()), "de") for n in range(60)]

    baseline = judged(spark, clean)
    noisy = judged(spark, clean + duplicates + junk)
    assert sum(row.kept for row in noisy[-len(junk) :]) == 0
    assert [row.kept for row in noisy[: -len(junk)]] == [True] * len(clean + duplicates)
    for name in ("perplexity", "min_perplexity", "max_perplexity"):
        expected = pytest.approx([row[name] for row in baseline])
        assert [row[name] for row in noisy[: len(clean)]] == expected


def test_rejects_gibberish_and_keeps_mixed_language_prose(spark):
    clean = [
        (generate_text(n, 200, language), language)
        for language in ("en", "de")
        for n in range(150)
    ]
    clean.append(
        (f"{generate_text('opening', 30)} {generate_text('quotation', 60, 'de')}", "en")
    )
    # The gibberish is synthetic and contains no symbols or uppercase letters.
    alphabets = ["qwzxjkvb ", "yufgpmlc ", string.ascii_lowercase + " " * 4]
    junk = [
        ("".join(random.Random(0).choices(letters, k=600)), "en")
        for letters in alphabets
    ]
    actual = judged(spark, clean + junk + junk[:1] * 3)
    assert not any(row.base_failed for row in actual)
    assert sum(row.kept for row in actual[len(clean) :]) == 0
    assert all(row.perplexity > row.max_perplexity for row in actual[len(clean) :])
    assert all(row.kept for row in actual[: len(clean)])


def test_low_resource_languages_have_perplexity_bounds(spark):
    doc_counts = {f"small {n}": 1 + n % 3 for n in range(12)}
    clean = [
        (generate_text((lang, n), 200), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    # The junk text is synthetic.
    junk = [
        ("!! ".join(generate_text(lang).split()).upper(), lang) for lang in doc_counts
    ]
    actual = judged(spark, clean + junk)
    assert all(row.perplexity and row.max_perplexity for row in actual)
    assert [row.kept for row in actual] == [True] * len(clean) + [False] * len(junk)

"""Rules, the character models and their calibration. The URLs are made up for the tests."""

import random

import pytest

from cohortscope.llm import url_filter
from cohortscope.llm.settings import URL_RULES
from cohortscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    log_likelihood_ratios,
)
from cohortscope.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"
TOPICS = {
    ALLOW: "news science history wiki garden music",
    BLOCK: "casino pills bonus win xxx bet",
}


def random_url_path(rng: random.Random, verdict: str) -> str:
    return (
        "/"
        + "-".join(rng.choices(TOPICS[verdict].split(), k=3))
        + f"/{rng.randrange(999)}"
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/fr/" + "é" * 100_000
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", ALLOW),
        ("://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", BLOCK),
        (f"x://É.com{long_path}", "É.com", long_path, "com/fr/", ALLOW),
        ("http://a.org?/b", "a.org", "", None, ALLOW),
        ("http://a.org:80/", "a.org:80", "/", None, ALLOW),
        ("http://a.tie/x", "a.tie", "/x", "tie/x", BLOCK),
        ("file:///etc", "", "/etc", None, BLOCK),
        *((url, "", "", None, BLOCK) for url in (None, None, "", "example.org/es/")),
    ]
    rules = [*URL_RULES, UrlRule(ALLOW, "a.tie", ""), UrlRule(BLOCK, "tie", "/x")]
    pages = create_local_df(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA)
    result = filter_urls(
        with_conflicting_columns(pages, "host", "score"), rules, block_above=1.0
    )
    assert_same_rows(
        check_passthrough_and_collect(result, "url", "host", "path", "rule", "verdict"),
        cases,
    )


def test_model_classifies_urls_without_matching_rule(spark):
    rng = random.Random(0)
    hosts = {ALLOW: "good.test", BLOCK: "bad.test"}
    labels = rng.choices([ALLOW, BLOCK], [4, 1], k=1200)
    urls = [
        f"https://{hosts[label] if n < 1000 else 'new.test'}{random_url_path(rng, label)}"
        for n, label in enumerate(labels)
    ]
    rules = [UrlRule(verdict, host) for verdict, host in hosts.items()]
    result = filter_urls(create_local_df(spark, enumerate(urls), PAGE_SCHEMA), rules)
    unmatched_rows = result.where("rule IS NULL").orderBy("score").collect()
    probabilities = [row.block_probability for row in unmatched_rows]
    assert len(unmatched_rows) == 200
    assert sum(row.verdict == labels[row.page_id] for row in unmatched_rows) >= 196
    assert probabilities == sorted(probabilities)
    assert sum(probabilities) == pytest.approx(labels[1000:].count(BLOCK), abs=4)


def test_ngram_weights_sum_to_witten_bell_log_likelihood_ratio(spark):
    rng = random.Random(1)
    examples = {
        verdict: [random_url_path(rng, verdict) for _ in range(40)]
        for verdict in TOPICS
    }
    rows = [(verdict, path) for verdict, paths in examples.items() for path in paths]
    df = create_local_df(spark, rows, "ruling string, spelling string")
    weights = dict(log_likelihood_ratios(df, order=3).collect())
    for text in ["/news-casino/12", "q", "", examples[BLOCK][0]]:
        padded = f"\x02{text}\x03"
        ngrams = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]
        actual = sum(weights.get(ngram, 0) for ngram in ngrams) + weights[""] * (
            len(text) + 1
        )
        allow_bits, block_bits = (
            brute_force.witten_bell_bits(
                examples[verdict], text, 3, url_filter.MIN_CONTEXT_COUNT
            )
            for verdict in (ALLOW, BLOCK)
        )
        assert actual == pytest.approx(block_bits - allow_bits)


def test_allows_urls_when_there_is_no_training_data(spark):
    result = filter_urls(
        create_local_df(spark, [(1, "http://a.test/")], PAGE_SCHEMA), []
    )
    assert result.select("verdict", "score", "block_probability").collect() == [
        (ALLOW, None, None)
    ]
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")

"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter
from dataclasses import replace

import pytest

from cohortscope.functions.draws import uniform
from cohortscope.llm.mixing import (
    MixLevel,
    MixConfig,
    compute_leaf_budgets,
    mix_sources,
)
from cohortscope.llm.rows import ROW_KEY, column, row_key
from cohortscope.small_tables import create_local_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_same_rows,
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)

LEVELS = [
    MixLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 2, "de": 1}),
    MixLevel("source"),
]
SUPPLY = {
    ("web", "en", "a"): 10_000,
    ("web", "en", "b"): 100,
    ("web", "de", "a"): 1000,
    ("books", "en", "c"): 500,
    ("books", "de", "c"): 20,
    ("spam", "en", "d"): 9999,
}


@pytest.mark.parametrize(
    ("n_tokens", "max_epochs", "budgets"),
    [
        (120, 1, [30, 30, 30, 20, 10]),
        (1200, 1, [500, 100, 300, 280, 20]),
        (2920, 1, [1500, 100, 800, 500, 20]),
        (1200, 2, [400, 200, 300, 260, 40]),
        (10**12, 2, [20_000, 200, 2000, 1000, 40]),
    ],
    ids=[
        "no shortage",
        "siblings make up",
        "ancestors make up",
        "epochs",
        "too little",
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, n_tokens, max_epochs, budgets
):
    leaves = create_local_df(
        spark, SUPPLY.items(), "leaf array<string>, available bigint"
    )
    actual = compute_leaf_budgets(
        leaves, MixConfig(LEVELS, n_tokens, max_epochs=max_epochs)
    ).collect()
    assert {tuple(leaf): n for leaf, n in actual} == dict(
        zip(SUPPLY, budgets, strict=False)
    )


def test_samples_full_epochs_then_prefix_of_seeded_shuffle(spark):
    source_expr = "IF(id % 10 = 0, 'rare', 'hot') AS source"
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "1 + id % 97 AS size", source_expr
    )
    config = MixConfig([MixLevel("source")], n_tokens=120_000, max_epochs=4, seed=5)
    key = row_key("doc_id", column("size"), column("source"))
    expected = []
    for source in ("rare", "hot"):
        remaining_tokens = 60_000
        for epoch in range(3):
            source_df = docs.where(column("source") == source).select(
                "doc_id", "size", key
            )
            draws = source_df.selectExpr(
                uniform([f"{epoch}L", ROW_KEY], 5), "doc_id", "size"
            ).collect()
            for _, doc_id, size in sorted(draws):
                expected += [(doc_id, epoch)] * (size / 2 < remaining_tokens)
                remaining_tokens -= size

    def collect_samples(df, mix_config: MixConfig) -> list:
        return sorted(
            mix_sources(df, mix_config, "size").select("doc_id", "epoch").collect()
        )

    assert collect_samples(docs.repartition(7), config) == sorted(expected)
    assert max(Counter(doc_id for doc_id, _ in expected).values()) == 3
    assert collect_samples(docs, replace(config, seed=6)) != sorted(expected)


def test_handles_edge_case_rows(spark):
    included_rows = [
        *[(1, "two words", "en", "a", 2)] * 2,
        (1, "same id", "en", "a", 2),
        (None, " one\n", None, "a", 1),
        (None, " one\n", "a", None, 1),
        (2, generate_text(1, 200_000), None, None, 200_000),
    ]
    excluded_rows = [
        (3, None, "en", "a"),
        (4, " ", "en", "a"),
        (5, "no weight", "xx", "a"),
    ]
    docs = create_local_df(
        spark, [row[:4] for row in included_rows] + excluded_rows, DOCUMENT_SCHEMA
    )
    config = MixConfig(
        [MixLevel("lang", {"xx": 0}), MixLevel("source")], share=5.0, max_epochs=2
    )
    result = mix_sources(with_conflicting_columns(docs, "epoch"), config)
    actual = check_passthrough_and_collect(result, *docs.columns, "n_tokens", "epoch")
    assert_same_rows(
        actual, [(*row, epoch) for row in included_rows for epoch in (0, 1)]
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="weights"):
        MixLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(LEVELS, max_epochs=0)

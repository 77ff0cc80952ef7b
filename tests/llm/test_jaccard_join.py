"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from cohortscope.llm import jaccard_join as join
from cohortscope.llm import shingles
from cohortscope.llm.components import connected_components
from cohortscope.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id", "kept")


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [f"new{rng.randrange(3)}"]
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    rng = random.Random(4)
    passage = generate_text("passage", 70)
    texts = [
        apply_random_edits(
            rng, generate_text(n % 25, 20 + 8 * (n % 25)), rng.randint(0, 4)
        )
        for n in range(250)
    ]
    texts += [
        apply_random_edits(rng, generate_text("crowd", 120), rng.randint(0, 3))
        for _ in range(200)
    ]
    texts += [
        f"{generate_text(n, rng.randint(0, 25))} {passage}" for n in range(100, 160)
    ]
    texts += [
        f"{generate_text('form', n % 2 * 50 + 10)} id{n} {generate_text('end', 20)}"
        for n in range(60)
    ]
    texts += [numbered(8 * n, 8 * n + 100) for n in range(20)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(150)]
    texts += [numbered(1000, 1000 + n) for n in (83, 84, 104)]
    texts += [None, "", " \n", " \n", "Éa B", "Éa\tb ", "éa b", "a\0", "a\xa0b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "cramped"), [("4/5", 5, True), ("1/2", 2, False)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, cramped
):
    if cramped:
        monkeypatch.setattr(shingles, "BLOCK_BYTES", 30_000)
        monkeypatch.setattr(shingles, "RANGE_BYTES", 70_000)
        monkeypatch.setattr(join, "PART_SETS", 7)
    texts, threshold = make_near_duplicate_texts(), Fraction(threshold)
    shingle_sets = [brute_force.word_shingles(text, width) for text in texts]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    expected = [
        (doc_id, len(shingle_sets[doc_id]), n_links, root, doc_id == root)
        for doc_id, (n_links, root) in brute_force.groups(
            range(len(texts)), is_similar
        ).items()
    ]
    result = join.jaccard_join(
        create_documents_df(spark, texts), float(threshold), width
    )
    assert sorted(result.select(*RESULT_COLUMNS).collect()) == expected
    if cramped:
        result = join.jaccard_join(create_documents_df(spark, texts), count_links=False)
        actual = result.select("doc_id", "component_id").collect()
        assert sorted(actual) == [(doc_id, root) for doc_id, _, _, root, _ in expected]


def test_large_near_duplicate_cluster_needs_few_tile_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    compare = join._compare
    n_tiles = spark.sparkContext.accumulator(0)
    texts = [
        apply_random_edits(rng, generate_text("crowd", 300), 2) for _ in range(2000)
    ]
    monkeypatch.setattr(join, "PART_SETS", 20)
    monkeypatch.setattr(
        join, "_compare", lambda *args: n_tiles.add(1) or compare(*args)
    )
    assert join.drop_near_duplicates(create_documents_df(spark, texts)).collect() == [
        (0, texts[0])
    ]
    assert n_tiles.value < 1000


def test_handles_edge_case_rows_long_texts_and_many_duplicates(spark):
    long_text = numbered(0, 300_000)
    short_text = generate_text(1)
    cases = [
        (-(2**63), long_text, 299_996, 1, -(2**63), True),
        (2**63 - 1, f"{long_text} more", 299_997, 1, -(2**63), False),
        (0, numbered(0, 230_000), 229_996, 0, 0, True),
        *[(1, short_text, 76, 3000, 1, True)] * 2,
        *((n, short_text.upper(), 76, 3000, 1, False) for n in range(2, 3002)),
        (None, short_text, 76, 0, None, True),
        (None, None, 0, 0, None, True),
    ]
    docs = create_local_df(
        spark, [case[:2] for case in cases], "doc_id bigint, text string"
    )
    result = join.jaccard_join(with_conflicting_columns(docs, "kept", "n_links"))
    assert_same_rows(
        check_passthrough_and_collect(result, *RESULT_COLUMNS),
        [(n, *rest) for n, _, *rest in cases],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5000, n) for n in range(100, 2000)),
        (70, 70),
    ]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 2000), 5000], 100
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        join.jaccard_join(create_documents_df(spark, ["a"]), threshold=80)

"""Tests that chunked token counts match tokenizing the full text."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from cohortscope.llm.settings import COUNTING_TOKENIZER, tokenizer_file
from cohortscope.llm.token_counts import TokenCounter, count_tokens
from cohortscope.small_tables import create_local_df
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)

# Synthetic fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *"  \n\t'ae1.,×é😀語\xa0\u0301İ",
    "'ll",
    "'s",
    " the",
    "   ",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["<|", "x" * 70]


def count_tokens_unchunked(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize(
    ("chunk", "overlap"), [(16, 1), (100, 50), (257, 40), (10**5, 1)]
)
def test_chunked_counts_match_unchunked_counts(name, chunk, overlap):
    tokenizer_json = tokenizer_file(name).read_text("utf-8")
    rng = random.Random(chunk)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    counter = TokenCounter(tokenizer_json, chunk, overlap)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(200)
    ]
    texts += [
        fragment * 1500
        for fragment in ("a", " ", "\n ", "😀", "'ll", "<|endoftext|>", "ab ")
    ]
    expected = [count_tokens_unchunked(tokenizer, text) for text in texts]
    assert counter.count_all(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("texts", [[], [""], ["", "a"], ["long " * 9]])
def test_handles_empty_and_short_batches(texts):
    tokenizer_json = tokenizer_file(COUNTING_TOKENIZER).read_text("utf-8")
    counts = TokenCounter(tokenizer_json, 16, 8).count_all(pa.array(texts, pa.string()))
    assert counts.tolist() == [
        count_tokens_unchunked(Tokenizer.from_str(tokenizer_json), text)
        for text in texts
    ]


def test_overlap_grows_only_for_misaligned_chunks(monkeypatch):
    counter = TokenCounter(
        tokenizer_file(COUNTING_TOKENIZER).read_text("utf-8"), 1000, 100
    )
    original_encode = counter._encode
    chunk_lengths = []

    def encode_spy(text: str, start: int, end: int):
        chunk_lengths.append(end - start)
        return original_encode(text, start, end)

    monkeypatch.setattr(counter, "_encode", encode_spy)
    counter.count(generate_text(1, 5000))
    assert max(chunk_lengths) == 1100
    counter.count(generate_text(1, 500) + "x" * 3000 + generate_text(2, 5000))
    assert 3000 < max(chunk_lengths) < 10_000
    assert chunk_lengths[-1] == 1100


def test_counts_tokens_for_every_row_without_truncation(spark):
    path = tokenizer_file(COUNTING_TOKENIZER)
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        "same",
        "same",
        generate_text(1, 100_000),
        "broken",
    ]
    docs = create_local_df(
        spark, [(None, text) for text in texts], "doc_id bigint, text string"
    )
    docs = docs.withColumn("text", expr("replace(text, 'broken', string(X'61FF'))"))
    result = count_tokens(with_conflicting_columns(docs, "n_tokens"), path)
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (count_tokens_unchunked(tokenizer, text),) for text in [*texts[:-1], "a\ufffd"]
    ]
    assert_same_rows(check_passthrough_and_collect(result, "n_tokens"), expected)

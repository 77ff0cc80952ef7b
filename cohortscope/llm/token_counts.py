"""Exact token counts using a ``tokenizers`` file, with memory usage independent of text length.

An encoding takes a hundred times the memory of its text, so long texts are encoded in overlapping
chunks. A tokenizer first pre-tokenizes its input into words in a stateless left-to-right pass, then
encodes each word independently. The left chunk is aligned with the full-text tokenization, so its
words are correct except near its truncated end. If the right chunk contains one of those words with
the same offsets and tokens, it is aligned from that point on, and the chunks are spliced there.
Otherwise, the overlap is doubled until a matching word is found or the text ends.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from cohortscope.llm.distinct_words import split_into_words, map_words
from cohortscope.llm.rows import column
from cohortscope.llm.text import null_to_empty
from cohortscope.llm.text_arrays import concat_with_markers, slice_by_bytes
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

CHUNK_CHARACTERS = 16_384
OVERLAP_CHARACTERS = 128

# How far the pre-tokenizer regex may look past a word, e.g. for contractions or runs of spaces.
_LOOKAHEAD = 4
_BATCH_BYTES = 1 << 16
# Latin and Cyrillic letters, with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


@dataclass(frozen=True)
class _Chunk:
    """The tokens of the text from ``start`` to ``end``. Offsets are relative to ``start``."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    word_ids: list[int]

    def words_within(self, start: int, end: int) -> dict[tuple, int]:
        """Map the span and token ids of each word fully inside a range to its first token index."""
        low = start - self.start
        high = end - self.start
        words = {}
        indices = range(
            *(
                bisect_right(self.offsets, bound, key=itemgetter(1))
                for bound in (low, high)
            )
        )
        for word_id, group in groupby(indices, self.word_ids.__getitem__):
            first, *rest = group
            last = first + len(rest)
            before = self.word_ids[first - 1 : first]
            after = self.word_ids[last + 1 : last + 2]
            if self.offsets[first][0] >= low and word_id not in before + after:
                span = (
                    self.start + self.offsets[first][0],
                    self.start + self.offsets[last][1],
                )
                words[(*span, *self.ids[first : last + 1])] = first
        return words


class TokenCounter:
    """Counts tokens as if encoding whole texts, without added tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, chunk_size: int, overlap: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk, self._overlap = chunk_size, overlap
        # A special token split by a chunk boundary is tokenized as ordinary words.
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._margin = (
            max((len(token.content) for token in special_tokens), default=0)
            + _LOOKAHEAD
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._byte_level = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.lstrip or token.rstrip for token in special_tokens)
            and not any(token.content.isalpha() for token in special_tokens)
            and not any(set(token.content) & set(" \n.,") for token in special_tokens)
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        Texts that fit in one chunk need neither offsets nor splicing. Where the tokenizer allows
        it, each distinct word in those texts is encoded only once.
        """
        counts = np.zeros(len(texts), np.int64)
        is_long = pc.utf8_length(texts).to_numpy() > self._chunk
        counts[is_long] = [self.count(text.as_py()) for text in texts.filter(is_long)]
        batches = map_words(texts.filter(~is_long), self._words, self._count_each)
        counts[~is_long] = [
            n for _, counts_by_word in batches for n in _sum_lists(counts_by_word)
        ]
        return counts

    def count(self, text: str) -> int:
        """Count the tokens in a single text using overlapping chunks."""
        left = self._encode(text, 0, self._chunk)
        overlap = self._overlap
        total = first_uncounted = 0
        while left.end < len(text):
            safe_range = left.end - overlap + self._margin, left.end - self._margin
            left_words = left.words_within(*safe_range)
            right_words = {}
            if left_words:
                right = self._encode(text, left.end - overlap, left.end + self._chunk)
                right_words = right.words_within(*safe_range)
            if common_words := left_words.keys() & right_words.keys():
                splice_word = max(common_words)
                total += left_words[splice_word] - first_uncounted
                left = right
                first_uncounted = right_words[splice_word]
                overlap = self._overlap
            else:
                left = self._encode(text, left.start, left.end + overlap)
                overlap = 2 * overlap
        return total + len(left.ids) - first_uncounted

    def _words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = concat_with_markers(texts, after=b"")
        return split_into_words(
            data, offsets, _byte_level_boundaries(data) & self._byte_level
        )

    def _count_each(self, words: pa.Array) -> pa.Array:
        """Count tokens per word. Letter-only words skip byte-level pre-tokenization."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        normalize = normalizers.ByteLevel().normalize_str
        model = self._tokenizer.model
        counts = np.zeros(len(words), np.int64)
        for batch in slice_by_bytes(words, _BATCH_BYTES):
            is_plain = (
                np.array(pc.match_substring_regex(words[batch], _PLAIN_WORD))
                & self._byte_level
            )
            counts[batch][~is_plain] = list(
                map(len, encode(words[batch].filter(~is_plain).to_pylist()))
            )
            if is_plain.any():
                normalized = normalize(
                    "\n".join(words[batch].filter(is_plain).to_pylist())
                ).split(normalize("\n"))
                counts[batch][is_plain] = [
                    len(model.tokenize(word)) for word in normalized
                ]
        return pa.array(counts)

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, end, encoding.ids, encoding.offsets, encoding.word_ids)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_size: int = CHUNK_CHARACTERS,
    overlap: int = OVERLAP_CHARACTERS,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``n_tokens`` column. Requires no shuffle.

    The count does not depend on ``chunk_size`` or ``overlap``. The tokenizer's JSON file is read on
    the driver and broadcast. Special tokens inside a text get the tokenizer's default handling.
    Null or empty text has no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are counted
    independently, so duplicate rows and nulls in other columns have no effect. Empty input returns
    no rows.
    """
    if not 0 < overlap <= chunk_size // 2:
        raise ValueError("overlap must be positive, and at most half a chunk")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(tokenizer_json.value, chunk_size, overlap)
        return (pa.array(counter.count_all(texts)) for texts in batches)

    text = make_valid_utf8(null_to_empty(column(text_column)))
    return docs.withColumn("n_tokens", arrow_udf(count, "bigint")(text))


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex splits regardless of wider context.

    These fall between a visible character and whitespace, between a letter and a full stop or
    comma, and after a single line feed between visible characters.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    after_visible = is_printable[1:-1] | is_two_byte_lead[:-2]
    is_boundary = np.zeros(len(data), bool)
    prev, curr = data[1:-1], data[2:]
    is_boundary[2:] = after_visible & ((curr == ord(" ")) | (curr == ord("\n")))
    is_boundary[2:] |= (
        is_boundary[1:-1] & (prev == ord("\n")) & (is_printable | is_two_byte_lead)[2:]
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary[2:] |= after_letter & ((curr == ord(".")) | (curr == ord(",")))
    return is_boundary


def _sum_lists(lists: pa.ListArray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(lists.values))[lists.offsets])

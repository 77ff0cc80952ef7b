"""Surface metrics computed independently for each text: word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa

from cohortscope.llm.text_arrays import (
    count_values,
    concat_with_markers,
    hash_spans,
    hash_windows,
    is_word_byte,
    is_ascii_upper,
    lookup_sorted,
    run_starts,
    mix64,
    slice_by_bytes,
    word_spans,
)
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

SURFACE_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_surface_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``SURFACE_METRICS`` for each text, treating null as empty.

    ``word_chars`` counts the code points in words, and ``n_capitals`` the letters A to Z.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any repeated n-gram of ``REPEAT_WORDS`` words, including its first
    occurrence.
    """
    metrics = np.zeros((len(SURFACE_METRICS), len(texts)), np.int64)
    for batch in slice_by_bytes(texts):
        data, offsets = concat_with_markers(texts[batch])
        starts, ends = word_spans(data)
        is_word_char_start = is_word_byte(data) & (data & 0xC0 != 0x80)
        metrics[:, batch] = [
            _count_per_text(starts, offsets),
            np.add.reduceat(is_word_char_start, offsets[:-1], dtype=np.int64),
            _count_per_text(np.flatnonzero(_IS_SYMBOL[data]), offsets),
            _count_per_text(_duplicate_lines(data, starts, offsets), offsets),
            _count_per_text(starts[_is_repeated(data, starts, ends, offsets)], offsets),
            _count_per_text(np.flatnonzero(is_ascii_upper(data)), offsets),
        ]
    return dict(zip(SURFACE_METRICS, metrics, strict=True))


def _count_per_text(sorted_positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sorted_positions.searchsorted(offsets))


def _hash_text_indices(sorted_positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the index of the text that contains each position."""
    index_hashes = mix64(np.arange(len(offsets) - 1, dtype=np.uint64))
    return np.repeat(index_hashes, _count_per_text(sorted_positions, offsets))


def _duplicate_lines(
    data: np.ndarray, word_starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    has_word = _count_per_text(word_starts, line_offsets) > 0
    starts = line_offsets[:-1][has_word]
    ends = line_offsets[1:][has_word]
    line_hashes = hash_spans(data, starts, ends) + _hash_text_indices(starts, offsets)
    order = line_hashes.argsort()
    return np.delete(starts, order[run_starts(line_hashes[order])])


def _is_repeated(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    text_ids = _hash_text_indices(starts, offsets)
    ngrams = hash_windows(hash_spans(data, starts, ends), REPEAT_WORDS)
    ngram_starts = np.flatnonzero(
        text_ids[: len(ngrams)] == text_ids[REPEAT_WORDS - 1 :]
    )
    ngrams = ngrams[ngram_starts] + text_ids[ngram_starts]
    distinct, counts = count_values(ngrams)
    ngram_starts = ngram_starts[
        lookup_sorted(distinct[counts > 1], counts[counts > 1], ngrams) > 0
    ]
    coverage_deltas = np.zeros(len(starts) + 1, np.int64)
    coverage_deltas[ngram_starts] += 1
    coverage_deltas[ngram_starts + REPEAT_WORDS] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0

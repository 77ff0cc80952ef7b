"""Build each document's set of word shingles, ordered by ascending corpus frequency.

There is about one shingle per word, too many to shuffle as individual rows. Instead, documents are
hash-partitioned into blocks, and each block sends its partial counts to each hash range as two
arrays. Each range sums the counts and returns totals only for shingles that occur more than once.
A block emits each shingle once, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from cohortscope.llm.rows import ROW_KEY
from cohortscope.llm.text_arrays import (
    count_values,
    concat_with_markers,
    hash_spans,
    hash_windows,
    is_ascii_upper,
    lookup_sorted,
    run_starts,
    slice_by_bytes,
    word_spans,
)
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

# Target bytes of input text per block and per hash range.
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 6 << 20

_BYTES_PER_ROW = 200
_COUNTS_SCHEMA = "block int, hash_range int, cells array<int>, counts array<int>"


def ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Summarise the shingle set of each distinct ``ROW_KEY`` in ``texts``.

    ``shared`` holds the shingles that may also occur in other sets, rarest first. ``prefix`` holds
    its leading shingles for prefix filtering: any match at ``threshold`` must contain one of them.
    Both are null if no different set can reach the threshold, and may be null on all but one row
    in a group of duplicates.

    Duplicates have the same ``digest``, which is null for an empty set or a null id. Similar sets
    of equal size that differ only in their unique shingles, such as filled-in templates, also
    count as duplicates: they match each other and exactly the same other sets.
    """
    n_bytes = texts.select(
        F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
    )
    n_bytes = n_bytes.first()[0] or 1
    counter = _ShingleCounter(width, threshold, math.ceil(n_bytes / RANGE_BYTES))
    block = pmod(xxhash64(ROW_KEY), lit(math.ceil(n_bytes / BLOCK_BYTES))).cast("int")

    def group_by_block() -> GroupedData:
        return (
            texts.select(block, ROW_KEY, "text")
            .toDF("block", ROW_KEY, "text")
            .groupBy("block")
        )

    counts = group_by_block().applyInArrow(
        lambda docs: counter.count(docs), _COUNTS_SCHEMA
    )
    global_counts = counts.groupBy("hash_range").applyInArrow(
        _merge_counts, _COUNTS_SCHEMA
    )
    schema = (
        f"{ROW_KEY} {dict(texts.dtypes)[ROW_KEY]}, n_shingles bigint, digest binary,"
        " shared array<bigint>, prefix array<bigint>"
    )
    cogrouped = group_by_block().cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda docs, totals: counter.describe(docs, totals), schema
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    for batch in slice_by_bytes(texts):
        data, offsets = concat_with_markers(texts[batch])
        starts, ends = word_spans(data)
        word_hashes = hash_spans(
            data | (is_ascii_upper(data).view(np.uint8) << 5), starts, ends
        )
        windows = hash_windows(word_hashes, width)
        word_offsets = starts.searchsorted(offsets).tolist()
        for start, end in pairwise(word_offsets):
            if end - start < width:
                yield hash_windows(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(windows[start : end - width + 1])
                yield sorted_hashes[run_starts(sorted_hashes)]


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by cell: a hash bucket identified by a range index and 32 bits within it.

    Occasional cell collisions overestimate a shingle's frequency. This can add a candidate but
    never drops one, since all documents still use the same shingle ordering.
    """

    width: int
    threshold: Fraction
    n_ranges: int

    def count(self, docs: pa.Table) -> pa.Table:
        """Count the block's distinct sets containing each cell, with one row per hash range."""
        distinct_sets = {_digest(shingles): shingles for shingles in self._sets(docs)}
        cells, counts = count_values(
            self._cells(np.concatenate(list(distinct_sets.values())))
        )
        starts = run_starts(cells >> 32)
        offsets = np.append(starts, len(cells)).astype(np.int32)
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(starts)),
                "hash_range": (cells[starts] >> 32).astype(np.int32),
                "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def describe(self, docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Build a block's output rows from the global counts of cells that occur more than once."""
        index_by_key = {
            tuple(key.values()): i for i, key in enumerate(docs[ROW_KEY].to_pylist())
        }
        docs, global_counts = docs.take(
            list(index_by_key.values())
        ), global_counts.sort_by("hash_range")
        cells, totals, row_indices = _flatten_counts(global_counts)
        cells = (
            global_counts["hash_range"].to_numpy().astype(np.uint64)[row_indices] << 32
            | cells
        )
        rows, seen_digests = [], set()
        for (doc_id, _), shingles in zip(index_by_key, self._sets(docs), strict=True):
            digest = shared = prefix = None
            if len(shingles) and doc_id is not None:
                frequencies = lookup_sorted(cells, totals, self._cells(shingles))
                digest, shared, prefix = self._rarest_first(shingles, frequencies)
            if digest in seen_digests:
                shared = prefix = None
            seen_digests.add(digest)
            rows.append((len(shingles), digest, shared, prefix))
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = map(pa.array, zip(*rows, strict=True), types)
        keys = docs[ROW_KEY].cast(
            pa.struct([field.with_nullable(True) for field in docs[ROW_KEY].type])
        )
        return pa.table(
            [keys, *columns], [ROW_KEY, "n_shingles", "digest", "shared", "prefix"]
        )

    def _rarest_first(self, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        n_shared = np.count_nonzero(frequencies)
        prefix_length = n_shared - math.ceil(self.threshold * len(shingles)) + 1
        if prefix_length < 1:
            return _digest(shingles), None, None
        shared = shingles[np.argsort(frequencies, kind="stable")[-n_shared:]].view(
            np.int64
        )
        variants_match = n_shared >= self.threshold * (2 * len(shingles) - n_shared)
        digest_input = np.append(shared, len(shingles)) if variants_match else shingles
        return _digest(digest_input), shared, shared[:prefix_length]

    def _sets(self, docs: pa.Table) -> Iterator[np.ndarray]:
        return shingle_sets(docs["text"].combine_chunks(), self.width)

    def _cells(self, shingles: np.ndarray) -> np.ndarray:
        return shingles // np.uint64(2**32 // self.n_ranges + 1)


def _merge_counts(counts: pa.Table) -> pa.Table:
    """Replace each block's partial counts in a hash range with totals, dropping totals of one."""
    cells, partial_counts, row_indices = _flatten_counts(counts)
    _, inverse = np.unique(cells, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, partial_counts), 2**31 - 1).astype(
        np.int32
    )[inverse]
    is_shared = totals > 1
    offsets = (
        row_indices[is_shared].searchsorted(np.arange(len(counts) + 1)).astype(np.int32)
    )
    lists = [
        pa.ListArray.from_arrays(offsets, v[is_shared])
        for v in (cells.view(np.int32), totals)
    ]
    global_counts = pa.table(
        [counts["block"], counts["hash_range"], *lists], counts.column_names
    )
    return global_counts.filter(np.diff(offsets) > 0)


def _flatten_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a counts table into arrays of cells, counts and source row indices."""
    cells, values = (
        pc.list_flatten(counts[name]).to_numpy() for name in ("cells", "counts")
    )
    lengths = pc.list_value_length(counts["cells"]).to_numpy()
    return cells.view(np.uint32), values, np.repeat(np.arange(len(counts)), lengths)


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)

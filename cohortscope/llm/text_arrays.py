"""NumPy helpers for processing a batch of texts as bytes, word spans and hashes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``n_bytes`` each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))
    # Workers are reused across tasks, and both allocators would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_position_chunks(
    offsets: np.ndarray, first_text: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Split the positions of concatenated texts into equal chunks, even within a long text.

    Yields each chunk's positions, the indices of the texts it overlaps, and their offsets relative
    to the chunk.
    """
    n_chunks = max(round(offsets[-1] / SLICE_BYTES), 1)
    for start, end in pairwise(np.arange(n_chunks + 1) * offsets[-1] // n_chunks):
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(end)
        local_offsets = offsets[first : last + 1].clip(start, end) - start
        yield slice(start, end), slice(
            first_text + first, first_text + last
        ), local_offsets


def concat_with_markers(
    texts: pa.Array, before: bytes = b"", after: bytes = b"\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in markers and return the concatenated bytes and the text offsets.

    Null texts are treated as empty.
    """
    raw = texts.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = pc.binary_join_element_wise(
        before, raw, after, b""
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in the range A to Z."""
    return (data >= ord("A")) & (data <= ord("Z"))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. ``data`` must end with whitespace."""
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a big-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    lengths = ends - starts
    n_reads = (lengths + 7) >> 3
    first_read = np.cumsum(n_reads) - n_reads
    span_ids = np.repeat(np.arange(len(starts)), n_reads)
    offsets = (np.arange(len(span_ids)) - first_read[span_ids]) << 3
    remaining = (lengths[span_ids] - offsets).astype(np.uint64)
    values = sliding_uint64(data)[starts[span_ids] + offsets] >> (
        (8 - np.minimum(remaining, 8)) << 3
    )
    return np.add.reduceat(mix64(mix64(values) + remaining * _GOLDEN_GAMMA), first_read)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key in the sorted ``keys``, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert ``arrays`` to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)

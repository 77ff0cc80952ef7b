"""Run expensive computations once per distinct word in a batch rather than once per occurrence."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortscope.llm.text_arrays import slice_by_bytes
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

# Bytes of text per word deduplication batch. Larger batches are faster but use more memory.
WORD_BATCH_BYTES = 16 << 20


def map_words(
    texts: pa.Array,
    split_words: Callable[[pa.Array], pa.ListArray],
    transform: Callable[[pa.Array], pa.Array],
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield consecutive chunks of ``texts`` with the per-word ``transform`` results for each text."""
    for batch_slice in slice_by_bytes(texts, WORD_BATCH_BYTES):
        chunks = [
            texts[batch_slice][chunk_slice]
            for chunk_slice in slice_by_bytes(texts[batch_slice])
        ]
        words = pa.chunked_array(map(split_words, chunks))
        chunk_offsets = [word_lists.offsets.to_numpy() for word_lists in words.chunks]
        words = pc.list_flatten(words).dictionary_encode().combine_chunks()
        results = transform(words.dictionary)
        remaining_indices = words.indices
        for chunk, offsets in zip(chunks, chunk_offsets, strict=True):
            yield chunk, pa.ListArray.from_arrays(
                offsets, results.take(remaining_indices[: offsets[-1]])
            )
            remaining_indices = remaining_indices[offsets[-1] :]


def split_into_words(
    data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
) -> pa.ListArray:
    """Split each text in ``data``, delimited by ``text_offsets``, where ``is_word_start`` is set."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)

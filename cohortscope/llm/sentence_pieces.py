"""SentencePiece encoding and decoding, with the ids that the SentencePiece library gives.

A task cuts a batch of texts into words with Arrow, and has each distinct word split once; see
``piece_search``. The library itself only normalises the texts.
"""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from cohortscope.llm.distinct_words import split_into_words, map_words
from cohortscope.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from cohortscope.llm.piece_search import PieceSegmenter
from cohortscope.llm.rows import column, with_struct_fields
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

# How the format spells a space inside pieces, and an unknown piece in decoded text.
SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "

_WORD_BATCH_SIZE = 10_000


class PieceEncoder:
    """Encodes the texts of one task."""

    def __init__(self, model: PieceModel) -> None:
        pieces = model["pieces"]
        packed = {
            piece: np.int32(i).tobytes() for i, (piece, _, _) in enumerate(pieces)
        }
        scores = {piece: score for piece, score, kind in pieces if kind == NORMAL}
        self._ids = {piece: packed[piece] for piece in scores}
        self._bytes = [
            packed[piece] for piece, _, kind in sorted(pieces) if kind == BYTE
        ]
        (self._unknown,) = (
            packed[piece] for piece, _, kind in pieces if kind == UNKNOWN
        )
        self._normalize = SentencePieceProcessor(
            model_proto=model["serialized"]
        ).normalize
        self._search = PieceSegmenter(scores, model["merges"])
        self._crosses_words = any(SPACE in piece.lstrip(SPACE) for piece in scores)

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Consecutive runs of the texts, each with their ids."""
        for run, per_word in map_words(texts, self._words, self._encode_words):
            bounds = per_word.values.offsets.take(per_word.offsets)
            yield run, pa.ListArray.from_arrays(
                bounds, per_word.values.values, mask=run.is_null()
            )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """The words of each normalised text.

        A word starts at a run of spaces. If some piece runs over such a start, texts stay whole.
        """
        joined, bounds = bytearray(), [0]
        for text in texts.cast(pa.binary()):
            joined += self._normalize(text.as_py() or b"")
            bounds.append(len(joined))
        data = np.frombuffer(joined, np.uint8)
        cuts = np.zeros(len(joined), bool)
        if not self._crosses_words:
            first, second, third = SPACE.encode()
            cuts[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            cuts[3:] &= ~cuts[:-3]
        return split_into_words(data, np.array(bounds), cuts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        lots = (
            order[start:][:_WORD_BATCH_SIZE]
            for start in range(0, len(order), _WORD_BATCH_SIZE)
        )
        ids, ends = bytearray(), [0]
        for path in self._search.split(
            word for lot in lots for word in words.take(lot).tolist()
        ):
            try:
                ids += b"".join(map(self._ids.__getitem__, path))
            except KeyError:
                ids += b"".join(self._with_unknown(path))
            ends.append(len(ids) // 4)
        in_order = pa.ListArray.from_arrays(ends, np.frombuffer(ids, np.int32))
        return in_order.take(np.argsort(order))

    def _with_unknown(self, path: list[str]) -> Iterator[bytes]:
        for known, run in groupby(path, self._ids.__contains__):
            if known:
                yield from map(self._ids.__getitem__, run)
            elif self._bytes:
                yield from map(self._bytes.__getitem__, "".join(run).encode())
            else:
                yield self._unknown


class PieceDecoder:
    """Decodes the id lists of one task."""

    def __init__(self, model: PieceModel) -> None:
        self._spellings = pa.array(
            _piece_to_bytes(piece, kind) for piece, _, kind in model["pieces"]
        )
        self._prefix = b" " if model["leading_space"] else b""

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list."""
        ids = lists.values
        listed = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        parts = self._spellings.take(pc.if_else(listed, ids, None)).fill_null(
            UNKNOWN_TEXT.encode()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lists.offsets, parts), b""
        ).to_pylist()
        texts = [
            raw.removeprefix(self._prefix).decode(errors="replace") for raw in joined
        ]
        return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, without begin or end marks. Nothing is shuffled.

    With ``verify``, the ids are decoded again, and ``round_trip`` tells whether that gave the text.

    Unknown characters become their bytes if the model has byte pieces, and else the unknown piece.
    Of two unigram paths with the same score, the one with the longer last piece wins. A null text
    gives null, an empty one no ids, and invalid UTF-8 counts as U+FFFD. The work is linear in the
    length of a text. A row's ids depend on its text alone, so repeated rows and nulls in other
    columns do not matter. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_piece_model(model_path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model.value)
        decoder = PieceDecoder(model.value)
        for batch in batches:
            for texts, ids in encoder.encode(batch):
                fields = {"piece_ids": ids}
                if verify:
                    fields["round_trip"] = pc.equal(
                        decoder.decode(ids), texts
                    ).fill_null(True)
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    encoded = arrow_udf(
        encode, "piece_ids array<int>" + ", round_trip boolean" * verify
    )
    return with_struct_fields(docs, encoded(make_valid_utf8(column(text_column))))


def decode_pieces(
    docs: DataFrame, model_path: str | Path, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add the text that the ids spell, as ``decoded``. Nothing is shuffled.

    That is the encoded text as its model normalises it; U+2581 always comes back as a space. Null
    gives null, and no ids the empty text. Begin and end marks vanish, an id that is null or not in
    the model counts as unknown, and broken UTF-8 becomes U+FFFD. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_piece_model(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceDecoder(model.value).decode, batches)

    return docs.withColumn("decoded", arrow_udf(decode, "string")(column(ids_column)))


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        .get(kind, piece.replace(SPACE, " "))
        .encode()
    )

"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import TypedDict

from cohortscope.errors import InputError
from cohortscope.workspace import register_module_by_value

register_module_by_value(__name__)

# SentencePiece enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# Size in bytes of each fixed-width protobuf wire type.
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceModel(TypedDict):
    """A parsed model stored as built-in types, so executors can load it without this package.

    ``pieces`` holds (text, score, type), indexed by piece id. Scores are merge priorities if
    ``merges`` is true, and log-probabilities otherwise. ``leading_space`` indicates whether a space
    is prepended to every text.
    """

    serialized: bytes
    pieces: list[tuple[str, float, int]]
    merges: bool
    leading_space: bool


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a unigram or BPE model. Raise ``InputError`` if it has user-defined or unused pieces."""
    serialized = Path(path).read_bytes()
    entries = list(_fields(serialized))
    pieces = [dict(_fields(value)) for field_num, value in entries if field_num == 1]
    trainer, normalizer = (
        dict(_fields(dict(entries).get(field_num, b""))) for field_num in (2, 3)
    )
    piece_types = [piece.get(3, NORMAL) for piece in pieces]
    if trainer.get(3, _UNIGRAM) > _BPE or set(piece_types) - {
        NORMAL,
        UNKNOWN,
        CONTROL,
        BYTE,
    }:
        raise InputError(f"{path} is not a unigram or BPE model of ordinary pieces")
    return PieceModel(
        serialized=serialized,
        pieces=[
            (
                piece[1].decode(),
                *struct.unpack("<f", piece.get(2, bytes(4))),
                piece_type,
            )
            for piece, piece_type in zip(pieces, piece_types, strict=True)
        ],
        merges=trainer.get(3) == _BPE,
        leading_space=bool(normalizer.get(3, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_num, wire_type = divmod(tag, 8)
        if wire_type in _WIRE_TYPE_SIZES:
            value = _WIRE_TYPE_SIZES[wire_type]
        else:
            value, offset = _read_varint(message, offset)
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_num, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1

"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cohortscope.errors import InputError
from cohortscope.llm.piece_model import NORMAL, UNKNOWN, read_piece_model
from cohortscope.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from cohortscope.llm.settings import PIECE_MODEL, tokenizer_file
from cohortscope.small_tables import create_local_df
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column

# Synthetic fragments covering repeated spaces, unknown characters and special-token literals.
TEXT_FRAGMENTS = [
    *"   \n\t\0aaeinrst-=.19é😀語ﬁ𝔘▁",
    " the",
    "ing",
    " " * 17,
    "<s>",
    "<0x41>",
    "Привет",
]


def unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Manually serialize a unigram model protobuf with the given pieces and default settings."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    return b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in [("<unk>", 0.0, UNKNOWN), *pieces]
    )


def encode_texts(path, texts: list[str]) -> list[list[int]]:
    batches = PieceEncoder(read_piece_model(path)).encode(pa.array(texts, pa.string()))
    return [ids for _, id_lists in batches for ids in id_lists.to_pylist()]


def test_bpe_encoding_matches_sentencepiece():
    rng = random.Random(0)
    path = tokenizer_file(PIECE_MODEL)
    vocabulary = [
        text
        for text, _, piece_type in read_piece_model(path)["pieces"]
        if piece_type == NORMAL
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    texts += ["".join(rng.choices(vocabulary, k=8)) for _ in range(2000)]
    texts += [
        fragment * n for fragment in (" ", "a", "-", "ab", "=") for n in range(70)
    ]
    assert encode_texts(path, texts) == SentencePieceProcessor(str(path)).encode(texts)
    assert [encode_texts(path, batch) for batch in ([], [None], ["", ""])] == [
        [],
        [None],
        [[], []],
    ]


@pytest.mark.parametrize(
    "alphabet", ["abc", "abc▁"], ids=["within words", "across words"]
)
def test_unigram_encoding_selects_best_segmentation(tmp_path, alphabet):
    rng = random.Random(1)
    path = tmp_path / "unigram.model"
    multichar_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(80)
    )
    vocabulary = sorted({*"abc▁", "▁a", "▁bc", *multichar_pieces})
    path.write_bytes(
        unigram_model([(piece, -rng.uniform(1, 9), NORMAL) for piece in vocabulary])
    )
    processor = SentencePieceProcessor(str(path))
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(30))) for _ in range(1000)]
    for actual, expected in zip(
        encode_texts(path, texts), processor.encode(texts), strict=True
    ):
        assert processor.decode(actual) == processor.decode(expected)
        assert sorted(actual) == sorted(expected)


def test_rejects_models_with_user_defined_pieces(tmp_path):
    (tmp_path / "odd.model").write_bytes(unigram_model([("<mask>", 0.0, 4)]))
    with pytest.raises(InputError, match="ordinary pieces"):
        read_piece_model(tmp_path / "odd.model")


def test_encode_decode_round_trip(spark):
    path = tokenizer_file(PIECE_MODEL)
    texts = [
        None,
        "",
        " ",
        "  a\n\tb 𝔘\0 ",
        "same",
        "same",
        generate_text(1, 200_000),
        "x" * 50_000,
    ]
    docs = create_local_df(
        spark, [(None, text) for text in texts], "doc_id bigint, text string"
    )
    docs = with_conflicting_columns(docs.coalesce(1), "piece_ids", "decoded")
    actual = check_passthrough_and_collect(
        decode_pieces(encode_pieces(docs, path), path), "decoded", "piece_ids"
    )
    encode = SentencePieceProcessor(str(path)).encode
    assert_same_rows(
        actual, [(text, None if text is None else encode(text)) for text in texts]
    )


def test_decodes_special_and_invalid_ids(spark):
    path = tokenizer_file(PIECE_MODEL)
    word_id, lead_byte_id = SentencePieceProcessor(str(path)).piece_to_id(
        ["▁a", "<0xC5>"]
    )
    id_lists = [
        [1, word_id, word_id, 2],
        [word_id, 0, None, -1, 10**6],
        [lead_byte_id, word_id],
    ]
    df = create_local_df(spark, [(ids,) for ids in id_lists], "piece_ids array<bigint>")
    assert column(decode_pieces(df, path), "decoded") == [
        "a a",
        "a" + " ⁇ " * 4,
        "\ufffd a",
    ]


def test_verify_flags_round_trip_failures(spark):
    docs = create_local_df(spark, [("a b",), (None,), ("a▁b",)], "text string")
    verified_df = encode_pieces(docs, tokenizer_file(PIECE_MODEL), verify=True)
    assert column(verified_df, "round_trip") == [True, True, False]

"""End-to-end tests for the corpus pipeline, from raw documents to SentencePiece token ids."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortscope.llm import settings
from cohortscope.small_tables import create_local_df
from cohortscope.workspace import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    check_passthrough_and_collect,
    generate_text,
    with_conflicting_columns,
)

FOOTER = generate_text("footer", 8)
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
CLEAN_DOCS = [
    *((n, generate_text(n, 150), "en", f"src{n % 20}") for n in range(200)),
    *((n, generate_text(n, 150, "de"), None, None) for n in range(200, 230)),
    (230, generate_text("long", 20_000), "en", "src3"),
    (None, generate_text("no id", 150), "en", "src1"),
]
DOCS_WITH_FOOTER = [
    (n, f"{generate_text(n, 150)}\n{FOOTER}", "en", "src1") for n in range(300, 304)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (400, *CLEAN_DOCS[2][1:]),
    (401, CLEAN_DOCS[3][1] + " more", "en", "src9"),
]
# Synthetic test data.
LOW_QUALITY_DOCS = [
    (500 + n, text, "en", "src1")
    for n, text in enumerate(
        [None, "", "the " * 99, "### ".join(generate_text("junk").split())]
    )
]


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (*row, len(row[1] or ""))
        for row in CLEAN_DOCS + DOCS_WITH_FOOTER + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    ]
    docs = create_local_df(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars bigint")
    input_df = docs = with_conflicting_columns(
        docs, "kept", "kept_text", "n_dropped", "epoch"
    )
    results = {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(stage_fn(spark, docs, "unused"))
        results[stage_name] = check_passthrough_and_collect(
            docs, *COLUMNS, *docs.columns[len(input_df.columns) :]
        )
    return results


def ids(rows) -> list:
    return sorted((row[0] for row in rows), key=repr)


def test_quality_filter_drops_only_low_quality_documents(outputs):
    assert ids(outputs["quality_rules"]) == ids(
        CLEAN_DOCS + DOCS_WITH_FOOTER + DUPLICATE_DOCS
    )


def test_line_dedup_keeps_footer_in_one_document(outputs):
    rows = outputs["line_dedup"]
    assert ids(rows) == ids(outputs["quality_rules"])
    assert ids(row for row in rows if FOOTER in row[1]) == [303]
    assert ids(set(rows) - set(outputs["quality_rules"])) == [300, 301, 302]
    assert all(row[4] == len(row[1]) for row in rows)


def test_jaccard_join_keeps_one_document_per_duplicate_group(outputs):
    assert ids(outputs["jaccard_join"]) == ids(CLEAN_DOCS + DOCS_WITH_FOOTER)


def test_source_mixing_samples_without_replacement(outputs):
    rows = outputs["source_mixing"]
    assert len(set(rows)) == len(rows) > 150
    assert set(rows) < set(outputs["jaccard_join"])


def test_piece_ids_decode_to_sampled_texts(outputs):
    decode = SentencePieceProcessor(
        str(settings.tokenizer_file(settings.PIECE_MODEL))
    ).decode
    rows = outputs["sentence_pieces"]
    assert {row[:5] for row in rows} == set(outputs["source_mixing"])
    assert all(decode(row[5]) == row[1] for row in rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_df = create_local_df(spark, [], f"{DOCUMENT_SCHEMA}, n_chars bigint")
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == ([*COLUMNS, "piece_ids"], 0)

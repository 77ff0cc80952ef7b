"""Tests for the corpus queries on stored and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortscope.llm import queries, queries_sql, settings
from tests.llm import brute_force
from tests.support import Registry

COLUMNS = {
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.embedding_near_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.jaccard_components: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.sentence_pieces: "doc_id:bigint,n_pieces:bigint,piece_ids:array<int>",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: "doc_id:bigint,epoch:int,domain:string,lang:string,source:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint",
}


@pytest.fixture(scope="module")
def corpus(data_dir):
    return Registry(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(corpus.rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.fixture
def rows_of(spark, corpus):
    return lambda query: sorted(query(spark, corpus.folder).collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.embedding_near_dedup, queries_sql.VECTOR_DEDUP_SQL),
        (queries.jaccard_components, queries_sql.DOCUMENT_DEDUP_SQL),
    ],
    ids=["lines", "vectors", "documents"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    corpus.assert_matches(query(spark, corpus.folder), sql)


def test_empty_tables_return_no_rows_with_expected_schema(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(data_dir / "sf0.001" / name).empty_table(), tmp_path / name
        )

    def assert_empty_result(query) -> None:
        result = query(spark, str(tmp_path))
        assert result.schema.simpleString().startswith(f"struct<{COLUMNS[query]}")
        assert result.collect() == []

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_empty_result, COLUMNS))


def test_url_verdicts(rows_of, corpus):
    rows = rows_of(queries.url_verdicts)
    verdicts = {r.name: r.verdict for r in settings.URL_RULES}
    assert [row[:1] for row in rows] == corpus.rows(
        "SELECT page_id FROM pages ORDER BY 1"
    )
    assert all(row.verdict == verdicts[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_personal_data(rows_of, texts):
    for row, text in zip(rows_of(queries.personal_data), texts.values(), strict=True):
        spans = brute_force.base_spans(text)
        serialized, pii_types = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        assert row[1:5] == tuple(map(pii_types.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert not row.spans or any(map(str.isdigit, text)) or "AKIA" in text


def test_token_counts(rows_of, texts):
    tokenizer = Tokenizer.from_file(
        str(settings.tokenizer_file(settings.COUNTING_TOKENIZER))
    )
    for row, text in zip(rows_of(queries.token_counts), texts.values(), strict=True):
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        assert row[1:] == (len(text.encode()), n_tokens, n_tokens > 1024)


def test_sentence_pieces(rows_of, texts):
    processor = SentencePieceProcessor(
        str(settings.tokenizer_file(settings.PIECE_MODEL))
    )
    for row, text in zip(rows_of(queries.sentence_pieces), texts.values(), strict=True):
        assert row[1:] == (len(row.piece_ids), processor.encode(text), True)


def test_language_predictions(rows_of, corpus):
    languages = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
    held_out = [row for row in rows_of(queries.language_predictions) if row.held_out]
    expected_ids = {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row.doc_id for row in held_out} == expected_ids
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_source_mix(rows_of, texts):
    tokens_by_domain = Counter()
    for row in rows_of(queries.source_mix):
        assert row.n_tokens == len(brute_force.split_words(texts[row.doc_id]))
        tokens_by_domain[row.domain] += row.n_tokens
    scale = len(brute_force.split_words(" ".join(texts.values()))) / 0.95
    expected = {
        domain: weight * scale for domain, weight in settings.DOMAIN_WEIGHTS.items()
    }
    assert tokens_by_domain == pytest.approx(expected, rel=0.05)


def test_quality_verdicts(rows_of, corpus, texts):
    rows, labels = rows_of(queries.quality_verdicts), corpus.rows(
        "SELECT * FROM labels"
    )
    assert [row[1:6] for row in rows] == list(map(brute_force.surface, texts.values()))
    verdicts = {row.doc_id: row.kept for row in rows if not row.base_failed}
    confusion_matrix = Counter(
        (label, verdicts[doc_id]) for doc_id, label, _ in labels if doc_id in verdicts
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]

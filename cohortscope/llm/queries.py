"""Queries that run each operator on its full table with production settings. Text is hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cohortscope.llm import settings
from cohortscope.llm.embedding_dedup import find_near_duplicate_vectors
from cohortscope.llm.jaccard_join import jaccard_join
from cohortscope.llm.language_id import fit_language_model
from cohortscope.llm.line_dedup import drop_repeated_lines
from cohortscope.llm.mixing import mix_sources
from cohortscope.llm.pii import detect_pii
from cohortscope.llm.pii_kinds import PII_KINDS
from cohortscope.llm.quality import evaluate_quality
from cohortscope.llm.sentence_pieces import encode_pieces
from cohortscope.llm.text import null_to_empty
from cohortscope.llm.token_counts import count_tokens
from cohortscope.llm.url_filter import filter_urls
from cohortscope.sources.tables import Tables

_BASE_KINDS = ("email", "ip", "card", "phone")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(_read_documents(spark, tables_dir))
    digest = sha2(null_to_empty(col("kept_text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, component and representative flag."""
    components = find_near_duplicate_vectors(
        Tables(spark, tables_dir).read("embeddings")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the rule or score that determined it."""
    results = filter_urls(Tables(spark, tables_dir).read("pages"), settings.URL_RULES)
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and direct link count."""
    components = jaccard_join(_read_documents(spark, tables_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base spans, plus all spans as kind:start:end."""
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = [
        _count_spans_of_kind(base_spans, kind).alias(f"n_{kind}")
        for kind in _BASE_KINDS
    ]
    return detect_pii(_read_documents(spark, tables_dir)).select(
        "doc_id",
        *counts,
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence limit."""
    tokenizer_path = settings.tokenizer_file(settings.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_documents(spark, tables_dir), tokenizer_path).select(
        "doc_id",
        octet_length(null_to_empty(col("text"))).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > settings.TOKEN_LIMIT).alias("over_limit"),
    )


def sentence_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = settings.tokenizer_file(settings.PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        _read_documents(spark, tables_dir), model_path, verify=True
    ).select(
        "doc_id",
        coalesce(array_size("piece_ids"), lit(0)).cast("bigint").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    fold = crc32(col("doc_id").cast("string")) % settings.LANGUAGE_FOLDS
    docs = _read_documents(spark, tables_dir)
    docs = docs.withColumn("held_out", fold.eqNullSafe(settings.HELD_OUT_FOLD))
    predictions = fit_language_model(docs.where("NOT held_out")).transform(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its hierarchy and size."""
    mix_config = settings.TRAINING_MIX
    return mix_sources(_read_documents(spark, tables_dir), mix_config).select(
        "doc_id",
        "epoch",
        mix_config.levels[0].node().alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's surface metrics, perplexity, perplexity bounds and ``kept`` flag."""
    return evaluate_quality(_read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("documents")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string, sorted by kind and then by start offset."""

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit([kind.name for kind in PII_KINDS]), span["kind"])
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(rank, span["start"], formatted.alias("spelling"))

    return array_join(sort_array(transform(spans, to_sortable_struct))["spelling"], ",")

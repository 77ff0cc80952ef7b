"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema, including any extra columns, and empty input
produces empty output. ``sf_dir`` is the source table directory; no stage reads other tables from it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cohortscope.llm import settings
from cohortscope.llm.jaccard_join import drop_near_duplicates
from cohortscope.llm.line_dedup import drop_repeated_lines
from cohortscope.llm.mixing import mix_sources
from cohortscope.llm.quality import drop_low_quality
from cohortscope.llm.sentence_pieces import encode_pieces
from cohortscope.session import session_builder
from cohortscope.sources.tables import Tables
from cohortscope.workspace import new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their perplexity band.

    Rows with null or empty text are dropped; nulls in other columns do not disqualify a row.
    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated across documents and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Rows with no removed lines, a null id or
    null text are returned unchanged.
    """
    packed_df = docs.select("doc_id", "text", struct("*").alias("whole"))
    updated_row = col("whole").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    output_row = when(col("n_dropped") > 0, updated_row).otherwise(col("whole"))
    return (
        drop_repeated_lines(packed_df)
        .select(output_row.alias("current"))
        .select("current.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Identical rows are deduplicated. Rows with no words or a null id are not grouped and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that domains, languages and sources approach their target weights.

    Sampling is without replacement. Documents with no words are dropped, a null language or source
    is weighted as its own group, and duplicate rows are kept or dropped together.
    """
    return mix_sources(docs, settings.SINGLE_EPOCH_MIX, results=())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids as ``piece_ids`` (null for null text, empty for empty text)."""
    return encode_pieces(docs, settings.tokenizer_file(settings.PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage writes Parquet to a new ``output_dir/<stage name>`` directory, read by the next stage.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = Tables(spark, sf_dir).read("documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of every stage")
    folders = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), folders.input, folders.output)

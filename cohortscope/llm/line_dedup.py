"""Remove boilerplate: lines that recur across documents. Built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, bind, column, row_key
from cohortscope.llm.text import WHITE_SPACE, lower_ascii, null_to_empty
from cohortscope.workspace import stage

MIN_DOCUMENTS = 3
MIN_LENGTH = 20

# Two independent 64-bit hashes. With only one, unrelated lines would collide in a large corpus.
_HASH_COLUMNS = ("hash_high", "hash_low")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. A
    line of at least ``min_length`` characters that occurs in ``min_documents`` or more documents is
    kept only in the one with the largest id. Only hashes are shuffled to find the duplicates.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, but each gets its own result. Rows with a null id are neither counted nor changed.
    Empty input returns no rows. Run time is linear in the text length.
    """
    text = column(text_column)
    key = row_key(id_column, text)
    lines = split(null_to_empty(text), "\n")
    docs_with_id = docs.where(column(id_column).isNotNull())
    line_hashes = stage(
        _hash_lines(docs_with_id.select(key, lines.alias("lines")), min_length)
    )

    def build_output_columns(matched_row: Column) -> dict[str, Column]:
        drop_positions = matched_row["positions"]
        return {
            "kept_text": when(drop_positions.isNull(), text).otherwise(
                _remove_lines_at(lines, drop_positions)
            ),
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("bigint"),
        }

    return join_by_row_key(
        docs,
        key,
        _positions_to_drop(add_salt(line_hashes, ROW_KEY), min_documents),
        build_output_columns,
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(ROW_KEY, posexplode_outer("lines").alias("position", "line"))
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    eligible = trimmed.where(length("line") >= min_length)
    normalised = eligible.withColumn("line", lower_ascii(col("line")))
    hashes = [xxhash64(lit(name), "line").alias(name) for name in _HASH_COLUMNS]
    return normalised.select(ROW_KEY, "position", *hashes)


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    doc_id = col(ROW_KEY)["id"]
    aggregates = [
        count_distinct(doc_id).alias("n_documents"),
        F.max(doc_id).alias("keeper"),
    ]
    repeated = aggregate_salted(lines, _HASH_COLUMNS, *aggregates).where(
        col("n_documents") >= min_documents
    )
    dropped = join_salted_aggregates(lines, repeated, _HASH_COLUMNS).where(
        doc_id != col("keeper")
    )
    return dropped.groupBy(ROW_KEY).agg(collect_set("position").alias("positions"))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def rebuild_text(bound_lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(bound_lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: bound_lines[position]), "\n"
        )

    return bind(lines, rebuild_text)

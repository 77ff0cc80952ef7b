"""Read text files as lines with file and position metadata, using Spark's built-in text reader.

Lines are split on LF only. Files in a ``file_id=N`` directory are the part files of extract N,
concatenated in file name order. Any other file is a standalone extract, identified by a hash of
its path.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, octet_length, row_number

from cohortscope import filesystem
from cohortscope.errors import InputError
from cohortscope.functions.sql import literal, to_aliased_columns
from cohortscope.session import bind_to_session, create_isolated_session

DEFAULT_ENCODING = "UTF-8"

# SQL decoding templates by encoding name (lowercase, no hyphens). Invalid bytes do not raise.
_DECODERS = {
    "utf8": "make_valid_utf8({})",
    "latin1": "decode(binary({}), 'ISO-8859-1')",
    "iso88591": "decode(binary({}), 'ISO-8859-1')",
}
# File extensions that Spark decompresses automatically, mapped to their codecs.
_COMPRESSIONS = {
    "bz2": "bzip2",
    "deflate": "deflate",
    "gz": "gzip",
    "gzip": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
    "zst": "zstd",
    "zstd": "zstd",
}
_BOM = "\ufeff"
# A very high file open cost prevents Spark from packing multiple splits into one task.
_ONE_SPLIT_PER_TASK = {"spark.sql.files.openCostInBytes": str(2**40)}
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class TextFiles:
    """Reader for the text files under ``paths``. The ``path`` column holds the source file URI."""

    spark: SparkSession
    paths: list[str]
    encoding: str = DEFAULT_ENCODING

    @cached_property
    def lines(self) -> DataFrame:
        """One row per line, with its ``raw`` bytes and ``index`` in the split at ``block_start``.

        Each task reads one split, so the row index within a task is also the index within the
        split. ``opens`` flags a file's first line, from which Spark strips any byte order mark.
        """
        reader = create_isolated_session(self.spark, _ONE_SPLIT_PER_TASK).read
        try:
            text = reader.text(self.paths, lineSep="\n", recursiveFileLookup=True)
        except AnalysisException as error:
            raise InputError(f"cannot read the input: {error.getMessage()}") from error
        indexed = text.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS block_start",
            f"monotonically_increasing_id() % {_ROWS_PER_TASK} AS index",
            "value AS raw",
        )
        return bind_to_session(
            self.spark, indexed.selectExpr("*", "block_start + index = 0 AS opens")
        )

    def parts(self) -> DataFrame:
        """Return ``file_id``, ``part``, ``compression``, ``first_line`` and ``has_bom`` per file.

        ``part`` is zero-based. A byte order mark (BOM) is detected when the file size exceeds the
        total size of its lines. This does not work for compressed files, so their ``has_bom`` is
        null. An empty file has an empty ``first_line``.
        """
        grouped = self.lines.groupBy(
            "path", "size", expr("IF(opens, raw, '')").alias("line")
        )
        byte_counts = grouped.agg(F.sum(octet_length("raw") + 1).alias("n_bytes"))
        listing = filesystem.input_files(self.lines).selectExpr(
            "path", "0L", "''", "0L"
        )
        agg_exprs = {
            "size": "max(size)",
            "n_bytes": "sum(n_bytes)",
            "first_line": "max(line)",
        }
        by_extract = with_file_id(byte_counts.union(listing)).repartition("file_id")
        files = by_extract.groupBy("file_id", "path").agg(
            *to_aliased_columns(agg_exprs)
        )
        compression = f"{literal(_COMPRESSIONS)}[lower(substring_index(path, '.', -1))]"
        return with_part_number(files).selectExpr(
            "path",
            "file_id",
            "part",
            f"coalesce({compression}, 'none') AS compression",
            "first_line",
            f"IF({compression} IS NULL, size > n_bytes, NULL) AS has_bom",
        )

    def decoded(self, raw: str) -> str:
        """Build a SQL expression that decodes a raw line, stripping the CR of a CRLF ending."""
        return decode(strip_trailing_cr_expr(raw), self.encoding)


def with_file_id(files: DataFrame) -> DataFrame:
    """Add a ``file_id`` column derived from ``path``."""
    id_pattern = literal(r"/file_id=(-?\d+)/[^/]+\z")
    parsed_id = f"try_cast(nullif(regexp_extract(path, {id_pattern}), '') AS bigint)"
    return files.selectExpr("*", f"coalesce({parsed_id}, xxhash64(path)) AS file_id")


def with_part_number(files: DataFrame) -> DataFrame:
    """Add a zero-based ``part`` index within each ``file_id``. Empty files sort last."""
    window = Window.partitionBy("file_id").orderBy(
        col("size") == 0, length("path"), "path"
    )
    return files.withColumn("part", row_number().over(window) - 1)


def get_extract_path(uri: str) -> str:
    """Return the extract directory for a part file, or ``uri`` itself for a standalone file."""
    return re.sub(r"(/file_id=-?\d+)/[^/]+\Z", r"\1", uri)


def restore_bom_expr(condition: str) -> str:
    """Build a SQL expression that restores the BOM Spark stripped from ``raw``."""
    return f"IF(opens AND {condition}, {literal(_BOM)} || raw, raw)"


def strip_trailing_cr_expr(raw: str) -> str:
    """Build a SQL expression that strips one trailing CR from a raw line."""
    stripped = f"string(substr(binary({raw}), 1, octet_length({raw}) - 1))"
    return f"IF(endswith({raw}, '\\r'), {stripped}, {raw})"


def decode(raw: str, encoding: str) -> str:
    """Build a SQL expression that decodes raw bytes using ``encoding``."""
    decoder = _DECODERS.get(encoding.lower().replace("-", ""))
    if decoder is None:
        raise InputError(f"encoding must be UTF-8 or Latin-1, not {encoding}")
    return decoder.format(raw)


def as_pattern(uri: str) -> str:
    """URL-decode a file URI and escape glob characters so Spark reads exactly that path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))

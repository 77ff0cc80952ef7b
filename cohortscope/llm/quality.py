"""Document quality filtering with two base rules and per-language n-gram perplexity bounds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    percentile,
    xxhash64,
)

from cohortscope.llm.kneser_ney import MAX_ORDER, fit_kneser_ney
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, column, row_key
from cohortscope.llm.surface import SURFACE_METRICS, compute_surface_metrics
from cohortscope.operators.joins import lookup_join, estimate_broadcast_bytes
from cohortscope.workspace import checkpoint, register_module_by_value, stage

register_module_by_value(__name__)

_OUTPUT_COLUMNS = (
    *SURFACE_METRICS,
    "base_failed",
    "perplexity",
    "min_perplexity",
    "max_perplexity",
    "kept",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated runs. Models are trained on all passing
    texts that are plain prose (low symbol and capital ratios), so junk excluded from training is
    detected no matter how common it is.

    A model underestimates the perplexity of its training data, so each language is split into two
    folds with one model each, and texts are scored out-of-fold. Prose above the upper bound may
    simply quote another language, so it is rescored with the opposite fold pooled across all
    languages and keeps the lower score. Internal repetition only shows up in-fold, so the lower
    bound is derived from in-fold scores, and prose whose in-fold score is below it uses that score.

    Each language's bounds are ``Q1 ** lower_power`` and ``Q3 ** upper_power``, where Q1 and Q3 are
    perplexity quartiles. Text below this range is too predictable to be prose, and text above it is
    too improbable. The bounds do not drop a fixed fraction, so a clean corpus loses nothing.
    Quartiles are computed over distinct prose texts, so non-prose and duplicates do not skew them.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    prose_symbols_per_word: float = 0.1
    prose_capital_share: float = 0.3
    order: int = MAX_ORDER
    lower_power: float = 0.5
    upper_power: float = 1.6

    def base_failed(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def is_prose(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the prose texts used to fit the models and perplexity bounds."""
        few_symbols = (
            metrics["n_symbols"] <= self.prose_symbols_per_word * metrics["n_words"]
        )
        few_capitals = (
            metrics["n_capitals"] <= self.prose_capital_share * metrics["word_chars"]
        )
        return few_symbols & few_capitals & ~self.base_failed(metrics)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add the ``surface`` metrics, ``base_failed``, per-byte ``perplexity`` and a ``kept`` flag.

    A document is kept if it passes the base rules and its perplexity is between its language's
    ``min_perplexity`` and ``max_perplexity``, inclusive. Models and bounds are fitted on ``docs``
    itself, and long text is never truncated.

    Null or empty text has no words and fails. A null language is treated as a separate language.
    Languages with no prose have no perplexity, so only the base rules apply; a language with a
    single prose text has only that text's model. Duplicate texts are counted once and get the same
    result; ids may be null or non-unique. Empty input returns no rows.
    """
    key, results = _evaluate_documents(
        docs, rules, id_column, text_column, language_column
    )
    return join_by_row_key(
        docs,
        key,
        results,
        lambda result: {name: result[name] for name in _OUTPUT_COLUMNS},
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with only the input columns."""
    key, results = _evaluate_documents(
        docs, rules, id_column, text_column, language_column
    )
    return join_by_row_key(
        docs, key, results.where("kept").select(ROW_KEY), lambda _: {}, "inner"
    )


def _evaluate_documents(
    docs: DataFrame,
    rules: QualityRules,
    id_column: str,
    text_column: str,
    language_column: str,
) -> tuple[Column, DataFrame]:
    text = column(text_column)
    language = column(language_column)
    key = row_key(id_column, text, language)
    texts = docs.select(
        key, language.alias("language"), make_valid_utf8(text).alias("text")
    )
    texts = texts.withColumn("content", xxhash64("text"))
    metrics_df = _apply_base_rules(texts, rules)
    prose = metrics_df.where("prose")
    fold_boundaries = checkpoint(_compute_fold_boundaries(prose))
    fold_texts = _with_folds(texts, fold_boundaries)
    models = fit_kneser_ney(
        _deduplicate_prose(
            fold_texts.select("content", _fold_model_key("own_fold"), "text"), prose
        ),
        rules.order,
        lambda batch: rules.is_prose(compute_surface_metrics(batch)),
    )
    scores = metrics_df.distinct()
    for fold, name in (("other_fold", "bits"), ("own_fold", "own_bits")):
        fold_scores = models.bits_per_byte(
            fold_texts.select(ROW_KEY, _fold_model_key(fold), "text")
        )
        scores = scores.join(
            fold_scores.select(ROW_KEY, col("bits").alias(name)), ROW_KEY
        )
    scores = stage(scores)

    with_bounds = lookup_join(
        scores, _compute_perplexity_bounds(scores, rules), ["language"], "left"
    )
    below_min = "prose AND pow(2, own_bits) < min_perplexity"
    with_bounds = with_bounds.withColumn(
        "bits", expr(f"IF({below_min}, own_bits, bits)")
    )
    outlier_keys = checkpoint(
        with_bounds.where("prose AND pow(2, bits) > max_perplexity").select(ROW_KEY)
    )
    if not outlier_keys.isEmpty():
        pools = fold_boundaries.withColumn("pool", explode(lit([False, True])))
        pooled_models = models.pooled(pools.select(_fold_model_key("pool"), "pool"))
        outliers = lookup_join(fold_texts, outlier_keys, [ROW_KEY], "left_semi")
        rescored = pooled_models.bits_per_byte(
            outliers.selectExpr(ROW_KEY, "other_fold AS language", "text")
        )
        with_bounds = with_bounds.join(
            rescored.selectExpr(ROW_KEY, "bits AS pooled_bits"), ROW_KEY, "left"
        )
        with_bounds = with_bounds.withColumn("bits", least("bits", "pooled_bits"))
    results = with_bounds.withColumn("perplexity", 2 ** col("bits"))
    in_bounds = "(perplexity BETWEEN min_perplexity AND max_perplexity) IS NOT FALSE"
    return key, results.withColumn("kept", expr(f"NOT base_failed AND {in_bounds}"))


def _apply_base_rules(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace each row's text with its surface metrics and rule flags, keeping duplicate rows."""

    def compute_metrics(batch: pa.Array) -> pa.Array:
        metrics = compute_surface_metrics(batch)
        metrics |= {
            "base_failed": rules.base_failed(metrics),
            "prose": rules.is_prose(metrics),
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))

    fields = [
        *(f"{name} bigint" for name in SURFACE_METRICS),
        "base_failed boolean",
        "prose boolean",
    ]
    metrics_df = texts.withColumn(
        "figures", arrow_udf(compute_metrics, ", ".join(fields))("text")
    )
    return stage(metrics_df.select(ROW_KEY, "content", "language", "figures.*"))


def _compute_fold_boundaries(prose: DataFrame) -> DataFrame:
    """Compute each language's fold boundary as the midpoint of its min and max prose hashes.

    This puts duplicates in the same fold, and two distinct texts are enough to train both models.
    """
    low, high = F.min("content"), F.max("content")
    midpoint = floor((low.cast("decimal(20)") + high) / 2).cast("bigint")
    return prose.groupBy("language").agg(
        midpoint.alias("middle"), (low < high).alias("parted")
    )


def _with_folds(texts: DataFrame, fold_boundaries: DataFrame) -> DataFrame:
    in_upper_fold = col("content") > col("middle")
    fold_columns = {
        "own_fold": in_upper_fold,
        "other_fold": col("parted") & ~in_upper_fold,
    }
    return lookup_join(texts, fold_boundaries, ["language"], "left").withColumns(
        fold_columns
    )


def _fold_model_key(fold_column: str) -> Column:
    """Hash language and fold into a ``language`` key so each pair gets its own model."""
    return xxhash64(xxhash64("language"), fold_column).alias("language")


def _deduplicate_prose(texts: DataFrame, prose: DataFrame) -> DataFrame:
    """Deduplicate the ``prose`` rows in ``texts``, comparing only rows with a duplicate hash."""
    dup_hashes = checkpoint(
        prose.groupBy("content").count().where("count > 1").select("content")
    )
    size_bytes = estimate_broadcast_bytes(dup_hashes)
    unmatched = lookup_join(texts, dup_hashes, ["content"], "left_anti", size_bytes)
    return unmatched.union(
        lookup_join(texts, dup_hashes, ["content"], "left_semi", size_bytes).distinct()
    )


def _compute_perplexity_bounds(scores: DataFrame, rules: QualityRules) -> DataFrame:
    prose = scores.where("prose").groupBy("language", "content")
    prose = prose.agg(*(F.min(name).alias(name) for name in ("bits", "own_bits")))
    # Rounding limits cardinality, so exact quartiles need only a small histogram per language.
    q1 = percentile(F.round("own_bits", 3), 0.25)
    q3 = percentile(F.round("bits", 3), 0.75)
    return prose.groupBy("language").agg(
        (2 ** (q1 * rules.lower_power)).alias("min_perplexity"),
        (2 ** (q3 * rules.upper_power)).alias("max_perplexity"),
    )

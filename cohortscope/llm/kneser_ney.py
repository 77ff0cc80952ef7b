"""Byte n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each task counts the n-grams in its texts. Spark aggregates the counts and estimates one model per
language, all in the same passes and without pruning. For scoring, the weights (see ``backoff``) are
broadcast as arrays sorted by hashed key. If they exceed the broadcast limit, only the most frequent
are broadcast, and the rest are looked up with a join. Both paths give the same result.

An n-gram is encoded as an integer: a sentinel 1 bit followed by its bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    xxhash64,
)

from cohortscope.llm.backoff import additive_weights
from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.llm.rows import ROW_KEY
from cohortscope.llm.text_arrays import (
    count_values,
    sliding_uint64,
    concat_with_markers,
    lookup_sorted,
    run_starts,
    slice_by_bytes,
    iter_position_chunks,
)
from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import register_module_by_value, stage

register_module_by_value(__name__)

MAX_ORDER = 5
# At 16 bytes per entry, this caps the broadcast at 64 MB.
MAX_BROADCAST_ENTRIES = 4_000_000

# Start and end markers: two bytes that never occur in UTF-8.
_BEGIN, _END = 0xFE, 0xFF
_N_SYMBOLS = 256
_TEXT_INDEX_BITS = 64 - 8 * MAX_ORDER
_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class KneserNeyModels:
    """Per-language models: a ``weight`` and ``frequency`` per ``key`` (n-gram XOR language hash)."""

    order: int
    weights: DataFrame
    frequencies: DataFrame
    counts: DataFrame

    def pooled(self, pools: DataFrame) -> "KneserNeyModels":
        """Re-estimate the models after mapping each ``language`` in ``pools`` to its ``pool``."""
        pool_ids = pools.selectExpr(
            "xxhash64(language) AS model", "xxhash64(pool) AS pool"
        )
        counts = lookup_join(self.counts, pool_ids, ["model"])
        return _estimate_models(
            counts.selectExpr("pool AS model", "gram", "n"), self.order
        )

    def bits_per_byte(self, texts: DataFrame) -> DataFrame:
        """Return ``language`` and the cross-entropy ``bits`` of ``text`` per distinct ``ROW_KEY``.

        The end marker counts as a byte. ``bits`` is null for a language without a model.
        """
        frequent_weights, rare_weights = self._split()
        terms = self._score(
            texts, frequent_weights, report_missing=rare_weights is not None
        )
        partial_sums = terms.where("key IS NULL").selectExpr(
            ROW_KEY, "language", "value", "1 AS copies"
        )
        if rare_weights is not None:
            missing = add_salt(terms.where("key IS NOT NULL"), ROW_KEY)
            matched = join_salted_aggregates(
                missing,
                aggregate_salted(missing, ["key"]).join(rare_weights, "key"),
                ["key"],
            )
            partial_sums = partial_sums.union(
                matched.selectExpr(ROW_KEY, "language", "value * weight", "0")
            )
        bits = expr("-nullif(sum(value), 0) / sum(copies)")
        return partial_sums.groupBy(ROW_KEY, "language").agg(bits.alias("bits"))

    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split the weights into those that fit in the broadcast and the remainder, if any."""
        if self.weights.count() <= MAX_BROADCAST_ENTRIES:
            return self.weights, None
        # Start-of-text contexts have no frequency but occur in every text, so they rank first.
        rarity = "coalesce(-floor(8 * log2(frequency)), -1000) AS rarity"
        ranked = stage(
            self.weights.join(self.frequencies, "key", "left").selectExpr("*", rarity)
        )
        rarities, sizes = np.array(sorted(ranked.groupBy("rarity").count().collect())).T
        fits_broadcast = col("rarity") < int(
            rarities[sizes.cumsum() > MAX_BROADCAST_ENTRIES][0]
        )
        return ranked.where(fits_broadcast).select("key", "weight"), ranked.where(
            ~fits_broadcast
        )

    def _score(
        self, texts: DataFrame, weights: DataFrame, report_missing: bool
    ) -> DataFrame:
        """Return each text's total weight and missing ``key`` counts, normalised by byte length."""
        arrays = [
            values.to_numpy() for values in weights.toArrow().sort_by("key").columns
        ]
        broadcast_weights = texts.sparkSession.sparkContext.broadcast(arrays)
        order = self.order

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for model, batch in _split_batches_by_model(batches):
                passthrough = batch.select([ROW_KEY, "language", "size"])
                terms = _iter_score_terms(
                    batch["text"],
                    model,
                    order,
                    *broadcast_weights.value,
                    report_missing,
                )
                for text_indices, keys, values in terms:
                    rows = passthrough.take(text_indices).append_column(
                        "key", pa.array(keys, pa.int64())
                    )
                    yield rows.append_column("value", pa.array(values, pa.float64()))

        size = coalesce(octet_length("text"), lit(0)) + 1
        inputs = texts.withColumns({"model": xxhash64("language"), "size": size})
        output_template = inputs.selectExpr(
            ROW_KEY, "language", "size", "bigint(NULL) AS key", "0D AS value"
        )
        terms = inputs.mapInArrow(score_batches, output_template.schema).withColumn(
            "value", expr("value / size")
        )
        terms = stage(terms.drop("size"))
        broadcast_weights.destroy()
        return terms


def fit_kneser_ney(
    texts: DataFrame,
    order: int = MAX_ORDER,
    text_filter: Callable[[pa.Array], np.ndarray] | None = None,
) -> KneserNeyModels:
    """Fit one model per ``language``, including null, on each ``text`` passing ``text_filter``."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie within 1..{MAX_ORDER}")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model, batch in _split_batches_by_model(batches):
            training_texts = (
                batch["text"].filter(text_filter(batch["text"]))
                if text_filter
                else batch["text"]
            )
            ngrams, n = _count_ngrams(training_texts, order)
            yield pa.record_batch(
                {"model": np.full(len(n), model), "gram": ngrams, "n": n}
            )

    examples = texts.select(xxhash64("language").alias("model"), "text")
    return _estimate_models(
        examples.mapInArrow(count_batch_ngrams, "model bigint, gram bigint, n bigint"),
        order,
    )


def _estimate_models(counts: DataFrame, order: int) -> KneserNeyModels:
    counts = stage(counts.groupBy("model", "gram").agg(F.sum("n").alias("n")))
    estimates = stage(_apply_discounts(stage(_adjusted_counts(counts, order))))
    weights = additive_weights(estimates, order, _N_SYMBOLS)
    suffixes = counts.withColumn("length", explode(sequence(lit(1), lit(order))))
    key = col("model").bitwiseXOR(_ngram_suffix("length")).alias("key")
    frequencies = suffixes.groupBy(key).agg(F.sum("n").alias("frequency"))
    keyed_weights = stage(weights.selectExpr("model ^ gram AS key", "weight"))
    return KneserNeyModels(order, keyed_weights, frequencies, counts)


def _ngram_suffix(length: str) -> Column:
    sentinel = f"shiftleft(1L, 8 * ({length}))"
    return expr(f"gram % {sentinel} + {sentinel}")


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders."""
    lengths = lit(list(range(1, order))).cast("array<int>")
    exploded = counts.withColumn("length", explode(lengths))
    left_extensions = exploded.select(
        "model", "length", _ngram_suffix("length + 1").alias("gram")
    ).distinct()
    continuation_counts = left_extensions.groupBy(
        "model", "length", _ngram_suffix("length").alias("gram")
    ).count()
    return counts.select("model", lit(order).alias("length"), "gram", "n").union(
        continuation_counts
    )


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Subtract one of three discounts from each count, reserving that mass for the lower order."""

    def build_discount_sql(n: int) -> str:
        ratio = "try_divide(count_if(n = 1), count_if(n = 1) + 2 * count_if(n = 2))"
        estimate = f"{n} - {n + 1} * {ratio} * try_divide(count_if(n = {n + 1}), count_if(n = {n}))"
        # Sparse training data can leave the estimate undefined or out of range.
        return f"IF({estimate} > 0 AND {estimate} < {n}, {estimate}, {n} / 2)"

    discounts_expr = expr(
        f"array({', '.join(map(build_discount_sql, (1, 2, 3)))})"
    ).alias("discounts")
    discounts = ngrams.groupBy("model", "length").agg(discounts_expr)
    derived_columns = {
        "taken": expr("element_at(discounts, int(least(n, 3)))"),
        "context": shiftright("gram", 8),
        "suffix": _ngram_suffix("length - 1"),
    }
    ngrams = lookup_join(ngrams, discounts, ["model", "length"]).withColumns(
        derived_columns
    )
    context_window = Window.partitionBy("model", "context")
    total = F.sum("n").over(context_window)
    probabilities = {
        "share": expr("n - taken") / total,
        "rest": F.sum("taken").over(context_window) / total,
    }
    return ngrams.withColumns(probabilities).drop("n", "discounts", "taken")


def _split_batches_by_model(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int64, pa.RecordBatch]]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            models = batch["model"][batch_slice].to_numpy()
            for model in np.unique(models):
                yield model, batch[batch_slice].filter(models == model)


def _grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield chunks of ``order``-byte n-grams, each with its slice of texts and their offsets.

    N-grams that end in the start marker are padding before a text and predict nothing.
    """
    for batch_slice in slice_by_bytes(texts):
        data, offsets = concat_with_markers(
            texts[batch_slice], bytes([_BEGIN]) * order, bytes([_END])
        )
        windows = sliding_uint64(np.append(data, np.full(order, _BEGIN, np.uint8)))
        for positions, text_slice, chunk_offsets in iter_position_chunks(
            offsets, batch_slice.start
        ):
            yield windows[positions] >> np.uint64(
                64 - 8 * order
            ), text_slice, chunk_offsets


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk, _, _ in _grams(texts, order):
        value_counts = count_values(chunk.view(np.int64))
        ngrams = np.append(ngrams, value_counts[0])
        counts = np.append(counts, value_counts[1])
        sort_indices = ngrams.argsort(kind="stable")
        starts = run_starts(ngrams[sort_indices])
        ngrams = ngrams[sort_indices[starts]]
        counts = np.add.reduceat(counts[sort_indices], starts)
    has_target = ngrams & 0xFF != _BEGIN
    return ngrams[has_target] | 1 << 8 * order, counts[has_target]


def _iter_score_terms(
    texts: pa.Array,
    model: np.int64,
    order: int,
    keys: np.ndarray,
    weights: np.ndarray,
    report_missing: bool,
) -> Iterator[tuple]:
    """Yield (text indices, keys, values): missing-key counts if requested, then per-text totals.

    Each chunk's n-grams are packed with their text index and sorted, so duplicates share a lookup.
    """
    totals = np.zeros(len(texts))
    start_ngram = int.from_bytes([_BEGIN] * order)
    for ngrams, text_slice, offsets in _grams(texts, order):
        text_indices = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
        )
        packed, counts = count_values(ngrams << _TEXT_INDEX_BITS | text_indices)
        ngrams, text_indices = (
            part.view(np.int64) for part in np.divmod(packed, 1 << _TEXT_INDEX_BITS)
        )
        starts = run_starts(ngrams)
        unique_ngrams = ngrams[starts]
        doc_freqs = np.diff(starts, append=len(ngrams))
        has_target = unique_ngrams & 0xFF != _BEGIN
        ngram_scores = np.zeros(len(unique_ngrams))
        for length in range(order + 1):
            sentinel = 1 << 8 * length
            is_scored = has_target | ((unique_ngrams == start_ngram) & (length > 0))
            lookup_keys = (unique_ngrams & (sentinel - 1) | sentinel) ^ model
            weight = lookup_sorted(keys, weights, lookup_keys)
            ngram_scores += weight * is_scored
            if report_missing:
                is_missing = np.repeat(is_scored & (weight == 0), doc_freqs)
                yield text_slice.start + text_indices[is_missing], lookup_keys.repeat(
                    doc_freqs
                )[is_missing], counts[is_missing]
        totals[text_slice] += np.bincount(
            text_indices, ngram_scores.repeat(doc_freqs) * counts
        )
    yield np.arange(len(texts)), [None] * len(texts), totals

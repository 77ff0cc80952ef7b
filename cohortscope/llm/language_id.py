"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, make_valid_utf8

from cohortscope.llm.rows import column, with_struct_fields
from cohortscope.llm.text import null_to_empty
from cohortscope.llm.text_arrays import (
    concat_with_markers,
    mix64,
    slice_by_bytes,
    iter_position_chunks,
)
from cohortscope.small_tables import collect_bounded
from cohortscope.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

ORDER = 3
BUCKET_BITS = 17
SMOOTHING = 0.1
# At four bytes per bucket per language, this caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256

_N_BUCKETS = 1 << BUCKET_BITS
# N-grams with no letters hash to this bucket. It is not scored and is reused for document counts.
_NO_LETTERS_BUCKET = 0
_MULTIPLIERS = mix64(np.arange(1, ORDER**2 + 1, dtype=np.uint64)).astype(np.uint32) | 1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted ``languages``, each with a log-prior and a log-probability row."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def transform(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its posterior as ``score``.

        Prediction uses only the text, processed in full in bounded chunks. Ties are broken
        alphabetically. A text that is null or has no letters gets ``und`` and score 0, as does
        every text if the model has no languages. Rows are scored independently, so duplicate rows
        and nulls in other columns have no effect. Empty input returns no rows.
        """
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        def predict(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            if len(log_priors):
                has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
                log_joint = (
                    _log_likelihoods(texts, broadcast_matrix.value) + log_priors
                )[has_letter]
                label_indices[has_letter] = log_joint.argmax(axis=1)
                scores[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), scores], ["lang_pred", "score"]
            )

        predict_udf = arrow_udf(predict, "lang_pred string, score double")
        return with_struct_fields(docs, predict_udf(_to_valid_utf8(text_column)))


def fit_language_model(
    docs: DataFrame, language_column: str = "lang", text_column: str = "text"
) -> LanguageModel:
    """Train on every row with a language label and at least one letter, including duplicates.

    Counts are pre-aggregated in each task, which bounds the shuffled rows even for large languages.
    Empty input returns a model with no languages. Exceeding ``MAX_LANGUAGES`` raises an error.
    """
    examples = docs.select(
        column(language_column).cast("string"), _to_valid_utf8(text_column)
    )
    examples = examples.toDF("language", "text").where("language IS NOT NULL")
    partial_counts = examples.mapInArrow(
        _count_ngram_buckets, "language string, bucket bigint, n bigint"
    )
    counts = checkpoint(
        partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    doc_counts = counts.where(col("bucket") == _NO_LETTERS_BUCKET).select(
        "language", "n"
    )
    n_docs = dict(sorted(collect_bounded(doc_counts, "languages", MAX_LANGUAGES)))

    language_index = (
        array_position(lit(list(n_docs)).cast("array<string>"), col("language")) - 1
    )
    rows, buckets, n = (
        counts.select(language_index.cast("short"), "bucket", "n").toArrow().columns
    )
    matrix = np.zeros((len(n_docs), _N_BUCKETS), np.float32)
    matrix[rows.to_numpy(), buckets.to_numpy()] = n.to_numpy()
    matrix[:, _NO_LETTERS_BUCKET] = 0
    # Skip buckets unseen in every language; they would only bias scores toward the smallest one.
    seen = matrix.any(axis=0)
    for row in matrix:
        smoothed = row[seen] + SMOOTHING
        row[seen] = np.log(smoothed / smoothed.sum(dtype=np.float64))
    class_counts = np.array(list(n_docs.values()), float)
    return LanguageModel(
        list(n_docs), np.log(class_counts / class_counts.sum()), matrix
    )


def _to_valid_utf8(text_column: str) -> Column:
    return make_valid_utf8(null_to_empty(column(text_column)))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _count_ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(_N_BUCKETS, np.int64)
            for buckets, _, _ in _hash_ngrams(texts):
                counts += np.bincount(buckets, minlength=_N_BUCKETS)
            counts[_NO_LETTERS_BUCKET] = len(texts)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )


def _log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the sparse text-by-bucket counts by the bucket-by-language log-probabilities."""
    totals = np.zeros((len(texts), len(log_probabilities)))
    for buckets, text_slice, starts in _hash_ngrams(texts):
        for language, row in enumerate(log_probabilities):
            totals[text_slice, language] += np.add.reduceat(
                row.take(buckets), starts, dtype=np.float64
            )
    return totals


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield chunks of n-gram hash buckets, each with its slice of texts and their start offsets.

    Hashing is case-insensitive and treats all non-letters as the same character.
    """
    padding = b" " * (ORDER - 1)
    for batch_slice in slice_by_bytes(texts):
        lowercased = pc.utf8_lower(texts[batch_slice])
        concatenated = (
            concat_with_markers(lowercased, padding, padding)[0].tobytes() + padding
        ).decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        offsets = np.append(
            0, np.cumsum(pc.utf8_length(lowercased).to_numpy() + 2 * len(padding))
        )
        alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
        alphabet *= np.strings.isalpha(alphabet.view("U1"))
        for positions, text_slice, chunk_offsets in iter_position_chunks(
            offsets, batch_slice.start
        ):
            letters = alphabet.take(
                code_points[positions.start : positions.stop + len(padding)]
            )
            for length, multipliers in enumerate(_MULTIPLIERS.reshape(ORDER, ORDER), 1):
                terms = (
                    letters[i : i + chunk_offsets[-1]] * multipliers[i]
                    for i in range(length)
                )
                buckets = sum(terms) >> (32 - BUCKET_BITS)
                yield buckets.astype(np.intp), text_slice, chunk_offsets[:-1]

"""Near-duplicate vector detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation and picks the nearest signed axis. Several hashes combine
into a table's bucket key. In each table, a vector has one primary bucket and also probes the most
likely alternatives. Colliding vectors form candidate pairs, verified by exact cosine similarity.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.llm.linking import (
    BlockChunk,
    deduplicate_by_digest,
    form_families,
    label_duplicate_rows,
    verify_block_pairs,
)
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, column, row_key
from cohortscope.llm.text_arrays import to_list_array, mix64
from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import checkpoint, register_module_by_value, stage

register_module_by_value(__name__)

THRESHOLD = 0.93
RECALL = 0.999
PART_VECTORS = 512

_OUTPUT_COLUMNS = ("n_links", "component_id", "kept")
_ROUNDING_TOLERANCE = 1e-9
_MIN_PADDED_DIMENSIONS = 64
_BUCKETS_PER_VECTOR = 100
_PLANNING_PAIRS = 2000
_VALUES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """Deterministic LSH index with ``n_tables`` tables of ``n_hashes`` hashes each."""

    n_hashes: int
    n_tables: int
    seed: int = 0

    @classmethod
    def plan(cls, n_vectors: int, n_dims: int, threshold: float, recall: float) -> Self:
        """Choose enough hashes to limit false positives and enough tables for ``recall`` at any size.

        Per-table recall is estimated from random pairs with similarity exactly at the threshold.
        """
        padded_dims = _padded_dimensions(n_dims)
        index = cls(
            math.ceil(math.log(n_vectors * _BUCKETS_PER_VECTOR, 2 * padded_dims)),
            n_tables=1,
        )
        left, noise = map(
            _l2_normalise,
            np.random.default_rng(0).normal(size=(2, _PLANNING_PAIRS, padded_dims)),
        )
        orthogonal = _l2_normalise(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left_buckets = index.buckets(left)
        right_buckets = index.buckets(right)
        n_collisions = (
            (
                (left_buckets[:, :1] == right_buckets)
                | (left_buckets == right_buckets[:, :1])
            )
            .any(axis=1)
            .sum()
        )
        miss_rate = 1 - (n_collisions + 1) / (_PLANNING_PAIRS + 2)
        return replace(index, n_tables=math.ceil(math.log(1 - recall, miss_rate)))

    @property
    def n_probes(self) -> int:
        """Number of buckets a vector probes per table, including its primary bucket."""
        return 2 * self.n_hashes

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's primary bucket in every table, followed by its other probe buckets."""
        padded = np.zeros(
            (_padded_dimensions(vectors.shape[1]), len(vectors)), np.float32
        )
        padded[: vectors.shape[1]] = _l2_normalise(vectors).T
        table_probes = [
            self._probes(padded, table_idx) for table_idx in range(self.n_tables)
        ]
        return np.stack(table_probes, axis=1).reshape(-1, len(vectors)).T.view(np.int64)

    def _probes(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the primary bucket and the probes that switch one hash to a next-nearest axis."""
        codes, margins = [], []
        for hash_idx in range(
            table_idx * self.n_hashes, (table_idx + 1) * self.n_hashes
        ):
            rotated = rotate(vectors, np.random.default_rng([self.seed, hash_idx]))
            axes, values = _top_three_by_magnitude(rotated)
            codes.append(
                mix64((hash_idx << 32 | axes << 1 | (values < 0)).astype(np.uint64))
            )
            margins.append(np.abs(values[0]) - np.abs(values[1:]))
        primary_bucket = sum(code[0] for code in codes)
        alternate_buckets = np.vstack(
            [primary_bucket - code[0] + code[1:] for code in codes]
        )
        probe_indices = np.argsort(np.vstack(margins), axis=0, kind="stable")[
            : self.n_probes - 1
        ]
        return np.vstack(
            [
                primary_bucket,
                np.take_along_axis(alternate_buckets, probe_indices, axis=0),
            ]
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    label_column: str | None = "label",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find near-duplicate vectors and add ``n_links``, ``component_id`` and ``kept`` columns.

    Vectors with the same label and length are linked if their double-precision cosine similarity is
    at least ``threshold``. There are no false positives. A pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. ``component_id`` is
    the smallest integer ID in the connected component, and the vector with that ID is ``kept``.
    Without a ``label_column``, all vectors are compared.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label
    are never linked. Rows with a null ID are also unlinked, and are kept with a null component.
    Duplicate rows count as one vector and get the same result. An ID shared by several vectors may
    merge their components. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie within (0, 1], and recall within (0, 1)")
    vector = column(vector_column)
    label = column(label_column) if label_column else lit(0)
    key = row_key(id_column, vector, label)
    is_valid = (
        column(id_column).isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    )
    digest = struct(*(xxhash64(lit(seed), label, vector) for seed in range(2)))
    keyed_df = vectors.select(
        key, when(is_valid, digest), xxhash64(label, size(vector)), vector
    )
    keyed_df = stage(
        keyed_df.toDF(ROW_KEY, "digest", "scope", "vector").dropDuplicates([ROW_KEY])
    )

    scope_counts_df = (
        keyed_df.dropna(subset="digest")
        .groupBy("scope", size("vector").alias("length"))
        .count()
    )
    n_vectors, n_dims = scope_counts_df.agg(F.max("count"), F.max("length")).first()
    index = CrossPolytopeIndex.plan(n_vectors or 1, n_dims or 1, threshold, recall)
    distinct_df = deduplicate_by_digest(keyed_df, ["scope", "vector"])
    distinct_df = stage(
        distinct_df.withColumn("buckets", _lsh_buckets("vector", index))
    )
    links_df = _find_links(distinct_df, index, threshold)
    labels_df = label_duplicate_rows(
        keyed_df.select(ROW_KEY, "digest"), distinct_df, links_df
    )
    return join_by_row_key(
        vectors,
        key,
        labels_df,
        lambda matched: {name: matched[name] for name in _OUTPUT_COLUMNS},
    )


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rotate column vectors with three rounds of random sign flips and Hadamard transforms.

    The vector length must be a power of two.
    """
    n_dims, n_vectors = vectors.shape
    for signs in rng.choice([-1.0, 1.0], (3, n_dims, 1)):
        vectors = np.ascontiguousarray(
            vectors * (signs / math.sqrt(n_dims)).astype(vectors.dtype)
        )
        for level in range(n_dims.bit_length() - 1):
            upper, lower = vectors.reshape(-1, 2, n_vectors << level).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return vectors


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _find_links(
    distinct_df: DataFrame, index: CrossPolytopeIndex, threshold: float
) -> DataFrame:
    blocking_key = struct("scope", col("buckets")[0].alias("bucket"))
    assign_blocks = partial(
        form_families, distinct_df, blocking_key, lit(1 / PART_VECTORS)
    )
    cliques_df = stage(
        _find_cliques(distinct_df, _centres(assign_blocks()), index, threshold)
    )
    members_df = checkpoint(assign_blocks(cliques_df.select("digest", "crowd")))
    block_pairs_df = _find_candidate_block_pairs(members_df, index.n_tables)
    links_df = verify_block_pairs(
        members_df, block_pairs_df, ["vector"], partial(_compare, threshold)
    )
    return links_df.union(cliques_df.select("node", "crowd", "n_links"))


def _centres(members_df: DataFrame) -> DataFrame:
    """Return the mean direction of the first chunk of each multi-chunk block."""

    def compute_mean_direction(chunk: pa.Table) -> pa.Table:
        vector_sum = _l2_normalise(np.stack(chunk["vector"].to_numpy())).sum(
            axis=0, keepdims=True
        )
        return chunk.drop_columns("vector")[:1].append_column(
            "centre", [list(_l2_normalise(vector_sum))]
        )

    first_chunks_df = members_df.where("family.n_parts > 1 AND part = 0")
    first_chunks_df = first_chunks_df.select(
        "family.anchor.*", "family.n_parts", "vector"
    )
    schema = "scope bigint, bucket bigint, n_parts int, centre array<double>"
    centroids_df = first_chunks_df.groupBy("scope", "bucket").applyInArrow(
        compute_mean_direction, schema
    )
    return centroids_df.selectExpr(
        "scope", "centre", "struct(n_parts, scope, bucket) AS rank"
    )


def _find_cliques(
    distinct_df: DataFrame,
    centroids_df: DataFrame,
    index: CrossPolytopeIndex,
    threshold: float,
) -> DataFrame:
    """Group vectors within half the threshold angle of a centroid into a clique (``crowd``).

    All members of a clique are linked to each other, so links in a large group of near-duplicates
    are counted without pairwise comparison.
    """
    primary_buckets = explode(F.slice("buckets", 1, index.n_tables))
    centroid_buckets_df = centroids_df.withColumn(
        "buckets", _lsh_buckets("centre", index)
    )
    centroid_buckets_df = centroid_buckets_df.withColumn(
        "bucket", primary_buckets
    ).drop("buckets")
    candidates_df = lookup_join(
        distinct_df.withColumn("bucket", primary_buckets),
        centroid_buckets_df,
        ["scope", "bucket"],
    )
    dot_product = "aggregate(zip_with(vector, centre, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    cosine = expr(
        f"try_divide({dot_product}, aggregate(vector, 0D, (norm, x) -> hypot(norm, x)))"
    )
    matches_df = candidates_df.where(
        cosine.between(
            math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE,
            1 + _ROUNDING_TOLERANCE,
        )
    )
    assignments_df = matches_df.groupBy("digest", "node", "copies").agg(
        F.max("rank").alias("rank")
    )
    assignments_df = add_salt(checkpoint(assignments_df), "node")
    clique_sizes_df = aggregate_salted(
        assignments_df,
        ["rank"],
        F.min("node").alias("crowd"),
        F.sum("copies").alias("size"),
    )
    return join_salted_aggregates(assignments_df, clique_sizes_df, ["rank"]).selectExpr(
        "digest", "node", "crowd", "size - copies AS n_links"
    )


def _find_candidate_block_pairs(members_df: DataFrame, n_tables: int) -> DataFrame:
    """Return the block pairs in which one block probes a primary bucket of the other."""

    def explode_buckets(block_alias: str, buckets_expr: str) -> DataFrame:
        return members_df.selectExpr(
            "scope", f"explode({buckets_expr}) AS bucket", f"family AS {block_alias}"
        )

    primary_buckets_df = explode_buckets(
        "home", f"slice(buckets, 1, {n_tables})"
    ).distinct()
    collisions_df = primary_buckets_df.join(
        explode_buckets("guest", "buckets").distinct(), ["scope", "bucket"]
    )
    ordered_pair = ["least(home, guest) AS ours", "greatest(home, guest) AS theirs"]
    return collisions_df.where("home <> guest").selectExpr(*ordered_pair).distinct()


def _compare(threshold: float, ours: BlockChunk, theirs: BlockChunk) -> np.ndarray:
    return (
        _l2_normalise(np.stack(ours["vector"]))
        @ _l2_normalise(np.stack(theirs["vector"])).T
        >= threshold
    )


def _lsh_buckets(vector_column: str, index: CrossPolytopeIndex) -> Column:
    return arrow_udf(
        lambda batch: _compute_bucket_lists(index, batch), "array<bigint>"
    )(vector_column)


def _compute_bucket_lists(
    index: CrossPolytopeIndex, vectors: pa.ListArray
) -> pa.ListArray:
    lengths = vectors.value_lengths().to_numpy()
    buckets = np.empty((len(vectors), index.n_tables * index.n_probes), np.int64)
    for length in np.unique(lengths).tolist():
        row_indices = np.flatnonzero(lengths == length)
        batch_size = max(_VALUES_PER_STEP // _padded_dimensions(length), 1)
        for batch_indices in np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        ):
            matrix = (
                vectors.take(batch_indices).flatten().to_numpy().reshape(-1, length)
            )
            buckets[batch_indices] = index.buckets(matrix)
    return to_list_array(buckets, np.int64)


def _top_three_by_magnitude(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each column's top three entries, by descending magnitude."""
    magnitudes = np.abs(rotated)
    column_indices = np.arange(rotated.shape[1])
    axes = []
    for _ in range(3):
        axes.append(magnitudes.argmax(axis=0))
        magnitudes[axes[-1], column_indices] = -1
    return np.stack(axes), rotated[np.stack(axes), column_indices]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _padded_dimensions(n_dims: int) -> int:
    return max(1 << (n_dims - 1).bit_length(), _MIN_PADDED_DIMENSIONS)

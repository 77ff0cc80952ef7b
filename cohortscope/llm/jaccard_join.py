"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Each set is sorted rarest shingle first. Similar sets share a shingle in their prefixes.
2. Sets with the same prefix and size are grouped, so the filters run once per group.
3. Groups are joined on their prefix shingles, subject to the size and position filters.
4. Candidate group pairs are expanded to their members, which are verified on the full sets.

Groups are assigned to blocks by the minimum hash in the second half of their prefixes. The edits in
a near duplicate produce rare shingles that fill the first half, so a cluster of any size spans few
blocks. It is then compared in chunk pairs instead of one row per document pair; see ``linking``.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    greatest,
    lit,
    reverse,
    size,
    xxhash64,
)

from cohortscope.llm.linking import (
    BlockChunk,
    deduplicate_by_digest,
    find_dense_groups,
    form_families,
    label_duplicate_rows,
    verify_block_pairs,
)
from cohortscope.llm.rows import (
    ROW_KEY,
    join_by_row_key,
    column,
    select_distinct_by_key,
    row_key,
)
from cohortscope.llm.shingles import ordered_shingle_sets
from cohortscope.llm.text_arrays import count_values, lookup_sorted
from cohortscope.workspace import checkpoint, register_module_by_value, stage

register_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target chunk size: about this many shingles, or this many sets if the sets are small.
SHINGLES_PER_CHUNK = 131_072
PART_SETS = 512

_SHINGLE_SET_COLUMNS = ("n_shingles", "shared", "prefix")
_SHINGLES_PER_PRODUCT = 4096


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and, with ``count_links``, ``n_links``.

    Text is split on ASCII whitespace and ASCII-lowercased. Each document becomes a set of 64-bit
    hashes of its ``shingle_size``-word shingles; a shorter text is a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. There are no false negatives,
    and texts are never truncated. ``component_id`` is the minimum integer id in the connected
    component, and the document with that id is ``kept``. Exact duplicates need no comparisons.
    Counting links compares all distinct texts in a near-duplicate cluster pairwise; without it,
    such a cluster takes linear time.

    A null, empty or blank text has no shingles and no links. A row with a null id also has no
    links; it is kept, with a null component. Rows with the same id and text count as one document
    and get the same result. An id with several texts may merge the components of those texts. Empty
    input returns no rows.
    """
    labels = _label_duplicates(
        docs, threshold, shingle_size, count_links, id_column, text_column
    )
    output_columns = ["n_shingles", "component_id", "kept"] + ["n_links"] * count_links
    key = row_key(id_column, column(text_column))
    return join_by_row_key(
        docs, key, labels, lambda label: {name: label[name] for name in output_columns}
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows ``jaccard_join`` keeps, with the input schema. Duplicate rows appear once."""
    labels = _label_duplicates(
        docs, threshold, shingle_size, False, id_column, text_column
    )
    return select_distinct_by_key(
        docs, row_key(id_column, column(text_column)), labels.where("kept")
    )


def _label_duplicates(
    docs: DataFrame,
    threshold: float,
    shingle_size: int,
    count_links: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError("threshold must lie within (0, 1], and width be at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    text = column(text_column)
    texts = docs.select(row_key(id_column, text), text.alias("text"))
    ordered_sets = ordered_shingle_sets(texts, shingle_size, exact_threshold)
    shingle_sets = checkpoint(ordered_sets)
    # These are the only corpus-sized shuffles, so free them now instead of waiting for Spark.
    ordered_sets.rdd.cleanShuffleDependencies(blocking=True)

    representatives = stage(deduplicate_by_digest(shingle_sets, _SHINGLE_SET_COLUMNS))
    links = _find_links(representatives, exact_threshold, count_links)
    return label_duplicate_rows(
        shingle_sets.select(ROW_KEY, "n_shingles", "digest"), representatives, links
    )


def _find_links(
    representatives: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    grouped = representatives.where("prefix IS NOT NULL").withColumn(
        "group", xxhash64("n_shingles", "prefix")
    )
    chunk_share = greatest(size("shared") / SHINGLES_PER_CHUNK, lit(1 / PART_SETS))
    half_prefix_length = (col("n_shingles") * float(1 - threshold) / 2).cast("int") + 1
    blocking_key = array_min(F.slice(reverse("prefix"), 1, half_prefix_length))
    assign_blocks = partial(form_families, grouped, blocking_key, chunk_share)
    payload_columns = [*_SHINGLE_SET_COLUMNS, "group"]
    compare = partial(_compare, threshold)
    dense_groups = (
        None
        if count_links
        else find_dense_groups(assign_blocks(), payload_columns, compare)
    )
    members = checkpoint(assign_blocks(dense_groups))
    links = verify_block_pairs(
        members,
        _find_candidate_block_pairs(members, threshold),
        payload_columns,
        compare,
    )
    return (
        links
        if count_links
        else links.union(dense_groups.selectExpr("node", "crowd", "NULL"))
    )


def _find_candidate_block_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs in which at least one pair of groups may pass the filters.

    The overlap of two sets is at most their first common shingle plus the shingles after it. This
    gives an upper bound on the size of a matching set, ``max_match_size``.
    """
    groups = members.select(
        "family", "n_shingles", "prefix", size("shared").alias("n_shared")
    )
    postings = groups.distinct().selectExpr(
        "*", "posexplode(prefix) AS (position, shingle)"
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = f"bigint(n_shared - position) * {numerator + denominator} DIV {numerator} - n_shingles"
    inverted_index = checkpoint(
        postings.groupBy("shingle", "family").agg(
            F.min("n_shingles"), F.max(expr(max_match_size))
        )
    )
    left = inverted_index.toDF("shingle", "ours", "our_size", "our_reach")
    right = inverted_index.toDF("shingle", "theirs", "their_size", "their_reach")
    pair_filter = (
        "ours < theirs AND our_size <= their_reach AND their_size <= our_reach"
    )
    return (
        left.join(right, "shingle")
        .where(pair_filter)
        .select("ours", "theirs")
        .distinct()
    )


def _compare(threshold: Fraction, ours: BlockChunk, theirs: BlockChunk) -> np.ndarray:
    """Return a boolean matrix of the candidate member pairs that meet the Jaccard threshold."""
    links = _candidate_mask(threshold, ours, theirs)
    rows = links.any(axis=1)
    columns = links.any(axis=0)
    if rows.any():
        intersection = _intersection_sizes(
            ours["shared"][rows], theirs["shared"][columns]
        )
        union = (
            ours["n_shingles"][rows, None]
            + theirs["n_shingles"][columns]
            - intersection
        )
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        links[np.ix_(rows, columns)] &= is_similar
    return links


def _candidate_mask(
    threshold: Fraction, ours: BlockChunk, theirs: BlockChunk
) -> np.ndarray:
    """Return a mask of the member pairs whose groups pass the size and prefix filters."""
    _, left_indices, left_groups = np.unique(ours["group"], True, True)
    _, right_indices, right_groups = np.unique(theirs["group"], True, True)
    sizes = ours["n_shingles"][left_indices, None], theirs["n_shingles"][right_indices]
    mask = (
        np.minimum(*sizes) * threshold.denominator
        >= np.maximum(*sizes) * threshold.numerator
    )
    mask &= (
        _intersection_sizes(
            ours["prefix"][left_indices], theirs["prefix"][right_indices]
        )
        > 0
    )
    return mask[np.ix_(left_groups, right_groups)]


def _intersection_sizes(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of common shingles."""
    flattened = [np.concatenate(list(sets)) for sets in (ours, theirs)]
    common = np.intersect1d(
        *(count_values(shingles)[0] for shingles in flattened), assume_unique=True
    )
    shingle_ids = np.arange(1, len(common) + 1)
    col_indices = [
        lookup_sorted(common, shingle_ids, shingles) - 1 for shingles in flattened
    ]
    row_indices = [
        np.repeat(np.arange(len(sets)), list(map(len, sets))) for sets in (ours, theirs)
    ]
    overlaps = np.zeros((len(ours), len(theirs)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, len(common))
        indicators = [
            np.zeros((n_sets, end - start), np.float32) for n_sets in overlaps.shape
        ]
        for matrix, rows, cols in zip(
            indicators, row_indices, col_indices, strict=True
        ):
            in_range = (cols >= start) & (cols < end)
            matrix[rows[in_range], cols[in_range] - start] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps

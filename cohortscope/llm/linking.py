"""Cluster candidates into near-duplicate groups without materialising the pairs within a group.

Exact duplicates are reduced to one representative. Representatives that are likely to be similar
form a block (``family``), which is split into chunks (``part``) of bounded size. A task compares
each chunk pair as a matrix and emits one row per linked member. Every member pair falls in exactly
one chunk pair, so link counts are exact and a large block's work is distributed across executors.

Counting the links in a block requires all its chunk pairs. Clustering alone does not: a few chunk
pairs reveal an already connected dense group (``crowd``), and comparisons within it are skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from cohortscope.llm.components import connected_components
from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.llm.rows import ROW_KEY
from cohortscope.workspace import checkpoint, register_module_by_value, stage

register_module_by_value(__name__)

# A chunk's members in columnar form, keyed by column name.
BlockChunk = dict[str, np.ndarray]

_NO_ID = np.iinfo(np.int64).max


def deduplicate_by_digest(rows: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null ``digest``, with its minimum id (``node``) and count (``copies``).

    ``rows`` must be unique by ``ROW_KEY``. Duplicates must agree on non-null ``payload_columns``.
    """
    return aggregate_salted(
        add_salt(rows.where("digest IS NOT NULL"), ROW_KEY),
        ["digest"],
        F.min(col(ROW_KEY)["id"]).cast("bigint").alias("node"),
        count("*").alias("copies"),
        *(first(name, ignorenulls=True).alias(name) for name in payload_columns),
    )


def form_families(
    representatives: DataFrame,
    key: Column,
    share: Column,
    dense_groups: DataFrame | None = None,
) -> DataFrame:
    """Assign each row a block (``family``: blocking key and chunk count) and a chunk (``part``).

    ``share`` is the fraction of a chunk that a row fills. ``dense_groups`` maps some nodes or
    digests to a ``crowd``, whose members get separate blocks and need no comparing with each other.
    """
    if dense_groups is None:
        representatives = representatives.withColumn("crowd", lit(None).cast("bigint"))
    else:
        representatives = representatives.join(
            dense_groups, dense_groups.columns[0], "left"
        )
    keyed = representatives.withColumn("key", struct(key.alias("anchor"), "crowd"))
    keyed = add_salt(keyed.drop("digest", "salts", "crowd"), "node")
    chunk_counts = aggregate_salted(
        keyed, ["key"], ceil(F.sum(share)).cast("int").alias("n_parts")
    )
    block_columns = {
        "family": struct("key.*", "n_parts"),
        "part": pmod(xxhash64("node"), "n_parts").cast("int"),
    }
    return (
        join_salted_aggregates(keyed, chunk_counts, ["key"])
        .withColumns(block_columns)
        .drop("key", "n_parts")
    )


def verify_block_pairs(
    members: DataFrame,
    candidate_pairs: DataFrame,
    payload_columns: Sequence[str],
    compare: Callable[[BlockChunk, BlockChunk], np.ndarray],
) -> DataFrame:
    """Compare members within each block and across each candidate block pair.

    ``candidate_pairs`` lists each pair of distinct blocks once, as ``ours`` and ``theirs``.
    ``compare`` returns the boolean link matrix of two chunks. Each output row holds a ``node``, its
    ``n_links`` in one chunk pair, and the minimum node reachable within that pair as ``root``.
    """
    chunks = _pack_chunks(members, payload_columns)
    block_pairs = candidate_pairs.unionByName(_multi_chunk_self_pairs(chunks)).where(
        "(ours.crowd = theirs.crowd) IS NOT TRUE"
    )
    return _verify_chunk_pairs(
        chunks, block_pairs, "sequence(0, theirs.n_parts - 1)", compare
    )


def find_dense_groups(
    members: DataFrame,
    payload_columns: Sequence[str],
    compare: Callable[[BlockChunk, BlockChunk], np.ndarray],
) -> DataFrame:
    """Return the nodes of the largest component found in linear time in each multi-chunk block.

    Chunks are compared along a binary tree. ``crowd`` is the id of a node that all members reach.
    """
    chunks = _pack_chunks(members.where("family.n_parts > 1"), payload_columns)
    links = _verify_chunk_pairs(
        chunks,
        _multi_chunk_self_pairs(chunks),
        "array(2 * our_part + 1, 2 * our_part + 2)",
        compare,
    )
    nodes = chunks.select("family", explode("members.node").alias("node"))
    node_roots = add_salt(
        nodes.join(connected_components(links.select("node", "root")), "node"), "node"
    )
    component_sizes = aggregate_salted(
        node_roots, ["family", "root"], count("*").alias("size")
    )
    rank = row_number().over(Window.partitionBy("family").orderBy(desc("size"), "root"))
    largest = component_sizes.withColumn("rank", rank).where("rank = 1")
    dense_members = join_salted_aggregates(node_roots, largest, ["family", "root"])
    return stage(dense_members.select("node", col("root").alias("crowd")).distinct())


def label_duplicate_rows(
    rows: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and the ``kept`` flag to ``rows``.

    Rows with a null digest have no links.
    """
    roots = connected_components(links.select("node", "root"))
    counts_and_roots = links.select("node", "n_links").unionByName(
        roots, allowMissingColumns=True
    )
    aggregates = [F.sum("n_links").alias("others"), F.min("root").alias("root")]
    node_stats = counts_and_roots.groupBy("node").agg(*aggregates)
    labels = representatives.select("digest", "salts", "node", "copies").join(
        node_stats, "node", "left"
    )
    doc_id = f"bigint({ROW_KEY}.id)"
    return join_salted_aggregates(
        add_salt(rows, ROW_KEY), labels, ["digest"], "left"
    ).selectExpr(
        *rows.columns,
        "coalesce(copies - 1, 0) + coalesce(others, 0) AS n_links",
        f"coalesce(root, node, {doc_id}) AS component_id",
        f"coalesce(root, node, {doc_id}) <=> {doc_id} AS kept",
    )


def _pack_chunks(members: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    packed = collect_list(struct("node", "copies", *payload_columns)).alias("members")
    return checkpoint(members.groupBy("family", "part").agg(packed))


def _multi_chunk_self_pairs(parts: DataFrame) -> DataFrame:
    """Pair each multi-chunk block with itself."""
    blocks = parts.where("family.n_parts > 1").select("family").distinct()
    return blocks.selectExpr("family AS ours", "family AS theirs")


def _verify_chunk_pairs(
    parts: DataFrame,
    block_pairs: DataFrame,
    right_chunks_sql: str,
    compare: Callable[[BlockChunk, BlockChunk], np.ndarray],
) -> DataFrame:
    """Compare chunks with themselves, and each in ``ours`` with ``right_chunks_sql`` in ``theirs``."""
    self_pairs = parts.where("size(members) > 1 AND family.crowd IS NULL").selectExpr(
        "members AS our_members", "slice(members, 1, 0) AS their_members"
    )
    cross_pairs = (
        block_pairs.selectExpr(
            "*", "explode(sequence(0, ours.n_parts - 1)) AS our_part"
        )
        .join(parts.toDF("ours", "our_part", "our_members"), ["ours", "our_part"])
        .selectExpr("*", f"explode({right_chunks_sql}) AS their_part")
        .where("ours <> theirs OR our_part < their_part")
        .join(
            parts.toDF("theirs", "their_part", "their_members"),
            ["theirs", "their_part"],
        )
        .select("our_members", "their_members")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_pairs = zip(*map(_unpack_chunks, batch.columns), strict=True)
            links = [
                side
                for pair in chunk_pairs
                for side in _find_chunk_links(*pair, compare)
            ]
            if links:
                yield pa.record_batch(
                    list(np.hstack(links)), ["node", "root", "n_links"]
                )

    schema = "node bigint, root bigint, n_links bigint"
    return checkpoint(self_pairs.union(cross_pairs).mapInArrow(verify_batches, schema))


def _unpack_chunks(parts: pa.ListArray) -> Iterator[BlockChunk]:
    names = parts.type.value_type.names
    columns = {
        name: parts.values.field(name).to_numpy(zero_copy_only=False) for name in names
    }
    for start, end in pairwise(parts.offsets.to_pylist()):
        yield {name: values[start:end] for name, values in columns.items()}


def _find_chunk_links(
    left: BlockChunk,
    right: BlockChunk,
    compare: Callable[[BlockChunk, BlockChunk], np.ndarray],
) -> list[np.ndarray]:
    """Return each side's linked nodes, roots and link counts. An empty ``right`` is a self-join."""
    is_self_join = not len(right["node"])
    right = left if is_self_join else right
    links = compare(left, right)
    if is_self_join:
        np.fill_diagonal(links, True)
    elif not links.any():
        return []
    left_roots, right_roots = _propagate_min_ids(links, left["node"], right["node"])
    sides = [
        (
            left["node"],
            left_roots,
            links @ right["copies"] - is_self_join * left["copies"],
        )
    ]
    if not is_self_join:
        sides.append((right["node"], right_roots, left["copies"] @ links))
    return [np.stack(side)[:, side[2] > 0] for side in sides]


def _propagate_min_ids(
    links: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right_ids = np.minimum(
            right_ids, np.where(links, left_ids[:, None], _NO_ID).min(axis=0)
        )
        new_left_ids = np.minimum(
            left_ids, np.where(links, right_ids, _NO_ID).min(axis=1)
        )
        if np.array_equal(new_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = new_left_ids

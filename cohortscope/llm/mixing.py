"""Mix sources to target weights by hierarchical budgeting. Built-in Spark functions only.

Documents belong to the leaves of a hierarchy such as domain, language, source. Each node splits its
token budget among its children by weight. A child's shortfall is redistributed to its siblings, and
moves to an ancestor's siblings only once they are all exhausted. Each leaf then samples its
documents in epochs, in a seeded order, until its budget is spent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from cohortscope.functions.draws import uniform
from cohortscope.functions.sql import literal
from cohortscope.llm.hot_keys import join_salted_aggregates, add_salt, aggregate_salted
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, column, row_key
from cohortscope.llm.text import word_count
from cohortscope.workspace import checkpoint, stage


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the ``column`` that names its nodes, and their ``weights``.

    If set, ``groups`` maps column values to node names. Unlisted names and null get the weight
    ``other``. Weights are normalised over the siblings that have documents.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.other]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def node(self) -> Column:
        """Return each document's node name at this level."""
        name = column(self.column).cast("string")
        return expr(literal(self.groups))[name] if self.groups else name

    def weight(self, name: Column) -> Column:
        """Return the weight of the node called ``name``."""
        weight_map = expr(literal(self.weights)).cast("map<string, double>")
        return coalesce(weight_map[name], lit(float(self.other)))


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the ``levels`` from the top down, and the total token budget.

    The budget is ``n_tokens`` if set, otherwise ``share`` times the token count of all documents
    with a positive weight. No document is sampled more than ``max_epochs`` times.
    """

    levels: Sequence[MixLevel]
    n_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.n_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch, and a size that is not negative"
            )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    results: Sequence[str] = ("epoch", "n_tokens"),
) -> DataFrame:
    """Return a row per sampled document and epoch, with ``results``: ``epoch`` and ``n_tokens``.

    Epochs start at 0. Token counts come from ``tokens_column``, or default to word counts. Full
    epochs include the whole leaf. The last epoch takes the prefix of the sampling order that comes
    closest to the budget without truncating a text, so a leaf misses its budget by at most half a
    document. The result does not depend on the partitioning.

    Documents with no tokens (e.g. null or empty text) or a weight of 0 are excluded. Null is a
    separate node at every level. Ids may be null or non-unique. Duplicate rows each count toward
    the budget and are sampled or skipped together. If the corpus cannot fill the budget, all of it
    is used ``max_epochs`` times. Empty input returns no rows.
    """
    text = column(text_column)
    tokens = column(tokens_column).cast("bigint") if tokens_column else word_count(text)
    nodes = [level.node() for level in config.levels]
    key = row_key(id_column, tokens if tokens_column else text, *nodes)
    token_counts = docs.select(key, array(*nodes).alias("leaf"), tokens.alias("tokens"))
    token_aggregates = [
        F.sum("tokens").alias("tokens"),
        F.max("tokens").alias("n_tokens"),
    ]
    token_counts = token_counts.groupBy(ROW_KEY, "leaf").agg(*token_aggregates)
    sampling_units = add_salt(stage(token_counts).where("tokens > 0"), ROW_KEY)

    leaf_aggregates = [F.sum("tokens").alias("available"), count("*").alias("n_units")]
    leaves = checkpoint(aggregate_salted(sampling_units, ["leaf"], *leaf_aggregates))
    leaf_budgets = leaves.join(compute_leaf_budgets(leaves, config), "leaf")
    repeat_counts = _compute_repeat_counts(
        join_salted_aggregates(sampling_units, leaf_budgets, ["leaf"]), config.seed
    ).where("n_uses > 0")
    samples = repeat_counts.selectExpr(
        ROW_KEY, "n_tokens", "explode(sequence(0, int(n_uses) - 1)) AS epoch"
    )
    return join_by_row_key(
        docs,
        key,
        samples,
        lambda sample: {name: sample[name] for name in results},
        "inner",
    )


def compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ``budget`` of each ``leaf`` from its node path and ``available`` tokens."""
    for depth, level in enumerate(config.levels):
        leaves = leaves.where(level.weight(col("leaf")[depth]) > 0)

    def aggregate_at_depth(depth: int, aggregate: Column) -> DataFrame:
        return leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(aggregate)

    proportional_budget = F.sum("available") * config.share
    allocations = aggregate_at_depth(
        0, proportional_budget if config.n_tokens is None else lit(config.n_tokens)
    )
    for depth, level in enumerate(config.levels):
        children = aggregate_at_depth(
            depth + 1, (F.sum("available") * config.max_epochs).alias("capacity")
        )
        child_columns = {
            "parent": F.slice("node", 1, depth),
            "weight": level.weight(col("node")[depth]),
        }
        parents = allocations.toDF("parent", "total")
        allocations = _allocate_budget(
            children.withColumns(child_columns).join(parents, "parent")
        )
    return allocations.selectExpr("node AS leaf", "bigint(round(granted)) AS budget")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at capacity (water-filling).

    Children saturate in order of capacity per unit weight. Assuming all children before a given one
    are saturated gives a candidate rate for the rest; the true rate is the maximum of these.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_tokens = col("total") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(ordered_window)
        + col("weight")
    )
    candidate_rates = children.withColumn(
        "rate", remaining_tokens / greatest(remaining_weight, "weight")
    )
    allocation = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    return candidate_rates.select("node", allocation.alias("granted"))


def _compute_repeat_counts(sampling_units: DataFrame, seed: int) -> DataFrame:
    """Compute how many times each unit is sampled.

    The order of a leaf's last epoch is range-partitioned into about ``sqrt(n_units)`` buckets.
    Running sums are computed across and within buckets, so no task sorts an entire large leaf.
    """
    uniform_sql = uniform(["epochs", ROW_KEY], seed)
    bucketed = sampling_units.selectExpr(
        "*", "budget DIV available AS epochs", "budget % available AS extra"
    )
    bucketed = bucketed.selectExpr(
        "*", f"{uniform_sql} AS draw", f"int({uniform_sql} * sqrt(n_units)) AS slot"
    )
    bucketed = stage(bucketed.drop("budget", "available", "n_units"))

    buckets = bucketed.groupBy("leaf", "slot").agg(F.sum("tokens").alias("tokens"))
    bucket_cumsum = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slot"))
    buckets = buckets.select(
        "leaf", "slot", (bucket_cumsum - col("tokens")).alias("before_slot")
    )
    unit_cumsum = F.sum("tokens").over(
        Window.partitionBy("leaf", "slot").orderBy("draw", ROW_KEY)
    )
    midpoint = col("before_slot") + unit_cumsum - col("tokens") / 2
    repeat_count = col("epochs") + (midpoint < col("extra")).cast("int")
    return bucketed.join(buckets, ["leaf", "slot"]).select(
        ROW_KEY, "n_tokens", repeat_count.alias("n_uses")
    )

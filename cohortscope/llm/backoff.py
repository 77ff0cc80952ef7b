"""Represent interpolated n-gram models as one weight per n-gram, so scoring reduces to a sum.

The model is p(w | h) = share(hw) + rest(h) * p(w | h without its first symbol), where ``share`` is
the n-gram's own probability mass and ``rest`` is the backoff weight. In log space, each observed
context contributes log rest(h), and each observed n-gram contributes its gain over the backoff
estimate. An n-gram ending at one position is a context for the next, so both terms combine into one
weight. The log-probability of a text is then the sum of its n-gram weights (0 for unseen n-grams),
plus the weight of the empty n-gram for every predicted symbol. The sum can be computed with
lookups, a join, or a mix of both.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when


def additive_weights(estimates_df: DataFrame, order: int, vocab_size: int) -> DataFrame:
    """Compute the additive ``weight``, in bits, for each ``model`` and ``gram``.

    ``estimates_df`` also contains each n-gram's ``length``, ``context`` (all but the last symbol),
    ``suffix`` (all but the first), ``share``, and the ``rest`` of its context. Every n-gram's suffix
    must also have a row. Window partition sizes are bounded by the vocabulary size.
    """
    probability = expr("share + rest * shorter")
    ngrams_df = estimates_df.withColumn("shorter", lit(1 / vocab_size))
    for length in range(2, order + 1):
        is_current_order = col("length") == length
        suffix_window = Window.partitionBy(
            "model", expr(f"IF(length = {length}, suffix, gram)")
        )
        suffix_probability = F.max(when(~is_current_order, probability)).over(
            suffix_window
        )
        ngrams_df = ngrams_df.withColumn(
            "shorter",
            when(is_current_order, suffix_probability).otherwise(col("shorter")),
        )
    gains_df = ngrams_df.selectExpr(
        "model", "gram", "log2(1 + share / (rest * shorter)) AS weight"
    )
    log_backoff = expr(f"log2(min(IF(length = 1, rest / {vocab_size}, rest)))")
    backoffs_df = estimates_df.groupBy("model", "context").agg(log_backoff)
    return (
        gains_df.union(backoffs_df)
        .groupBy("model", "gram")
        .agg(F.sum("weight").alias("weight"))
    )

"""Allow or block URLs by rule, falling back to a classifier. Uses only built-in Spark functions.

Rule-allowed and rule-blocked URLs each train a character-level variable-order Markov model with
Witten-Bell smoothing. A URL's score is the log-likelihood ratio of the blocked model to the allowed
model, in bits per character. Scores are calibrated to probabilities on held-out rule-labelled URLs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode_outer,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from cohortscope.llm.backoff import additive_weights
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, column, row_key
from cohortscope.llm.text import lower_ascii, null_to_empty
from cohortscope.operators.joins import lookup_join
from cohortscope.workspace import checkpoint, stage

ALLOW, BLOCK = "allow", "block"

ORDER = 4
MIN_CONTEXT_COUNT = 5
CALIBRATION_FOLDS = 5

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)(.*+)"
# Model input is the 95 printable ASCII characters between start and end markers. Any other
# character is replaced with a space.
_BEGIN, _END = "\x02", "\x03"
_N_SYMBOLS = 96
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The identifier reported in the ``rule`` output column."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_above: float = 0.5,
    order: int = ORDER,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to ``?`` or
    ``#``. The longest matching rule applies, with block rules winning ties. If no rule matches,
    ``rule`` is null and the URL is blocked if its probability exceeds ``block_above``.

    A URL that is null, empty or missing ``://`` has an empty host and path. URLs with an empty host
    have no score and are blocked. If either class is missing from the held-out set, the probability
    is null and the remaining unmatched URLs are allowed. URLs are never truncated. Duplicate rows
    count once and get the same result, and ids may be null. Empty input returns no rows.
    """
    url = column(url_column)
    key = row_key(id_column, url)
    urls = stage(
        _apply_rules(
            pages.select(key, null_to_empty(url).alias("url")).distinct(), rules
        )
    )
    valid_urls = urls.where("host <> ''")
    ratios = log_likelihood_ratios(
        valid_urls.where("ruling IS NOT NULL AND NOT held_out"), order
    )
    scored = stage(
        urls.drop("spelling").join(
            _score_urls(valid_urls, ratios, order), ROW_KEY, "left"
        )
    )

    probability = _fit_calibration(scored.where("ruling IS NOT NULL AND held_out"))
    should_block = (col("host") == "") | (probability > block_above)
    verdict = coalesce("ruling", when(should_block, BLOCK), lit(ALLOW))
    classified = scored.withColumns(
        {"verdict": verdict, "block_probability": probability}
    )
    output_cols = ("host", "path", "rule", "verdict", "score", "block_probability")
    return join_by_row_key(
        pages, key, classified, lambda row: {name: row[name] for name in output_cols}
    )


def log_likelihood_ratios(examples: DataFrame, order: int) -> DataFrame:
    """Fit a log-likelihood ratio ``weight`` per ``gram``; positive weights favour blocking.

    Trains on the normalised URL in ``spelling`` and its label in ``ruling``. Rare contexts are
    pruned from their model, which then backs off to a shorter context.
    """
    ngrams = _explode_ngrams(examples, order).where(~col("gram").isin("", _BEGIN))
    counts = ngrams.groupBy(col("ruling").alias("model"), "gram").count()
    counts = counts.selectExpr(
        "*",
        "length(gram) AS length",
        "left(gram, length(gram) - 1) AS context",
        "substr(gram, 2) AS suffix",
    )
    context_window = Window.partitionBy("model", "context")
    total = F.sum("count").over(context_window)
    n_continuations = count("*").over(context_window)
    smoothing_cols = {
        "total": total,
        "share": col("count") / (total + n_continuations),
        "rest": n_continuations / (total + n_continuations),
    }
    estimates = counts.withColumns(smoothing_cols).where(
        f"length = 1 OR total >= {MIN_CONTEXT_COUNT}"
    )
    weights = additive_weights(checkpoint(estimates), order, _N_SYMBOLS)
    signed_weight = when(col("model") == BLOCK, col("weight")).otherwise(-col("weight"))
    return weights.groupBy("gram").agg(F.sum(signed_weight).alias("weight"))


def _apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path, tail = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = urls.select(ROW_KEY, lower_ascii(host), path, tail).toDF(
        ROW_KEY, "host", "path", "tail"
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    normalized_url = lower(
        regexp_replace(concat("host", "path", "tail"), "[^ -~]", " ")
    )
    columns = {
        "rule": best_match[0],
        "ruling": best_match[1],
        "spelling": normalized_url,
        "held_out": xxhash64(normalized_url) % CALIBRATION_FOLDS == 0,
    }
    return parsed.withColumns(columns).drop("tail")


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode the padded ``spelling`` into n-grams, plus an empty gram per predicted character."""
    padded = concat(lit(_BEGIN), "spelling", lit(_END))
    windows = regexp_extract_all(padded, lit(f"(?=(.{{1,{order}}}))"))
    lengths = sequence((col("window") == _END).cast("int"), length("window"))
    with_windows = urls.withColumn("window", explode_outer(windows)).drop("spelling")
    with_lengths = with_windows.withColumn("length", explode_outer(lengths))
    return with_lengths.withColumn("gram", left("window", "length")).drop(
        "window", "length"
    )


def _score_urls(urls: DataFrame, ratios: DataFrame, order: int) -> DataFrame:
    ngrams = _explode_ngrams(urls.select(ROW_KEY, "spelling"), order)
    bits_per_char = try_divide(F.sum("weight"), count_if(col("gram") == ""))
    return (
        lookup_join(ngrams, ratios, ["gram"])
        .groupBy(ROW_KEY)
        .agg(bits_per_char.alias("score"))
    )


def _fit_calibration(held_out: DataFrame) -> Column:
    """Fit P(block | ``score``), modelling the two classes as Gaussians with equal variance."""
    moments = held_out.dropna(subset="score").groupBy("ruling")
    moments = moments.agg(count("*"), avg("score"), var_pop("score")).collect()
    if len(moments) < 2:
        return lit(None).cast("double")
    (_, n_allowed, allow_mean, _), (_, n_blocked, block_mean, _) = sorted(moments)
    pooled_variance = sum(n * variance for _, n, _, variance in moments) / (
        n_allowed + n_blocked
    )
    slope = max(block_mean - allow_mean, 0) / max(pooled_variance, _MIN_VARIANCE)
    log_odds = slope * (col("score") - (allow_mean + block_mean) / 2) + math.log(
        n_blocked / n_allowed
    )
    return 1 / (1 + exp(-log_odds))

"""PII detection with weak supervision. Text is processed with built-in Spark functions only.

Regex patterns generate candidate spans, and six labeling functions vote on each: two on format, one
by gazetteer lookup and three on context. Their accuracies are estimated per pattern from their
agreement across the corpus, and the resulting soft labels train the final classifier; see
``weak_supervision``.

A positive cue applies until the end of its sentence or line, regardless of length. A negative cue
applies only to the adjacent value: "order" says nothing about a person named later in the sentence.
Both apply to every value in a list.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    expr,
    flatten,
    get,
    inline,
    last,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cohortscope.llm.pii_kinds import (
    NEGATIVE_CUES,
    PII_KINDS,
    LIST_GAP,
    PLACEHOLDERS,
    SENTENCE_END,
    PiiKind,
    SpanProposer,
)
from cohortscope.llm.rows import ROW_KEY, join_by_row_key, bind, column, row_key
from cohortscope.llm.text import null_to_empty
from cohortscope.llm.weak_supervision import fit_weak_classifier
from cohortscope.workspace import stage

MIN_PROBABILITY = 0.6
# Words within this distance count as adjacent to a span, even across a newline or a title's period.
ADJACENT_CHARACTERS = 24

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, base: boolean, p: double>>"
)


def detect_pii(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = PII_KINDS,
    min_probability: float = MIN_PROBABILITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a sorted ``spans`` array of (``start``, ``end``, ``kind``, ``base``, probability ``p``).

    Offsets are zero-based, end-exclusive and measured in code points. Base spans are identified by
    format alone and always reported: email addresses, IPv4 addresses, 16 to 19 digit card numbers
    that pass the Luhn check, and 8 to 15 digit international phone numbers. Other spans must score
    at least ``min_probability`` and must not overlap a base span.

    Null or empty text yields no spans, and long text is never truncated. Duplicate rows are counted
    once and get the same result; ids may be null or non-unique. Empty input returns no rows.
    """
    text = column(text_column)
    key = row_key(id_column, text)
    votes = _labeler_votes(kinds)
    features = _span_features()
    proposed = propose_spans(docs.select(key, null_to_empty(text).alias("text")), kinds)
    labeled = proposed.withColumns({"votes": array(*votes), "traits": array(*features)})
    candidates = stage(labeled.drop("value", "before", "after", "cued", "countered"))

    classifier = fit_weak_classifier(
        candidates, len(kinds) * 3 ** len(votes) * 2 ** len(features)
    )
    scored = candidates.withColumn("p", classifier.probability())
    accepted = _drop_base_overlaps(
        scored.where(col("base") | (col("p") >= min_probability))
    )
    sorted_spans = sort_array(collect_list(struct("start", "end", "kind", "base", "p")))
    spans = accepted.groupBy(ROW_KEY).agg(sorted_spans.alias("spans"))
    empty_spans = array().cast(_SPANS_TYPE)
    return join_by_row_key(
        docs,
        key,
        spans,
        lambda result: {"spans": coalesce(result["spans"], empty_spans)},
    )


def propose_spans(texts: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return one row per candidate span, with its ``value`` and ``before``/``after`` context.

    Spark returns regex matches and the gaps between them but not their offsets, so offsets are
    computed as a running sum of lengths. The ``cued`` and ``countered`` flags are forward-filled
    across matches until a gap resets them, which avoids rescanning text.
    """
    proposers = [(kind, proposer) for kind in kinds for proposer in kind.proposers]
    hints = list(dict.fromkeys(proposer.hint for _, proposer in proposers))

    def extract_all_matches(hint_flags: Column) -> Column:
        per_proposer = [
            when(
                hint_flags[hints.index(proposer.hint)],
                _extract_matches(i, kind, proposer),
            )
            for i, (kind, proposer) in enumerate(proposers)
        ]
        return flatten(array_compact(array(*per_proposer)))

    match_array = bind(array(*map(col("text").rlike, hints)), extract_all_matches)
    matches = texts.select(ROW_KEY, inline(match_array)).repartition(ROW_KEY).distinct()
    window = Window.partitionBy(ROW_KEY, "proposer").orderBy("ordinal")
    end = F.sum(col("skipped") + length("value")).over(window)
    checks = [
        when(col("proposer") == i, expr(proposer.certain_if or "boolean(NULL)"))
        for i, (_, proposer) in enumerate(proposers)
    ]
    cue_flags = {
        name: coalesce(last(name, ignorenulls=True).over(window), lit(False))
        for name in ("cued", "countered")
    }
    spans = matches.withColumns({"end": end, "certain": coalesce(*checks), **cue_flags})
    return spans.where("certain IS NOT FALSE").selectExpr(
        ROW_KEY,
        "end - length(value) AS start",
        "end",
        "proposer",
        "kind",
        "certain IS TRUE AS base",
        "value",
        "before",
        "after",
        *cue_flags,
    )


def _extract_matches(proposer_id: int, kind: PiiKind, proposer: SpanProposer) -> Column:
    def build_match(gaps: Column, values: Column, ordinal: Column) -> Column:
        # Include the previous match, since it may itself contain a cue.
        context = concat_ws("", get(values, ordinal - 1), gaps[ordinal])
        before = right(context, lit(ADJACENT_CHARACTERS))
        breaks_list = ~gaps[ordinal].rlike(LIST_GAP)
        has_cue = when(_has_word(before, kind.cues), True).when(
            breaks_list, _last_sentence_has_cue(context, kind)
        )
        has_negative_cue = when(_has_word(before, NEGATIVE_CUES), True).when(
            breaks_list, False
        )
        return struct(
            lit(proposer_id).alias("proposer"),
            lit(kind.name).alias("kind"),
            ordinal.alias("ordinal"),
            values[ordinal].alias("value"),
            length(gaps[ordinal]).alias("skipped"),
            before.alias("before"),
            left(gaps[ordinal + 1], lit(1)).alias("after"),
            has_cue.alias("cued"),
            has_negative_cue.alias("countered"),
        )

    def build_match_array(values: Column) -> Column:
        matches = bind(
            split("text", proposer.pattern),
            lambda gaps: transform(
                values, lambda _, ordinal: build_match(gaps, values, ordinal)
            ),
        )
        return when(size(values) > 0, matches)

    return bind(regexp_extract_all("text", lit(proposer.pattern), 0), build_match_array)


def _last_sentence_has_cue(context: Column, kind: PiiKind) -> Column:
    """Check the last sentence for a cue. Return null if that depends on text before ``context``."""

    def check_last_sentence(sentences: Column) -> Column:
        has_cue = _has_word(element_at(sentences, -1), kind.cues)
        return when(has_cue, True).when(size(sentences) > 1, False)

    return bind(split(context, SENTENCE_END), check_last_sentence)


def _has_word(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}}){pattern}(?!\p{{L}})")


def _labeler_votes(kinds: Sequence[PiiKind]) -> list[Column]:
    """Return one vote column per labeling function: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = col("value")
    before = col("before")
    after = col("after")

    def check_by_kind(check: Callable[[PiiKind], Column]) -> Column:
        return coalesce(
            *(when(col("kind") == kind.name, check(kind)) for kind in kinds)
        )

    well_formed = check_by_kind(lambda kind: expr(kind.well_formed))
    inside_word = before.rlike(r"[\p{L}0-9]\z") | after.rlike(r"[\p{L}0-9]")
    return [
        coalesce(2 * well_formed.cast("int") - 1, lit(0)),
        -value.rlike(PLACEHOLDERS).cast("int"),
        check_by_kind(lambda kind: value.rlike(kind.listed)).cast("int"),
        col("cued").cast("int"),
        -col("countered").cast("int"),
        -inside_word.cast("int"),
    ]


def _span_features() -> list[Column]:
    """Return the span features the classifier uses in addition to the votes."""
    value = col("value")
    return [length(value) >= 20, value.rlike(r"\p{Lu}"), value.contains(" ")]


def _drop_base_overlaps(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span."""
    asc_window = Window.partitionBy(ROW_KEY).orderBy("start")
    desc_window = Window.partitionBy(ROW_KEY).orderBy(desc("start"))
    overlaps_prev = F.max(expr("IF(base, end, NULL)")).over(asc_window) > col("start")
    overlaps_next = F.min(expr("IF(base, start, NULL)")).over(desc_window) < col("end")
    return spans.withColumn("overlaps", overlaps_prev | overlaps_next).where(
        "base OR overlaps IS NOT TRUE"
    )

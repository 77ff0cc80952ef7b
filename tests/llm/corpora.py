"""Small corpora, made up for the tests."""

import random
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortscope.llm.rows import column
from cohortscope.small_tables import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er an on re he in ed nd ha at es".split(),
    "de": "sch ung ein ge ver ü keit ie tz ach pf au".split(),
    "ru": "ов ен ни ра ко пр ст ло ва ия".split(),
}
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "row Salt salts _fact _FACT_ _key _record id content count key node root digest lines line"
    " position block leaf tokens model gram weight language whole current value a.b odd`one"
).split()


@cache
def _vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = random.Random(language)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(3000)
    ]
    return words, list(accumulate(1 / rank for rank in range(10, 3010)))


def generate_text(seed: object, n_words: int = 80, language: str = "en") -> str:
    """Generate seeded random text in a synthetic language, twelve words per line."""
    vocabulary, cum_weights = _vocabulary(language)
    words = random.Random(str(seed)).choices(
        vocabulary, cum_weights=cum_weights, k=n_words
    )
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def create_documents_df(spark, texts) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def check_passthrough_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` and assert that the conflicting columns passed through unchanged."""
    rows = df.select(*map(column, [*columns, *CONFLICTING_COLUMNS])).collect()
    assert all(list(row[len(columns) :]) == CONFLICTING_COLUMNS for row in rows)
    return [row[: len(columns)] for row in rows]


def assert_same_rows(actual, expected) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )

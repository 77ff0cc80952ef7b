"""Tests for detecting and removing boilerplate lines across documents."""

from cohortscope.llm.line_dedup import drop_repeated_lines
from cohortscope.small_tables import create_local_df
from tests.llm.corpora import (
    assert_same_rows,
    check_passthrough_and_collect,
    create_documents_df,
    with_conflicting_columns,
)

FOOTER = "Tous droits réservés"
SHORT_LINE = "😀" * 19
LINE_IN_TWO_DOCS = "only two documents have this"
RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def test_keeps_repeated_line_only_in_document_with_highest_id(spark):
    cases = [
        (1, f"a\n \t{FOOTER}\v\r\n\nb\n{FOOTER}", "a\n\nb", 5, 2),
        (2, "TOUS DROITS réservés", "", 1, 1),
        (2, "TOUS DROITS réservés", "", 1, 1),
        (2, f"other text\n{FOOTER}\n", "other text\n", 3, 1),
        (3, f"{FOOTER.upper()}\n\xa0{FOOTER}", f"{FOOTER.upper()}\n\xa0{FOOTER}", 2, 0),
        (4, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}", 2, 0),
        (None, f"{FOOTER}\n{LINE_IN_TWO_DOCS}", f"{FOOTER}\n{LINE_IN_TWO_DOCS}", 2, 0),
        *(
            (
                n,
                f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
                f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
                2,
                0,
            )
            for n in (5, 5, 6)
        ),
        *((n, SHORT_LINE, SHORT_LINE, 1, 0) for n in (7, 8, 9)),
        (10, None, None, 1, 0),
        (11, "", "", 1, 0),
    ]
    docs = create_local_df(
        spark, [case[:2] for case in cases], "doc_id bigint, text string"
    )
    result = drop_repeated_lines(with_conflicting_columns(docs, "n_lines", "kept_text"))
    assert_same_rows(
        check_passthrough_and_collect(result, *RESULT_COLUMNS),
        [(n, *rest) for n, _, *rest in cases],
    )


def test_handles_long_text_and_heavily_skewed_line(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    texts = [
        f"\n{FOOTER}\n".join(unique_lines),
        *(f"{n}\n{FOOTER}" for n in range(1, 3000)),
    ]
    actual = sorted(
        drop_repeated_lines(create_documents_df(spark, texts))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert actual[0] == (0, "\n".join(unique_lines), 199_999, 99_999)
    assert actual[1:] == [
        *((n, str(n), 2, 1) for n in range(1, 2999)),
        (2999, texts[-1], 2, 0),
    ]

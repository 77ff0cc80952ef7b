"""The parsers against plain Python, on thousands of random texts that are made up for the test."""

import random
import re
from datetime import date

from cohortscope.operators.cleaning import clean_numeric, parse_dates_multi
from cohortscope.registry import DATE_FORMATS
from cohortscope.small_tables import create_local_df
from cohortscope.sources.delimited import csv_scan_typed
from cohortscope.sources.headers import DELIMITERS, csv_dialect_detect
from tests.support import assert_rows, column, write_files


def random_string(rng: random.Random, alphabet, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def convert_or_none(convert, *args):
    try:
        return convert(*args)
    except ValueError:
        return None


def day_of(text: str) -> date | None:
    year_first = r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)"
    month_first = r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})"
    for pattern in (year_first, month_first):
        if match := re.fullmatch(pattern, text, re.ASCII):
            return convert_or_none(date, *map(int, match.group("y", "m", "d")))
    return None


def test_numeric_parsing_matches_python(spark):
    rng = random.Random(1)
    texts = [random_string(rng, "0123456789..--+, eEdf٣\n", 6) for _ in range(5000)]
    df = create_local_df(spark, [(text,) for text in texts], "x string")
    expected = [convert_or_none(float, re.sub(r"[^0-9.-]", "", text)) for text in texts]
    assert column(clean_numeric(df, ["x"]), "x") == expected


def test_date_parsing_matches_python(spark):
    rng, texts = random.Random(2), []
    for _ in range(5000):
        year = (
            f"{rng.choice([0, 21, 1582, 1900, 2000, 2024, rng.randrange(12_000)]):04}"
        )
        month, day = (
            f"{rng.randrange(end):0{rng.choice([1, 2, 2, 3])}}" for end in (14, 33)
        )
        text = rng.choice([f"{year}-{month}-{day}", f"{month}/{day}/{year}"])
        texts.append(
            rng.choice([text] * 8 + [f"+{text}", f"{text}T", text.replace("2", "٢")])
        )
    df = create_local_df(spark, [(text,) for text in texts], "x string")
    assert column(parse_dates_multi(df, ["x"], DATE_FORMATS), "x") == list(
        map(day_of, texts)
    )


def test_correctly_quoted_csv_fields_round_trip(spark, tmp_path):
    rng, files, expected = random.Random(3), {}, []
    for name, delimiter in DELIMITERS.items():
        lines = [delimiter.join("ABC")]
        for _ in range(1500):
            values = [
                random_string(rng, 'ab""  ,;|\t\\#\'ñ😀\xa0\x85\u2028\0\x0c\r', 4)
                for _ in "ABC"
            ]
            fields = [
                (
                    '"' + value.replace('"', '""') + '"'
                    if set(value) & {delimiter, '"', "\r"} or rng.random() < 0.3
                    else value
                )
                for value in values
            ]
            lines.append(delimiter.join(fields))
            if lines[-1].strip(" \t"):
                expected.append([value or None for value in values])
        files[name] = "\n".join(lines)
    dialects = csv_dialect_detect(spark, write_files(tmp_path, files))
    assert_rows(
        csv_scan_typed(dialects, {name: name for name in "ABC"}).drop("file_id"),
        expected,
    )

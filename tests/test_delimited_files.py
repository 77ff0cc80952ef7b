"""Reading mixed delimited files. Their contents, broken ones too, are made up for the tests."""

import gzip
import zlib
from datetime import date

import pytest

from cohortscope.errors import InputError
from cohortscope.plans.ingest import ingest_case_files
from cohortscope.small_tables import create_local_df
from cohortscope.sources.archive import restore_files
from cohortscope.sources.delimited import csv_scan_typed, number_records
from cohortscope.sources.headers import csv_dialect_detect, schema_reconcile
from cohortscope.sources.inferred import csv_scan_inferred
from cohortscope.sources.sinks import read_csv, write_csv
from cohortscope.workspace import stage
from tests.support import assert_rows, column, write_files

COLUMNS = {"age": "EDAD", "sex": "SEXO"}
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
HEADERS = {
    "a;b;c\n1,2,3,4,5": ("semicolon", False, ["a", "b", "c"]),
    "a,b;c\r\n": ("comma", False, ["a", "b;c"]),
    "a": ("comma", False, ["a"]),
    "\nx;y": ("comma", False, [""]),
    '"a,b,c";d\n': ("semicolon", False, ["a,b,c", "d"]),
    '\ufeff"EDAD"| "x""y" ||\n': ("pipe", True, ["EDAD", 'x""y', "", ""]),
    "\ufeffá\t" + "b" * 40_000: ("tab", True, ["á", "b" * 40_000]),
}


def test_detects_csv_dialects(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {f"{n}.csv": text for n, text in enumerate(HEADERS)}
    )
    dialects = csv_dialect_detect(spark, input_dir).dialects
    assert_rows(dialects.select("delimiter", "has_bom", "names"), HEADERS.values())
    assert len(set(column(dialects, "file_id"))) == len(HEADERS)


def test_columns_are_matched_by_name_across_file_formats(spark, tmp_path):
    files = {
        "plain.csv": "ID,SEXO,EDAD\n7,2,45\n",
        "odd [1] {a,b} 50%+#?*/windows.txt": 'EDAD;SEXO\r\n"4;6";"say ""x"""\r\n',
        "zipped.csv.gz": gzip.compress(b"SEXO|EDAD\n1|47\n"),
        "ragged.csv": 'EDAD,X,EDAD\n\n \t\n 48 \n"",1,2,3,4\nEDAD,X,EDAD\n49'
        + ",x" * 30_000,
        "empty.csv": "",
    }
    records = csv_scan_typed(
        csv_dialect_detect(spark, write_files(tmp_path, files)), COLUMNS
    )
    expected = [("45", "2"), ("4;6", 'say "x"'), ("47", "1")]
    expected += [(" 48 ", None), (None, None), ("EDAD", None), ("49", None)]
    assert_rows(records.drop("file_id"), expected)


def test_splits_lines_only_on_lf_and_unescapes_only_quoted_fields(spark, tmp_path):
    files = {
        "a.csv": 'EDAD,SEXO\n"a\rb",M""x\n1\r2,"""\r"\r\n"",""""""\n3,F\r\r\n',
        "b.csv.deflate": zlib.compress(b"SEXO;EDAD\r\n1;47\r\n"),
    }
    records = csv_scan_typed(
        csv_dialect_detect(spark, write_files(tmp_path, files)), COLUMNS
    )
    expected = [
        ("a\rb", 'M""x'),
        ("1\r2", '"\r'),
        (None, '""'),
        ("3", "F\r"),
        ("47", "1"),
    ]
    assert_rows(records.drop("file_id"), expected)


def test_reads_latin_1_and_rejects_unsupported_encodings(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "AÑO;X\n45 años;1\n".encode("latin1")})
    records = csv_scan_typed(
        csv_dialect_detect(spark, input_dir, "latin1"), {"year": "AÑO"}
    )
    assert column(records, "year") == ["45 años"]
    assert column(csv_dialect_detect(spark, input_dir).dialects, "names") == [
        ["A\ufffdO", "X"]
    ]
    for encoding in ["utf-16", "no such thing"]:
        with pytest.raises(InputError, match="encoding"):
            csv_dialect_detect(spark, input_dir, encoding)


def test_multi_split_file_skips_only_header_and_preserves_line_order(
    spark, tmp_path, settings
):
    ages = ["EDAD" if n % 7 == 0 else str(n) for n in range(3000)]
    files = {
        "file_id=2/a.csv": "\n".join(["EDAD", *ages[:2000]]),
        "file_id=10/a.csv": "\n".join(["EDAD;X", *ages[2000:]]),
    }
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    detected = csv_dialect_detect(spark, write_files(tmp_path, files))
    assert detected.text.lines.where("block_start > 0").count() > 2000
    numbered_df = number_records(
        stage(csv_scan_typed(detected, COLUMNS, with_origin=True))
    )
    assert_rows(numbered_df.select("rid", "age"), enumerate(ages, 1))


def test_restored_files_match_archived_lines(spark, tmp_path):
    lines = ["\ufeffEDAD;X", "", '"a";ñ', " "]
    reversed_rows = [(-7, line_no, text) for line_no, text in enumerate(lines)][::-1]
    restore_files(
        create_local_df(spark, reversed_rows, LINE_SCHEMA), str(tmp_path / "out")
    )
    (restored_path,) = tmp_path.glob("out/file_id=-7/*.txt")
    assert restored_path.read_bytes() == "".join(f"{text}\n" for text in lines).encode()


@pytest.mark.usefixtures("join_strategy")
def test_large_extract_round_trips_through_balanced_part_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ages = [f"\ufeff{n}" for n in range(400)]
    lines = [
        (1, -5, "EDAD"),
        *((1, n + n // 399 * 10**18, age) for n, age in enumerate(ages)),
    ]
    archive_df = create_local_df(
        spark, [*lines, (2, 1, "X;EDAD"), (2, 2, ";7")], LINE_SCHEMA
    )
    restore_files(archive_df, str(tmp_path / "f"))
    parts = [
        path.read_text("utf-8") for path in sorted(tmp_path.glob("f/file_id=1/*.txt"))
    ]
    assert "".join(parts) == "".join(f"{text}\n" for _, _, text in lines)
    assert len(parts) == 8
    assert max(part.count("\n") for part in parts) < 70

    detected = csv_dialect_detect(spark, str(tmp_path))
    assert (detected.dialects.count(), detected.extracts.count()) == (9, 2)
    numbered_df = number_records(
        stage(csv_scan_typed(detected, COLUMNS, with_origin=True))
    )
    expected = [(1 + n // 400, age, n + 1) for n, age in enumerate([*ages, "7"])]
    assert_rows(numbered_df.select("file_id", "age", "rid"), expected)


def test_records_use_inferred_schema(spark, tmp_path):
    text = "n,big,x,day,N,\n+1,2147483648,1e2,2021-03-05,a,\n,1,.5,,7,\n"
    files = {"file_id=1/a.csv": text, "file_id=2/a.csv": "n\n1\none\n"}
    inferred = csv_scan_inferred(
        csv_dialect_detect(spark, write_files(tmp_path, files))
    )
    records = inferred.records(1)
    expected = "struct<n:int,big:bigint,x:double,day:date,N_4:string,_5:string>"
    assert records.schema.simpleString() == expected
    assert_rows(
        records,
        [
            (1, 2**31, 100.0, date(2021, 3, 5), "a", None),
            (None, 1, 0.5, None, "7", None),
        ],
    )
    assert_rows(inferred.records(2), [("1",), ("one",)])
    with pytest.raises(InputError, match="no file"):
        inferred.records(3)


def test_ingest_previews_five_rows_and_rejects_empty_file(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a é.csv": "EDAD\n" + "forty\n" * 9, "e é.csv": ""}
    )
    report = ingest_case_files(spark, input_dir, str(tmp_path / "raw"))
    assert capsys.readouterr().out.count("forty") == 5
    assert_rows(report.select("status", "n_rows"), [("loaded", 9), ("rejected", 0)])


def test_repeated_ingest_overwrites_table(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "EDAD,UCI\n1,2\n,2\n", "b.csv": "FOLIO\n1\n"}
    )
    for _ in range(2):
        report = ingest_case_files(spark, input_dir, str(tmp_path / "raw"))
        metrics_df = report.select("status", "n_missing", "n_rows", "n_with_edad")
        assert_rows(metrics_df, [("loaded", 14, 2, 1), ("rejected", 16, 0, 0)])


def test_missing_or_invalid_input_raises_input_error(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": "edad\n1\n"})
    with pytest.raises(InputError, match="cannot read the input"):
        ingest_case_files(spark, str(tmp_path / "absent"), str(tmp_path / "raw"))
    with pytest.raises(InputError, match="no input file"):
        ingest_case_files(spark, input_dir, str(tmp_path / "raw"))
    with pytest.raises(InputError, match="no input file"):
        schema_reconcile(csv_dialect_detect(spark, input_dir), ["EDAD"])


def test_output_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "raw", {"a.csv": "EDAD\n1\n"})
    for table_path in (input_dir, str(tmp_path), f"{input_dir}/table"):
        with pytest.raises(InputError, match="overlap"):
            ingest_case_files(spark, input_dir, table_path)
    for destination in (input_dir, f"{input_dir}/a.csv"):
        with pytest.raises(InputError, match="will not replace"):
            write_csv(spark.range(1), destination)
    assert (tmp_path / "raw" / "a.csv").exists()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(" padded ", 0.1 + 0.2), ('a,"b"\\', None), (None, -1e-300)]
    df = create_local_df(spark, rows, "text string, number double")
    write_csv(df, str(tmp_path / "export"))
    assert_rows(read_csv(spark, str(tmp_path / "export"), df.schema), rows)

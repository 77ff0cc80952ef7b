"""Copies of files in plain UTF-8. The files, garbled ones too, are made up for the tests."""

import gzip

import pytest

from cohortscope.errors import InputError
from cohortscope.plans.transcode import transcode_files
from tests.support import assert_rows, write_files


def test_detects_encoding_from_bytes_and_preserves_line_order(spark, tmp_path):
    late_non_ascii_text = "a\n" * 5000 + "ñ\n"
    files = {
        "file_id=1/a.csv": "\ufeff\ufeffé😀\r\n\r\r\nx\ry\n",
        "file_id=2/a.csv.gz": gzip.compress(late_non_ascii_text.encode("latin-1")),
        "file_id=3/part-9": "a\n",
        "file_id=3/part-10": "\ufeffb\r\n",
        "file_id=4/a.csv": "",
    }
    expected_texts = ["\ufeffé😀\n\r\nx\ry\n", late_non_ascii_text, "a\n\ufeffb\n", ""]
    expected_report = [
        (1, "none", "utf-8", "crlf", 3, 7, "é\ufeff😀"),
        (2, "gzip", "latin-1", "lf", 5001, 5001, "ñ"),
        (3, "none", "utf-8", "lf", 2, 3, "\ufeff"),
        (4, "none", "utf-8", "lf", 0, 0, ""),
    ]
    for _ in range(2):
        report_df = transcode_files(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
        assert_rows(report_df.drop("path"), expected_report)
        for file_id, expected_text in enumerate(expected_texts, 1):
            parts = sorted(tmp_path.glob(f"out/copies/file_id={file_id}/*.txt"))
            assert (
                b"".join(part.read_bytes() for part in parts) == expected_text.encode()
            )


def test_missing_input_and_misnamed_gzip_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read the input"):
        transcode_files(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    input_dir = write_files(tmp_path / "in", {"a.csv": gzip.compress(b"EDAD\n")})
    with pytest.raises(InputError, match="is gzipped"):
        transcode_files(spark, input_dir, str(tmp_path / "out"))

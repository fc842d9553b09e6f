"""Upload jobs against plain Python over the same files, and CSV files with different headers."""

import pytest

from tests.test_parsed_tables import files, tables
from veritable.sources import codecs
from veritable.sources.files import read_csv, read_csv_any_encoding

__all__ = ["files", "tables"]


@pytest.fixture(scope="module")
def members(files):
    """``upload_id`` to the listed members of each archive among the uploads."""
    found = {}
    for (source, upload_id), row in files.items():
        if source == "uploads" and codecs.extension_of(row.file_path) == "zip":
            try:
                found[upload_id] = list(codecs.archive_members(bytes(row.content)))
            except codecs.ParseError:
                continue
    return found


def test_csv_values_follow_their_own_header(spark, tmp_path):
    texts = {"one.csv": "a,b\n1,2\n", "two 100%.csv": " b ,a\n3,4\n", "three.csv": "a,c\n5,x\n", "same.csv": "a,b\n6,7\n", "head.csv": "b,a\n", "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "latin.csv").write_bytes("b,é\n8,ü\n".encode("latin-1"))
    found = read_csv_any_encoding(spark, str(tmp_path))
    rows = {(row.a, row.b, row.c, row["é"]) for row in found.collect()}
    assert rows == {("1", "2", None, None), ("4", "3", None, None), ("5", None, "x", None), ("6", "7", None, None), (None, "8", None, "ü")}
    (tmp_path / "latin.csv").write_text("b,a\n9,\n")
    typed = read_csv(spark, str(tmp_path))
    assert dict(typed.dtypes) == {"a": "bigint", "b": "bigint", "c": "string"}
    assert {(row.a, row.b, row.c) for row in typed.collect()} == {(1, 2, None), (4, 3, None), (5, None, "x"), (6, 7, None), (None, 9, None)}

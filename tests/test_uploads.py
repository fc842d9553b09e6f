"""Uploaded-file handling: validation, per-format decoding, archives and per-file health."""

import datetime as dt
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from veritable.operators.cell_profile import cell_table_health
from veritable.operators.scoring import table_health
from veritable.sources import codecs, excel
from veritable.sources import uploads as up

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "upload_id long, file_path string, size_bytes long, modified_at timestamp, content binary"


def _uploads(spark, files):
    rows = [(i + 1, path, len(data) if data is not None else size, T0, bytearray(data) if data is not None else None)
            for i, (path, data, size) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMA)


def test_validate_uploads_reasons(spark):
    files = [("a/b.CSV", b"x", 0), ("c.zip", None, 150 * 2**20), ("d.json", None, 101 * 2**20), ("e.exe", b"", 0),
             ("noext", b"", 0), ("f.xlsx", b"", 0), ("g.zip", None, 201 * 2**20)]
    got = {r.upload_id: (r.extension, r.is_valid, r.reason) for r in up.validate_uploads(_uploads(spark, files)).collect()}
    assert got == {1: ("csv", True, None), 2: ("zip", True, None), 3: ("json", False, "too large"),
                   4: ("exe", False, "unsupported type"), 5: ("", False, "unsupported type"),
                   6: ("xlsx", True, None), 7: ("zip", False, "too large")}


def test_csv_quotes_na_tokens_short_rows_and_latin1():
    # Made-up files for the test; the second is deliberately encoded as Latin-1.
    data = ' Name ,City, Note\r\n"Doe, J","Paris","say ""hi"""\r\nNA,,\n"multi\nline",Lyon\n'.encode("latin-1")
    header, rows, enc = codecs.parse_csv(data)
    assert header == ["Name", "City", "Note"] and enc == "utf-8"
    assert rows == [["Doe, J", "Paris", 'say "hi"'], [None, None, None], ["multi\nline", "Lyon", None]]
    _, rows, enc = codecs.parse_csv("h\ncaf\xe9\n".encode("latin-1"))
    assert enc == "latin-1" and rows == [["café"]]


def test_json_flattening_and_root_object():
    doc = [{"id": 1, "c": {"name": "A", "contact": {"email": "e"}}, "tags": ["x", 2], "n": None},
           {"id": 2, "flag": True}]
    recs = codecs.parse_json_records(json.dumps(doc).encode())
    assert recs[0] == [("id", "1"), ("c.name", "A"), ("c.contact.email", "e"), ("tags", '["x",2]'), ("n", None)]
    assert recs[1] == [("id", "2"), ("flag", "true")]
    one = codecs.parse_json_records(b'{"report": "m", "rows": [{"a": 1}]}')
    assert one == [[("report", "m"), ("rows", '[{"a":1}]')]]
    with pytest.raises(codecs.ParseError):
        codecs.parse_json_records(b'{"rows": [1, 2')


def test_xml_yaml_records():
    xml = b"<r><rec a='1'><id>1</id><v></v><id>dup</id><deep><x>1</x></deep></rec><rec><id>2</id></rec></r>"
    assert codecs.parse_xml_records(xml) == [[("id", "1"), ("v", None), ("deep", None)], [("id", "2")]]
    yml = b"- id: 1\n  name: A\n  tags: [x, y]\n- plain\n"
    assert codecs.parse_yaml_records(yml) == [[("id", "1"), ("name", '"A"'), ("tags", '["x","y"]')],
                                              [("value", '"plain"')]]
    with pytest.raises(codecs.ParseError):
        codecs.parse_yaml_records(b"a: 1\n---\nb: 2\n")


def test_text_lines_split_rules(spark):
    files = [("a.txt", b"one\r\ntwo\n\nthree\n", 0), ("b.LOG", b"", 0), ("c.md", "caf\xe9".encode("latin-1"), 0)]
    got = sorted((r.upload_id, r.line_number, r.line, r.line_count)
                 for r in up.text_lines(_uploads(spark, files)).collect())
    assert got == [(1, 1, "one", 4), (1, 2, "two", 4), (1, 3, "", 4), (1, 4, "three", 4), (3, 1, "café", 1)]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_archive_members_statuses(spark):
    # Made-up archive for the test, with a deliberately broken JSON member and a non-ZIP file.
    inner = _zip([("x.csv", "a\n1\n")])
    archive = _zip([("data/t.csv", "a,b\n1,2\n"), ("data/.hidden.csv", "a\n"), ("notes.txt", "hi"),
                    ("bad.json", "{oops"), ("in.zip", inner), ("sub/", ""), ("r.json", '[{"k": 1}]')])
    files = [("up.ZIP", archive, 0), ("broken.zip", b"not a zip", 0)]
    listing = up.archive_listing(_uploads(spark, files)).collect()
    got = {r.relative_path: (r.extension, r.status, r.error is not None, r.row_count) for r in listing}
    assert got == {"data/t.csv": ("csv", "processed", False, 1), "notes.txt": ("txt", "unsupported", False, None),
                   "bad.json": ("json", "failed", True, None), "in.zip": ("zip", "unsupported", False, None),
                   "r.json": ("json", "processed", False, 1)}


def test_xlsx_and_docx_round_trip():
    header = ["name", "salary", "note"]
    rows = [["Ann", 50000.0, None], ["Bob & Co <x>", 1.5e-7, "tab\there"]]
    back = codecs.parse_xlsx(codecs.write_xlsx(header, [rows, [["other sheet"]]]))
    assert back == (header, [["Ann", "50000", None], ["Bob & Co <x>", "0.00000015", "tab\there"]])
    paragraphs = ["first", "", "third & last"]
    assert codecs.docx_paragraphs(codecs.write_docx(paragraphs)) == paragraphs


def test_cell_health_matches_wide_health(spark):
    # The same small table profiled wide and in long cell format gives the same metrics.
    rows = [("a", "1", "a"), ("a", "1", "a"), (None, "2", None), ("b", "2", "b")]
    wide = spark.createDataFrame(rows, "x string, y string, z string")
    cells = [(1, 0, c + 1, name, name) for c, name in enumerate(["x", "y", "z"])]
    cells += [(1, r + 1, c + 1, name, v) for r, row in enumerate(rows) for c, (name, v) in enumerate(zip("xyz", row))]
    long = spark.createDataFrame(cells, "upload_id long, row_number long, column_number int, column_name string, "
                                        "value string")
    a = table_health(wide).first()
    b = cell_table_health(long, ["upload_id"]).first()
    assert (a.row_count, a.missing_cells, a.removable_duplicates, a.identical_pairs, a.repeat_columns,
            a.quality_score, a.severity, a.band) == \
        (b.row_count, b.missing_cells, b.removable_duplicates, b.identical_column_pairs, b.columns_with_repeats,
         b.quality_score, b.severity, b.band)


def test_large_sheets_are_read_in_parts():
    rows = [[n, f"t{n}"] for n in range(60_000)]
    content = codecs.write_xlsx(["n", "t"], [rows])
    batch = pa.record_batch([pa.array(["a.xlsx"]), pa.array([content], pa.binary())], ["path", "content"])
    parts = list(excel._sheet_cells(iter([batch])))
    assert max(map(len, parts)) <= 50_000
    cells = [(row["row_number"], row["column_name"], row["value"]) for part in parts for row in part.to_pylist()]
    assert cells == [(n + 1, name, value) for n in range(60_000) for name, value in [("n", str(n)), ("t", f"t{n}")]]

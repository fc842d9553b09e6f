"""Path-based readers and schema projections, on files written by the tests into fresh folders."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from veritable.operators.transform import flatten_nested, stringify_complex, strip_column_names
from veritable.sources import files


def _folder():
    return tempfile.mkdtemp(prefix="veritable-files-")


def test_read_csv_types_and_na_tokens(spark):
    d = _folder()
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(' id , price,flag,name,when\n1,2.5,true,"Doe, J",2024-01-01\n2,NA,False,N/A,\n3,1e3,,"say ""x""",x\n')
    df = files.read_csv(spark, d)
    assert df.columns == ["id", "price", "flag", "name", "when"]
    assert dict(df.dtypes) == {"id": "bigint", "price": "double", "flag": "boolean", "name": "string", "when": "string"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == (1, 2.5, True, "Doe, J", "2024-01-01")
    assert rows[1] == (2, None, False, None, None)
    assert rows[2] == (3, 1000.0, None, 'say "x"', "x")


def test_read_csv_any_encoding(spark):
    d = _folder()
    with open(os.path.join(d, "u.csv"), "wb") as fh:
        fh.write("name\ncafé\n".encode("utf-8"))
    with open(os.path.join(d, "l.csv"), "wb") as fh:
        fh.write("name\ncaf\xe9 latin\n".encode("latin-1"))
    got = {(r.name, r._encoding) for r in files.read_csv_any_encoding(spark, d).collect()}
    assert got == {("café", "UTF-8"), ("café latin", "ISO-8859-1")}


def test_read_json_flattens_arrays(spark):
    d = _folder()
    with open(os.path.join(d, "r.json"), "w") as fh:
        fh.write('[{"id": 1, "c": {"name": "A", "x": {"y": 2}}, "tags": ["a"]}, {"id": 2, "c": {"name": "B"}}]')
    df = files.read_json(spark, d)
    assert set(df.columns) == {"id", "c.name", "c.x.y", "tags"}
    got = {r["id"]: (r["c.name"], r["c.x.y"], r["tags"]) for r in df.collect()}
    assert got == {1: ("A", 2, '["a"]'), 2: ("B", None, None)}


def test_read_lines_numbers_each_file(spark):
    d = _folder()
    with open(os.path.join(d, "a.log"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(5000)))
    with open(os.path.join(d, "b.txt"), "w") as fh:
        fh.write("x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_lines(spark, d).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_number, r.line, r.line_count) for r in rows if r.file.endswith("a.log"))
    assert a == [(i + 1, f"line {i}", 5000) for i in range(5000)]
    assert sorted((r.line_number, r.line) for r in rows if r.file.endswith("b.txt")) == [(1, "x"), (2, "y")]


def test_read_xml_and_archives(spark):
    d = _folder()
    with open(os.path.join(d, "r.xml"), "w") as fh:
        fh.write("<records><record><id>1</id><s>paid</s></record><record><id>2</id><s></s></record></records>")
    got = sorted((r.id, r.s) for r in files.read_xml(spark, d, "record").collect())
    assert got == [("1", "paid"), ("2", None)]
    z = _folder()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as arc:
        arc.writestr("t.csv", "a\n1\n")
        arc.writestr(".x.csv", "a\n")
    with open(os.path.join(z, "a.ZIP"), "wb") as fh:
        fh.write(buf.getvalue())
    listing = files.read_archives(spark, z).collect()
    assert [(r.relative_path, r.status, r.row_count) for r in listing] == [("t.csv", "processed", 1)]


def test_projections(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` a` int, `a ` int, b int")
    assert strip_column_names(df).columns == ["a", "a_2", "b"]
    nested = spark.sql("SELECT named_struct('x', 1, 'y', named_struct('z', 'q')) AS s, array(1, 2) AS arr, "
                       "map('k', CAST(NULL AS STRING)) AS m")
    flat = flatten_nested(nested)
    assert flat.columns == ["s.x", "s.y.z", "arr", "m"]
    text = stringify_complex(flat).first()
    assert (text["arr"], text["m"]) == ("[1,2]", '{"k":null}')

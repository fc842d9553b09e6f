"""Round trips of the exports, and streaming jobs that resume without double counting."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from veritable.sources import excel
from veritable.sources.codecs import parse_xlsx
from veritable.sources.excel import export_excel_by_group
from veritable.sources.writers import read_csv_back, write_csv
from veritable.streaming import aggregates as agg
from veritable.streaming.registrations import run_registration


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [("a, b", ' say "hi" ', "line\nbreak"), (None, "  padded\t", "café ✓"), ("x", None, "\r\n")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    out = tempfile.mkdtemp(prefix="veritable-csv-")
    write_csv(df, out + "/csv")
    back = read_csv_back(spark, out + "/csv", df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_excel_export_splits_sheets(spark):
    rows = [("g1" if i % 3 else "g2", i, f"t{i}") for i in range(25)]
    df = spark.createDataFrame(rows, "grp string, n long, t string").repartition(3)
    out = tempfile.mkdtemp(prefix="veritable-xlsx-")
    manifest = {r.grp: r for r in export_excel_by_group(df, "grp", out, sheet_rows=4).collect()}
    assert manifest["g1"].row_count == 16 and manifest["g1"].sheet_count == 4
    assert manifest["g2"].row_count == 9 and manifest["g2"].sheet_count == 3
    header, body = parse_xlsx(open(manifest["g2"].path, "rb").read())
    assert header == ["grp", "n", "t"] and len(body) == 4
    assert len({r.path for r in manifest.values()}) == 2
    assert not [name for name in os.listdir(out) if name.startswith("_sheets")]


def test_sheets_are_written_while_their_rows_arrive(tmp_path):
    sizes = []

    def batches():
        for at in range(5):
            sizes.append(sum(file.stat().st_size for file in tmp_path.iterdir()))
            yield pd.DataFrame({"_run": 1, "_group_key": "g", "_sheet": 0, "t": [f"{at} {n}" for n in range(5_000)]})

    (sheet,) = excel._write_sheets(str(tmp_path), ["t"])(batches())
    assert sheet["rows"].tolist() == [25_000] and sizes[1] < sizes[2] < sizes[3] < sizes[4]


def _insights(spark, rows):
    return spark.createDataFrame(rows, "id long, dataset_id long, confidence_score double, created_at timestamp")


def test_daily_confidence_stream_resumes(spark):
    src, out = tempfile.mkdtemp(prefix="veritable-src-"), tempfile.mkdtemp(prefix="veritable-out-")
    d1, d2 = dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 2, 10)
    _insights(spark, [(1, 1, 0.5, d1), (2, 1, None, d2)]).write.parquet(src + "/part1")
    first = spark.read.parquet(agg.run_complete_aggregate(
        agg.file_stream(spark, src + "/part1"), agg.daily_confidence, out, "t1"))
    assert first.count() == 2
    # A late row for the first day arrives in a new file of the same folder.
    _insights(spark, [(3, 2, 0.9, d1)]).write.mode("append").parquet(src + "/part1")
    stream = agg.file_stream(spark, src + "/part1")
    result = spark.read.parquet(agg.run_complete_aggregate(stream, agg.daily_confidence, out, "t1"))
    got = {r.day: (r.insights, r.confidence_sum) for r in result.collect()}
    assert got == {d1.date(): (2, 1.4), d2.date(): (1, None)}
    again = spark.read.parquet(agg.run_complete_aggregate(stream, agg.daily_confidence, out, "t1"))
    assert {r.day: (r.insights, r.confidence_sum) for r in again.collect()} == got


def test_registration_stream_quarantines_once(spark):
    src, out = tempfile.mkdtemp(prefix="veritable-src-"), tempfile.mkdtemp(prefix="veritable-out-")
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "a.csv", 10, t, None), (2, "b.exe", 10, t, None), (3, "c.zip", 300 * 2**20, t, None)]
    schema = "upload_id long, file_path string, size_bytes long, modified_at timestamp, content binary"
    spark.createDataFrame(rows, schema).write.parquet(src + "/u")
    for _ in range(2):
        reg, quarantine = run_registration(agg.file_stream(spark, src + "/u"), out)
    assert [r.upload_id for r in spark.read.parquet(reg).collect()] == [1]
    assert sorted((r.upload_id, r.reason) for r in spark.read.parquet(quarantine).collect()) == \
        [(2, "unsupported type"), (3, "too large")]
    assert os.path.isdir(out + "/checkpoint")

"""Inputs that are damaged, extreme or split over many files."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from veritable.operators import duplicates, history, insights, quantiles
from veritable.sources import codecs, uploads
from veritable.streaming import aggregates


def files(spark, contents: dict[str, bytes]):
    rows = [(n, name, len(data), bytearray(data)) for n, (name, data) in enumerate(contents.items())]
    return spark.createDataFrame(rows, "upload_id long, file_path string, size_bytes long, content binary").repartition(5)


def test_unreadable_files_give_no_rows(spark):
    # Damaged on purpose.
    damaged = files(spark, {"a.json": b"{", "b.json": b"\xff", "c.json": b"[" * 100_000, "d.zip": b"no", "e.xml": b"<a>",
                            "f.xlsx": b"PK", "g.yaml": b"a: [", "h.csv": b"\n"})
    for read in (uploads.json_fields, uploads.csv_cells, uploads.xml_fields, uploads.yaml_fields, uploads.table_cells,
                 uploads.archive_listing, uploads.archive_cells):
        assert read(damaged).count() == 0


def test_long_fields_and_lone_carriage_returns_stay():
    header, rows, _ = codecs.parse_csv(b"a,b\r\n" + b"x" * 200_000 + b",1\ry\r\n2,3\n")
    assert header == ["a", "b"]
    assert [len(rows[0][0]), rows[0][1], rows[1]] == [200_000, "1\ry", ["2", "3"]]


def test_json_numbers_keep_their_text():
    text = b'[{"a": 12.50, "b": 1E5, "c": [1.10, {"d": 0.1234567890123456789}], "e": "5"}]'
    assert codecs.parse_json_records(text) == [
        [("a", "12.50"), ("b", "1E5"), ("c", '[1.10,{"d":0.1234567890123456789}]'), ("e", "5")]]
    with pytest.raises(codecs.ParseError):
        codecs.parse_json_records(b'{"a": NaN}')


def test_last_line_ends(spark):
    lines = uploads.text_lines(files(spark, {"a.txt": b"a\n\n", "b.txt": b"x\r\r\n"})).orderBy("upload_id", "line_number")
    assert [(r.upload_id, r.line) for r in lines.collect()] == [(0, "a"), (0, ""), (1, "x\r")]


def test_long_column_lists_decode(spark):
    names = [f"column_{n:05}" for n in range(5000)]
    texts = ["[" + ", ".join(f'"{name}"' for name in names) + "]", "[]", "[1]", '["a", null]', "x", None, '{"a": 1}']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("id", history.decode_column_list(F.col("text")).alias("names")).orderBy("id").collect()
    assert [row.names for row in found] == [names, [], [], [], [], [], []]


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}', True), ('{"a":1} and {"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] {}', False),
    ('{"a":1}} {}', False), ("{'a':1}", False), ("{}", True)])
def test_only_one_json_value_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(insights.parse_answer(F.col("text"))["parsed"]).first()[0] is valid


def test_items_of_invalid_json_stay_whole(spark):
    df = spark.createDataFrame([(1, 1, "{'a': 'b'}", '{"a": ["b"]} end')],
                               "id long, dataset_id long, business_impact string, suggested_fixes string")
    assert sorted((r.source, r.category, r.text) for r in insights.insight_items(df).collect()) == [
        ("fixes", None, '{"a": ["b"]} end'), ("impact", None, "{'a': 'b'}")]


def test_quantiles_beside_infinite_values(spark):
    values = [-math.inf, math.inf, math.inf, 1e308, -1e308, *map(float, range(96))]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = quantiles.exact_quantiles(df, ["v"], [0, 0.25, 0.5, 1], buckets=4, collect_limit=5)["v"]
    ordered = sorted(values)
    assert found == {0: -math.inf, 0.25: ordered[25], 0.5: ordered[50], 1: math.inf}


def test_wide_groups_name_each_pair_once(spark):
    # Columns 0 and 2 agree in one group, 1 and 2 in the other; all three agree in a third.
    rows = [(g, *[n if n > 2 else (0 if g == "all" or n == 2 or (g == "a") == (n == 0) else 1) for n in range(24)])
            for g in ("a", "b", "all") for _ in range(2)]
    df = spark.createDataFrame(rows, ["g", *[f"c{n}" for n in range(24)]])
    wide = duplicates.duplicate_columns(df, by=["g"])
    pairs = duplicates.duplicate_columns(df, by=["g"], agreement=duplicates.column_agreement(df, by=["g"]))
    assert sorted(map(tuple, wide.select(pairs.columns).collect())) == sorted(map(tuple, pairs.collect()))


def test_streams_read_single_files_and_folders(spark, tmp_path):
    moment = dt.datetime(2024, 1, 2)
    spark.createDataFrame([(moment, 0.5)] * 8, "created_at timestamp, confidence_score double").repartition(4) \
        .write.parquet(f"{tmp_path}/parts.parquet")
    spark.read.parquet(f"{tmp_path}/parts.parquet").toPandas().to_parquet(f"{tmp_path}/single.parquet", coerce_timestamps="us")
    for name in ("parts", "single"):
        stream = aggregates.table_stream(spark, f"{tmp_path}/{name}.parquet")
        path = aggregates.run_complete_aggregate(stream, aggregates.daily_confidence, f"{tmp_path}/{name}", name)
        assert [row.insights for row in spark.read.parquet(path).collect()] == [8]

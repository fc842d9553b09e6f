"""Duplicate detection checked against brute-force answers on small frames."""

import math
from collections import Counter

import pytest

from veritable.operators import duplicates as dup
from veritable.operators import rules, scoring

NAN = float("nan")


def _key(row):
    return tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in row)


@pytest.fixture(scope="module")
def rows():
    # Repeats, a NaN/NULL pair that counts as equal, and a near copy differing by one missing field.
    return [("a", 1.0, "x"), ("a", 1.0, "x"), ("a", NAN, "x"), ("a", None, "x"), ("b", 2.0, None),
            ("b", 2.0, "y"), ("a", 1.0, "x"), ("c", 3.0, "z")]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, v double, t string")


def test_row_duplicate_stats_brute_force(frame, rows):
    counts = Counter(_key(r) for r in rows)
    got = dup.row_duplicate_stats(frame).first()
    assert got.unique_rows == len(counts)
    assert got.total_duplicates == sum(c for c in counts.values() if c >= 2)
    assert got.removable_duplicates == len(rows) - len(counts)
    assert math.isclose(got.duplicate_percentage, (len(rows) - len(counts)) * 100 / len(rows))


def test_row_duplicate_stats_empty(spark):
    got = dup.row_duplicate_stats(spark.createDataFrame([], "a int")).first()
    assert (got.unique_rows, got.total_duplicates, got.removable_duplicates, got.duplicate_percentage) == (0, 0, 0, None)


def test_flag_duplicate_rows_brute_force(spark, rows):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "pos long, k string, v double, t string")
    got = {r.pos: (r.in_duplicate_set, r.is_repeat) for r in dup.flag_duplicate_rows(df, "pos").collect()}
    counts = Counter(_key(r) for r in rows)
    first = {}
    for i, r in enumerate(rows):
        first.setdefault(_key(r), i + 1)
    for i, r in enumerate(rows):
        assert got[i + 1] == (counts[_key(r)] >= 2, first[_key(r)] < i + 1)
    assert sum(not rep for _, rep in got.values()) == len(counts)


def test_duplicate_examples_skip_missing_and_sort_by_value(spark, rows):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "pos long, k string, v double, t string")
    got = [(r.example_rank, r.k, r.row_count, r.row_positions) for r in dup.duplicate_examples(df, "pos").collect()]
    assert sorted(got) == [(1, "a", 3, [1, 2, 7])]


def test_three_identical_columns(spark):
    df = spark.createDataFrame([(1, 1, 1, 5), (2, 2, 2, 6), (None, None, None, 7)], "a int, b int, c int, d int")
    pairs = sorted((r.column_a, r.column_b) for r in dup.duplicate_columns(df).collect())
    assert pairs == [("a", "b"), ("a", "c"), ("b", "c")]
    h = scoring.table_health(df).first()
    assert h.identical_pairs == 3 and h.severity == "High"


def test_text_comparison_across_types(spark):
    df = spark.createDataFrame([(1, "1", 1.0), (2, "2", 2.0)], "i long, s string, d double")
    pairs = {(r.column_a, r.column_b) for r in dup.duplicate_columns(df).collect()}
    assert pairs == {("i", "s")}


def test_no_pairs_on_empty_table(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert dup.duplicate_columns(df).count() == 0 and dup.similar_columns(df).count() == 0


def test_similar_at_exactly_eighty_percent(spark):
    df = spark.createDataFrame([(i, i if i < 8 else -1) for i in range(10)], "a int, b int")
    got = dup.similar_columns(df, 80).collect()
    assert [(r.column_a, r.column_b, r.similarity) for r in got] == [("a", "b", 80.0)]


def test_similarity_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(i, i, i if i < 9 else 0, 7 * i % 5) for i in range(10)],
                               "a int, b int, c int, d int")
    m = {(r.row_column, r.col_column): r.similarity for r in dup.similarity_matrix(df).collect()}
    nodes = {a for a, _ in m}
    assert nodes == {"a", "b", "c"}
    assert all(m[(x, y)] == m[(y, x)] for x in nodes for y in nodes)
    assert m[("a", "a")] == 100.0 and m[("a", "b")] == 100.0 and m[("a", "c")] == 90.0


def test_repeated_values_percentages(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,), ("X",), ("x",)], "c string")
    got = {(r.value, r.occurrences, r.percentage) for r in dup.repeated_values(df).collect()}
    assert got == {("x", 3, 50.0)}
    s = dup.repeated_value_summary(df).first()
    assert (s.repeated_values, s.rows_covered, s.percentage) == (1, 3, 50.0)


def test_results_survive_repartitioning(frame):
    a = dup.row_duplicate_stats(frame).first()
    b = dup.row_duplicate_stats(frame.repartition(5)).first()
    assert a == b


def test_rows_of_one_large_set_are_spread_and_flagged(spark):
    df = spark.range(5_000).selectExpr("id AS pos", "if(id % 10 = 3, id, 0) AS a", "cast(null AS string) AS b")
    got = dup.flag_duplicate_rows(df, "pos")
    assert got.where("in_duplicate_set").count() == 4_500
    assert [r.pos for r in got.where("in_duplicate_set and not is_repeat").collect()] == [0]
    assert got.where("not is_repeat").count() == 501


def test_rows_of_several_files_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rules, "GROUPED_ROWS", 10)
    rows = [(f"f{n % 2}", f"t{n // 3}", None if n < 6 else 0.5) for n in range(60)]
    found = rules.cross_file_duplicates(spark.createDataFrame(rows, "file string, t string, x double"), "file", ["t", "x"])
    assert found.rdd.getNumPartitions() == 7
    assert {tuple(row) for row in found.collect()} == {(f"t{n}", None if n < 2 else 0.5, 2, 3) for n in range(20)}

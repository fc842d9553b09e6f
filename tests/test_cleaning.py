"""Cleaning steps: laws (idempotence, counts) and threshold edges on small frames."""

import pytest
from pyspark.sql import functions as F

from veritable.operators import cleaning as cl
from veritable.operators import duplicates as dup

NAN = float("nan")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def table(spark):
    rows = [(" Ann\t", 1.0, None, "x"), (" Ann\t", 1.0, None, "x"), ("ann", 1.0, None, "x"), ("Bob", NAN, None, "y"),
            ("Bob", None, None, "y"), ("Cy", 4.0, "k", None)]
    return spark.createDataFrame(rows, "name string, score double, sparse string, tag string")


def test_drop_duplicate_rows_law(table):
    once = cl.drop_duplicate_rows(table)
    assert once.count() == dup.row_duplicate_stats(table).first().unique_rows == 4
    assert _rows(cl.drop_duplicate_rows(once)) == _rows(once)
    assert once.columns == table.columns and once.dtypes == table.dtypes


def test_normalize_text_is_idempotent_and_unicode_aware(spark):
    df = spark.createDataFrame([("  MiXed　",), ("\t\n",), (None,), ("In ner",)], "t string")
    once = cl.normalize_text(df)
    assert [r.t for r in once.collect()] == ["mixed", "", None, "in ner"]
    assert _rows(cl.normalize_text(once)) == _rows(once)


def test_sparse_threshold_is_strict(spark):
    df = spark.createDataFrame([(None, None, 1), (None, 1, 1), (1, None, 1), (None, 1, 1)], "a int, b int, c int")
    report = {r.column_name: (r.missing_percentage, r.dropped) for r in cl.sparse_column_report(df).collect()}
    assert report == {"a": (75.0, True), "b": (50.0, False), "c": (0.0, False)}
    assert cl.drop_sparse_columns(df).columns == ["b", "c"]


def test_fill_median_even_count_and_empty_column(spark):
    df = spark.createDataFrame([(1, 1.0, None), (None, 2.0, None), (4, NAN, None), (5, None, None), (2, 9.0, None)],
                               "i int, d double, e double")
    got = cl.fill_median(df).collect()
    assert [r.i for r in got] == [1.0, 3.0, 4.0, 5.0, 2.0]
    assert [r.d for r in got] == [1.0, 2.0, 2.0, 2.0, 9.0]
    assert all(r.e is None for r in got)
    assert dict(cl.fill_median(df).dtypes)["i"] == "double"


def test_fill_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b", None), ("a", None), (None, None), ("b", None), ("a", None)], "s string, n string")
    got = [(r.s, r.n) for r in cl.fill_mode(df).collect()]
    assert got[2] == ("a", None)


def test_drop_duplicate_columns_law(spark):
    df = spark.createDataFrame([(1, 1, 2, 1), (2, 2, 3, 2)], "a int, b int, c int, d int")
    once = cl.drop_duplicate_columns(df)
    assert once.columns == ["a", "c"]
    assert cl.drop_duplicate_columns(once).columns == once.columns


def test_clean_table_drops_a_column_once(spark):
    df = spark.createDataFrame([(None, None, 1), (None, None, 2), (None, None, 3)], "a int, b int, c int")
    result = cl.clean(df, cl.CLEANING_STEPS)
    assert result.table.columns == ["c"]
    audit = {r.step: (r.rows_before, r.rows_after, r.columns_before, r.columns_after)
             for r in result.audit().collect()}
    assert audit["drop_duplicate_columns"] == (3, 3, 3, 2)
    assert audit["drop_sparse_columns"] == (3, 3, 2, 1)


def test_cleaning_impact_counts(spark, table):
    cleaned = cl.clean(table).table
    r = cl.cleaning_impact(table, cleaned).first()
    assert (r.rows_before, r.rows_after, r.rows_removed) == (6, 4, 2)
    assert r.cells_removed == 6 * 4 - 4 * r.columns_after


def test_clean_until_stable_matches_distinct_normalized(table):
    stable, rounds = cl.clean_until_stable(table)
    expected = cl.drop_duplicate_rows(cl.normalize_text(table))
    assert _rows(stable) == _rows(expected) and rounds >= 1

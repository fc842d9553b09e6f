"""Profiling operators on small frames built by the tests, with NULL and NaN cells."""

import math

import pytest
from pyspark.sql import functions as F

from veritable.operators import profile as prof
from veritable.operators import rules

NAN = float("nan")


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [("a", 1.0, 10), ("a", NAN, None), (None, None, 10), ("b ", 4.0, 30), ("a", 1.0, 10)]
    return spark.createDataFrame(rows, "s string, d double, i long")


def test_missing_counts_treat_nan_as_missing(mixed):
    got = {r.column_name: (r.ordinal, r.missing_count, r.missing_percentage)
           for r in prof.missing_by_column(mixed).collect()}
    assert got == {"s": (1, 1, 20.0), "d": (2, 2, 40.0), "i": (3, 1, 20.0)}


def test_missing_on_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b double")
    assert [r.missing_percentage for r in prof.missing_by_column(empty).collect()] == [None, None]
    row = prof.missing_overall(empty).first()
    assert (row.missing_cells, row.total_cells, row.missing_percentage) == (0, 0, 0.0)


def test_missing_ranked_ties_follow_column_order(spark):
    df = spark.createDataFrame([(None, None, 1), (1, 1, None), (1, 1, 1), (1, 1, 1)], "x int, y int, z int")
    got = [(r.rank, r.column_name) for r in prof.missing_ranked(df).orderBy("rank").collect()]
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_numeric_stats_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, None, None), (NAN, None, None), (4.0, None, None)],
                               "a double, one double, none double")
    got = {r.column_name: r for r in prof.numeric_stats(df).collect()}
    assert got["a"].value_count == 3 and got["a"].median == 2.0
    assert math.isclose(got["a"].stddev, math.sqrt(((1 - 7 / 3) ** 2 + (2 - 7 / 3) ** 2 + (4 - 7 / 3) ** 2) / 2))
    assert got["one"].stddev is None and got["one"].median == 5.0
    assert got["none"].value_count == 0 and got["none"].mean is None and got["none"].max is None


def test_even_count_median_is_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert prof.numeric_stats(df).first().median == 2.5


def test_column_types_classes(spark):
    df = spark.sql("SELECT 1 AS i, 1.5D AS d, 'x' AS s, DATE'2024-01-01' AS dt, TIMESTAMP'2024-01-01' AS ts, "
                   "true AS b, array(1) AS arr, CAST(1 AS DECIMAL(10,2)) AS m")
    got = {r.column_name: r.type_class for r in prof.column_types(df).collect()}
    assert got == {"i": "numeric", "d": "numeric", "s": "categorical", "dt": "datetime", "ts": "datetime",
                   "b": "other", "arr": "other", "m": "numeric"}


def test_cardinality_counts_exact_values(mixed, spark):
    got = {r.column_name: r.distinct_values for r in prof.column_cardinality(mixed).collect()}
    assert got == {"s": 2, "d": 2, "i": 2}
    empty_col = spark.createDataFrame([(None,), (None,)], "x string")
    assert prof.column_cardinality(empty_col).first().distinct_values == 0


def test_column_samples_take_first_values_in_order(spark):
    df = spark.createDataFrame([(3, None, "c"), (1, "x", "a"), (2, "x", None), (4, "z", "d")],
                               "pos int, u string, w string")
    got = sorted((r.column_name, r.sample_rank, r.value) for r in prof.column_samples(df, ["pos"], k=2).collect())
    assert got == [("u", 1, "x"), ("u", 2, "x"), ("w", 1, "a"), ("w", 2, "c")]


def test_dataset_summary_shape(mixed):
    r = prof.dataset_summary(mixed).first()
    assert (r.row_count, r.column_count, r.total_cells) == (5, 3, 15)
    assert (r.numeric_columns, r.categorical_columns, r.datetime_columns) == (2, 1, 0)
    assert r.size_bytes > 0


def test_approx_cardinality_exact_for_small_columns(spark):
    df = spark.range(5000).select((F.col("id") % 37).cast("string").alias("small"), F.col("id").alias("big"))
    got = {r.column_name: r.approx_distinct for r in prof.approx_column_cardinality(df, exact_below=100).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 5000) <= 0.05 * 5000


def test_approx_quantiles_within_rank_error(spark):
    values = [float((i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for r in rules.approx_numeric_quantiles(df).collect():
        ranks = [i + 1 for i, x in enumerate(ordered) if x == r.value]
        assert any(abs(k - r.p * 1000) <= 0.01 * 1000 + 1 for k in ranks)


def test_approx_repeated_values_find_heavy_hitters(spark):
    rows = [("hot",)] * 300 + [(f"v{i % 50}",) for i in range(700)] + [(f"rare{i}",) for i in range(5)]
    df = spark.createDataFrame(rows, "c string")
    got = {r.value: r.approx_count for r in rules.approx_repeated_values(df, support=0.01).collect()}
    n = len(rows)
    assert abs(got["hot"] - 300) <= 0.001 * n
    assert all(v.startswith("v") or v == "hot" for v in got)
    assert "v1" in got and not any(v.startswith("rare") for v in got)

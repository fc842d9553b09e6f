"""Exact quantiles by range narrowing, against a brute-force answer."""

import math
import random

import pytest

from veritable.operators.quantiles import exact_quantiles


def brute(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = s[math.floor(pos)], s[math.ceil(pos)]
    return lo if lo == hi else lo + (hi - lo) * (pos - math.floor(pos))


@pytest.mark.parametrize("limit", [50_000, 7])
def test_matches_brute_force(spark, limit):
    rng = random.Random(7)
    a = [rng.lognormvariate(5, 2) for _ in range(3000)] + [1e12, -3.0]
    b = [float(rng.randint(0, 3)) for _ in range(3000)] + [None, float("nan")]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], buckets=8, collect_limit=limit)
    for p in (0.25, 0.5, 0.75):
        assert got["a"][p] == pytest.approx(brute(a, p), rel=1e-12)
        assert got["b"][p] == pytest.approx(brute([x for x in b if x is not None and x == x], p))


def test_empty_and_single(spark):
    df = spark.createDataFrame([(None, 5.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got == {"a": {0.5: None}, "b": {0.5: 5.0}}


def test_infinite_neighbours_and_the_widest_range(spark):
    inf = float("inf")
    rows = [(-inf, 1.0, -1.7e308), (2.0, inf, 1.7e308)]
    df = spark.createDataFrame(rows, "low double, high double, wide double")
    got = exact_quantiles(df, ["low", "high", "wide"], [0.5])
    assert got == {"low": {0.5: -inf}, "high": {0.5: inf}, "wide": {0.5: 0.0}}
    wide = [(1.7e308 * (n - 500) / 500,) for n in range(1001)]
    found = exact_quantiles(spark.createDataFrame(wide, "v double"), ["v"], [0.25], buckets=8, collect_limit=7)
    assert found["v"][0.25] == wide[250][0]

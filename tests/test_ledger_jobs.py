"""Quantiles per group, format drift of files and profiles kept per file, against plain Python and across runs."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from veritable.operators.drift import file_drift
from veritable.operators.file_profiles import profile_by_month, profile_new_files
from veritable.operators.group_quantiles import quantiles_by_group, unusual_in_group
from veritable.session import run_dir


def quantile(values, p):
    values = sorted(values)
    at = p * (len(values) - 1)
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low if low == high else low + (high - low) * (at - math.floor(at))


@pytest.fixture
def many_partitions(spark):
    """Keeps small partitions apart, so that a group spans several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, old)


def test_quantiles_of_large_small_and_unnamed_groups(spark, many_partitions):
    rng = random.Random(3)
    rows = [("large", rng.lognormvariate(5, 2)) for _ in range(5000)] + [("equal", 4.0)] * 700 + [(None, float(n)) for n in (3, 1, 2, 2)]
    rows += [("one", -1.5), ("gaps", None), ("gaps", float("nan")), ("ends", float("-inf")), ("ends", 1.0), ("ends", float("inf"))]
    rng.shuffle(rows)
    wanted = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    found = quantiles_by_group(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", wanted).collect()
    groups = defaultdict(list)
    for name, v in rows:
        if v is not None and v == v:
            groups[name].append(v)
    assert len(found) == len(groups) == 5
    for row in found:
        assert row.value_count == len(groups[row.name])
        for name, p in wanted.items():
            if row.name != "ends" or name in ("least", "median", "most"):
                assert row[name] == pytest.approx(quantile(groups[row.name], p), rel=1e-12)


def test_large_group_spans_slices(spark, many_partitions):
    df = spark.range(20_000).selectExpr("'all' AS name", "id AS v")
    row = quantiles_by_group(df, ["name"], "v", {"q1": 0.25, "q3": 0.75}).first()
    assert (row.value_count, row.q1, row.q3) == (20_000, 4999.75, 14999.25)


def test_unusual_rows_keep_copies_and_skip_gaps(spark):
    rows = [("a", float(n)) for n in range(10)] + [("a", 99.0), ("a", 99.0), ("a", None), ("a", float("nan")), ("a", float("inf"))]
    rows += [("b", 5.0)] * 4 + [(None, 1.0)] * 9 + [(None, 2.0)]
    found = unusual_in_group(spark.createDataFrame(rows, "name string, v double"), ["name"], "v")
    assert found.columns == ["name", "v", "q1", "q3"]
    assert sorted(map(tuple, found.collect()), key=repr) == [("a", 99.0, 2.75, 8.25), ("a", 99.0, 2.75, 8.25), (None, 2.0, 1.0, 1.0)]
    assert unusual_in_group(spark.createDataFrame([], "name string, v double"), ["name"], "v").count() == 0


def test_drift_agrees_with_plain_shares(spark):
    rng = random.Random(5)
    texts = ["ab", "a-b", "12", "1a", "", "é9", None]
    rows = [(f"f{rng.randint(0, 3)}", rng.choice(texts), "x" if n % 3 else None) for n in range(200)] + [("odd", "2024-01-01", None)] * 3
    found = {(row.file, row.column_name): row for row in file_drift(spark.createDataFrame(rows, "file string, a string, b string"), "file").collect()}
    assert len(found) == 10

    def shares(values):
        patterns = Counter("".join("A" if x.isalpha() else "9" if x.isdigit() else x for x in v) for v in values if v is not None)
        return {pattern: n / patterns.total() for pattern, n in patterns.items()}

    for (file, column), row in found.items():
        at = {"a": 1, "b": 2}[column]
        own, others = [r[at] for r in rows if r[0] == file], [r[at] for r in rows if r[0] != file]
        assert row.missing_share == pytest.approx(own.count(None) / len(own))
        assert row.other_missing_share == pytest.approx(others.count(None) / len(others))
        left, right = shares(own), shares(others)
        if left and right:
            assert row.format_distance == pytest.approx(sum(abs(left.get(p, 0) - right.get(p, 0)) for p in {*left, *right}) / 2)
        else:
            assert row.format_distance is None
    assert found["odd", "a"].format_distance == 1


def test_drift_of_a_single_file(spark):
    row = file_drift(spark.createDataFrame([("f", "a"), ("f", None)], "file string, a string"), "file").first()
    assert tuple(row) == ("f", "a", 0.5, None, None)


SCHEMA = "name string, amount double, file string, loaded timestamp"


def export(file, month, values):
    return [(name, amount, file, dt.datetime(2024, month, 5, 12, n % 60)) for n, (name, amount) in enumerate(values)]


def load(spark, rows, history):
    table = spark.createDataFrame(rows, SCHEMA)
    new = profile_new_files(table, history, "file", "loaded", ["name", "amount"])
    profile = profile_by_month(table, history, "file", "loaded").collect()
    return new, {(row.month.month, row.column_name): tuple(row)[2:] for row in profile}


def test_profiles_grow_file_by_file(spark):
    history = run_dir(spark, "profiles_test")
    first = export("one.csv", 1, [("a", 1.0), ("", 2.0), (None, float("nan")), ("a", 3.0)])
    january = {(1, "name"): (4, 1, 2, None), (1, "amount"): (4, 1, 3, 2.0)}
    assert load(spark, first, history) == (1, january)
    assert load(spark, first, history) == (0, january)

    # The first file's values are altered here to show that its rows are not read again.
    altered = [("changed", -1.0, file, loaded) for _, _, file, loaded in first]
    second = export("two.csv", 3, [("b", 0.0), ("a", -0.0), ("b", None)])
    march = {(3, "name"): (7, 1, 3, None), (3, "amount"): (7, 2, 4, 1.0)}
    assert load(spark, second + altered, history) == (1, january | march)

    # A file that has grown is profiled anew, and its earlier profile no longer counts.
    grown = export("two.csv", 3, [("b", 0.0), ("a", -0.0), ("b", None), ("c", None)])
    assert load(spark, altered + grown, history) == (1, january | {(3, "name"): (8, 1, 4, None), (3, "amount"): (8, 3, 4, 1.0)})


def test_profile_of_many_values(spark):
    rows = [row for file in range(4) for row in export(f"{file}.csv", 1 + file // 2, [(f"n{n * 4 + file}", float(n * 4 + file)) for n in range(6000)])]
    _, found = load(spark, rows, run_dir(spark, "profiles_test"))
    rows, gaps, distinct, median = found[2, "amount"]
    assert (rows, gaps) == (24_000, 0)
    assert abs(distinct - 24_000) < 0.05 * 24_000 and abs(median - 12_000) <= 241
    assert abs(found[1, "name"][2] - 12_000) < 0.05 * 12_000


def test_profile_of_an_empty_table(spark):
    assert load(spark, [], run_dir(spark, "profiles_test")) == (0, {})

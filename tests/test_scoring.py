"""Score, severity and band rules at their thresholds."""

import pytest
from pyspark.sql import functions as F

from veritable.operators import scoring


@pytest.mark.parametrize("mp,rp,ip,rc,expected", [
    (0.0, 0.0, 0, 0, 100), (100.0, 100.0, 5, 20, 35), (9.15, 0.0, 0, 8, 87), (1.0, 3.0, 1, 10, 83),
])
def test_quality_score(spark, mp, rp, ip, rc, expected):
    df = spark.createDataFrame([(mp, rp, ip, rc)], "mp double, rp double, ip long, rc long")
    got = df.select(scoring.quality_score(F.col("mp"), F.col("rp"), F.col("ip"), F.col("rc"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("removable,rp,left,rc,expected", [
    (0, 0.0, 0, 0, "Good"), (1, 4.99, 0, 3, "Low"), (5, 5.0, 0, 3, "Medium"), (5, 9.9, 1, 3, "Medium"),
    (10, 10.0, 0, 3, "High"), (1, 1.0, 2, 0, "High"), (0, 0.0, 0, 1, "Low"),
])
def test_duplicate_severity(spark, removable, rp, left, rc, expected):
    df = spark.createDataFrame([(removable, rp, left, rc)], "r long, p double, l long, c long")
    got = df.select(scoring.duplicate_severity(F.col("r"), F.col("p"), F.col("l"), F.col("c"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("score,band", [(100, "green"), (80, "green"), (79, "yellow"), (60, "yellow"), (59, "red")])
def test_band(spark, score, band):
    assert spark.range(1).select(scoring.score_band(F.lit(score))).first()[0] == band


def test_health_by_group_matches_each_group_alone(spark):
    rows = [("f1", "a", 1), ("f1", "a", 1), ("f1", None, 2), ("f2", "b", 3), ("f2", "c", 3)]
    df = spark.createDataFrame(rows, "f string, x string, y int")
    grouped = {r.f: r for r in scoring.table_health(df, by=["f"]).collect()}
    for f in ("f1", "f2"):
        alone = scoring.table_health(df.where(F.col("f") == f).drop("f")).first()
        assert tuple(grouped[f])[1:] == tuple(alone)

"""Wide tables: identical columns by fingerprints agree with direct pair counting."""

import time

from pyspark.sql import functions as F

from veritable.operators import duplicates as dup
from veritable.operators import scoring


def _table(spark, width):
    return spark.range(300).select(
        *[((F.col("id") * (i + 1)) % 97).cast("string").alias(f"c{i}") for i in range(width - 5)],
        (F.col("id") % 97).cast("string").alias("copy0"),
        (F.col("id") % 97).cast("string").alias("copy0b"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).cast("double").alias("gappy"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).cast("long").cast("string").alias("gappy_txt"),
        F.lit(None).cast("string").alias("empty"))


def test_fingerprints_match_direct_counting(spark):
    base = _table(spark, 30)
    fast = sorted((r.column_a, r.column_b) for r in dup.duplicate_columns(base).collect())
    direct = sorted((r.column_a, r.column_b) for r in dup.duplicate_columns(
        base, agreement=dup.column_agreement(base)).collect())
    assert fast == direct and ("c0", "copy0") in fast and ("copy0", "copy0b") in fast


def test_two_hundred_columns_complete(spark):
    base = _table(spark, 200)
    start = time.time()
    h = scoring.table_health(base).first()
    elapsed = time.time() - start
    rows = base.collect()
    texts = [tuple(None if r[i] is None else str(r[i]) for r in rows)
             for i in range(len(base.columns))]
    expected = sum(1 for i in range(len(texts)) for j in range(i + 1, len(texts)) if texts[i] == texts[j])
    assert h.column_count == 200 and h.identical_pairs == expected
    assert elapsed < 300

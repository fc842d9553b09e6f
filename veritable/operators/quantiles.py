"""Exact quantiles with bounded memory, by narrowing value ranges over a few passes.

Spark's exact ``percentile`` keeps every distinct value of a column in the one task that
finishes the aggregate. Here each wanted order statistic (rank k of n) starts with the
column's [min, max]; a pass counts the values of that range in ``buckets`` equal-width
buckets (one grouped aggregate, at most ``buckets`` rows per target back to the driver),
and the range shrinks to the bucket holding rank k. Once a range holds at most
``collect_limit`` values, a last pass returns its distinct values with their counts and the
rank is read off exactly. A range whose values are all equal resolves at once. Doubles
need a handful of passes; each pass reads only the needed columns.

Interpolated quantiles (position p x (n - 1)) combine the two neighbouring order statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.functions.columns import nan_as_null
from veritable.operators.common import stack


@dataclass
class _Target:
    column: str
    rank: int          # 0-based rank among the column's non-missing values
    lo: float
    hi: float
    below: int = 0     # values smaller than lo
    count: int = 0     # values within [lo, hi]
    value: float | None = None

    @property
    def done(self) -> bool:
        return self.value is not None


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[nan_as_null(c, types[c]).cast("double").alias(f"_q{i}") for i, c in enumerate(columns)])


def order_statistics(df: DataFrame, columns: Sequence[str], ranks: dict[str, set[int]],
                     stats: dict[str, tuple[int, float, float]], buckets: int = 4096,
                     collect_limit: int = 50_000) -> dict[tuple[str, int], float]:
    """Exact values at the given 0-based ranks; ``stats`` gives (count, min, max) per column."""
    targets: list[_Target] = []
    for c in columns:
        n, lo, hi = stats[c]
        for k in sorted(ranks.get(c, ())):
            t = _Target(c, k, lo, hi, 0, n)
            if lo == hi:
                t.value = lo
            targets.append(t)
    values = _values(df, columns)
    index = {c: i for i, c in enumerate(columns)}
    # Every pass narrows each range, since its two ends fall into different buckets.
    while any(not t.done for t in targets):
        cells = []
        for tid, t in enumerate(targets):
            if t.done:
                continue
            v = F.col(f"_q{index[t.column]}")
            inside = (v >= F.lit(t.lo)) & (v <= F.lit(t.hi))
            if t.count <= collect_limit:
                key = F.when(inside, v)
                bucket = F.when(inside, F.lit(-1))
            elif math.isinf(t.lo) or math.isinf(t.hi):
                # Infinite ends: set them apart first, then search what lies between.
                bucket = F.when(inside, F.when(v == t.lo, 0).when(v == t.hi, 2).otherwise(1))
                key = F.lit(None).cast("double")
            else:
                scale = 0.5 if math.isinf(t.hi - t.lo) else 1.0  # keeps the width of the widest ranges finite
                width = F.lit(t.hi * scale - t.lo * scale)
                bucket = F.when(inside, F.least(F.floor((v * scale - F.lit(t.lo * scale)) / width * F.lit(buckets)).cast("int"),
                                                F.lit(buckets - 1)))
                key = F.lit(None).cast("double")
            cells.append(F.struct(F.lit(tid).alias("tid"), bucket.alias("b"), key.alias("k"), v.alias("v")))
        exploded = values.select(stack(cells)).where(F.col("b").isNotNull())
        hist = exploded.groupBy("tid", "b", "k").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                                     F.max("v").alias("hi")).collect()
        by_target: dict[int, list] = {}
        for r in hist:
            by_target.setdefault(r.tid, []).append(r)
        for tid, t in enumerate(targets):
            if t.done:
                continue
            rows = sorted(by_target.get(tid, []), key=lambda r: (r.b, r.k if r.k is not None else 0.0))
            seen = t.below
            for r in rows:
                if seen + r.n > t.rank:
                    if r.k is not None or r.lo == r.hi:
                        t.value = r.lo
                    else:
                        t.lo, t.hi, t.below, t.count = r.lo, r.hi, seen, r.n
                    break
                seen += r.n
            else:
                raise RuntimeError(f"rank {t.rank} of {t.column} not found")
    return {(t.column, t.rank): t.value for t in targets}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    **kwargs) -> dict[str, dict[float, float | None]]:
    """Interpolated quantiles per column (position p x (n - 1)); None for columns without values."""
    values = _values(df, columns)
    agg = values.agg(*[e for i in range(len(columns)) for e in (
        F.count(f"_q{i}").alias(f"n{i}"), F.min(f"_q{i}").alias(f"lo{i}"), F.max(f"_q{i}").alias(f"hi{i}"))]).first()
    stats = {c: (agg[f"n{i}"], agg[f"lo{i}"], agg[f"hi{i}"]) for i, c in enumerate(columns)}
    ranks: dict[str, set[int]] = {}
    for c in columns:
        n = stats[c][0]
        if n:
            for p in probabilities:
                pos = p * (n - 1)
                ranks.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    found = order_statistics(df, [c for c in columns if stats[c][0]], ranks, stats, **kwargs)
    out: dict[str, dict[float, float | None]] = {}
    for c in columns:
        n = stats[c][0]
        out[c] = {}
        for p in probabilities:
            if not n:
                out[c][p] = None
                continue
            pos = p * (n - 1)
            lo, hi = found[(c, math.floor(pos))], found[(c, math.ceil(pos))]
            share = pos - math.floor(pos)
            if lo == hi:
                out[c][p] = lo
            elif math.isinf(hi - lo):  # an infinite neighbour gives its own value
                out[c][p] = lo * (1 - share) + hi * share
            else:
                out[c][p] = lo + (hi - lo) * share
    return out

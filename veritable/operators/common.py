"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col, quote

GROUP_KEY = "_group"


def data_fields(df: DataFrame, by: Sequence[str] = ()) -> list[T.StructField]:
    """The profiled columns: every field except the grouping columns."""
    skip = set(by)
    return [f for f in df.schema.fields if f.name not in skip]


def keys(by: Sequence[str]) -> list[str]:
    """Join keys for per-group results; a constant key stands in for the whole table."""
    return list(by) if by else [GROUP_KEY]


def group_agg(df: DataFrame, by: Sequence[str], *exprs: Column) -> DataFrame:
    """Aggregate per group, or over the whole table (always one row, even when empty)."""
    if by:
        return df.groupBy(*[col(b) for b in by]).agg(*exprs)
    return df.agg(*exprs).withColumn(GROUP_KEY, F.lit(0))


def with_group_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(GROUP_KEY, F.lit(0))


def drop_group_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(GROUP_KEY)


def stack(rows: list[Column]) -> Column:
    """Expand one row into many: ``select(*ids, stack([...]))`` over structs of equal shape."""
    return F.inline(F.array(*rows))


def lit_map(pairs: dict) -> Column:
    """A literal lookup map (for schema-sized dictionaries such as column ordinals)."""
    items: list[Column] = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def pct_round2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100, rounded half up to 2 decimals with exact integer arithmetic."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scaled = F.floor((num * F.lit(20000) + den) / (den * F.lit(2)))
    return F.when(den > 0, (scaled.cast("double") / F.lit(100.0)))


def with_row_of(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The row travels as one scalar subquery (computed once), not as a join, so no cross or
    nested-loop join appears in the plan.
    """
    packed = one_row.select(F.struct(*[F.col(quote(c)) for c in one_row.columns]).alias("_one")).scalar()
    return df.select("*", packed.alias("_one")).select(*[F.col(quote(c)) for c in df.columns], "_one.*")

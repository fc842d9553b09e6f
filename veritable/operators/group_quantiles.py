"""Exact quantiles of every group at once, however large a group is.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Here the distinct values are counted,
sorted over the whole cluster by group and value, and so cut into slices that fit a task; a large group spans many.
The slices' sizes tell which of them hold a wanted rank, and only those are ranked value by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritable.functions.columns import col, nan_as_null
from veritable.session import materialize


def _value(df: DataFrame, column: str) -> Column:
    return nan_as_null(column, df.schema[column].dataType).cast("double")


def _between(low: Column, high: Column, share: Column) -> Column:
    """Linear interpolation; equal neighbours give their own value, and an infinite one gives its own."""
    return (F.when(low == high, low).when(F.abs(high - low) == float("inf"), low * (1 - share) + high * share)
            .otherwise(low + (high - low) * share))


def quantiles_by_group(df: DataFrame, by: Sequence[str], column: str, wanted: dict[str, float]) -> DataFrame:
    """One row per group with values: the columns ``by``, ``value_count`` and a column for each of ``wanted``.

    ``wanted`` names each quantile and gives its probability p; its position is p x (n - 1) among the n sorted values, with linear
    interpolation. NULL and NaN are skipped, repeated rows each count, and a null in ``by`` is a group like any other.
    """
    # Groups are compared as structs, in which nulls are equal.
    counts = (df.select(F.struct(*[col(name).alias(name) for name in by]).alias("group"), _value(df, column).alias("value"))
              .where("value is not null").groupBy("group", "value").agg(F.count(F.lit(1)).alias("n")))
    # Written once, so that a slice keeps its number when a lost task runs again.
    counts = materialize(counts.repartitionByRange("group", "value").withColumn("slice", F.spark_partition_id()), "value_slices")

    before = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy("group", "slice").agg(F.sum("n").alias("size")).select(
        "group", "slice", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.sum("size").over(Window.partitionBy("group")).alias("total"))
    positions = {name: F.lit(float(p)) * (F.col("total") - 1) for name, p in wanted.items()}
    ranks = {name: (F.floor(position), F.ceil(position)) for name, position in positions.items()}

    def holds(rank: Column, size: str) -> Column:
        return (F.col("start") <= rank) & (rank < F.col("start") + F.col(size))

    needed = slices.where(reduce(or_, [holds(rank, "size") for pair in ranks.values() for rank in pair]))
    so_far = Window.partitionBy("group", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = (counts.join(needed, ["group", "slice"])
              .withColumn("start", F.col("start") + F.coalesce(F.sum("n").over(so_far), F.lit(0))))
    ends = [F.max(F.when(holds(rank, "n"), F.col("value"))).alias(f"{name}_{end}")
            for name, pair in ranks.items() for end, rank in zip(("low", "high"), pair, strict=True)]
    found = placed.groupBy("group", "total").agg(*ends)
    return found.select("group.*", F.col("total").alias("value_count"),
                        *[_between(F.col(f"{name}_low"), F.col(f"{name}_high"), position - F.floor(position)).alias(name)
                          for name, position in positions.items()])


def unusual_in_group(df: DataFrame, by: Sequence[str], column: str, k: float = 1.5) -> DataFrame:
    """The rows of ``df`` whose value lies more than ``k`` interquartile ranges outside the quartiles of its own group.

    All columns stay, and the group's ``q1`` and ``q3`` follow. Null, NaN and infinite values neither count nor come back. Repeated
    rows each count and come back. A group whose values are all equal gives no row.
    """
    value = _value(df, column)
    finite = df.where(value.isNotNull() & (F.abs(value) < float("inf")))
    quartiles = quantiles_by_group(finite, by, column, {"q1": 0.25, "q3": 0.75})
    quartiles = quartiles.select(F.struct(*[col(name) for name in by]).alias("_group"), F.struct("q1", "q3").alias("_quartiles"))
    q1, q3 = F.col("_quartiles.q1"), F.col("_quartiles.q3")
    # An inner join, so that the rows of a large group can be split over many tasks.
    rows = finite.withColumn("_group", F.struct(*[col(name).alias(name) for name in by])).join(quartiles, "_group")
    return rows.where((value < q1 - k * (q3 - q1)) | (value > q3 + k * (q3 - q1))).select(*[col(name) for name in df.columns], q1, q3)

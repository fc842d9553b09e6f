"""Tables united from all files with the same column names: merging their records, and finding columns that refer to each other.

Rows come from :func:`veritable.operators.table_sets.united_rows`: ``columns`` names the united table, ``values`` follow its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritable.operators.table_sets import records
from veritable.sources.parsed import TABLE


def merged_records(united: DataFrame) -> DataFrame:
    """The distinct records of each united table, without those that only repeat part of a fuller one, and the number of ``files`` with each.

    A record is part of another that has the same value wherever it has one, and at least one value more. Each record offers its
    parts for those sets of filled columns that occur in its table, so a plain join on equal values finds all partial records.
    """
    filled = F.filter(F.sequence(F.lit(0), F.size("values") - 1), lambda place: F.get("values", place).isNotNull())
    distinct = (records(united).groupBy("columns", "values", *TABLE).agg(F.count("*"))
                .groupBy("columns", "values").agg(F.count("*").alias("files")).withColumn("filled", filled))
    kinds = distinct.select("columns", "filled").distinct()
    smaller = kinds.alias("own").join(kinds.alias("other"), "columns").where(
        (F.size("other.filled") < F.size("own.filled")) & (F.size(F.array_except("other.filled", "own.filled")) == 0))
    smaller = smaller.select("columns", F.col("own.filled").alias("filled"), F.col("other.filled").alias("part"))
    part = F.transform(F.sequence(F.lit(0), F.size("values") - 1), lambda place: F.when(F.array_contains("part", place), F.get("values", place)))
    parts = distinct.join(smaller, ["columns", "filled"]).select("columns", part.alias("values"))
    # Nulls within arrays are equal.
    return distinct.drop("filled").join(parts, ["columns", "values"], "left_anti").select("columns", "values", "files")


def linked_columns(united: DataFrame, percent: int = 80) -> DataFrame:
    """Ordered pairs of columns of different united tables, where the second holds at least ``percent`` of the first one's distinct values.

    A column's values are ranked from the rarest to the most widespread. One that holds the wanted share of n values holds one of the
    rarest n - wanted + 1, so only these look for partners, and widespread values like "yes" rarely do. Pairs found are then counted in full.
    """
    column = F.struct("columns", "column_name")
    values = (records(united).select("columns", F.explode(F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("value"))).alias("cell"))
              .where("cell.value is not null").select("columns", "cell.*").distinct().select(column.alias("column"), "value"))
    spread = values.groupBy("value").agg(F.count("*").alias("spread"))
    sizes = values.groupBy("column").agg(F.count("*").alias("size"))
    wanted = F.ceil(F.col("size") * percent / 100)
    place = F.row_number().over(Window.partitionBy("column").orderBy("spread", "value"))
    rare = values.join(spread, "value").withColumn("place", place).join(sizes, "column").where(F.col("place") <= F.col("size") - wanted + 1)
    other = values.select(F.col("column").alias("other"), "value")
    pairs = rare.where("spread > 1").join(other, "value").where("column.columns != other.columns").select("column", "other").distinct()
    shared = pairs.join(values, "column").join(other, ["other", "value"]).groupBy("column", "other").agg(F.count("*").alias("shared_values"))
    return shared.join(sizes, "column").where(F.col("shared_values") * 100 >= F.col("size") * percent).select(
        "column.columns", "column.column_name", F.col("other.columns").alias("other_columns"), F.col("other.column_name").alias("other_column_name"),
        F.col("size").alias("distinct_values"), "shared_values")

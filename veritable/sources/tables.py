"""Parquet tables with their stored row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_COL = "_file"
ROW_COL = "_row_index"


def read_with_order(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet keeping each row's file and index within the file.

    ``(_file, _row_index)`` orders rows as stored without any shuffle: the index is
    read from the file itself, so it is stable across reruns and executor loss.
    """
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def with_position(df: DataFrame, name: str = "row_position") -> DataFrame:
    """Add a 1-based position in stored order to a frame made by :func:`read_with_order`.

    Per-file row counts (one row per file) are prefix-summed into file offsets and joined
    back; AQE broadcasts the offsets when their measured size allows, otherwise it joins
    by file, which moves each file's rows to one task.
    """
    counts = df.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(FILE_COL, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = df.join(offsets, on=FILE_COL)
    return out.withColumn(name, (F.col("_offset") + F.col(ROW_COL) + 1).cast("long")).drop("_offset")


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(FILE_COL, ROW_COL)

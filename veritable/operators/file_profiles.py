"""Profiles of a growing table that are kept per file, so that new files are added without reading earlier ones.

A stored profile covers the rows of one file loaded in one month. It holds exact counts and two kinds of mergeable sketches: Theta for
distinct values and KLL for medians. Merging the profiles of many files gives the profile of all their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritable.functions.columns import col, missing, nan_as_null, type_class
from veritable.operators.snapshots import publish, published

#: Theta sketches keep 2^13 hashes: exact up to there, then a standard error of 1.1%.
DISTINCT_LOG_SIZE = 13
#: KLL sketches of this size place a median within 0.4% of its rank.
MEDIAN_SIZE = 800
VERSION = ["file", "month", "row_count", "first_load", "last_load"]


def loaded_parts(table: DataFrame, file_column: str, loaded_column: str) -> DataFrame:
    """What has been loaded of each file in each month: its rows and its first and last load time. Reads only two columns."""
    return (table.groupBy(col(file_column).alias("file"), F.trunc(col(loaded_column), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(col(loaded_column)).alias("first_load"), F.max(col(loaded_column)).alias("last_load")))


def profile_new_files(table: DataFrame, history: str, file_column: str, loaded_column: str, columns: Sequence[str]) -> int:
    """Profile the files that ``history`` doesn't know as they now are, publish their profiles, and return how many there are.

    A file that has grown since it was profiled counts as new. A repeated run, also after a stop, adds nothing twice. Rows without a
    file name or load time are an error in the loaded data and are left out.
    """
    stored = published(table.sparkSession, history, "profiles")
    new = loaded_parts(table.where(col(file_column).isNotNull() & col(loaded_column).isNotNull()), file_column, loaded_column)
    if stored is not None:
        new = new.join(stored, VERSION, "left_anti")
    new = new.cache()
    try:
        span = new.agg(F.count(F.lit(1)), F.min("first_load"), F.max("last_load")).first()
        if span[0] or stored is None:
            # Rows lie roughly in load order, so the span of time lets the scan skip what holds earlier files only.
            times = col(loaded_column).between(F.lit(span[1]).cast("timestamp"), F.lit(span[2]).cast("timestamp"))
            rows = table.where(times).select("*", col(file_column).alias("_file"), F.trunc(col(loaded_column), "month").alias("_month"))
            rows = rows.join(new, (F.col("_file") == new["file"]) & (F.col("_month") == new["month"]), "left_semi")
            publish(history, {"profiles": _profiles(rows, loaded_column, columns)})
        return span[0]
    finally:
        new.unpersist()


def _profiles(rows: DataFrame, loaded_column: str, columns: Sequence[str]) -> DataFrame:
    counts = [F.count(F.lit(1)).alias("row_count"), F.min(col(loaded_column)).alias("first_load"), F.max(col(loaded_column)).alias("last_load")]
    cells = []
    for name in columns:
        dtype = rows.schema[name].dataType
        gap, value = missing(name, dtype), nan_as_null(name, dtype)
        number = value.cast("double") if type_class(dtype) == "numeric" else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(name).alias("column_name"), F.count_if(gap).alias("missing_count"),
                              # Hashes, since a Theta sketch skips empty texts; 0.0 makes both zeros one value.
                              F.theta_sketch_agg(F.when(~gap, F.xxhash64(value + F.lit(0.0) if type_class(dtype) == "numeric" else value)),
                                                 DISTINCT_LOG_SIZE).alias("distinct_sketch"),
                              F.kll_sketch_agg_double(number, MEDIAN_SIZE).alias("median_sketch")))
    return (rows.groupBy(F.col("_file").alias("file"), F.col("_month").alias("month")).agg(*counts, F.array(*cells).alias("columns")))


def profile_by_month(table: DataFrame, history: str, file_column: str, loaded_column: str) -> DataFrame:
    """How the table stood at the end of each month in which rows were loaded: one row per month and column, from stored profiles.

    Row and missing counts are exact. ``distinct_values`` is exact to about eight thousand values and estimated beyond. ``median`` is one of the values, at a
    rank within 1% of the middle, and null for columns that are not numeric or have no values. Only profiles of files as they now are in ``table`` count.
    """
    stored = published(table.sparkSession, history, "profiles")
    current = stored.join(loaded_parts(table, file_column, loaded_column), VERSION, "left_semi")
    cells = current.select("month", "row_count", F.inline("columns"))
    by_month = cells.groupBy("month", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("missing_count").alias("missing_count"),
        F.theta_union_agg("distinct_sketch", DISTINCT_LOG_SIZE).alias("distinct_sketch"),
        F.kll_merge_agg_double("median_sketch", MEDIAN_SIZE).alias("median_sketch"))
    # One row per month and column is left, so a column's months fit one task.
    until = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = by_month.select(
        "month", "column_name", F.sum("row_count").over(until).alias("row_count"), F.sum("missing_count").over(until).alias("missing_count"),
        F.theta_union_agg("distinct_sketch", DISTINCT_LOG_SIZE).over(until).alias("distinct_sketch"),
        F.kll_merge_agg_double("median_sketch", MEDIAN_SIZE).over(until).alias("median_sketch"))
    median = F.when(F.kll_sketch_get_n_double("median_sketch") > 0, F.kll_sketch_get_quantile_double("median_sketch", F.lit(0.5)))
    return merged.select("month", "column_name", "row_count", "missing_count", F.theta_sketch_estimate("distinct_sketch").alias("distinct_values"),
                         median.alias("median"))

"""History rows of analysed files: the datasets they hold and the quality checks on them.

Ids derive from the names of source, file and member, so they stay the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.functions.text import base_name
from veritable.operators.records import stable_id
from veritable.operators.table_sets import no_columns
from veritable.sources.parsed import TABLE

DATASET_COLUMNS = ["id", "name", "file_path", "upload_time", "file_size", "row_count", "column_count", "file_type", "status", "is_folder",
                   "parent_dataset_id"]


def dataset_rows(parsed: DataFrame, shapes: DataFrame, files: DataFrame) -> DataFrame:
    """One row per table and per archive of ``parsed`` files, with the columns of a history of datasets and the table's name.

    ``shapes`` has the ``row_count`` and ``column_count`` of each table; an archive has the sums over its members. ``files`` has ``source``,
    ``upload_id``, ``file_path`` and ``modified_at``.
    """
    own = parsed.where("row_number = 0 and error is null").select(*TABLE, "file_type", "file_size", F.col("values").isNull().alias("is_folder"))
    sums = shapes.where("relative_path != ''").groupBy("source", "upload_id").agg(F.sum("row_count").alias("rows"), F.sum("column_count").alias("columns"))
    shaped = own.join(shapes.select(*TABLE, "row_count", "column_count"), TABLE, "left").join(sums, ["source", "upload_id"], "left")
    member = F.col("relative_path") != ""
    return shaped.join(files, ["source", "upload_id"]).select(
        stable_id(*TABLE).alias("id"), F.when(member, F.col("relative_path")).otherwise(base_name(F.col("file_path"))).alias("name"),
        F.when(member, F.concat("file_path", F.lit("/"), "relative_path")).otherwise(F.col("file_path")).alias("file_path"),
        F.col("modified_at").alias("upload_time"), "file_size",
        F.when(F.col("is_folder"), F.coalesce("rows", F.lit(0))).otherwise(F.col("row_count")).cast("long").alias("row_count"),
        F.when(F.col("is_folder"), F.coalesce("columns", F.lit(0))).otherwise(F.col("column_count")).cast("int").alias("column_count"),
        "file_type", F.lit("uploaded").alias("status"), "is_folder",
        F.when(member, stable_id("source", "upload_id", F.lit(""))).alias("parent_dataset_id"), *TABLE)


def check_rows(health: DataFrame, files: DataFrame) -> DataFrame:
    """Quality checks of tables with findings: missing values, duplicate rows and duplicate columns.

    ``health`` also has the ``names`` of each table's columns. A check is stamped with its file's time, so a rerun gives the same rows.
    """
    def check(kind: str, n: str, affected: str, places: Column) -> Column:
        names = F.transform(places, lambda place: F.get("names", place))
        return F.struct(F.lit(kind).alias("check_type"), F.col(n).alias("n"), F.col(affected).alias("affected_rows"), F.to_json(names).alias("affected_columns"))

    kinds = F.array(check("missing_values", "rows_with_missing", "rows_with_missing", F.col("gap_columns")),
                    check("duplicate_rows", "removable_duplicates", "removable_duplicates", no_columns()),
                    check("duplicate_columns", "identical_pairs", "row_count", F.col("pair_columns")))
    found = health.join(files, ["source", "upload_id"]).select(stable_id(*TABLE).alias("dataset_id"), "severity", F.col("modified_at").alias("created_at"), F.inline(kinds))
    return found.where("n > 0").select(
        stable_id("dataset_id", "check_type").alias("id"), "dataset_id", "check_type", "severity", "affected_rows", "affected_columns",
        F.format_string("%s: %d rows affected", "check_type", "affected_rows").alias("description"), "created_at")

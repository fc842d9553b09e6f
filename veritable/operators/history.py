"""Run history: newest datasets, details, trends and folder views over the history tables.

Lookups that the history once made row by row are joins here; "first insight" is an
arg-min aggregate (``min(struct(created_at, id, ...))``), which combines partially on the map
side instead of sorting every dataset's insights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_insight(insights: DataFrame) -> DataFrame:
    """Per dataset, its insight with the smallest (created_at, id)."""
    first = insights.groupBy("dataset_id").agg(F.min(F.struct(
        "created_at", "id", "issue_summary", "business_impact", "suggested_fixes", "confidence_score")).alias("f"))
    return first.select("dataset_id", F.col("f.id").alias("insight_id"), F.col("f.created_at").alias("insight_at"),
                        F.col("f.issue_summary").alias("issue_summary"),
                        F.col("f.business_impact").alias("business_impact"),
                        F.col("f.suggested_fixes").alias("suggested_fixes"),
                        F.col("f.confidence_score").alias("confidence_score"))


def newest(datasets: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest datasets (upload_time, then id, descending) with their rank."""
    top = datasets.orderBy(F.desc("upload_time"), F.desc("id")).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("upload_time"), F.desc("id"))))


def recent_datasets(datasets: DataFrame, insights: DataFrame, limit: int = 10) -> DataFrame:
    """Newest datasets, each with its first insight's summary and confidence."""
    top = newest(datasets, limit)
    # Only the kept datasets' insights are aggregated: the semi-join side is bounded by ``limit``.
    theirs = insights.join(F.broadcast(top.select(F.col("id").alias("dataset_id"))), "dataset_id", "left_semi")
    first = first_insight(theirs)
    out = top.join(first, top["id"] == first["dataset_id"], "left")
    return out.select(F.col("rank").cast("int").alias("rank"), "id", "name", "upload_time", "file_type",
                      "row_count", "column_count", "is_folder", F.col("issue_summary").alias("quality_summary"),
                      "confidence_score").orderBy("rank")


def decode_column_list(text: Column) -> Column:
    """A stored JSON list of column names as an array; empty unless it is a JSON list of strings."""
    items = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    names = F.transform(items, lambda item: F.when(F.schema_of_variant(item) == "STRING", item.cast("string")))
    return F.when(F.forall(names, lambda name: name.isNotNull()), names).otherwise(F.array().cast("array<string>"))


def dataset_details(datasets: DataFrame, insights: DataFrame, checks: DataFrame) -> DataFrame:
    """Each dataset with its first insight and all its checks (ordered by created_at, id)."""
    first = first_insight(insights)
    entry = F.struct("created_at", "id", "check_type", "severity", "affected_rows",
                     decode_column_list(F.col("affected_columns")).alias("affected_columns"), "description")
    per_dataset = checks.groupBy("dataset_id").agg(F.sort_array(F.collect_list(entry)).alias("_checks"))
    tidy = F.transform("_checks", lambda c: F.struct(
        c["check_type"].alias("check_type"), c["severity"].alias("severity"),
        c["affected_rows"].alias("affected_rows"), c["affected_columns"].alias("affected_columns"),
        c["description"].alias("description"), c["created_at"].alias("created_at")))
    d = datasets.alias("d")
    out = d.join(first.alias("f"), F.col("d.id") == F.col("f.dataset_id"), "left") \
        .join(per_dataset.alias("c"), F.col("d.id") == F.col("c.dataset_id"), "left")
    checks_type = out.select(tidy.alias("t")).schema["t"].dataType.simpleString()
    empty = F.array().cast(checks_type)
    return out.select("d.id", "d.name", "d.upload_time", "d.file_type", "d.row_count", "d.column_count",
                      "d.file_size", "d.is_folder", "d.parent_dataset_id",
                      F.col("f.issue_summary").alias("summary"), "f.business_impact", "f.suggested_fixes",
                      "f.confidence_score", F.coalesce(tidy, empty).alias("checks"))


def confidence_trend(insights: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Mean confidence and insight count per UTC day, from ``as_of - days`` on (later rows too)."""
    start = as_of - dt.timedelta(days=days)
    recent = insights.where(F.col("created_at") >= F.lit(start))
    return recent.groupBy(F.to_date("created_at").alias("day")).agg(
        F.avg("confidence_score").alias("avg_confidence"), F.count(F.lit(1)).cast("long").alias("insights"))


def severity_distribution(checks: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Checks per exact severity text (NULL its own row) from ``as_of - days`` on."""
    start = as_of - dt.timedelta(days=days)
    recent = checks.where(F.col("created_at") >= F.lit(start))
    return recent.groupBy("severity").agg(F.count(F.lit(1)).cast("long").alias("checks"))


def folder_children(datasets: DataFrame, insights: DataFrame) -> DataFrame:
    """Every direct child of a folder with its first insight and the folder's file count.

    The file count is a window over each folder's children (a folder holds one archive's
    members, so its partition stays small); the first insight is one aggregate over insights.
    """
    folders = datasets.where(F.col("is_folder")).select(F.col("id").alias("folder_id"),
                                                        F.col("name").alias("folder_name"))
    children = datasets.where(F.col("parent_dataset_id").isNotNull()).join(
        folders, F.col("parent_dataset_id") == F.col("folder_id"))
    first = first_insight(insights)
    out = children.join(first, children["id"] == first["dataset_id"], "left")
    file_count = F.count(F.lit(1)).over(Window.partitionBy("folder_id")).cast("long")
    return out.select("folder_id", "folder_name", F.col("id").alias("child_id"), F.col("name").alias("child_name"),
                      "row_count", "column_count", "file_type", F.col("issue_summary").alias("quality_summary"),
                      "confidence_score", file_count.alias("file_count"))


def recent_folders(datasets: DataFrame, limit: int = 50) -> DataFrame:
    """Folders among the ``limit`` newest datasets (the limit applies before the filter)."""
    top = datasets.orderBy(F.desc("upload_time"), F.desc("id")).limit(limit)
    return top.where(F.col("is_folder")).select("id", "name", "upload_time")


def folder_confidence_spread(children: DataFrame) -> DataFrame:
    """Per folder: files with a confidence, min, interpolated quartiles and max."""
    scored = children.where(F.col("confidence_score").isNotNull())
    q = F.percentile(F.col("confidence_score"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = scored.groupBy("folder_id").agg(F.count(F.lit(1)).cast("long").alias("files"),
                                          F.min("confidence_score").alias("min"), q.alias("q"),
                                          F.max("confidence_score").alias("max"))
    return agg.select("folder_id", "files", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"), "max")


def history_by_month(datasets: DataFrame, insights: DataFrame, checks: DataFrame) -> DataFrame:
    """Per month of upload: datasets, folders, failures, mean first-insight confidence and checks."""
    month = F.trunc(F.col("upload_time"), "month").cast("date")
    d = datasets.select("id", month.alias("month"), "is_folder", "status")
    first = first_insight(insights).select("dataset_id", "confidence_score")
    per_dataset = d.join(first, d["id"] == first["dataset_id"], "left")
    base = per_dataset.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("datasets"), F.count_if("is_folder").cast("long").alias("folders"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.avg("confidence_score").alias("avg_confidence"))
    from veritable.functions.text import normalize

    c = checks.join(d.select(F.col("id").alias("dataset_id"), "month"), "dataset_id")
    per_month_checks = c.groupBy("month").agg(
        F.count_if(normalize(F.col("severity")) == "high").cast("long").alias("high_checks"),
        F.count(F.lit(1)).cast("long").alias("checks"))
    out = base.join(per_month_checks, "month", "left")
    return out.select("month", "datasets", "folders", "failed", "avg_confidence",
                      F.coalesce("high_checks", F.lit(0)).cast("long").alias("high_checks"),
                      F.coalesce("checks", F.lit(0)).cast("long").alias("checks"))

"""History-writing jobs: quality checks from ledger profiles, insights from model answers,
and the per-file digest handed to the commentary model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.operators import insights as ins
from veritable.operators import profile as prof
from veritable.operators.records import append_new, stable_id
from veritable.operators.scoring import health_metrics
from veritable.plans.profiling import UPLOADED_COLUMNS
from veritable.session import job_dir, read_table, table_path
from veritable.sources.tables import FILE_COL, ROW_COL, read_with_order

CHECKS_AS_OF = dt.datetime(2026, 1, 1)
"""The recording time stamped on derived quality checks."""


def check_rows(ledger: DataFrame, by: str, as_of: dt.datetime) -> DataFrame:
    """Quality-check rows per group: missing values, duplicate rows and duplicate columns."""
    health = health_metrics(ledger, [by])
    gaps = prof.missing_counts(ledger, [by]).where(F.col("missing_count") > 0).groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_g"))
    h = health.join(gaps, by, "left").select(
        by, "severity", "row_count", "rows_with_missing", "removable_duplicates", "identical_pairs", "pair_columns",
        F.coalesce(F.col("_g.column_name"), F.array().cast("array<string>")).alias("gap_columns"))
    no_columns = F.array().cast("array<string>")
    kinds = F.array(
        F.struct(F.lit("missing_values").alias("check_type"), F.col("rows_with_missing").alias("affected_rows"),
                 F.col("gap_columns").alias("affected_columns"), F.col("rows_with_missing").alias("_n")),
        F.struct(F.lit("duplicate_rows").alias("check_type"), F.col("removable_duplicates").alias("affected_rows"),
                 no_columns.alias("affected_columns"), F.col("removable_duplicates").alias("_n")),
        F.struct(F.lit("duplicate_columns").alias("check_type"), F.col("row_count").alias("affected_rows"),
                 F.col("pair_columns").alias("affected_columns"), F.col("identical_pairs").alias("_n")))
    rows = h.select(by, "severity", F.inline(kinds)).where(F.col("_n") > 0)
    description = F.format_string("%s: %d rows affected in %s", F.col("check_type"), F.col("affected_rows"),
                                  F.col(by))
    return rows.select(by, "check_type", "severity", F.col("affected_rows").cast("long").alias("affected_rows"),
                       "affected_columns", description.alias("description"),
                       F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def record_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive quality checks per ledger export file and append them to the history (once each)."""
    ledger = read_table(spark, tables_dir, "transactions").select("source_file", *UPLOADED_COLUMNS)
    checks = check_rows(ledger, "source_file", CHECKS_AS_OF)
    history = job_dir(spark, "history", tables_dir) + "/quality_checks_by_file"
    stored = checks.withColumn("id", stable_id(F.col("source_file"), F.col("check_type"))) \
        .withColumn("created_date", F.to_date("created_at"))
    append_new(stored, history, ["id"], partition_by=["created_date"])
    return checks


def record_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse stored analysis answers and append one insight row per response (once each)."""
    rows = ins.insight_rows(read_table(spark, tables_dir, "model_responses"))
    append_new(rows.withColumn("created_date", F.to_date("created_at")),
               job_dir(spark, "history", tables_dir) + "/ai_insights", ["response_id"], partition_by=["created_date"])
    return rows


def dataset_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One compact JSON digest per ledger export file for the commentary model."""
    from veritable.operators.digest import table_digests

    ordered = read_with_order(spark, table_path(tables_dir, "transactions"))
    return table_digests(ordered, "source_file", [FILE_COL, ROW_COL], UPLOADED_COLUMNS)

"""Model-backed jobs: domain detection, quality assessment and insight enrichment.

Each takes ``complete(prompt) -> str``, the caller's client for a hosted language model;
the jobs build digests from the tables, ask the model per dataset on the executors, parse
the answers and (for enrichment) record the insights in the history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.operators import enrichment as en
from veritable.operators.digest import cell_digests, table_digests
from veritable.operators.records import append_new, stable_id
from veritable.session import job_dir, table_path
from veritable.sources import uploads as up
from veritable.sources.tables import FILE_COL, ROW_COL, read_with_order

DIGEST_TABLES = ["transactions", "invoices", "employees", "leads"]


def digests_of_tables(spark: SparkSession, tables_dir: str, names=DIGEST_TABLES) -> DataFrame:
    """One digest per table (the whole table is the dataset)."""
    parts = []
    for name in names:
        df = read_with_order(spark, table_path(tables_dir, name))
        columns = [c for c in df.columns if c not in (FILE_COL, ROW_COL)]
        tagged = df.withColumn("table_name", F.lit(name))
        parts.append(table_digests(tagged, "table_name", [FILE_COL, ROW_COL], columns))
    return reduce(DataFrame.unionByName, parts)


def domain_detection(spark: SparkSession, tables_dir: str, complete: Callable[[str], str]) -> DataFrame:
    answers = en.enrich_digests(digests_of_tables(spark, tables_dir), complete, key="table_name")
    return en.domain_answers(answers).withColumnRenamed("key", "table_name")


def quality_assessment(spark: SparkSession, tables_dir: str, complete: Callable[[str], str]) -> DataFrame:
    answers = en.enrich_digests(digests_of_tables(spark, tables_dir), complete, key="table_name")
    return en.assessment_insights(answers).withColumnRenamed("key", "table_name")


def insight_enrichment(spark: SparkSession, tables_dir: str, complete: Callable[[str], str]) -> DataFrame:
    """Digest every analysed upload, ask the model, parse, and append one insight per upload."""
    uploads = spark.read.parquet(table_path(tables_dir, "uploads"))
    cells = up.table_cells(up.accepted(uploads), ["csv", "json"])
    digests = cell_digests(cells, ["upload_id"])
    # The answers are materialised once, so every model call happens exactly once per run.
    out = job_dir(spark, "insight_enrichment", tables_dir)
    en.enrich_digests(digests, complete, key="upload_id").write.mode("overwrite").parquet(out + "/answers")
    answers = spark.read.parquet(out + "/answers")
    domains = en.domain_answers(answers).select("key", "domain")
    insights = en.assessment_insights(answers).join(domains, "key").select(
        F.col("key").cast("long").alias("upload_id"), "domain", "issue_summary", "business_impact",
        "suggested_fixes", "confidence_score")
    recorded = insights.withColumn("id", stable_id(F.col("upload_id"))) \
        .withColumn("dataset_id", F.col("upload_id") * F.lit(1 << 20))
    append_new(recorded, job_dir(spark, "history", tables_dir) + "/ai_insights_from_uploads", ["id"])
    return insights

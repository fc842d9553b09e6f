"""Streaming jobs: each drains its input stream, then returns the current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.session import job_dir, table_path
from veritable.streaming import aggregates as agg
from veritable.streaming.registrations import run_registration


def _aggregate(spark: SparkSession, tables_dir: str, table: str, job: str, aggregate) -> DataFrame:
    out = job_dir(spark, job, table_path(tables_dir, table))
    stream = agg.table_stream(spark, table_path(tables_dir, table))
    result = agg.run_complete_aggregate(stream, aggregate, out, job)
    return spark.read.parquet(result)


def confidence_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aggregate(spark, tables_dir, "ai_insights", "confidence_trend_stream", agg.daily_confidence) \
        .select("day", "insights", "confidence_sum", "avg_confidence")


def severity_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aggregate(spark, tables_dir, "quality_checks", "severity_counts_stream", agg.daily_severity_counts) \
        .select("day", "severity", "checks", "affected_rows")


def ledger_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aggregate(spark, tables_dir, "transactions", "ledger_status_stream", agg.daily_status_totals) \
        .select("day", "payment_status", "records", "amount")


def register_uploads_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "register_uploads_stream", table_path(tables_dir, "uploads"))
    registrations, _ = run_registration(agg.table_stream(spark, table_path(tables_dir, "uploads")), out)
    return spark.read.parquet(registrations).drop("batch")


# ---- reference SQL (DuckDB dialect): the results once the whole table has streamed through

DAILY_CONFIDENCE_ALL_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS insights, sum(confidence_score) AS confidence_sum,
       avg(confidence_score) AS avg_confidence
FROM ai_insights GROUP BY 1
"""

DAILY_SEVERITY_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day, severity, CAST(count(*) AS BIGINT) AS checks,
       CAST(coalesce(sum(affected_rows), 0) AS BIGINT) AS affected_rows
FROM quality_checks GROUP BY 1, 2
"""


def _daily_status_sql() -> str:
    from veritable.plans.payments import _STATUS_CASE

    return f"""
SELECT CAST(loaded_at AS DATE) AS day, {_STATUS_CASE.format(c="status")} AS payment_status,
       CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(CASE WHEN NOT isnan(amount) THEN round(CAST(amount AS DECIMAL(38,12)), 2) END), 0)
            AS DECIMAL(18,2)) AS amount
FROM transactions GROUP BY 1, 2
"""


DAILY_STATUS_TOTALS_SQL = _daily_status_sql()


def _registrations_sql() -> str:
    from veritable.plans.uploads import UPLOAD_VERDICTS_SQL, _EXTENSION

    return f"""
WITH v AS ({UPLOAD_VERDICTS_SQL})
SELECT u.upload_id, u.file_path, {_EXTENSION} AS file_type, u.size_bytes AS file_size, u.modified_at AS upload_time,
       {_EXTENSION} = 'zip' AS is_folder
FROM uploads u JOIN v ON v.upload_id = u.upload_id WHERE v.is_valid
"""


ACCEPTED_UPLOADS_SQL = _registrations_sql()

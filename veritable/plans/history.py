"""History jobs over the datasets, ai_insights and quality_checks tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from veritable.operators import history as hist
from veritable.session import read_table

AS_OF = dt.datetime(2025, 12, 1)
"""The fixed reporting time of the trend jobs (UTC)."""
TREND_DAYS = 30


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def recent_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.recent_datasets(*_tables(spark, tables_dir, "datasets", "ai_insights"), limit=10)


def dataset_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.dataset_details(*_tables(spark, tables_dir, "datasets", "ai_insights", "quality_checks"))


def confidence_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.confidence_trend(read_table(spark, tables_dir, "ai_insights"), AS_OF, TREND_DAYS)


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.severity_distribution(read_table(spark, tables_dir, "quality_checks"), AS_OF, TREND_DAYS)


def folder_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.folder_children(*_tables(spark, tables_dir, "datasets", "ai_insights"))


def recent_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.recent_folders(read_table(spark, tables_dir, "datasets"), limit=50)


def folder_confidence_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.folder_confidence_spread(folder_analysis(spark, tables_dir))


def history_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.history_by_month(*_tables(spark, tables_dir, "datasets", "ai_insights", "quality_checks"))


# ---- reference SQL (DuckDB dialect)

_FIRST_INSIGHT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY created_at, id) AS r
                    FROM ai_insights) WHERE r = 1)"""

NEWEST_DATASETS_WITH_FIRST_INSIGHT_SQL = f"""
WITH top AS (SELECT * FROM datasets ORDER BY upload_time DESC, id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.upload_time DESC, t.id DESC) AS INTEGER) AS rank, t.id, t.name,
       t.upload_time, t.file_type, t.row_count, t.column_count, t.is_folder,
       f.issue_summary AS quality_summary, f.confidence_score
FROM top t LEFT JOIN {_FIRST_INSIGHT} f ON f.dataset_id = t.id
"""

DAILY_CONFIDENCE_SINCE_SQL = """
SELECT CAST(created_at AS DATE) AS day, avg(confidence_score) AS avg_confidence, CAST(count(*) AS BIGINT) AS insights
FROM ai_insights WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY
GROUP BY 1
"""

SEVERITY_COUNTS_SINCE_SQL = """
SELECT severity, CAST(count(*) AS BIGINT) AS checks
FROM quality_checks WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY
GROUP BY 1
"""

FOLDERS_AMONG_NEWEST_SQL = """
SELECT id, name, upload_time FROM (SELECT * FROM datasets ORDER BY upload_time DESC, id DESC LIMIT 50)
WHERE is_folder
"""

FOLDER_CHILDREN_SQL = f"""
WITH folders AS (SELECT id AS folder_id, name AS folder_name FROM datasets WHERE is_folder),
children AS (SELECT d.*, f.folder_id, f.folder_name FROM datasets d JOIN folders f ON d.parent_dataset_id = f.folder_id)
SELECT c.folder_id, c.folder_name, c.id AS child_id, c.name AS child_name, c.row_count, c.column_count, c.file_type,
       i.issue_summary AS quality_summary, i.confidence_score,
       CAST(count(*) OVER (PARTITION BY c.folder_id) AS BIGINT) AS file_count
FROM children c LEFT JOIN {_FIRST_INSIGHT} i ON i.dataset_id = c.id
"""

FOLDER_CONFIDENCE_QUARTILES_SQL = "WITH fa AS (" + FOLDER_CHILDREN_SQL + """)
SELECT folder_id, CAST(count(*) AS BIGINT) AS files, min(confidence_score) AS min,
       quantile_cont(confidence_score, 0.25) AS q1, quantile_cont(confidence_score, 0.5) AS median,
       quantile_cont(confidence_score, 0.75) AS q3, max(confidence_score) AS max
FROM fa WHERE confidence_score IS NOT NULL GROUP BY folder_id
"""

MONTHLY_HISTORY_SQL = f"""
WITH d AS (SELECT id, CAST(date_trunc('month', upload_time) AS DATE) AS month, is_folder, status FROM datasets),
base AS (SELECT d.month, CAST(count(*) AS BIGINT) AS datasets, CAST(count_if(d.is_folder) AS BIGINT) AS folders,
                CAST(count_if(d.status = 'failed') AS BIGINT) AS failed, avg(f.confidence_score) AS avg_confidence
         FROM d LEFT JOIN {_FIRST_INSIGHT} f ON f.dataset_id = d.id GROUP BY d.month),
c AS (SELECT d.month, CAST(count_if(lower(trim(q.severity)) = 'high') AS BIGINT) AS high_checks,
             CAST(count(*) AS BIGINT) AS checks
      FROM quality_checks q JOIN d ON q.dataset_id = d.id GROUP BY d.month)
SELECT base.month, datasets, folders, failed, avg_confidence,
       CAST(coalesce(high_checks, 0) AS BIGINT) AS high_checks, CAST(coalesce(checks, 0) AS BIGINT) AS checks
FROM base LEFT JOIN c ON c.month = base.month
"""

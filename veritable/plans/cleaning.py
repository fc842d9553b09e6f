"""Cleaning jobs: default and full cleaning of the HR export, text normalisation of leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.operators import cleaning as cl
from veritable.session import job_dir, read_table
from veritable.sources.writers import write_csv


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_duplicate_rows(read_table(spark, tables_dir, "employees"))


def drop_duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_duplicate_columns(read_table(spark, tables_dir, "transactions"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.normalize_text(read_table(spark, tables_dir, "leads"))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the keep/drop decision per column and write the table without the dropped ones."""
    datasets = read_table(spark, tables_dir, "datasets")
    report = cl.sparse_column_report(datasets, threshold=50.0)
    dropped = [r.column_name for r in report.where("dropped").collect()]
    datasets.drop(*dropped).write.mode("overwrite").parquet(job_dir(spark, "drop_sparse_columns", tables_dir))
    return report


def fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fill_median(read_table(spark, tables_dir, "employees"))


def fill_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fill_mode(read_table(spark, tables_dir, "employees"))


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six steps; the per-step audit is written beside the job's output."""
    result = cl.clean(read_table(spark, tables_dir, "employees"), steps=cl.CLEANING_STEPS,
                      materialize_after_dedup=True)
    result.audit().write.mode("overwrite").parquet(job_dir(spark, "clean_table", tables_dir) + "/audit")
    return result.table


def clean_and_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default cleaning (repeated rows, then identical columns), exported as CSV with an audit."""
    result = cl.clean(read_table(spark, tables_dir, "employees"), steps=cl.DEFAULT_STEPS,
                      materialize_after_dedup=True)
    out = job_dir(spark, "clean_and_export", tables_dir)
    write_csv(result.table, f"{out}/csv")
    result.audit().write.mode("overwrite").parquet(f"{out}/audit")
    return result.table


def cleaning_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    employees = read_table(spark, tables_dir, "employees")
    cleaned = cl.clean(employees, steps=cl.DEFAULT_STEPS).table
    return cl.cleaning_impact(employees, cleaned)


def clean_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, rounds = cl.clean_until_stable(read_table(spark, tables_dir, "leads"))
    return table.withColumn("rounds", F.lit(rounds).cast("int"))


# ---- reference SQL (DuckDB dialect)

EMPLOYEE_CLEANING_IMPACT_SQL = """
WITH d AS (SELECT DISTINCT employee_id, first_name, last_name, department, job_title,
                  CASE WHEN isnan(salary) THEN NULL ELSE salary END, CASE WHEN isnan(national_id) THEN NULL
                  ELSE national_id END, tax_id, gender, licence_number, email FROM employees)
SELECT CAST((SELECT count(*) FROM employees) AS BIGINT) AS rows_before, 11 AS columns_before,
       CAST((SELECT count(*) FROM d) AS BIGINT) AS rows_after, 11 AS columns_after,
       CAST((SELECT count(*) FROM employees) - (SELECT count(*) FROM d) AS BIGINT) AS rows_removed,
       0 AS columns_removed,
       CAST(((SELECT count(*) FROM employees) - (SELECT count(*) FROM d)) * 11 AS BIGINT) AS cells_removed
"""

DISTINCT_EMPLOYEE_ROWS_SQL = """
SELECT DISTINCT employee_id, first_name, last_name, department, job_title,
       CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
       CASE WHEN isnan(national_id) THEN NULL ELSE national_id END AS national_id,
       tax_id, gender, licence_number, email
FROM employees
"""

# Outer white space as the library strips it: Unicode White_Space plus the information separators.
_WS = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
       r"\x{205F}\x{3000}]")


def normalized_sql(c: str) -> str:
    """DuckDB expression: ``c`` stripped of outer white space and lower-cased."""
    return f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"


_LEADS = ["company_name", "first_name", "last_name", "lead_from", "lead_date", "email", "phone", "country"]
_EMPLOYEE_TEXT = ["employee_id", "first_name", "last_name", "department", "job_title", "tax_id", "gender",
                  "licence_number", "email"]

NORMALIZED_LEADS_SQL = "SELECT " + ", ".join(f"{normalized_sql(c)} AS {c}" for c in _LEADS) + " FROM leads"

EMPLOYEES_MEDIAN_FILLED_SQL = "WITH m AS (SELECT " + ", ".join(
    f"quantile_cont(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.5) AS m_{c}" for c in ["salary", "national_id"]) + \
    " FROM employees)\nSELECT employee_id, first_name, last_name, department, job_title, " + \
    "coalesce(CASE WHEN isnan(salary) THEN NULL ELSE salary END, m_salary) AS salary, " + \
    "coalesce(CASE WHEN isnan(national_id) THEN NULL ELSE national_id END, m_national_id) AS national_id, " + \
    "tax_id, gender, licence_number, email FROM employees, m"

EMPLOYEES_MODE_FILLED_SQL = "WITH " + ", ".join(
    f"m_{c} AS (SELECT {c} AS v FROM employees WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} "
    f"LIMIT 1)" for c in _EMPLOYEE_TEXT) + "\nSELECT " + ", ".join(
    (f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" if c in _EMPLOYEE_TEXT else c)
    for c in ["employee_id", "first_name", "last_name", "department", "job_title", "salary", "national_id",
              "tax_id", "gender", "licence_number", "email"]) + " FROM employees"

_DATASET_COLUMNS = ["id", "name", "file_path", "upload_time", "file_size", "row_count", "column_count", "file_type",
                    "status", "is_folder", "parent_dataset_id"]

DATASET_SPARSE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS ordinal, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) * 100.0 / count(*) END AS missing_percentage, "
    f"coalesce((count(*) - count({c})) * 100.0 / nullif(count(*), 0) > 50, false) AS dropped FROM datasets"
    for i, c in enumerate(_DATASET_COLUMNS))

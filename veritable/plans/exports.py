"""Export jobs: CSV that round-trips, and one XLSX workbook per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.session import read_table, run_dir
from veritable.sources.excel import export_excel_by_group as write_workbooks
from veritable.sources.writers import read_csv_back, write_csv


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leads as UTF-8 CSV into a fresh output folder and read the files back."""
    leads = read_table(spark, tables_dir, "leads")
    out = run_dir(spark, "export_csv")
    write_csv(leads, out)
    return read_csv_back(spark, out, leads.columns)


def export_excel_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One workbook per department of the HR export; returns the manifest of written workbooks."""
    employees = read_table(spark, tables_dir, "employees")
    out = run_dir(spark, "export_excel_by_group")
    return write_workbooks(employees, "department", out + "/workbooks")


# ---- reference SQL (DuckDB dialect): the round trip returns the table itself

LEADS_ROUND_TRIP_SQL = "SELECT company_name, first_name, last_name, lead_from, lead_date, email, phone, country FROM leads"

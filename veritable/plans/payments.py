"""Payment jobs over the invoices sheet and the transactions ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.operators import payments as pay
from veritable.session import job_dir, read_table, table_path
from veritable.sources.tables import FILE_COL, ROW_COL, read_with_order

INVOICE_ROLES = {"client": "client_name", "email": "client_email", "invoice": "invoice_ref",
                 "amount": "amount", "status": "payment_status", "date": "due_date"}
"""Roles of the invoices sheet, as detected by name (``detect_payment_roles`` picks these)."""

ROLE_TABLES = ["invoices", "transactions", "employees", "leads"]


def _invoice_ledger(spark: SparkSession, tables_dir: str, carry: list[str] = ()) -> DataFrame:
    invoices = read_with_order(spark, table_path(tables_dir, "invoices")) if carry else \
        read_table(spark, tables_dir, "invoices")
    return pay.payment_ledger(invoices, INVOICE_ROLES, carry=list(carry))


def detect_payment_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {t: read_table(spark, tables_dir, t) for t in ROLE_TABLES}
    return pay.detect_payment_roles(pay.column_catalog(spark, tables)).drop("role_order")


def classify_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.status_counts(read_table(spark, tables_dir, "invoices"), "payment_status")


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _invoice_ledger(spark, tables_dir)


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.payment_summary(_invoice_ledger(spark, tables_dir))


def collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.collection_health(_invoice_ledger(spark, tables_dir))


def payments_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _invoice_ledger(spark, tables_dir, carry=[FILE_COL, ROW_COL])
    ledger = ledger.withColumn("_pos", F.struct(FILE_COL, ROW_COL))
    return pay.payments_by_client(ledger, position="_pos")


def payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect roles, build the ledger, write it and the per-client table, and summarise.

    Writes ``ledger`` (CSV), ``by_client`` and ``collection_health`` (Parquet) to the job's
    folder under ``spark.checkpoint.dir``; returns the per-status summary.
    """
    invoices = read_with_order(spark, table_path(tables_dir, "invoices"))
    catalog = pay.column_catalog(spark, {"invoices": read_table(spark, tables_dir, "invoices")})
    roles = pay.roles_of(pay.detect_payment_roles(catalog), "invoices")
    # Name matching picks payment_status for status and invoice_ref for the invoice; the amount
    # and client roles are found by the same rule.
    ledger = pay.payment_ledger(invoices, roles, carry=[FILE_COL, ROW_COL])
    out = job_dir(spark, "payment_report", tables_dir)
    from veritable.sources.writers import write_csv

    write_csv(ledger.drop(FILE_COL, ROW_COL), f"{out}/ledger")
    positioned = ledger.withColumn("_pos", F.struct(FILE_COL, ROW_COL))
    pay.payments_by_client(positioned, "_pos").write.mode("overwrite").parquet(f"{out}/by_client")
    pay.collection_health(ledger).write.mode("overwrite").parquet(f"{out}/collection_health")
    return pay.payment_summary(ledger)


def transaction_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role detection, status classes and the payment summary over the transactions ledger."""
    transactions = read_table(spark, tables_dir, "transactions")
    catalog = pay.column_catalog(spark, {"transactions": transactions})
    roles = pay.roles_of(pay.detect_payment_roles(catalog), "transactions")
    ledger = pay.payment_ledger(transactions, {"status": roles.get("status"), "amount": roles.get("amount")})
    return pay.payment_summary(ledger)


# ---- reference SQL (DuckDB dialect)

_STATUS_CASE = """CASE
  WHEN lower(trim(regexp_replace({c}, '^[\\s]+|[\\s]+$', '', 'g'))) IN ('yes','paid','1','true','done','complete','completed') THEN 'Paid'
  WHEN lower(trim(regexp_replace({c}, '^[\\s]+|[\\s]+$', '', 'g'))) IN ('partial','partially paid','incomplete') THEN 'Partially Paid'
  WHEN lower(trim(regexp_replace({c}, '^[\\s]+|[\\s]+$', '', 'g'))) IN ('no','unpaid','0','false','pending','due') THEN 'Not Paid'
  ELSE 'Unknown' END"""

INVOICE_STATUS_CLASSES_SQL = f"""
SELECT payment_status AS raw_status, CAST(count(*) AS BIGINT) AS rows,
       {_STATUS_CASE.format(c="payment_status")} AS payment_status
FROM invoices GROUP BY 1
"""

_INVOICE_AMOUNT = """CASE WHEN regexp_matches(regexp_replace(amount, '^[\\s]+|[\\s]+$', '', 'g'),
  '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
  THEN round(CAST(regexp_replace(amount, '^[\\s]+|[\\s]+$', '', 'g') AS DECIMAL(38,10)), 2) END"""

TRANSACTION_STATUS_TOTALS_SQL = f"""
WITH l AS (SELECT {_STATUS_CASE.format(c="status")} AS s,
                  CASE WHEN NOT isnan(amount) THEN round(CAST(amount AS DECIMAL(38,12)), 2) END AS a
           FROM transactions),
t AS (SELECT count(*) AS n, coalesce(sum(a), 0) AS total FROM l)
SELECT k.s AS payment_status, CAST(count(l.s) AS BIGINT) AS record_count,
       CASE WHEN (SELECT n FROM t) > 0 THEN count(l.s) * 100.0 / (SELECT n FROM t) ELSE 0.0 END AS record_share,
       CAST(coalesce(sum(l.a), 0) AS DECIMAL(18,2)) AS amount, CAST((SELECT n FROM t) AS BIGINT) AS total_count,
       CAST((SELECT total FROM t) AS DECIMAL(18,2)) AS total_amount
FROM (VALUES ('Paid'), ('Partially Paid'), ('Not Paid')) k(s) LEFT JOIN l ON l.s = k.s
GROUP BY k.s
"""

INVOICE_STATUS_TOTALS_SQL = f"""
WITH l AS (SELECT {_STATUS_CASE.format(c="payment_status")} AS s, {_INVOICE_AMOUNT} AS a FROM invoices),
t AS (SELECT count(*) AS n, coalesce(sum(a), 0) AS total FROM l)
SELECT k.s AS payment_status, CAST(count(l.s) AS BIGINT) AS record_count,
       CASE WHEN (SELECT n FROM t) > 0 THEN count(l.s) * 100.0 / (SELECT n FROM t) ELSE 0.0 END AS record_share,
       CAST(coalesce(sum(l.a), 0) AS DECIMAL(18,2)) AS amount, CAST((SELECT n FROM t) AS BIGINT) AS total_count,
       CAST((SELECT total FROM t) AS DECIMAL(18,2)) AS total_amount
FROM (VALUES ('Paid'), ('Partially Paid'), ('Not Paid')) k(s) LEFT JOIN l ON l.s = k.s
GROUP BY k.s
"""

INVOICE_COLLECTION_HEALTH_SQL = f"""
WITH l AS (SELECT {_STATUS_CASE.format(c="payment_status")} AS s, {_INVOICE_AMOUNT} AS a FROM invoices),
t AS (SELECT CAST(coalesce(sum(a), 0) AS DECIMAL(18,2)) AS total,
             CAST(coalesce(sum(CASE WHEN s = 'Paid' THEN a END), 0) AS DECIMAL(18,2)) AS paid,
             CAST(coalesce(sum(CASE WHEN s IN ('Not Paid', 'Partially Paid') THEN a END), 0) AS DECIMAL(18,2)) AS risk
      FROM l)
SELECT total AS total_amount, paid AS paid_amount,
       CASE WHEN total > 0 THEN CAST(paid AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0 END AS collection_rate,
       risk AS at_risk_amount
FROM t
"""

_DUE_DATE = """CAST(coalesce(
  try_strptime(regexp_replace(due_date, '^[\\s]+|[\\s]+$', '', 'g'), '%Y-%m-%d'),
  try_strptime(regexp_replace(due_date, '^[\\s]+|[\\s]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
  try_strptime(regexp_replace(due_date, '^[\\s]+|[\\s]+$', '', 'g'), '%Y/%m/%d'),
  try_strptime(regexp_replace(due_date, '^[\\s]+|[\\s]+$', '', 'g'), '%m/%d/%Y'),
  try_strptime(regexp_replace(due_date, '^[\\s]+|[\\s]+$', '', 'g'), '%d %b %Y')) AS DATE)"""

INVOICE_LEDGER_SQL = f"""
SELECT client_name AS client, client_email AS email, invoice_ref AS invoice,
       CAST({_INVOICE_AMOUNT} AS DECIMAL(18,2)) AS amount, {_STATUS_CASE.format(c="payment_status")} AS payment_status,
       {_DUE_DATE} AS due_date
FROM invoices
"""

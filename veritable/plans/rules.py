"""Jobs for the further quality checks and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.functions.columns import nan_as_null, type_class
from veritable.operators import quantiles, rules
from veritable.plans.profiling import UPLOADED_COLUMNS
from veritable.session import read_table, table_path
from veritable.sources.tables import FILE_COL, ROW_COL, drop_order, read_with_order


def outlier_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.outlier_values(read_table(spark, tables_dir, "transactions"))


def consistency_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.consistency_issues(read_table(spark, tables_dir, "transactions"))


def type_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.type_validation(read_table(spark, tables_dir, "invoices"))


def value_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.value_patterns(read_table(spark, tables_dir, "leads"))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.cross_file_duplicates(read_table(spark, tables_dir, "transactions"), "source_file", UPLOADED_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_with_order(spark, table_path(tables_dir, "transactions"))
    top = rules.preview(ledger, [F.col("loaded_at"), F.col("transaction_id"), F.col(FILE_COL), F.col(ROW_COL)], n=10)
    return drop_order(top.select("rank", *[c for c in top.columns if c != "rank"]))


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.approx_numeric_quantiles(read_table(spark, tables_dir, "employees"))


def approx_repeated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.approx_repeated_values(read_table(spark, tables_dir, "transactions"), support=0.01)


def exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and median of every numeric column of the ledger and the HR export.

    NULL and NaN are skipped, infinite values count. Columns without values have null quantiles. Only
    the answers, one row per column, are held by the driver.
    """
    rows = []
    for name in ("transactions", "employees"):
        table = read_table(spark, tables_dir, name)
        numeric = [f for f in table.schema.fields if type_class(f.dataType) == "numeric"]
        found = quantiles.exact_quantiles(table, [f.name for f in numeric], [0.25, 0.5, 0.75])
        counts = table.agg(*[F.count(nan_as_null(f.name, f.dataType)) for f in numeric]).first()
        rows += [(name, f.name, n, *found[f.name].values()) for f, n in zip(numeric, counts, strict=True)]
    return spark.createDataFrame(rows, "table_name string, column_name string, value_count long, q1 double, median double, q3 double")


# ---- reference SQL (DuckDB dialect)

NUMERIC_QUARTILES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM (SELECT CASE WHEN NOT isnan({column}) THEN {column} END AS v FROM {table})"""
    for table, column in [("transactions", "amount"), ("employees", "salary"), ("employees", "national_id")])

LEDGER_AMOUNT_FENCES_SQL = """
WITH v AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM transactions),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n FROM v)
SELECT 'amount' AS column_name, CAST(q.n AS BIGINT) AS "values", q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
       CAST((SELECT count(*) FROM v WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))
            AS BIGINT) AS outliers
FROM q
"""

LEADS_VALUE_PATTERNS_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, regexp_replace(regexp_replace({c}, '\\p{{L}}', 'A', 'g'), '[0-9]', '9', 'g') "
    f"AS pattern FROM leads WHERE {c} IS NOT NULL"
    for c in ["company_name", "first_name", "last_name", "lead_from", "lead_date", "email", "phone", "country"]) + """)
SELECT column_name, pattern, CAST(count(*) AS BIGINT) AS rows,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM p GROUP BY column_name, pattern
"""

FIRST_LEDGER_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at, transaction_id) AS INTEGER) AS rank, *
FROM (SELECT * FROM transactions ORDER BY loaded_at, transaction_id LIMIT 10)
"""

_LEDGER_TEXT = ["transaction_id", "account_number", "transaction_type", "transaction_date", "status", "value_date",
                "account_ref", "source_file"]


def _normal(c: str) -> str:
    from veritable.plans.cleaning import normalized_sql

    return normalized_sql(c)


LEDGER_SPELLING_VARIANTS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM transactions WHERE {c} IS NOT NULL" for c in _LEDGER_TEXT) + \
    ")\nSELECT column_name, " + _normal("value") + " AS normal_value, CAST(count(DISTINCT value) AS BIGINT) AS " \
    "spellings, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"

_INVOICE_COLUMNS = ["invoice_ref", "client_name", "client_email", "amount", "payment_status", "due_date"]
_STRIP = r"regexp_replace({c}, '^[\s]+|[\s]+$', '', 'g')"

INVOICE_TYPE_SHARES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(count(s) AS BIGINT) AS "values",
       CASE WHEN count(s) > 0 THEN count_if(regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
            / count(s) END AS numeric_share,
       CASE WHEN count(s) > 0 THEN count_if(regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND try_strptime(s, '%Y-%m-%d') IS NOT NULL) / count(s) END AS date_share,
       CASE WHEN count(s) > 0 THEN count_if(lower(s) IN ('true', 'false')) / count(s) END AS boolean_share
FROM (SELECT {_STRIP.format(c=c)} AS s FROM invoices)""" for c in _INVOICE_COLUMNS)

LEDGER_ROWS_IN_SEVERAL_FILES_SQL = """
SELECT transaction_id, account_number, transaction_type, amount, transaction_date, status, value_date, account_ref,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT transaction_id, account_number, transaction_type, CASE WHEN isnan(amount) THEN NULL ELSE amount END
             AS amount, transaction_date, status, value_date, account_ref, source_file FROM transactions)
GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
"""

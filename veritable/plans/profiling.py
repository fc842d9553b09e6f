"""Profiling, duplicate and health jobs over the uploaded-table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.operators import duplicates as dup
from veritable.operators import profile as prof
from veritable.operators import scoring
from veritable.session import read_table, table_path
from veritable.sources.tables import FILE_COL, ROW_COL, drop_order, read_with_order, with_position

UPLOADED_COLUMNS = ["transaction_id", "account_number", "transaction_type", "amount", "transaction_date",
                    "status", "value_date", "account_ref"]
"""The eight columns an export file carries; ``source_file`` and ``loaded_at`` are added at load."""


def _ledger_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions").select("source_file", *UPLOADED_COLUMNS)


# ---- missing values and shape

def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_by_column(read_table(spark, tables_dir, "leads"))


def missing_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_overall(read_table(spark, tables_dir, "leads"))


def missing_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_ranked(read_table(spark, tables_dir, "leads"))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_types(read_table(spark, tables_dir, "transactions"))


def numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.numeric_stats(read_table(spark, tables_dir, "employees"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.dataset_summary(read_table(spark, tables_dir, "transactions"))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_cardinality(read_table(spark, tables_dir, "transactions"))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_column_cardinality(read_table(spark, tables_dir, "transactions"))


def column_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = read_with_order(spark, table_path(tables_dir, "leads"))
    return prof.column_samples(leads, order_by=[FILE_COL, ROW_COL], k=3)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.profile_table(read_table(spark, tables_dir, "employees"))


def profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and column: rows, gaps, distinct values and whether a value repeats."""
    ledger = _ledger_by_file(spark, tables_dir)
    by = ["source_file"]
    gaps = prof.missing_counts(ledger, by)
    stats = prof.column_value_stats(ledger, by)
    out = gaps.join(stats, on=["source_file", "column_name"], how="left")
    return out.select("source_file", "column_name", F.col("row_count").cast("long").alias("row_count"),
                      "missing_count",
                      F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                      F.coalesce("has_repeats", F.lit(False)).alias("has_repeats"))


# ---- duplicates

def row_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.row_duplicate_stats(read_table(spark, tables_dir, "employees"))


def flag_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    employees = with_position(read_with_order(spark, table_path(tables_dir, "employees")))
    rows = drop_order(employees)
    return dup.flag_duplicate_rows(rows, position="row_position", carry=["employee_id"]) \
        .select("row_position", "employee_id", "in_duplicate_set", "is_repeat")


def duplicate_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    employees = drop_order(with_position(read_with_order(spark, table_path(tables_dir, "employees"))))
    return dup.duplicate_examples(employees, position="row_position", k=5)


def duplicate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.duplicate_columns(read_table(spark, tables_dir, "transactions"))


def similar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.similar_columns(read_table(spark, tables_dir, "transactions"), threshold=80.0)


def similarity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.similarity_matrix(read_table(spark, tables_dir, "transactions"), threshold=80.0)


def repeated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.repeated_values(read_table(spark, tables_dir, "leads"))


def repeated_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.repeated_value_summary(read_table(spark, tables_dir, "leads"))


# ---- health

def table_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.table_health(read_table(spark, tables_dir, "transactions"))


def file_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of every export file of the ledger, each profiled as its own table."""
    return scoring.table_health(_ledger_by_file(spark, tables_dir), by=["source_file"])


# ---- reference SQL (DuckDB dialect, over views named after the tables)

DISTINCT_EMPLOYEE_ROW_COUNTS_SQL = """
WITH rows AS (
  SELECT employee_id, first_name, last_name, department, job_title,
         CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
         CASE WHEN isnan(national_id) THEN NULL ELSE national_id END AS national_id,
         tax_id, gender, licence_number, email
  FROM employees),
groups AS (SELECT count(*) AS n FROM rows
  GROUP BY employee_id, first_name, last_name, department, job_title, salary, national_id, tax_id, gender,
           licence_number, email)
SELECT CAST(count(*) AS BIGINT) AS unique_rows,
       CAST(coalesce(sum(CASE WHEN n >= 2 THEN n END), 0) AS BIGINT) AS total_duplicates,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS removable_duplicates,
       CASE WHEN sum(n) > 0 THEN (sum(n) - count(*)) * 100.0 / sum(n) END AS duplicate_percentage
FROM groups
"""

_LEADS_COLUMNS = ["company_name", "first_name", "last_name", "lead_from", "lead_date", "email", "phone", "country"]

LEADS_MISSING_PER_COLUMN_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, CAST(count(*) - count({c}) AS BIGINT) AS missing_count, "
    f"CAST(count(*) AS BIGINT) AS n FROM leads" for i, c in enumerate(_LEADS_COLUMNS)) + """)
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, missing_count,
       CASE WHEN n > 0 THEN missing_count * 100.0 / n END AS missing_percentage
FROM m
"""

LEADS_MISSING_CELLS_SQL = """
SELECT CAST(""" + " + ".join(f"(count(*) - count({c}))" for c in _LEADS_COLUMNS) + f""" AS BIGINT) AS missing_cells,
       CAST(count(*) * {len(_LEADS_COLUMNS)} AS BIGINT) AS total_cells,
       CASE WHEN count(*) > 0 THEN (""" + " + ".join(f"(count(*) - count({c}))" for c in _LEADS_COLUMNS) + \
    f""") * 100.0 / (count(*) * {len(_LEADS_COLUMNS)}) ELSE 0.0 END AS missing_percentage
FROM leads
"""

LEADS_MISSING_RANKED_SQL = "WITH m AS (" + LEADS_MISSING_PER_COLUMN_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY missing_percentage DESC, ordinal) AS INTEGER) AS rank,
       column_name, missing_count, missing_percentage
FROM m WHERE missing_count > 0
"""

EMPLOYEE_NUMERIC_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS value_count, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM employees)""" for c in ["salary", "national_id"])

_LEDGER_TEXT_COLUMNS = ["transaction_id", "account_number", "transaction_type", "transaction_date", "status",
                        "value_date", "account_ref", "source_file"]

LEDGER_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM transactions"
     for c in _LEDGER_TEXT_COLUMNS] +
    ["SELECT 'amount', CAST(count(DISTINCT CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS BIGINT) "
     "FROM transactions",
     "SELECT 'loaded_at', CAST(count(DISTINCT loaded_at) AS BIGINT) FROM transactions"])

LEADS_REPEATED_VALUES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM leads WHERE {c} IS NOT NULL" for c in _LEADS_COLUMNS) + """),
n AS (SELECT count(*) AS n FROM leads)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS occurrences,
       round(count(*) * 100.0 / (SELECT n FROM n), 2) AS percentage
FROM v GROUP BY column_name, value HAVING count(*) >= 2
"""

LEADS_REPEATED_VALUE_SUMMARY_SQL = "WITH r AS (" + LEADS_REPEATED_VALUES_SQL + """)
SELECT column_name, CAST(count(*) AS BIGINT) AS repeated_values, CAST(sum(occurrences) AS BIGINT) AS rows_covered,
       round(sum(occurrences) * 100.0 / (SELECT count(*) FROM leads), 2) AS percentage
FROM r GROUP BY column_name
"""

LEDGER_IDENTICAL_COLUMN_PAIRS_SQL = """
SELECT 'transaction_date' AS column_a, 'value_date' AS column_b, 5 AS ordinal_a, 7 AS ordinal_b
FROM transactions
HAVING count(*) > 0 AND count(*) = count_if(transaction_date IS NOT DISTINCT FROM value_date)
"""


# Generated reference SQL: the health metrics of a table, optionally per group.
_LEDGER_KINDS = {"transaction_id": "text", "account_number": "text", "transaction_type": "text", "amount": "double",
                 "transaction_date": "text", "status": "text", "value_date": "text", "account_ref": "text",
                 "source_file": "text", "loaded_at": "ts"}
_EMPLOYEE_KINDS = {"employee_id": "text", "first_name": "text", "last_name": "text", "department": "text",
                   "job_title": "text", "salary": "double", "national_id": "double", "tax_id": "text",
                   "gender": "text", "licence_number": "text", "email": "text"}


def _value(c: str, kind: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if kind == "double" else c


def _text(c: str, kind: str) -> str:
    return c if kind == "text" else f"CAST({_value(c, kind)} AS VARCHAR)"


def health_sql(table: str, kinds: dict[str, str], group: str | None = None) -> str:
    """DuckDB SQL for the table-health metrics of ``table`` (per ``group`` when given)."""
    cols = list(kinds)
    n = len(cols)
    g_sel, g_by, g_key = (f"{group}, ", f" GROUP BY {group}", f"{group}") if group else ("", "", None)
    values = ", ".join(f"{_value(c, k)} AS {c}" for c, k in kinds.items())
    missing = " + ".join(f"count_if({c} IS NULL)" for c in cols)
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    agree = ", ".join(f"count_if({_text(cols[i], kinds[cols[i]])} IS NOT DISTINCT FROM "
                      f"{_text(cols[j], kinds[cols[j]])}) AS p{i}_{j}" for i, j in pairs)
    ident = " + ".join(f"CASE WHEN n > 0 AND p{i}_{j} = n THEN 1 ELSE 0 END" for i, j in pairs)
    left = " + ".join(
        "CASE WHEN n > 0 AND (" + " OR ".join(f"p{i}_{j} = n" for j in range(i + 1, n)) + ") THEN 1 ELSE 0 END"
        for i in range(n - 1))
    repeats = " + ".join(f"CASE WHEN count({c}) > count(DISTINCT {c}) THEN 1 ELSE 0 END" for c in cols)
    distinct = f"SELECT {g_sel}count(*) AS u FROM (SELECT DISTINCT {g_sel}{', '.join(cols)} FROM v){g_by}"
    join = f"USING ({g_key})" if group else "ON true"
    return f"""
WITH v AS (SELECT {g_sel}{values} FROM {table}),
a AS (SELECT {g_sel}count(*) AS n, {missing} AS missing_cells, {agree}, {repeats} AS repeat_columns FROM v{g_by}),
d AS ({distinct}),
m AS (SELECT {g_sel}n, missing_cells, repeat_columns, {ident} AS identical_pairs, {left} AS left_columns,
             n - coalesce(u, 0) AS removable,
             CASE WHEN n * {n} > 0 THEN missing_cells * 100.0 / (n * {n}) ELSE 0.0 END AS mp,
             CASE WHEN n > 0 THEN (n - coalesce(u, 0)) * 100.0 / n ELSE 0.0 END AS rp
      FROM a LEFT JOIN d {join}),
s AS (SELECT *, greatest(CAST(trunc(100 - least(0.5 * mp, 30) - least(0.2 * rp, 15) - least(5.0 * identical_pairs, 10)
                                - least(CAST(repeat_columns AS DOUBLE), 10)) AS INTEGER), 0) AS score FROM m)
SELECT {g_sel}CAST(n AS BIGINT) AS row_count, {n} AS column_count, CAST(missing_cells AS BIGINT) AS missing_cells,
       mp AS missing_percentage, CAST(removable AS BIGINT) AS removable_duplicates, rp AS removable_percentage,
       CAST(identical_pairs AS BIGINT) AS identical_pairs, CAST(repeat_columns AS BIGINT) AS repeat_columns,
       score AS quality_score,
       CASE WHEN removable = 0 AND left_columns = 0 AND repeat_columns = 0 THEN 'Good'
            WHEN rp < 5 AND left_columns = 0 THEN 'Low'
            WHEN rp < 10 AND left_columns <= 1 THEN 'Medium' ELSE 'High' END AS severity,
       CASE WHEN score >= 80 THEN 'green' WHEN score >= 60 THEN 'yellow' ELSE 'red' END AS band
FROM s
"""


LEDGER_HEALTH_SQL = health_sql("transactions", _LEDGER_KINDS)
LEDGER_FILE_HEALTH_SQL = health_sql("transactions", {c: _LEDGER_KINDS[c] for c in UPLOADED_COLUMNS},
                                    group="source_file")


def similar_pairs_sql(table: str, kinds: dict[str, str], threshold: float = 80.0) -> str:
    """DuckDB SQL listing column pairs agreeing on at least ``threshold`` percent of rows, not all."""
    cols = list(kinds)
    parts = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            a, b = _text(cols[i], kinds[cols[i]]), _text(cols[j], kinds[cols[j]])
            parts.append(f"SELECT '{cols[i]}' AS column_a, '{cols[j]}' AS column_b, "
                         f"count_if({a} IS NOT DISTINCT FROM {b}) AS m, count(*) AS n FROM {table}")
    return ("WITH p AS (" + " UNION ALL ".join(parts) + ")\nSELECT column_a, column_b, "
            "round(m * 100.0 / n, 2) AS similarity FROM p "
            f"WHERE n > 0 AND m < n AND m * 100.0 / n >= {threshold}")


LEDGER_SIMILAR_COLUMNS_SQL = similar_pairs_sql("transactions", _LEDGER_KINDS)

EMPLOYEE_PROFILE_SQL = "WITH h AS (" + health_sql("employees", _EMPLOYEE_KINDS) + "), sim AS (" + \
    similar_pairs_sql("employees", _EMPLOYEE_KINDS) + "), d AS (" + DISTINCT_EMPLOYEE_ROW_COUNTS_SQL + """)
SELECT h.row_count, h.column_count, h.missing_cells, h.missing_percentage, d.unique_rows, d.total_duplicates,
       d.removable_duplicates, d.duplicate_percentage, h.identical_pairs,
       CAST((SELECT count(*) FROM sim) AS BIGINT) AS similar_pairs, h.repeat_columns,
       2 AS numeric_columns, 9 AS categorical_columns, 0 AS datetime_columns
FROM h, d
"""


def similarity_matrix_sql(table: str, kinds: dict[str, str], threshold: float = 80.0) -> str:
    """DuckDB SQL for the symmetric similarity matrix over columns in identical or similar pairs."""
    cols = list(kinds)
    parts = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            a, b = _text(cols[i], kinds[cols[i]]), _text(cols[j], kinds[cols[j]])
            parts.append(f"SELECT '{cols[i]}' AS a, '{cols[j]}' AS b, count_if({a} IS NOT DISTINCT FROM {b}) AS m, "
                         f"count(*) AS n FROM {table}")
    return ("WITH p AS (" + " UNION ALL ".join(parts) + f"""),
f AS (SELECT * FROM p WHERE n > 0 AND m * 100.0 / n >= {threshold}),
nodes AS (SELECT a AS c FROM f UNION SELECT b FROM f),
mirrored AS (SELECT a, b, m, n FROM p UNION ALL SELECT b, a, m, n FROM p)
SELECT x.c AS row_column, y.c AS col_column,
       CASE WHEN x.c = y.c THEN 100.0 WHEN mirrored.m = mirrored.n THEN 100.0
            WHEN mirrored.m * 100.0 / mirrored.n >= {threshold} THEN round(mirrored.m * 100.0 / mirrored.n, 2) ELSE 0.0 END
         AS similarity
FROM nodes x JOIN nodes y ON true LEFT JOIN mirrored ON mirrored.a = x.c AND mirrored.b = y.c
""")


LEDGER_SIMILARITY_MATRIX_SQL = similarity_matrix_sql("transactions", _LEDGER_KINDS)

"""Jobs that watch the transactions ledger as export files are loaded into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veritable.operators import drift, file_profiles, group_quantiles
from veritable.plans.profiling import UPLOADED_COLUMNS
from veritable.session import job_dir, read_table


def unusual_for_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ledger rows whose amount is unusual for their own account, by the account's exact quartiles."""
    ledger = read_table(spark, tables_dir, "transactions")
    return group_quantiles.unusual_in_group(
        ledger.select("transaction_id", "account_number", "amount", "source_file", "loaded_at"), ["account_number"], "amount")


def file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find export files whose value formats or gaps deviate from those of all other files."""
    return drift.file_drift(read_table(spark, tables_dir, "transactions"), "source_file")


def ledger_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the export files loaded since the last run, and show how the whole ledger stood at the end of each month."""
    ledger, history = read_table(spark, tables_dir, "transactions"), job_dir(spark, "ledger_profiles", tables_dir)
    file_profiles.profile_new_files(ledger, history, "source_file", "loaded_at", UPLOADED_COLUMNS)
    return file_profiles.profile_by_month(ledger, history, "source_file", "loaded_at")


# ---- reference SQL (DuckDB dialect)

AMOUNTS_UNUSUAL_FOR_ACCOUNT_SQL = """
WITH v AS (SELECT transaction_id, account_number, amount, source_file, loaded_at FROM transactions WHERE isfinite(amount)),
q AS (SELECT account_number, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM v GROUP BY account_number)
SELECT v.*, q.q1, q.q3 FROM v JOIN q USING (account_number)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
"""

_TEXT_COLUMNS = [name for name in UPLOADED_COLUMNS if name != "amount"]

FILE_FORMAT_DISTANCE_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, regexp_replace(regexp_replace({c}, '\\p{{L}}', 'A', 'g'), '\\p{{Nd}}', '9', 'g') AS pattern "
    f"FROM transactions" for c in _TEXT_COLUMNS) + """),
own AS (SELECT source_file, column_name, count(*) AS r, count(pattern) AS v FROM cells GROUP BY ALL),
whole AS (SELECT column_name, count(*) AS r, count(pattern) AS v FROM cells GROUP BY ALL),
patterns AS (SELECT column_name, pattern, count(*) AS n FROM cells WHERE pattern IS NOT NULL GROUP BY ALL),
found AS (SELECT source_file, column_name, pattern, count(*) AS n FROM cells WHERE pattern IS NOT NULL GROUP BY ALL),
distances AS (
    SELECT own.source_file, own.column_name,
           sum(abs(coalesce(found.n, 0) / own.v - (patterns.n - coalesce(found.n, 0)) / (whole.v - own.v))) / 2 AS distance
    FROM own JOIN whole USING (column_name) JOIN patterns USING (column_name)
    LEFT JOIN found ON found.source_file = own.source_file AND found.column_name = own.column_name AND found.pattern = patterns.pattern
    WHERE own.v > 0 AND whole.v > own.v GROUP BY ALL)
SELECT own.source_file, own.column_name, (own.r - own.v) / own.r AS missing_share,
       CASE WHEN whole.r > own.r THEN (whole.r - own.r - whole.v + own.v) / (whole.r - own.r) END AS other_missing_share,
       distance AS format_distance
FROM own JOIN whole USING (column_name) LEFT JOIN distances ON distances.source_file = own.source_file AND distances.column_name = own.column_name
"""

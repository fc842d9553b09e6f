"""Comparison helpers: Spark results against DuckDB or brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["transactions", "invoices", "employees", "leads", "uploads", "datasets", "quality_checks",
          "ai_insights", "model_responses"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows_of([tuple(x.asDict(recursive=True).values()) if hasattr(x, "asDict") else x
                                for x in ([list(r) for r in rows])])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rows_of(rel.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duck_rows(con, sql)
    assert s_names == d_names, (s_names, d_names)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)

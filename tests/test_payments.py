"""Payment rules: status classes, money and date parsing, summaries."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from veritable.functions.payments import classify_status, parse_amount_text, parse_due_date
from veritable.operators import payments as pay


@pytest.mark.parametrize("raw,expected", [
    ("Yes", "Paid"), (" paid ", "Paid"), ("1", "Paid"), ("TRUE", "Paid"), ("\tCompleted\n", "Paid"),
    ("partially paid", "Partially Paid"), ("Incomplete", "Partially Paid"), ("due", "Not Paid"), ("0", "Not Paid"),
    ("1.0", "Unknown"), ("paid ✓", "Unknown"), ("", "Unknown"), (None, "Unknown"), ("overdue", "Unknown"),
])
def test_classify_status(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(classify_status(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("12.345", Decimal("12.35")), (" 5 ", Decimal("5.00")), ("1e3", Decimal("1000.00")), ("-2.675", Decimal("-2.68")),
    ("$5", None), ("1,000", None), ("TBD", None), ("", None), (None, None), ("N/A", None),
])
def test_parse_amount(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_amount_text(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024-01-05 10:11:12", dt.date(2024, 1, 5)),
    ("2024/01/05", dt.date(2024, 1, 5)), ("01/05/2024", dt.date(2024, 1, 5)), ("5 Jan 2024", dt.date(2024, 1, 5)),
    ("soon", None), (None, None),
])
def test_parse_due_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_due_date(F.col("s"))).first()[0] == expected


def _ledger(spark, rows):
    schema = "client string, email string, invoice string, amount decimal(18,2), payment_status string, pos int"
    return spark.createDataFrame(rows, schema)


def test_payment_summary_always_three_rows(spark):
    empty = _ledger(spark, [])
    got = {r.payment_status: (r.record_count, r.record_share, r.amount) for r in pay.payment_summary(empty).collect()}
    assert got == {s: (0, 0.0, Decimal("0.00")) for s in ("Paid", "Partially Paid", "Not Paid")}


def test_summary_health_and_clients(spark):
    rows = [("A", "a@x", "1", Decimal("10.00"), "Paid", 1), ("A", None, "2", Decimal("5.50"), "Not Paid", 0),
            ("B", "b@x", "3", None, "Unknown", 2), (None, "n@x", "4", Decimal("1.00"), "Partially Paid", 3),
            ("a", "z@x", "5", Decimal("2.00"), "Unknown", 4)]
    ledger = _ledger(spark, rows)
    s = {r.payment_status: r for r in pay.payment_summary(ledger).collect()}
    assert s["Paid"].record_count == 1 and s["Paid"].total_amount == Decimal("18.50")
    assert s["Not Paid"].record_share == 20.0
    h = pay.collection_health(ledger).first()
    assert h.total_amount == Decimal("18.50") and h.at_risk_amount == Decimal("6.50")
    assert abs(h.collection_rate - 10 / 18.5 * 100) < 1e-9
    clients = {r.client: (r.email, r.total_amount, r.transactions) for r in pay.payments_by_client(ledger, "pos").collect()}
    assert clients == {"A": (None, Decimal("15.50"), 2), "B": ("b@x", Decimal("0.00"), 1), "a": ("z@x", Decimal("2.00"), 1)}


def test_collection_rate_zero_without_amounts(spark):
    assert pay.collection_health(_ledger(spark, [])).first().collection_rate == 0.0


def test_role_detection_picks_first_column(spark):
    tables = {"t": spark.createDataFrame([], "Customer_Name string, Total string, Pay_Mode string, Code string")}
    roles = pay.roles_of(pay.detect_payment_roles(pay.column_catalog(spark, tables)), "t")
    assert roles["client"] == "Customer_Name" and roles["amount"] == "Total" and roles["status"] == "Pay_Mode"
    assert roles["invoice"] == "Code" and roles["email"] is None and roles["date"] is None

"""Merged tables, linked columns and client balances against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from veritable.operators import balances, table_sets, united_tables
from veritable.plans import parsed_tables as jobs
from veritable.session import shared_dir

ROWS = "source string, upload_id long, relative_path string, row_number long, values array<string>"


def united(spark, tables):
    rows = [("uploads", upload, "", number, values) for upload, table in enumerate(tables) for number, values in enumerate(table)]
    return table_sets.united_rows(spark.createDataFrame(rows, ROWS))


def random_tables(rng, headers, values, n):
    tables = []
    for _ in range(n):
        header = rng.choice(headers)
        tables.append([rng.sample(header, len(header)), *[[rng.choice(values) for _ in header] for _ in range(rng.randint(0, 12))]])
    return tables


def plain_records(tables):
    """Sorted columns to each distinct record and the files that hold it."""
    found = defaultdict(lambda: defaultdict(set))
    for file, (header, *rows) in enumerate(tables):
        order = sorted(range(len(header)), key=header.__getitem__)
        for row in rows:
            found[tuple(sorted(header))][tuple(row[at] for at in order)].add(file)
    return found


def part_of(row, other):
    return row != other and all(value is None or value == more for value, more in zip(row, other, strict=True))


@pytest.mark.parametrize("seed", range(3))
def test_merged_records(spark, seed):
    tables = random_tables(random.Random(seed), [["b", "a", "c"], ["a", "d"], ["a"]], ["x", "y", " x", None, None], 12)
    found = {(tuple(row.columns), tuple(row["values"])): row.files for row in united_tables.merged_records(united(spark, tables)).collect()}
    assert found == {(columns, row): len(files) for columns, rows in plain_records(tables).items() for row, files in rows.items()
                     if not any(part_of(row, other) for other in rows)}


@pytest.mark.parametrize("seed", range(3))
def test_linked_columns(spark, seed):
    tables = random_tables(random.Random(seed), [["b", "a", "c"], ["a", "d"], ["e"]], [*"uvwxyz", "", None], 9)
    sets = {(columns, name): {row[at] for row in rows} - {None} for columns, rows in plain_records(tables).items() for at, name in enumerate(columns)}
    expected = {(*one, *two, len(sets[one]), len(sets[one] & sets[two])) for one in sets for two in sets
                if one[0] != two[0] and sets[one] and 100 * len(sets[one] & sets[two]) >= 80 * len(sets[one])}
    found = [tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in united_tables.linked_columns(united(spark, tables)).collect()]
    assert len(found) == len(expected) and set(found) == expected


LEDGER = ("source string, upload_id long, relative_path string, row_number long, client string, email string, invoice string, amount decimal(18,2), "
          "payment_status string, due_date date, modified_at timestamp")


def test_balances_count_each_invoice_once(spark):
    def row(upload, number, client, invoice, amount, status, day=1):
        amount = None if amount is None else Decimal(amount)
        return "uploads", upload, "", number, client, None, invoice, amount, status, None, dt.datetime(2024, 1, day)

    ledger = spark.createDataFrame([
        row(1, 1, "Ann", "I1", "10.00", "Not Paid"), row(2, 1, "Ann", "I1", "10.00", "Paid", day=2),
        row(1, 2, "Ann", "I2", "0.05", "Unknown"), row(1, 3, "Ann", "I2", "0.07", "Unknown"),
        row(1, 4, "Bob", None, "3.00", "Partially Paid"), row(2, 2, "Bob", None, "3.00", "Partially Paid", day=2),
        row(1, 5, "Bob", "I3", None, "Paid"), row(1, 6, "Cat", "I4", "1.00", "Paid"), row(2, 3, None, "I4", "1.00", "Paid", day=2)], LEDGER)
    found = {row.client: tuple(map(str, row[1:])) for row in balances.client_balances(ledger).collect()}
    assert found == {"Ann": ("2", "10.00", "0.00", "0.00", "10.07"), "Bob": ("2", "0.00", "3.00", "0.00", "3.00")}
    assert sorted((row.invoice, row.upload_id) for row in balances.disputed_invoices(ledger).collect()) == [("I1", 1), ("I1", 2), ("I4", 1), ("I4", 2)]


def test_newest_version_of_a_file_counts(spark):
    day = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([("uploads", "a.csv", 1, day), ("uploads", "a.csv", 2, day), ("deliveries", "a.csv", 1, day), ("uploads", "A.csv", 3, day)],
                                  "source string, file_path string, upload_id long, modified_at timestamp")
    assert sorted((row.source, row.upload_id) for row in balances.newest_files(files).collect()) == [("deliveries", 1), ("uploads", 2), ("uploads", 3)]


def run_folder(spark, job):
    runs = Path(shared_dir(spark).removeprefix("file:"), "veritable", job).glob("run-*")
    return max(runs, key=lambda path: path.stat().st_mtime)


def test_merged_tables_are_written_with_their_columns(spark, sf001):
    merged = jobs.master_tables(spark, sf001).collect()
    parts = (run_folder(spark, "master_tables") / "tables").glob("table=*/part-*")
    lines = [json.loads(line) for part in parts for line in part.read_text().splitlines()]
    assert len(lines) == len(merged) > 0
    assert sorted(repr(sorted(line.items())) for line in lines) == sorted(repr(list(zip(row.columns, row["values"], strict=True))) for row in merged)


def test_balances_of_uploaded_files(spark, sf001):
    found = {row.client: tuple(row[1:]) for row in jobs.client_balances(spark, sf001).collect()}
    ledger = spark.read.parquet(str(run_folder(spark, "client_balances") / "ledger")).collect()
    ledger.sort(key=lambda row: (row.modified_at, row.source, row.upload_id, row.relative_path, row.row_number))
    once = {row.invoice or (row.client, row.email, row.amount, row.payment_status, row.due_date): row for row in ledger}
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0)])
    for row in once.values():
        if row.client is not None:
            sums, amount = expected[row.client], row.amount or 0
            sums[0] += 1
            sums[4] += amount
            if row.payment_status != "Unknown":
                sums[["Paid", "Partially Paid", "Not Paid"].index(row.payment_status) + 1] += amount
    assert found == {client: tuple(sums) for client, sums in expected.items()} and found


def test_linked_columns_of_uploaded_files(spark, sf001):
    links = jobs.linked_columns(spark, sf001).collect()
    assert all(80 * row.distinct_values <= 100 * row.shared_values <= 100 * row.distinct_values and row.columns != row.other_columns for row in links)

"""Jobs over all parsed tables against plain Python, one table at a time."""

import io
import json
import re
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from veritable.operators import history, table_sets
from veritable.operators.snapshots import publish, published
from veritable.plans import parsed_tables as jobs
from veritable.session import read_table, shared_dir
from veritable.sources import codecs
from veritable.sources.parsed import parsed_rows, tables_in, unread_files

LIMITS = {"csv": 100 << 20, "json": 100 << 20, "xlsx": 100 << 20, "zip": 200 << 20}


@pytest.fixture(scope="module")
def files(spark, sf001):
    """``(source, upload_id)`` to the row of each accepted file."""
    return {(source, row.upload_id): row for source in jobs.SOURCES for row in read_table(spark, sf001, source).collect()
            if row.content is not None and row.size_bytes <= LIMITS.get(codecs.extension_of(row.file_path), -1)}


@pytest.fixture(scope="module")
def tables(files):
    """``(source, upload_id, relative_path)`` to header and records."""
    found = {}
    for key, row in files.items():
        try:
            if codecs.extension_of(row.file_path) == "zip":
                found |= {(*key, m["relative_path"]): (m["header"], m["rows"]) for m in codecs.archive_members(bytes(row.content)) if m["status"] == "processed"}
            else:
                found[(*key, "")] = codecs.parse_member(row.file_path, bytes(row.content))
        except Exception:
            continue
    return found


def plain_health(header, rows):
    columns = list(zip(*rows)) if rows else [()] * len(header)
    pairs = [(a, b) for a in range(len(header)) for b in range(a + 1, len(header)) if rows and columns[a] == columns[b]]
    repeats = sum(any(n > 1 for value, n in Counter(column).items() if value is not None) for column in columns)
    missing, removable = sum(column.count(None) for column in columns), len(rows) - len({tuple(row) for row in rows})
    cells, share = len(rows) * len(header), removable * 100 / max(len(rows), 1)
    score = 100 - min(0.5 * missing * 100 / max(cells, 1), 30) - min(0.2 * share, 15) - min(5 * len(pairs), 10) - min(repeats, 10)
    left = len({a for a, _ in pairs})
    severity = ("Good" if not removable and not left and not repeats else "Low" if share < 5 and not left else "Medium" if share < 10 and left <= 1 else "High")
    return {"missing": missing, "removable": removable, "pairs": pairs, "score": max(int(score), 0), "severity": severity}


def plain_cleaned(header, rows):
    kept = list(dict.fromkeys(map(tuple, rows)))
    doubled = {b for _, b in plain_health(header, rows)["pairs"]}
    places = [at for at in range(len(header)) if at not in doubled]
    return [header[at] for at in places], [[row[at] for at in places] for row in kept]


def test_cleaned_cells(spark, sf001, tables):
    expected = []
    for key, table in tables.items():
        header, rows = plain_cleaned(*table)
        assert plain_cleaned(header, rows) == (header, rows)
        expected += [(*key, r, c, name, value) for r, row in enumerate(rows, 1) for c, (name, value) in enumerate(zip(header, row), 1)]
    found = jobs.clean_uploads(spark, sf001)
    assert found.columns == ["source", "upload_id", "relative_path", "row_number", "column_number", "column_name", "value"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_exports_read_back(spark, tmp_path):
    from veritable.sources.writers import write_tables_csv, write_tables_excel

    names, records = ["a", "b, c"], [[f"{at}", 'say "hi"\nthere' if at % 3 else None] for at in range(500)]
    rows = [("up", 7, "", at, values) for at, values in enumerate([names, *records])]
    rows += [("up", 7, "in/one.csv", at, values) for at, values in enumerate([["only"], [None], ["é "]])] + [("up", 8, "", 0, [])]
    rows = spark.createDataFrame(rows, "source string, upload_id long, relative_path string, row_number long, values array<string>")
    write_tables_csv(rows.repartition(5), str(tmp_path / "csv"))
    found = [codecs.parse_csv(path.read_bytes())[:2] for path in sorted((tmp_path / "csv").rglob("part-*"))]
    assert sorted(found, key=repr) == sorted([(names, records), (["only"], [[None], ["é "]])], key=repr)
    write_tables_excel(rows.repartition(5), str(tmp_path / "excel"))
    books = {(row.upload_id, row.relative_path): codecs.parse_xlsx(bytes(row.content)) for row in spark.read.parquet(str(tmp_path / "excel")).collect()}
    assert books[7, ""] == (names, records) and books[7, "in/one.csv"] == (["only"], [[None], ["é "]])


def test_delivery_changes(spark, sf001, files, tables):
    versions = {}
    for (source, upload_id, member), table in tables.items():
        row = files[source, upload_id]
        if source == "deliveries" and not member:
            versions.setdefault(row.file_path, []).append((row.modified_at, upload_id, table))
    expected = []
    for found in versions.values():
        found.sort(key=lambda x: x[:2])
        for (_, old_id, (old, old_rows)), (_, new_id, (new, new_rows)) in zip(found, found[1:]):
            shared = sorted(set(old) & set(new))
            had, has = (Counter(tuple(row[names.index(name)] for name in shared) for row in rows) for names, rows in ((old, old_rows), (new, new_rows)))
            change = plain_health(new, new_rows)["score"] - plain_health(old, old_rows)["score"]
            expected.append((new_id, old_id, sorted(set(new) - set(old)), sorted(set(old) - set(new)), (has - had).total(), (had - has).total(), change))
    found = sorted(map(tuple, jobs.delivery_changes(spark, sf001).collect()))
    assert expected and found == sorted(expected)


def test_unified_quality(spark, sf001, tables):
    united = {}
    for names, rows in tables.values():
        if names and len(set(names)) == len(names):
            columns = sorted(names)
            united.setdefault(tuple(columns), []).append([tuple(row[names.index(name)] for name in columns) for row in rows])
    expected = []
    for columns, parts in united.items():
        rows = [row for part in parts for row in part]
        found, held = plain_health(columns, rows), Counter(row for part in parts for row in set(part))
        band = "green" if found["score"] >= 80 else "yellow" if found["score"] >= 60 else "red"
        expected.append((list(columns), len(parts), len(rows), found["missing"], found["removable"], sum(n > 1 for n in held.values()), found["score"], found["severity"], band))
    assert sorted(map(tuple, jobs.unified_quality(spark, sf001).collect())) == sorted(expected)


def test_payment_reports(spark, sf001, tables):
    words = {"Paid": "yes paid 1 true done complete completed".split(), "Partially Paid": ["partial", "partially paid", "incomplete"],
             "Not Paid": "no unpaid 0 false pending due".split()}
    party = "project client customer name id code reference invoice transaction".split()

    def first(names, terms):
        return next((at for at, name in enumerate(names) if any(term in name.lower() for term in terms)), None)

    def money(text):
        plain = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", (text or "").strip())
        return Decimal(plain[0]).quantize(Decimal("0.01"), ROUND_HALF_UP) if plain else None

    expected = []
    for key, (names, rows) in tables.items():
        status, amount = first(names, ["payment", "paid", "mode", "status"]), first(names, ["amount", "total", "price"])
        if rows and status is not None and first(names, ["amount", "total", "price", "cost"]) is not None and first(names, party) is not None:
            ledger = [((row[status] or "").strip().lower(), money(row[amount]) if amount is not None else None) for row in rows]
            total = sum(value for _, value in ledger if value is not None)
            for name, found in words.items():
                own = [value for word, value in ledger if word in found]
                expected.append((*key, name, len(own), round(len(own) * 100 / len(rows), 9), sum(value for value in own if value is not None), len(rows), total))
    found = [(*row[:5], round(row.record_share, 9), *row[6:]) for row in jobs.upload_payment_reports(spark, sf001).collect()]
    assert expected and sorted(found) == sorted(expected)


def test_history_is_the_same_after_a_rerun(spark, sf001, files, tables):
    def read():
        return {tuple(row[:3]): row for row in jobs.upload_history(spark, sf001).collect()}

    found = read()
    archives = {(*key, "") for key, row in files.items() if codecs.extension_of(row.file_path) == "zip" and zipfile.is_zipfile(io.BytesIO(row.content))}
    assert found.keys() == tables.keys() | archives and len({row.dataset_id for row in found.values()}) == len(found)
    for key, (names, rows) in tables.items():
        row, health = found[key], plain_health(names, rows)
        assert (row.row_count, row.column_count, row.is_folder) == (len(rows), len(names), False)
        assert row.parent_dataset_id == (found[(*key[:2], "")].dataset_id if key[2] else None)
        paired = sorted({at for pair in health["pairs"] for at in pair})
        gaps = [name for at, name in enumerate(names) if any(values[at] is None for values in rows)]
        checks = [("duplicate_columns", len(rows), [names[at] for at in paired])] * bool(paired) + [("duplicate_rows", health["removable"], [])] * bool(health["removable"])
        checks += [("missing_values", sum(None in values for values in rows), gaps)] * bool(gaps)
        assert [tuple(check) for check in row.checks] == [(kind, health["severity"], n, columns) for kind, n, columns in checks]
    for key in archives:
        members = [table for other, table in tables.items() if other[:2] == key[:2]]
        assert (found[key].row_count, found[key].column_count) == (sum(len(rows) for _, rows in members), sum(len(names) for names, _ in members))
        assert found[key].is_folder and found[key].checks == []
    assert read() == found


def test_history_queries_read_the_written_tables(spark, sf001):
    jobs.upload_history(spark, sf001)
    from veritable.session import job_dir

    written = [published(spark, job_dir(spark, "upload_history", sf001), name) for name in ("datasets", "quality_checks")]
    insights = read_table(spark, sf001, "ai_insights")
    assert history.recent_datasets(written[0], insights).count() == 10
    details = history.dataset_details(written[0], insights, written[1])
    assert details.count() == written[0].count() and details.where("size(checks) > 0").count() > 0
    months = history.history_by_month(written[0], insights, written[1]).collect()
    assert sum(row.datasets for row in months) == written[0].count() and sum(row.checks for row in months) == written[1].count()


def test_a_stopped_run_leaves_nothing_to_read(spark):
    folder = f"{shared_dir(spark)}/snapshot_test_{id(spark)}"
    assert published(spark, folder, "one") is None
    rows = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(Exception):  # the second table fails after the first was written
        publish(folder, {"one": rows, "two": rows.selectExpr("raise_error('stopped') AS id")})
    assert published(spark, folder, "one") is None
    publish(folder, {"one": rows, "two": rows})
    publish(folder, {"one": rows.selectExpr("id + 1 AS id"), "two": rows})
    assert sorted(row.id for row in published(spark, folder, "one").collect()) == [1, 2]


def test_odd_files(spark):
    """Files made up for the test: no columns, no records, fields in a different order, nested fields, damage and repeated names."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a/x.csv", "p,p\n1,1\n1,1\n")
        z.writestr("bad.json", "{")
        z.writestr("note.txt", "text")
    contents = {"empty.json": b"[]", "bare.json": b"[{},{}]", "head.csv": b"a,b\n", "nest.json": json.dumps([{"n": {"x": 1}, "z": None}, {"y": 2, "z": 3}]).encode(),
                "none.csv": b"", "A.ZIP": archive.getvalue(), "tool.exe": b"MZ"}
    uploads = spark.createDataFrame([(at, name, len(data), data) for at, (name, data) in enumerate(contents.items())], "upload_id long, file_path string, size_bytes long, content binary")
    parsed = parsed_rows(uploads=uploads)
    rows = {(row.upload_id, row.relative_path, row.row_number): row["values"] for row in tables_in(parsed).collect()}
    assert rows[0, "", 0] == [] and rows[1, "", 2] == [] and rows[2, "", 0] == ["a", "b"] and rows[5, "a/x.csv", 0] == ["p", "p"]
    assert [rows[3, "", at] for at in range(3)] == [["z", "n.x", "y"], [None, "1", None], ["3", None, "2"]]
    unread = {(row.upload_id, row.relative_path): row.reason for row in unread_files(parsed, uploads=uploads).collect()}
    assert unread.keys() == {(4, ""), (5, "bad.json"), (5, "note.txt"), (6, "")} and all(unread.values())
    health = {(row.upload_id, row.relative_path): row for row in table_sets.health(tables_in(parsed)).collect()}
    assert [(health[at, ""].row_count, health[at, ""].column_count, health[at, ""].removable_duplicates) for at in range(3)] == [(0, 0, 0), (2, 0, 1), (0, 2, 0)]
    cleaned = {(row.upload_id, row.relative_path, row.row_number): row["values"] for row in table_sets.cleaned(tables_in(parsed)).collect()}
    assert cleaned[5, "a/x.csv", 1] == ["1"] and (5, "a/x.csv", 2) not in cleaned and cleaned[2, "", 0] == ["a", "b"] and cleaned[1, "", 1] == []

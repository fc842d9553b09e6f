"""Jobs over the tables in all uploaded and delivered files and archives: cleaning, changes, united quality, payments and history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.operators import balances, table_sets, united_tables
from veritable.operators.dataset_history import check_rows, dataset_rows
from veritable.operators.history import decode_column_list
from veritable.operators.snapshots import publish, published
from veritable.session import job_dir, materialize, read_table, run_dir
from veritable.sources.parsed import TABLE, parsed_rows, tables_in, unread_files
from veritable.sources.writers import CSV_WRITE_OPTIONS, write_tables_csv, write_tables_excel

SOURCES = ["uploads", "deliveries"]


def _files(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SOURCES}


def clean_uploads(spark: SparkSession, tables_dir: str, excel: bool = False) -> DataFrame:
    """Drop repeated rows and identical columns from every uploaded table, and export each cleaned table.

    The run's folder gets ``tables``, one UTF-8 CSV per table (or one workbook per table with ``excel``), ``removed``, what cleaning took out of
    each, and ``unread``, the rejected and unreadable files with a reason. Returns the cells that are left.
    """
    files, out = _files(spark, tables_dir), run_dir(spark, "clean_uploads")
    parsed = materialize(parsed_rows(**files), "parsed_tables")
    before = tables_in(parsed)
    after = materialize(table_sets.cleaned(before), "cleaned_tables")
    (write_tables_excel if excel else write_tables_csv)(after, f"{out}/tables")
    table_sets.removed_by_cleaning(before, after).write.parquet(f"{out}/removed")
    unread_files(parsed, **files).write.parquet(f"{out}/unread")
    return table_sets.cells(after)


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every delivery of a file with the one before it: columns, rows and quality score."""
    deliveries = read_table(spark, tables_dir, "deliveries")
    rows = tables_in(materialize(parsed_rows(deliveries=deliveries.where(~F.lower("file_path").endswith(".zip"))), "parsed_deliveries"))
    order = Window.partitionBy("file_path").orderBy("modified_at", "upload_id")
    versions = (deliveries.join(rows.where("row_number = 0").select("upload_id"), "upload_id")
                .select("upload_id", F.lag("upload_id").over(order).alias("previous_upload_id")).where("previous_upload_id is not null"))
    return table_sets.version_changes(rows, versions)


def unified_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unite all uploaded tables that have the same columns, and assess each united table."""
    return table_sets.united_health(tables_in(materialize(parsed_rows(**_files(spark, tables_dir)), "parsed_tables")))


def upload_payment_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the payments of every financial table among the uploaded files, per status.

    The run's folder gets ``ledgers`` (the typed ledger of each table as CSV), ``clients`` (totals per client) and ``collection`` (collection
    rate and amount at risk).
    """
    out = run_dir(spark, "payment_reports")
    rows = tables_in(materialize(parsed_rows(**_files(spark, tables_dir)), "parsed_tables"))
    ledgers = materialize(table_sets.payment_ledgers(rows), "payment_ledgers")
    named = ledgers.withColumn("table", F.concat_ws("/", *TABLE)).drop(*TABLE, "row_number")
    named.repartition("table").write.options(**CSV_WRITE_OPTIONS).partitionBy("table").csv(f"{out}/ledgers")
    table_sets.ledger_clients(ledgers).write.parquet(f"{out}/clients")
    table_sets.ledger_collection(ledgers).write.parquet(f"{out}/collection")
    return table_sets.ledger_totals(ledgers)


def client_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total what each client has paid and still owes across the newest version of every payment file.

    The run's folder gets ``ledger``, all rows of these files, and ``disputed``, the invoices that they state differently.
    """
    out, files = run_dir(spark, "client_balances"), _files(spark, tables_dir)
    rows = tables_in(materialize(parsed_rows(**files), "parsed_tables"))
    named = reduce(DataFrame.unionByName, [table.select(F.lit(name).alias("source"), "upload_id", "file_path", "modified_at") for name, table in files.items()])
    financial = named.join(table_sets.payment_columns(rows).select("source", "upload_id"), ["source", "upload_id"], "left_semi")
    current = table_sets.payment_ledgers(rows).join(balances.newest_files(financial), ["source", "upload_id"])
    current.write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    balances.disputed_invoices(ledger).write.parquet(f"{out}/disputed")
    return balances.client_balances(ledger)


def master_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all files that have the same columns into one table each, without repeated or partial records.

    The run's folder gets ``tables``, with a folder of JSON lines for each merged table, whose fields are its own columns.
    """
    united = table_sets.united_rows(tables_in(materialize(parsed_rows(**_files(spark, tables_dir)), "parsed_tables")))
    merged = materialize(united_tables.merged_records(united), "merged_records")
    record = F.to_json(F.map_from_arrays("columns", "values"), {"ignoreNullFields": "false"})
    merged.select(F.sha2(F.to_json("columns"), 256).alias("table"), record.alias("record")).write.partitionBy("table").text(
        f"{run_dir(spark, 'master_tables')}/tables")
    return merged


def linked_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find columns of uploaded tables whose values mostly occur in a column of another table."""
    united = table_sets.united_rows(tables_in(materialize(parsed_rows(**_files(spark, tables_dir)), "parsed_tables")))
    return united_tables.linked_columns(united)


def upload_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyse all files that the history does not know yet, publish their datasets and checks together, and read the history back.

    The history has the tables ``datasets`` and ``quality_checks``, which :mod:`veritable.operators.history` queries. Running
    the job again, or after a stop, changes no row and adds none.
    """
    history = job_dir(spark, "upload_history", tables_dir)
    known = published(spark, history, "datasets")
    files = _files(spark, tables_dir)
    if known is not None:
        files = {name: table.join(known.where(F.col("source") == name).select("upload_id").distinct(), "upload_id", "left_anti") for name, table in files.items()}
    parsed = materialize(parsed_rows(**files), "parsed_tables")
    names = [table.select(F.lit(name).alias("source"), "upload_id", "file_path", "modified_at") for name, table in files.items()]
    if known is None or not parsed.where("row_number = 0 and error is null").isEmpty():
        rows, named = tables_in(parsed), reduce(DataFrame.unionByName, names)
        health = materialize(table_sets.health(rows).join(table_sets.headers(rows), TABLE), "table_health")
        publish(history, {"datasets": dataset_rows(parsed, health, named), "quality_checks": check_rows(health, named)})
    datasets, checks = published(spark, history, "datasets"), published(spark, history, "quality_checks")
    entry = F.struct("check_type", "severity", "affected_rows", decode_column_list(F.col("affected_columns")).alias("affected_columns"))
    found = checks.groupBy(F.col("dataset_id").alias("id")).agg(F.array_sort(F.collect_list(entry)).alias("checks"))
    none = F.array().cast("array<struct<check_type: string, severity: string, affected_rows: long, affected_columns: array<string>>>")
    return datasets.join(found, "id", "left").select(
        *TABLE, F.col("id").alias("dataset_id"), "parent_dataset_id", "name", "file_type", "row_count", "column_count", "is_folder",
        F.coalesce("checks", none).alias("checks"))

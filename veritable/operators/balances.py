"""What each client has paid and owes over many payment files, with every invoice counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.functions.payments import NOT_PAID, PAID, PARTIAL
from veritable.operators.table_sets import money
from veritable.sources.parsed import TABLE

#: A ledger row's content, without its place.
CONTENT = ["client", "email", "invoice", "amount", "payment_status", "due_date"]


def newest_files(files: DataFrame) -> DataFrame:
    """The newest upload of each ``file_path`` of each ``source``, by ``modified_at`` and then ``upload_id``."""
    newest = F.max(F.struct("modified_at", "upload_id")).alias("newest")
    return files.groupBy("source", "file_path").agg(newest).select("source", "file_path", "newest.*")


def invoices_once(ledger: DataFrame) -> DataFrame:
    """The last ledger row of each invoice, and one of each set of equal rows that have no invoice.

    Rows follow each other by ``modified_at``, source, upload, path within an archive and row number.
    """
    last = F.max_by(F.struct(*CONTENT), F.struct("modified_at", *TABLE, "row_number")).alias("row")
    numbered = ledger.where("invoice is not null").groupBy("invoice").agg(last).select("row.*")
    return numbered.unionByName(ledger.where("invoice is null").select(*CONTENT).distinct())


def disputed_invoices(ledger: DataFrame) -> DataFrame:
    """Invoices that files state differently: each file's last ``client``, ``amount`` and ``payment_status`` of such an invoice."""
    stated = F.struct("client", "amount", "payment_status")
    per_file = ledger.where("invoice is not null").groupBy("invoice", "source", "upload_id").agg(
        F.max_by(stated, F.struct("relative_path", "row_number")).alias("stated"))
    disputed = per_file.groupBy("invoice").agg((F.min("stated") != F.max("stated")).alias("differs")).where("differs").select("invoice")
    return per_file.join(disputed, "invoice").select("invoice", "source", "upload_id", "stated.*")


def client_balances(ledger: DataFrame) -> DataFrame:
    """Each client's ``invoices`` and amounts per status; ``total_amount`` also holds amounts of unknown status.

    Null amounts are skipped, empty sums are 0, and rows without a client are left out.
    """
    amounts = {"paid_amount": PAID, "partial_amount": PARTIAL, "unpaid_amount": NOT_PAID}
    return invoices_once(ledger).where("client is not null").groupBy("client").agg(
        F.count("*").alias("invoices"), *[money(F.sum(F.when(F.col("payment_status") == status, F.col("amount")))).alias(name) for name, status in amounts.items()],
        money(F.sum("amount")).alias("total_amount"))

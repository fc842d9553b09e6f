"""Operators over many small tables at once, whatever columns each has.

Tables come as rows of text values (see :mod:`veritable.sources.parsed`): ``row_number`` 0 holds the names, later rows the records. All
tables share the same few shuffles. Missing values are null and equal each other; case and white space count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritable.functions.payments import KNOWN_STATUSES, MONEY, NOT_PAID, PAID, PARTIAL, classify_status, parse_amount_text, parse_due_date
from veritable.operators.payments import ROLE_TERMS, detect_payment_roles
from veritable.operators.scoring import duplicate_severity, quality_score, score_band
from veritable.sources.parsed import TABLE


def no_columns() -> Column:
    return F.array().cast("array<int>")


def headers(rows: DataFrame, by: Sequence[str] = TABLE) -> DataFrame:
    return rows.where("row_number = 0").select(*by, F.col("values").alias("names"))


def records(rows: DataFrame) -> DataFrame:
    return rows.where("row_number > 0")


def shapes(rows: DataFrame) -> DataFrame:
    """``row_count`` and ``column_count`` of each table."""
    return rows.groupBy(*TABLE).agg(F.max("row_number").alias("row_count"), F.max(F.size("values")).alias("column_count"))


def column_twins(rows: DataFrame, by: Sequence[str], row_id: Column | str = "row_number") -> DataFrame:
    """For each column (``place``, from 0) the ``first`` column with equal values on all rows, its gaps, and whether a value repeats.

    Columns are told apart by two 64-bit fingerprints over all of their cells, so no pair of columns is compared.
    """
    cells = rows.select(*by, (F.col(row_id) if isinstance(row_id, str) else row_id).alias("row_id"), F.posexplode("values").alias("place", "value"))
    prints = cells.groupBy(*by, "place").agg(
        F.bit_xor(F.xxhash64("row_id", F.col("value").isNull(), "value")).alias("print"),
        F.bit_xor(F.xxhash64(F.lit(1), "value", "row_id", F.col("value").isNull())).alias("other_print"),
        F.count_if(F.col("value").isNull()).alias("gaps"))
    repeats = (cells.where("value is not null").groupBy(*by, "place", "value").agg(F.count("*").alias("n"))
               .groupBy(*by, "place").agg((F.max("n") > 1).alias("repeats")))
    first = prints.groupBy(*by, "print", "other_print").agg(F.min("place").alias("first"), F.collect_list(F.struct("place", "gaps")).alias("same"))
    columns = first.select(*by, "first", F.size("same").alias("twins"), F.inline("same"))
    return columns.join(repeats, [*by, "place"], "left").fillna(False, ["repeats"])


def health(rows: DataFrame, by: Sequence[str] = TABLE, row_id: Column | str = "row_number") -> DataFrame:
    """One row per table: counts, ``quality_score``, ``severity`` and ``band``, and the places of columns with gaps and with twins.

    ``rows`` may unite several files under the keys ``by``, if ``row_id`` tells their rows apart. Tables without records have no findings.
    """
    by = list(by)
    found = records(rows)
    has_gap = F.exists("values", lambda value: value.isNull())
    counts = found.groupBy(*by, "values").agg(F.count("*").alias("n")).groupBy(*by).agg(
        F.sum("n").alias("row_count"), F.count("*").alias("distinct_rows"), F.sum(F.when(has_gap, F.col("n")).otherwise(0)).alias("rows_with_missing"))
    # Of k equal columns, all but the last stand to the left in some pair, and there are k (k - 1) / 2 pairs.
    later = F.col("first") < F.col("place")
    columns = column_twins(found, by, row_id).groupBy(*by).agg(
        F.sum("gaps").alias("missing_cells"), F.count_if("repeats").alias("repeat_columns"), F.count_if(later).alias("left_columns"),
        F.sum(F.when(~later, F.expr("twins * (twins - 1) div 2"))).alias("identical_pairs"),
        F.array_sort(F.collect_list(F.when(F.col("gaps") > 0, F.col("place")))).alias("gap_columns"),
        F.array_sort(F.collect_list(F.when(F.col("twins") > 1, F.col("place")))).alias("pair_columns"))
    sizes = headers(rows, by).groupBy(*by).agg(F.max(F.size("names")).alias("column_count"))
    numbers = ["row_count", "distinct_rows", "rows_with_missing", "missing_cells", "repeat_columns", "left_columns", "identical_pairs"]
    joined = sizes.join(counts, by, "left").join(columns, by, "left").fillna(0, numbers)
    joined = joined.withColumns({"gap_columns": F.coalesce("gap_columns", no_columns()), "pair_columns": F.coalesce("pair_columns", no_columns()),
                                 "removable_duplicates": F.col("row_count") - F.col("distinct_rows")})
    missing = F.coalesce(F.try_divide(F.col("missing_cells") * 100.0, F.col("row_count") * F.col("column_count")), F.lit(0.0))
    removable = F.coalesce(F.try_divide(F.col("removable_duplicates") * 100.0, F.col("row_count")), F.lit(0.0))
    scored = joined.withColumn("quality_score", quality_score(missing, removable, F.col("identical_pairs"), F.col("repeat_columns")))
    return scored.withColumns({"severity": duplicate_severity(F.col("removable_duplicates"), removable, F.col("left_columns"), F.col("repeat_columns")),
                               "band": score_band(F.col("quality_score"))})


def cleaned(rows: DataFrame) -> DataFrame:
    """Each table without rows that repeat an earlier one and columns that equal one to their left, renumbered in the old order."""
    # Columns that agree on all distinct rows agree on all rows.
    kept = records(rows).groupBy(*TABLE, "values").agg(F.min("row_number").alias("row_number"))
    places = column_twins(kept, TABLE).where("first = place").groupBy(*TABLE).agg(F.array_sort(F.collect_list("place")).alias("places"))
    # A table comes from one file, whose size is limited, so a task can number its rows.
    number = F.row_number().over(Window.partitionBy(*TABLE).orderBy("row_number")).cast("long")
    numbered = kept.withColumn("row_number", number).unionByName(rows.where("row_number = 0"))
    chosen = F.when(F.col("places").isNull(), F.col("values")).otherwise(F.transform("places", lambda place: F.get("values", place)))
    return numbered.join(places, TABLE, "left").select(*TABLE, "row_number", chosen.alias("values"))


def cells(rows: DataFrame) -> DataFrame:
    """One row per cell of every record, with its column's number (from 1) and name."""
    exploded = records(rows).join(headers(rows), TABLE).select(*TABLE, "row_number", "names", F.posexplode("values").alias("place", "value"))
    return exploded.select(*TABLE, "row_number", (F.col("place") + 1).alias("column_number"), F.get("names", F.col("place")).alias("column_name"), "value")


def removed_by_cleaning(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, columns and cells that cleaning took out of each table."""
    left = shapes(after).select(*TABLE, F.col("row_count").alias("rows"), F.col("column_count").alias("columns"))
    return shapes(before).join(left, TABLE).select(
        *TABLE, (F.col("row_count") - F.col("rows")).alias("rows_removed"), (F.col("column_count") - F.col("columns")).alias("columns_removed"),
        (F.col("row_count") * F.col("column_count") - F.col("rows") * F.col("columns")).alias("cells_removed"))


def by_name(names: Column, values: Column, wanted: Column) -> Column:
    """A record's values in the order of the ``wanted`` names; where a name repeats, its first column counts."""
    return F.transform(wanted, lambda name: F.get(values, (F.array_position(names, name) - 1).cast("int")))


def version_changes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """What changed from one version of a file to the next.

    ``versions`` has ``upload_id`` and ``previous_upload_id``; ``rows`` has the tables of both. Records are compared as a multiset over the columns that
    both versions have: a content that the new one holds m times and the old one n times adds m - n rows, or removes n - m.
    """
    names = headers(rows, ["upload_id"])
    old_names = names.select(F.col("upload_id").alias("previous_upload_id"), F.col("names").alias("old_names"))
    pairs = versions.select("upload_id", "previous_upload_id").join(names, "upload_id").join(old_names, "previous_upload_id")
    shared = F.array_sort(F.array_intersect("names", "old_names"))
    sides = pairs.select(F.col("upload_id").alias("version"), shared.alias("shared"), F.inline(F.array(
        F.struct("upload_id", "names", F.lit(1).alias("sign")),
        F.struct(F.col("previous_upload_id").alias("upload_id"), F.col("old_names").alias("names"), F.lit(-1).alias("sign")))))
    contents = records(rows).select("upload_id", "values").join(sides, "upload_id").select(
        "version", "sign", by_name(F.col("names"), F.col("values"), F.col("shared")).alias("content"))
    surplus = contents.groupBy("version", "content").agg(F.sum("sign").alias("n"))
    counted = surplus.groupBy(F.col("version").alias("upload_id")).agg(F.sum(F.greatest("n", F.lit(0))).alias("rows_added"),
                                                                     F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed"))
    scores = health(rows, ["upload_id"]).select("upload_id", "quality_score")
    old_scores = scores.select(F.col("upload_id").alias("previous_upload_id"), F.col("quality_score").alias("old_score"))
    return (pairs.join(counted, "upload_id", "left").fillna(0, ["rows_added", "rows_removed"]).join(scores, "upload_id").join(old_scores, "previous_upload_id")
            .select("upload_id", "previous_upload_id", F.array_sort(F.array_except("names", "old_names")).alias("columns_added"),
                    F.array_sort(F.array_except("old_names", "names")).alias("columns_dropped"), "rows_added", "rows_removed",
                    (F.col("quality_score") - F.col("old_score")).alias("score_change")))


def united_rows(rows: DataFrame) -> DataFrame:
    """Rows with the sorted ``columns`` of their table, and their values in that order, so that tables with the same names can be united.

    Tables without columns, or with a repeated name, stay out.
    """
    names = headers(rows).where((F.size("names") > 0) & (F.size(F.array_distinct("names")) == F.size("names")))
    return rows.join(names, TABLE).withColumn("columns", F.array_sort("names")).withColumn(
        "values", by_name(F.col("names"), F.col("values"), F.col("columns")))


def united_health(rows: DataFrame) -> DataFrame:
    """Unite tables with the same set of column names, in any order, and assess each united table.

    ``shared_rows`` counts the distinct records that at least two of its ``files`` hold. Tables without columns, or with a repeated name, stay out.
    """
    united = united_rows(rows)
    file = F.struct(*TABLE)
    shared = records(united).groupBy("columns", "values").agg((F.min(file) != F.max(file)).alias("shared")).groupBy("columns").agg(F.count_if("shared").alias("shared_rows"))
    files = united.where("row_number = 0").groupBy("columns").agg(F.count("*").alias("files"))
    found = health(united, ["columns"], F.xxhash64(*TABLE, "row_number"))
    return found.join(files, "columns").join(shared, "columns", "left").fillna(0, ["shared_rows"]).select(
        "columns", "files", "row_count", "missing_cells", "removable_duplicates", "shared_rows", "quality_score", "severity", "band")


def payment_columns(rows: DataFrame) -> DataFrame:
    """The financial tables, each with the place (from 1) of the column that fills each payment role, null where none does."""
    names = headers(rows)
    catalog = names.select(F.struct(*TABLE).alias("table_name"), F.posexplode("names").alias("ordinal", "column_name"))
    roles = detect_payment_roles(catalog).where("is_financial").groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "column_name"))).alias("roles")).select("table_name.*", "roles")
    return names.join(roles, TABLE).select(*TABLE, *[F.array_position("names", F.col("roles")[role]).cast("int").alias(role) for role in ROLE_TERMS])


def payment_ledgers(rows: DataFrame) -> DataFrame:
    """A typed ledger row for every record of every financial table, with roles chosen per table by its column names."""
    def value(role: str) -> Column:
        return F.get("values", F.col(role) - 1)

    return records(rows).join(payment_columns(rows), TABLE).select(
        *TABLE, "row_number", value("client").alias("client"), value("email").alias("email"), value("invoice").alias("invoice"),
        parse_amount_text(value("amount")).alias("amount"), classify_status(value("status")).alias("payment_status"),
        parse_due_date(value("date")).alias("due_date"))


def money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def ledger_totals(ledgers: DataFrame) -> DataFrame:
    """Three rows per table, for the known statuses: records, their share and amount, beside the totals over all records."""
    per_status = [F.struct(F.lit(status).alias("payment_status"), F.count_if(F.col("payment_status") == status).alias("record_count"),
                           money(F.sum(F.when(F.col("payment_status") == status, F.col("amount")))).alias("amount")) for status in KNOWN_STATUSES]
    totals = ledgers.groupBy(*TABLE).agg(F.count("*").alias("total_count"), money(F.sum("amount")).alias("total_amount"), F.array(*per_status).alias("statuses"))
    return totals.select(*TABLE, "total_count", "total_amount", F.inline("statuses")).select(
        *TABLE, "payment_status", "record_count", (F.col("record_count") * 100.0 / F.col("total_count")).alias("record_share"), "amount", "total_count", "total_amount")


def ledger_clients(ledgers: DataFrame) -> DataFrame:
    """Each client's total over all statuses in each table, with the email of its first record."""
    return ledgers.where("client is not null").groupBy(*TABLE, "client").agg(
        F.min_by("email", "row_number").alias("email"), money(F.sum("amount")).alias("total_amount"), F.count("*").alias("transactions"))


def ledger_collection(ledgers: DataFrame) -> DataFrame:
    """Collection rate and amount at risk of each table; the rate is 0 unless the total is above 0."""
    def amount(*statuses: str) -> Column:
        return money(F.sum(F.when(F.col("payment_status").isin(*statuses), F.col("amount"))))

    totals = ledgers.groupBy(*TABLE).agg(money(F.sum("amount")).alias("total_amount"), amount(PAID).alias("paid_amount"), amount(PARTIAL, NOT_PAID).alias("at_risk_amount"))
    rate = F.when(F.col("total_amount") > 0, F.col("paid_amount").cast("double") * 100 / F.col("total_amount").cast("double")).otherwise(0.0)
    return totals.withColumn("collection_rate", rate)

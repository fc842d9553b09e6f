"""Payment analytics: role detection by column name, a typed ledger and its summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.functions.columns import col
from veritable.functions.payments import (KNOWN_STATUSES, MONEY, NOT_PAID, PAID, PARTIAL, classify_status,
                                          parse_amount_text, parse_due_date)
from veritable.operators.common import stack

# Name fragments that make a column fill a role in the report, by role, in role order.
ROLE_TERMS = {
    "status": ["payment", "paid", "mode", "status"],
    "amount": ["amount", "total", "price"],
    "client": ["project", "client", "customer", "name"],
    "invoice": ["id", "code", "reference", "invoice"],
    "email": ["email", "mail"],
    "date": ["date", "time"],
}
# Name fragments for deciding that a table is financial: a status, an amount and a party.
FINANCIAL_STATUS_TERMS = ["payment", "paid", "mode", "status"]
FINANCIAL_AMOUNT_TERMS = ["amount", "total", "price", "cost"]
FINANCIAL_PARTY_TERMS = ["project", "client", "customer", "name", "id", "code", "reference", "invoice",
                         "transaction"]


def _contains_any(name: Column, terms: list[str]) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | (F.instr(name, t) > 0)
    return out


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal) for a set of tables, from their schemas only."""
    rows = [(t, f.name, i + 1) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int")


def detect_payment_roles(catalog: DataFrame) -> DataFrame:
    """Per table and role: the first column (by ordinal) whose lower-cased name has a role term.

    Works over a catalog of many tables at once: every catalog row proposes itself for all
    six roles, and ``min(struct(ordinal, name))`` keeps the first candidate per table and role.
    """
    name = F.lower(F.col("column_name"))
    proposals = catalog.select("table_name", stack([
        F.struct(F.lit(role).alias("role"), F.lit(i).alias("role_order"),
                 F.when(_contains_any(name, terms), F.struct("ordinal", "column_name")).alias("cand"))
        for i, (role, terms) in enumerate(ROLE_TERMS.items())]))
    roles = proposals.groupBy("table_name", "role", "role_order").agg(F.min("cand").alias("first"))
    financial = catalog.groupBy("table_name").agg(
        (F.max(_contains_any(name, FINANCIAL_STATUS_TERMS).cast("int")) +
         F.max(_contains_any(name, FINANCIAL_AMOUNT_TERMS).cast("int")) +
         F.max(_contains_any(name, FINANCIAL_PARTY_TERMS).cast("int")) == 3).alias("is_financial"))
    return roles.join(financial, "table_name").select(
        "table_name", "role", F.col("first.column_name").alias("column_name"), "is_financial", "role_order")


def roles_of(roles: DataFrame, table_name: str) -> dict[str, str | None]:
    """The chosen column per role of one table (six small rows to the driver)."""
    return {r.role: r.column_name for r in roles.where(F.col("table_name") == table_name).collect()}


def payment_ledger(df: DataFrame, roles: dict[str, str | None], carry: list[str] = ()) -> DataFrame:
    """Typed ledger: client, email, invoice, amount in cents, payment status and due date.

    Missing roles give NULL fields; amounts and dates that do not parse are NULL.
    """
    def pick(role: str) -> Column:
        name = roles.get(role)
        return col(name).cast("string") if name else F.lit(None).cast("string")

    amount_col = roles.get("amount")
    if amount_col and dict(df.dtypes).get(amount_col) in ("double", "float"):
        from veritable.functions.payments import amount_from_double

        amount = amount_from_double(col(amount_col))
    else:
        amount = parse_amount_text(pick("amount"))
    return df.select(*[col(c) for c in carry],
                     pick("client").alias("client"), pick("email").alias("email"), pick("invoice").alias("invoice"),
                     amount.alias("amount"), classify_status(pick("status")).alias("payment_status"),
                     parse_due_date(pick("date")).alias("due_date"))


def payment_summary(ledger: DataFrame) -> DataFrame:
    """Always three rows (Paid, Partially Paid, Not Paid): records, share and amount per status,
    plus the totals over every row, Unknown included."""
    zero = F.lit(0).cast(MONEY)
    per_status = []
    for s in KNOWN_STATUSES:
        is_s = F.col("payment_status") == s
        per_status += [F.count_if(is_s).alias(f"n_{s}"), F.sum(F.when(is_s, F.col("amount"))).alias(f"a_{s}")]
    agg = ledger.agg(F.count(F.lit(1)).alias("total_count"), F.sum("amount").alias("total_amount"), *per_status)
    rows = [F.struct(F.lit(s).alias("payment_status"), F.col(f"`n_{s}`").cast("long").alias("record_count"),
                     F.coalesce(F.col(f"`a_{s}`"), zero).cast(MONEY).alias("amount"))
            for s in KNOWN_STATUSES]
    out = agg.select(F.col("total_count").cast("long").alias("total_count"),
                     F.coalesce("total_amount", zero).cast(MONEY).alias("total_amount"), stack(rows))
    share = F.coalesce(F.try_divide(F.col("record_count") * 100.0, F.col("total_count").cast("double")), F.lit(0.0))
    return out.select("payment_status", "record_count", share.alias("record_share"), "amount", "total_count",
                      "total_amount")


def collection_health(ledger: DataFrame) -> DataFrame:
    """Total, paid, collection rate (0 unless the total is above 0) and amount at risk."""
    zero = F.lit(0).cast(MONEY)

    def total(statuses: list[str] | None) -> Column:
        amt = F.col("amount") if statuses is None else F.when(F.col("payment_status").isin(statuses), F.col("amount"))
        return F.coalesce(F.sum(amt), zero).cast(MONEY)

    agg = ledger.agg(total(None).alias("total_amount"), total([PAID]).alias("paid_amount"),
                     total([NOT_PAID, PARTIAL]).alias("at_risk_amount"))
    rate = F.when(F.col("total_amount") > 0,
                  F.col("paid_amount").cast("double") / F.col("total_amount").cast("double") * 100.0) \
        .otherwise(F.lit(0.0))
    return agg.select("total_amount", "paid_amount", rate.alias("collection_rate"), "at_risk_amount")


def payments_by_client(ledger: DataFrame, position: str) -> DataFrame:
    """Per client (exact text, NULL left out): first row's email, total amount, transactions."""
    zero = F.lit(0).cast(MONEY)
    return ledger.where(F.col("client").isNotNull()).groupBy("client").agg(
        F.min(F.struct(col(position).alias("p"), F.col("email").alias("e"))).alias("first"),
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions")) \
        .select("client", F.col("first.e").alias("email"),
                F.coalesce("total_amount", zero).cast(MONEY).alias("total_amount"),
                F.col("transactions").cast("long").alias("transactions"))


def status_counts(raw: DataFrame, status_column: str) -> DataFrame:
    """Per distinct raw status text (NULL included): rows holding it and its class."""
    return raw.groupBy(col(status_column).alias("raw_status")).agg(F.count(F.lit(1)).cast("long").alias("rows")) \
        .select("raw_status", "rows", classify_status(F.col("raw_status")).alias("payment_status"))

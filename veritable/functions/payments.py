"""Column rules for payment data: status classes, money and due-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veritable.functions.text import normalize, strip_ws

# Status words, compared after stripping outer white space and lower-casing.
PAID_WORDS = ["yes", "paid", "1", "true", "done", "complete", "completed"]
PARTIAL_WORDS = ["partial", "partially paid", "incomplete"]
NOT_PAID_WORDS = ["no", "unpaid", "0", "false", "pending", "due"]

PAID, PARTIAL, NOT_PAID, UNKNOWN = "Paid", "Partially Paid", "Not Paid", "Unknown"
KNOWN_STATUSES = [PAID, PARTIAL, NOT_PAID]

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted due-date layouts, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd", "MM/dd/yyyy", "d MMM yyyy"]

MONEY = "decimal(18,2)"


def classify_status(raw: Column) -> Column:
    """Paid, Partially Paid, Not Paid or Unknown (NULL and anything else)."""
    n = normalize(raw)
    return (F.when(n.isin(PAID_WORDS), F.lit(PAID))
            .when(n.isin(PARTIAL_WORDS), F.lit(PARTIAL))
            .when(n.isin(NOT_PAID_WORDS), F.lit(NOT_PAID))
            .otherwise(F.lit(UNKNOWN)))


def parse_amount_text(raw: Column) -> Column:
    """Money from text: a plain decimal number rounded half up to cents by its own digits, else NULL."""
    s = strip_ws(raw)
    part = [F.regexp_extract(s, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", at) for at in range(1, 5)]
    digits = F.ltrim(F.concat(part[1], part[2]), F.lit("0"))
    exponent = F.when(part[3] == "", F.lit(0)).otherwise(part[3].try_cast("long"))
    # The place of the decimal point, counted from the first digit that is not 0.
    point = F.length(digits) - F.length(part[2]) + exponent
    padded = F.rpad(F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0)).cast("int")), digits), 40, "0")
    whole = F.greatest(point, F.lit(0)).cast("int")
    rounded_up = (F.substring(padded, whole + 3, F.lit(1)) >= "5").cast("int")
    cents = F.concat(F.lit("0"), F.substring(padded, F.lit(1), whole + 2)).cast("decimal(20,0)") + rounded_up
    amount = F.when((digits == "") | (point < -2), F.lit(0).cast(MONEY)).when(point <= 16, (cents * F.lit("0.01").cast("decimal(3,2)")).try_cast(MONEY))
    return F.when(s.rlike(DECIMAL_TEXT), F.when(part[0] == "-", -amount).otherwise(amount).cast(MONEY))


def amount_from_double(raw: Column) -> Column:
    """Money from a double: its shortest decimal form rounded half up to cents; NaN is NULL."""
    return F.when(~F.isnan(raw), F.round(raw.try_cast("decimal(38,12)"), 2).try_cast(MONEY))


def parse_due_date(raw: Column) -> Column:
    """A date from the first matching layout, time of day dropped; NULL if none matches."""
    s = strip_ws(raw)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])

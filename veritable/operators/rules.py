"""Further quality checks: outliers, inconsistent spellings, type validity, value patterns,
cross-file duplicates and approximate profiles for very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col, nan_as_null, type_class
from veritable.functions.text import normalize, strip_ws
from veritable.operators.common import stack
from veritable.operators.profile import as_text_nan, value_counts

NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BOOLEAN_WORDS = ["true", "false"]
#: Rows that one task groups by their whole content.
GROUPED_ROWS = 250_000


def _numeric_fields(df: DataFrame, columns: Sequence[str] | None) -> list[T.StructField]:
    return [f for f in df.schema.fields
            if (columns is None and type_class(f.dataType) == "numeric") or (columns and f.name in columns)]


def outlier_values(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Per numeric column: quartiles (linear interpolation), Tukey fences and values outside them.

    Quartiles come from the bounded-memory exact quantile search; one more pass counts outliers.
    """
    from veritable.operators.quantiles import exact_quantiles

    fields = _numeric_fields(df, columns)
    quartiles = exact_quantiles(df, [f.name for f in fields], [0.25, 0.75])
    exprs = []
    for i, f in enumerate(fields):
        v = nan_as_null(f.name, f.dataType).cast("double")
        q1, q3 = quartiles[f.name][0.25], quartiles[f.name][0.75]
        if q1 is None:
            lo = hi = None
        else:
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        exprs += [F.count(v).alias(f"n{i}"),
                  (F.count_if((v < F.lit(lo)) | (v > F.lit(hi))) if lo is not None else F.lit(0)).alias(f"o{i}"),
                  F.lit(q1).cast("double").alias(f"a{i}"), F.lit(q3).cast("double").alias(f"b{i}"),
                  F.lit(lo).cast("double").alias(f"l{i}"), F.lit(hi).cast("double").alias(f"h{i}")]
    agg = df.agg(*exprs)
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("values"),
                      F.col(f"a{i}").alias("q1"), F.col(f"b{i}").alias("q3"), F.col(f"l{i}").alias("lower"),
                      F.col(f"h{i}").alias("upper"), F.col(f"o{i}").cast("long").alias("outliers"))
             for i, f in enumerate(fields)]
    return agg.select(stack(cells))


def consistency_issues(df: DataFrame) -> DataFrame:
    """Normal forms (stripped, lower-cased) written in two or more raw spellings, per text column."""
    text = [f.name for f in df.schema.fields if type_class(f.dataType) == "categorical"]
    v = value_counts(df.select(*[col(c) for c in text]))
    grouped = v.groupBy("column_name", normalize(F.col("value")).alias("normal_value")).agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("occurrences").cast("long").alias("rows"))
    return grouped.where(F.col("spellings") >= 2)


def type_validation(df: DataFrame) -> DataFrame:
    """Per text column: non-null values and the shares reading as number, ISO date or boolean."""
    fields = [f for f in df.schema.fields if type_class(f.dataType) == "categorical"]
    exprs = []
    for i, f in enumerate(fields):
        s = strip_ws(col(f.name))
        is_date = s.rlike(ISO_DATE_TEXT) & F.try_to_date(s, "yyyy-MM-dd").isNotNull()
        exprs += [F.count(s).alias(f"n{i}"), F.count_if(s.rlike(NUMBER_TEXT)).alias(f"d{i}"),
                  F.count_if(is_date).alias(f"t{i}"), F.count_if(F.lower(s).isin(BOOLEAN_WORDS)).alias(f"b{i}")]
    agg = df.agg(*exprs)

    def share(name: str, i: int):
        return F.try_divide(F.col(f"{name}{i}").cast("double"), F.col(f"n{i}").cast("double"))

    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("values"),
                      share("d", i).alias("numeric_share"), share("t", i).alias("date_share"),
                      share("b", i).alias("boolean_share")) for i, f in enumerate(fields)]
    return agg.select(stack(cells))


def value_pattern(c) -> F.Column:
    """Every Unicode letter as 'A' and every decimal digit as '9'; other characters kept."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}", "A"), r"\p{Nd}", "9")


def value_patterns(df: DataFrame) -> DataFrame:
    """Per column and character-class pattern: values with it and their share of non-null values."""
    cells = [F.struct(F.lit(f.name).alias("column_name"), value_pattern(as_text_nan(f)).alias("pattern"))
             for f in df.schema.fields]
    p = df.select(stack(cells)).where(F.col("pattern").isNotNull())
    counts = p.groupBy("column_name", "pattern").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    # Column totals are one row per column, joined back (AQE broadcasts them): no task has to
    # hold all patterns of a column, as a window over the column would.
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_values"))
    return counts.join(totals, "column_name").select("column_name", "pattern", "rows",
                                                      (F.col("rows") / F.col("_values")).alias("share"))


def cross_file_duplicates(df: DataFrame, file_column: str, content: Sequence[str]) -> DataFrame:
    """Distinct row contents found under two or more files, with file and copy counts."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(col(file_column).alias("_file"), *[nan_as_null(c, types[c]).alias(c) for c in content])
    # Nearly all rows differ, so adding them up where they are read would only fill memory. They are brought together first, in
    # parts that do not grow with the table. Decimal fractions are left out, as grouping rewrites them and would shuffle again.
    together = [c for c in content if not isinstance(types[c], (T.FloatType, T.DoubleType))] or content
    rows = rows.repartition(df.count() // GROUPED_ROWS + 1, *[col(c) for c in together])
    grouped = rows.groupBy(*[col(c) for c in content]).agg(
        F.count_distinct("_file").cast("long").alias("files"), F.count(F.lit(1)).cast("long").alias("copies"))
    return grouped.where(F.col("files") >= 2)


def preview(df: DataFrame, order_by: Sequence, n: int = 10) -> DataFrame:
    """The first ``n`` rows in the given order with their rank (a distributed take-ordered)."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def approx_numeric_quantiles(df: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                             columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Quantiles within rank error 1/accuracy of n, each one of the column's own values."""
    fields = _numeric_fields(df, columns)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = df.agg(*[F.percentile_approx(nan_as_null(f.name, f.dataType).cast("double"), probs, accuracy)
                   .alias(f"q{i}") for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(float(p)).alias("p"),
                      F.col(f"q{i}")[j].alias("value"))
             for i, f in enumerate(fields) for j, p in enumerate(probabilities)]
    return agg.select(stack(cells))


def approx_repeated_values(df: DataFrame, support: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Values in at least ``support`` of all rows per column, with approximate counts.

    One pass of mergeable frequent-item sketches (``approx_top_k``), one per column; no
    per-value shuffle. With ``max_items`` counters the count error stays far below 0.1% of
    rows, and values are reported from an estimate of 0.95 x support on.
    """
    fields = df.schema.fields
    k = int(2 / support) + 1
    prepared = df.select(*[as_text_nan(f).alias(f"_v{i}") for i, f in enumerate(fields)])
    agg = prepared.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.expr(f"approx_top_k(_v{i}, {k}, {max_items})").alias(f"t{i}")
                         for i in range(len(fields))])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"t{i}").alias("items")) for i, f in enumerate(fields)]
    per_col = agg.select("_n", stack(cells))
    items = per_col.select("_n", "column_name", F.explode("items").alias("it"))
    return items.where(F.col("it.item").isNotNull() & (F.col("it.count") >= F.col("_n") * F.lit(0.95 * support))) \
        .select("column_name", F.col("it.item").alias("value"), F.col("it.count").cast("long").alias("approx_count"))

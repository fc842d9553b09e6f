"""Cleaning: drop repeated rows and identical or sparse columns, normalise text, fill gaps.

Decisions that change the schema (which columns to drop) are taken from per-column
counters, the only values brought to the driver. Fill values reach the rows as scalar
subqueries, so no data passes through the driver and no table is joined to itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col, is_float, nan_as_null, type_class, without_nan
from veritable.functions.text import normalize
from veritable.operators.duplicates import duplicate_columns
from veritable.operators.profile import missing_by_column, value_counts
from veritable.session import cut_lineage


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (missing equal to missing, NaN as missing)."""
    return without_nan(df).dropDuplicates()


def identical_right_columns(df: DataFrame) -> list[str]:
    """Right-hand column of every identical pair, each once, in column order."""
    pairs = duplicate_columns(df).select("column_b", "ordinal_b").distinct().orderBy("ordinal_b").collect()
    return [r.column_b for r in pairs]


def drop_duplicate_columns(df: DataFrame, drop: Sequence[str] | None = None) -> DataFrame:
    """Drop the right-hand column of every pair of identical columns."""
    names = identical_right_columns(df) if drop is None else list(drop)
    return df.drop(*[c for c in names if c in df.columns])


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from and lower-case every text column."""
    return df.select([normalize(col(f.name)).alias(f.name) if _is_text(f.dataType) else col(f.name)
                      for f in df.schema.fields])


def sparse_column_report(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Per column: missing percentage and whether it is strictly over ``threshold``."""
    m = missing_by_column(df)
    return m.select("column_name", "ordinal", "missing_percentage",
                    F.coalesce(F.col("missing_percentage") > F.lit(threshold), F.lit(False)).alias("dropped"))


def sparse_columns(df: DataFrame, threshold: float = 50.0) -> list[str]:
    report = sparse_column_report(df, threshold).where("dropped").orderBy("ordinal").collect()
    return [r.column_name for r in report]


def drop_sparse_columns(df: DataFrame, threshold: float = 50.0, drop: Sequence[str] | None = None) -> DataFrame:
    names = sparse_columns(df, threshold) if drop is None else list(drop)
    return df.drop(*[c for c in names if c in df.columns])


def numeric_fill_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if type_class(f.dataType) == "numeric"]


def fill_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill missing numeric cells with the column's exact median; filled columns become double.

    Medians come from the bounded-memory exact quantile search, one number per column.
    """
    names = list(columns) if columns is not None else numeric_fill_columns(df)
    if not names:
        return df
    from veritable.operators.quantiles import exact_quantiles

    medians = exact_quantiles(df, names, [0.5])
    out = []
    for f in df.schema.fields:
        if f.name in names:
            fill = F.lit(medians[f.name][0.5]).cast("double")
            out.append(F.coalesce(nan_as_null(f.name, f.dataType).cast("double"), fill).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(out)


def fill_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL text cells with the column's most frequent value (ties: smallest value).

    Modes come from the shared value-count frame: one shuffle, then the top value per
    column by ``min(struct(-count, value))``, a partial-aggregation-friendly arg-max.
    """
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields if _is_text(f.dataType)]
    if not names:
        return df
    v = value_counts(df.select(*[col(n) for n in names]))
    best = v.groupBy("column_name").agg(F.min(F.struct((-F.col("occurrences")).alias("neg"), "value")).alias("b"))
    modes = best.agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.col("b.value")))).alias("m"))
    scalar = modes.scalar()
    return df.select([F.coalesce(col(f.name), F.element_at(scalar, F.lit(f.name))).alias(f.name)
                      if f.name in names else col(f.name) for f in df.schema.fields])


# ---------------------------------------------------------------- pipelines

CLEANING_STEPS = ["drop_duplicate_rows", "drop_duplicate_columns", "normalize_text", "drop_sparse_columns",
                  "fill_median", "fill_mode"]
DEFAULT_STEPS = ["drop_duplicate_rows", "drop_duplicate_columns"]


@dataclass
class Cleaned:
    """A cleaned table, the frames after each step, and what each step removed."""

    table: DataFrame
    stages: list[tuple[str, DataFrame, DataFrame]] = field(default_factory=list)
    dropped_columns: dict[str, list[str]] = field(default_factory=dict)

    def audit(self) -> DataFrame:
        """One row per step: rows and columns before and after, and what it removed.

        Only duplicate-row removal changes the row count, so the audit counts the input and
        each de-duplicated table once; every other step keeps the count it was given.
        """
        if not self.stages:
            raise ValueError("no cleaning step was applied")
        counts: list[DataFrame] = []
        for order, (step, _, after) in enumerate(self.stages):
            if step in ("input", "drop_duplicate_rows"):
                counts.append(after.agg(F.count(F.lit(1)).cast("long").alias("n"))
                              .select(F.lit(order).alias("k"), "n"))
        known = reduce(DataFrame.unionByName, counts)
        rows = []
        for order, (step, before, after) in enumerate(self.stages):
            rows.append((order, step, len(before.columns), len(after.columns),
                         ", ".join(self.dropped_columns.get(step, []))))
        spark = self.table.sparkSession
        steps = spark.createDataFrame(rows, "k int, step string, columns_before int, columns_after int, "
                                            "dropped_columns string")
        from pyspark.sql import Window

        w = Window.orderBy("k")
        filled = steps.join(known, "k", "left").withColumn(
            "rows_after", F.last("n", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return filled.withColumn("rows_before", F.lag("rows_after").over(w)).where(F.col("step") != "input") \
            .select(F.col("k").alias("step_order"), "step", "rows_before", "rows_after", "columns_before",
                    "columns_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                    (F.col("columns_before") - F.col("columns_after")).alias("columns_removed"), "dropped_columns")


def clean(df: DataFrame, steps: Sequence[str] = DEFAULT_STEPS, sparse_threshold: float = 50.0,
          materialize_after_dedup: bool = False) -> Cleaned:
    """Apply the chosen steps in their fixed order.

    Identical and sparse columns are judged on the original table; median and mode fills
    use the table as cleaned so far. A column dropped by both rules is dropped once.
    """
    chosen = [s for s in CLEANING_STEPS if s in set(steps)]
    unknown = set(steps) - set(CLEANING_STEPS)
    if unknown:
        raise ValueError(f"unknown cleaning steps: {sorted(unknown)}")
    identical = identical_right_columns(df) if "drop_duplicate_columns" in chosen else []
    sparse = sparse_columns(df, sparse_threshold) if "drop_sparse_columns" in chosen else []
    current = df
    result = Cleaned(table=df)
    # The original row count heads the audit, as the "before" of the first step.
    result.stages.append(("input", df, df))
    for step in chosen:
        before = current
        if step == "drop_duplicate_rows":
            current = drop_duplicate_rows(current)
            if materialize_after_dedup:
                current = cut_lineage(current)
        elif step == "drop_duplicate_columns":
            gone = [c for c in identical if c in current.columns]
            result.dropped_columns[step] = gone
            current = current.drop(*gone)
        elif step == "normalize_text":
            current = normalize_text(current)
        elif step == "drop_sparse_columns":
            gone = [c for c in sparse if c in current.columns]
            result.dropped_columns[step] = gone
            current = current.drop(*gone)
        elif step == "fill_median":
            current = fill_median(current)
        elif step == "fill_mode":
            current = fill_mode(current)
        result.stages.append((step, before, current))
    result.table = current
    return result


def cleaning_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, columns and cells removed between two versions of a table."""
    from veritable.operators.common import with_row_of

    b = before.agg(F.count(F.lit(1)).cast("long").alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).cast("long").alias("rows_after"))
    cb, ca = len(before.columns), len(after.columns)
    return with_row_of(b, a).select(
        "rows_before", F.lit(cb).cast("int").alias("columns_before"), "rows_after",
        F.lit(ca).cast("int").alias("columns_after"),
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        F.lit(cb - ca).cast("int").alias("columns_removed"),
        (F.col("rows_before") * cb - F.col("rows_after") * ca).cast("long").alias("cells_removed"))


def clean_until_stable(df: DataFrame, max_rounds: int = 100) -> tuple[DataFrame, int]:
    """Repeat duplicate removal then text normalisation until a round changes nothing.

    Each round is materialised in the shared checkpoint folder, so lineage stays short
    and a lost executor recomputes one round, not all of them.
    """
    text = [f.name for f in df.schema.fields if _is_text(f.dataType)]
    current = df
    rows = current.count()
    for rounds in range(1, max_rounds + 1):
        distinct = drop_duplicate_rows(current)
        changed = reduce(lambda a, b: a | b, [~col(n).eqNullSafe(normalize(col(n))) for n in text], F.lit(False))
        stats = distinct.agg(F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed")).first()
        nxt = cut_lineage(normalize_text(distinct))
        if stats["rows"] == rows and stats["changed"] == 0:
            return nxt, rounds
        rows = stats["rows"]
        current = nxt
    raise RuntimeError(f"cleaning did not settle within {max_rounds} rounds")


__all__ = ["drop_duplicate_rows", "drop_duplicate_columns", "normalize_text", "sparse_column_report",
           "drop_sparse_columns", "fill_median", "fill_mode", "clean", "Cleaned", "cleaning_impact",
           "clean_until_stable"]

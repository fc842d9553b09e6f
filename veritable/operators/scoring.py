"""Table health: missing share, removable duplicates, identical columns and repeats,
combined into a 0-100 quality score, a duplicate severity and a colour band.

The metrics come from three plans that each scale independently: one aggregate pass
(missing cells and column-pair agreement), one row-grouping shuffle and one value-count
shuffle. Per-group health (``by``) reuses the same plans with the group columns as keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.functions.columns import col, missing, pct
from veritable.operators.common import (GROUP_KEY, data_fields, drop_group_key, group_agg, keys,
                                        with_group_key, with_row_of)
from veritable.operators.duplicates import (PAIR_CHUNK, column_agreement, identical_column_groups,
                                            row_duplicate_counts)
from veritable.operators.profile import column_value_stats

# Deductions from 100: (weight, metric, cap), applied in this order.
SCORE_DEDUCTIONS = [
    (0.5, "missing_percentage", 30.0),
    (0.2, "removable_percentage", 15.0),
    (5.0, "identical_pairs", 10.0),
    (1.0, "repeat_columns", 10.0),
    (2.0, "consistency_issues", 15.0),
]
BAND_GREEN = 80
BAND_YELLOW = 60


def quality_score(missing_percentage: Column, removable_percentage: Column, identical_pairs: Column,
                  repeat_columns: Column, consistency_issues: Column | None = None) -> Column:
    """100 minus five capped deductions, truncated toward zero and floored at 0."""
    metrics = {"missing_percentage": missing_percentage, "removable_percentage": removable_percentage,
               "identical_pairs": identical_pairs, "repeat_columns": repeat_columns,
               "consistency_issues": consistency_issues if consistency_issues is not None else F.lit(0)}
    score: Column = F.lit(100.0)
    for weight, name, cap in SCORE_DEDUCTIONS:
        score = score - F.least(F.lit(weight) * F.coalesce(metrics[name].cast("double"), F.lit(0.0)), F.lit(cap))
    return F.greatest(score.cast("int"), F.lit(0))


def duplicate_severity(removable: Column, removable_percentage: Column, left_columns: Column,
                       repeat_columns: Column) -> Column:
    """Good, Low, Medium or High; the first matching rule wins."""
    p = F.coalesce(removable_percentage, F.lit(0.0))
    return (F.when((removable == 0) & (left_columns == 0) & (repeat_columns == 0), F.lit("Good"))
            .when((p < 5) & (left_columns == 0), F.lit("Low"))
            .when((p < 10) & (left_columns <= 1), F.lit("Medium"))
            .otherwise(F.lit("High")))


def score_band(score: Column) -> Column:
    return (F.when(score >= BAND_GREEN, F.lit("green"))
            .when(score >= BAND_YELLOW, F.lit("yellow"))
            .otherwise(F.lit("red")))


def _cell_counters(df: DataFrame, by: Sequence[str]) -> list[Column]:
    """Missing cells and rows with any missing cell, as aggregate expressions."""
    fields = data_fields(df, by)
    flags = [missing(f.name, f.dataType) for f in fields]
    missing_cells = reduce(lambda a, b: a + b, [F.count_if(m).cast("long") for m in flags], F.lit(0).cast("long"))
    any_missing = reduce(lambda a, b: a | b, flags, F.lit(False))
    return [missing_cells.alias("missing_cells"), F.count_if(any_missing).cast("long").alias("rows_with_missing")]


def _cell_and_pair_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cell counters and identical-pair metrics per group, from one aggregate pass over the rows.

    Columns: keys, row_count, missing_cells, rows_with_missing, identical_pairs, left_columns
    (distinct left-hand columns L) and pair_columns (every column in an identical pair).
    """
    n_fields = len(data_fields(df, by))
    if n_fields * (n_fields - 1) // 2 > PAIR_CHUNK:
        return _wide_metrics(df, by)
    a = column_agreement(df, by, extra=_cell_counters(df, by))
    if n_fields < 2:
        cells = group_agg(df, by, F.count(F.lit(1)).cast("long").alias("row_count"), *_cell_counters(df, by))
        return cells.select(*keys(by), "row_count", "missing_cells", "rows_with_missing",
                            F.lit(0).cast("long").alias("identical_pairs"), F.lit(0).cast("long").alias("left_columns"),
                            F.array().cast("array<string>").alias("pair_columns"))
    ident = (F.col("row_count") > 0) & (F.col("matches") == F.col("row_count"))
    both_ends = F.array(F.struct("ordinal_a", "column_a"),
                        F.struct(F.col("ordinal_b").alias("ordinal_a"), F.col("column_b").alias("column_a")))
    one = a.groupBy(*[col(b) for b in by]).agg(
        F.max("row_count").alias("row_count"), F.max("missing_cells").alias("missing_cells"),
        F.max("rows_with_missing").alias("rows_with_missing"),
        F.count_if(ident).cast("long").alias("identical_pairs"),
        F.count_distinct(F.when(ident, F.col("column_a"))).cast("long").alias("left_columns"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(ident, both_ends))))).alias("_pcols"))
    one = with_group_key(one.select(*[col(b) for b in by], "row_count", "missing_cells", "rows_with_missing",
                                    "identical_pairs", "left_columns",
                                    F.col("_pcols.column_a").alias("pair_columns")), by)
    return one


def _wide_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The counters of :func:`_cell_and_pair_metrics` for wide tables, via column fingerprints."""
    cells = group_agg(df, by, F.count(F.lit(1)).cast("long").alias("row_count"), *_cell_counters(df, by))
    ident = with_group_key(identical_column_groups(df, by), by)
    both_ends = F.array(F.struct("ordinal_a", "column_a"),
                        F.struct(F.col("ordinal_b").alias("ordinal_a"), F.col("column_b").alias("column_a")))
    per_group = ident.groupBy(*keys(by)).agg(
        F.count(F.lit(1)).cast("long").alias("identical_pairs"),
        F.count_distinct("column_a").cast("long").alias("left_columns"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(both_ends)))).alias("_pcols"))
    per_group = per_group.select(*keys(by), "identical_pairs", "left_columns",
                                 F.col("_pcols.column_a").alias("pair_columns"))
    out = cells.join(per_group, keys(by), "left")
    return out.select(*keys(by), "row_count", "missing_cells", "rows_with_missing",
                      F.coalesce("identical_pairs", F.lit(0)).cast("long").alias("identical_pairs"),
                      F.coalesce("left_columns", F.lit(0)).cast("long").alias("left_columns"),
                      F.coalesce("pair_columns", F.array().cast("array<string>")).alias("pair_columns"))


def _repeat_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    stats = column_value_stats(df, by)
    per_group = stats.groupBy(*[col(b) for b in by]).agg(
        F.count_if("has_repeats").cast("long").alias("repeat_columns"))
    return with_group_key(per_group, by)


def health_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All table-health counters and the derived score, severity and band, one row per group."""
    n_cols = len(data_fields(df, by))
    counters = _cell_and_pair_metrics(df, by)
    rows = row_duplicate_counts(df, by).select(*keys(by), "unique_rows", "total_duplicates",
                                               "removable_duplicates")
    repeats = _repeat_metrics(df, by)
    k = keys(by)
    if by:
        joined = counters.join(rows, on=k, how="left").join(repeats, on=k, how="left")
    else:
        joined = counters
        for part in (rows, repeats):
            joined = with_row_of(joined, part.drop(GROUP_KEY))
    total_cells = F.col("row_count") * F.lit(n_cols)
    mp = F.coalesce(pct(F.col("missing_cells"), total_cells), F.lit(0.0))
    removable = F.coalesce(F.col("removable_duplicates"), F.lit(0)).cast("long")
    rp = F.coalesce(pct(removable, F.col("row_count")), F.lit(0.0))
    ip = F.coalesce(F.col("identical_pairs"), F.lit(0)).cast("long")
    left = F.coalesce(F.col("left_columns"), F.lit(0)).cast("long")
    rc = F.coalesce(F.col("repeat_columns"), F.lit(0)).cast("long")
    base = joined.select(
        *k, "row_count", F.lit(n_cols).cast("int").alias("column_count"), "missing_cells",
        "rows_with_missing", mp.alias("missing_percentage"),
        F.coalesce(F.col("unique_rows"), F.lit(0)).cast("long").alias("unique_rows"),
        F.coalesce(F.col("total_duplicates"), F.lit(0)).cast("long").alias("total_duplicates"),
        removable.alias("removable_duplicates"), rp.alias("removable_percentage"),
        ip.alias("identical_pairs"), left.alias("left_columns"),
        F.coalesce(F.col("pair_columns"), F.array().cast("array<string>")).alias("pair_columns"),
        rc.alias("repeat_columns"))
    score = quality_score(F.col("missing_percentage"), F.col("removable_percentage"),
                          F.col("identical_pairs"), F.col("repeat_columns"))
    out = base.withColumn("quality_score", score) \
        .withColumn("severity", duplicate_severity(F.col("removable_duplicates"), F.col("removable_percentage"),
                                                   F.col("left_columns"), F.col("repeat_columns"))) \
        .withColumn("band", score_band(F.col("quality_score")))
    return drop_group_key(out, by)


HEALTH_COLUMNS = ["row_count", "column_count", "missing_cells", "missing_percentage", "removable_duplicates",
                  "removable_percentage", "identical_pairs", "repeat_columns", "quality_score", "severity", "band"]


def table_health(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How healthy a table (or each group) is: the counts behind the score, and the score."""
    return health_metrics(df, by).select(*[col(b) for b in by], *HEALTH_COLUMNS)


def profile_table(df: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Every profiling count of one table in one row."""
    from veritable.operators.duplicates import similar_columns

    from veritable.operators.profile import _class_counts

    h = health_metrics(df)
    similar = similar_columns(df, threshold).agg(F.count(F.lit(1)).cast("long").alias("similar_pairs"))
    counts = _class_counts(df.schema.fields)
    classes = df.sparkSession.range(1).select(*[F.lit(counts[c]).cast("int").alias(f"{c}_columns")
                                                for c in ("numeric", "categorical", "datetime")])
    out = with_row_of(with_row_of(h, similar), classes)
    return out.select(
        "row_count", "column_count", "missing_cells", "missing_percentage", "unique_rows", "total_duplicates",
        "removable_duplicates",
        F.when(F.col("row_count") > 0, F.col("removable_percentage")).alias("duplicate_percentage"),
        "identical_pairs", "similar_pairs", "repeat_columns", "numeric_columns", "categorical_columns",
        "datetime_columns")

"""Duplicate detection: repeated rows, identical and similar columns, repeated values.

Rows are compared on every column with missing equal to missing (NaN is missing), by
grouping on the row itself: Spark's partial aggregation collapses hot rows on the map
side, so a row repeated a billion times costs one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import as_text, col, is_float, missing, nan_as_null, pct
from veritable.operators.common import (data_fields, drop_group_key, group_agg, keys,
                                        pct_round2, stack, with_group_key, with_row_of)
from veritable.operators.profile import value_counts

PAIR_CHUNK = 256
#: Parts over which the rows of one set of identical rows are spread.
SET_PARTS = 64


# ---------------------------------------------------------------- rows

def normalized_rows(df: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """The table with NaN as NULL, and the names of the compared columns."""
    fields = data_fields(df, by)
    out = df.select(*[col(b) for b in by], *[nan_as_null(f.name, f.dataType).alias(f.name) for f in fields])
    return out, [f.name for f in fields]


def row_groups(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """G: one row per group of identical rows with its ``_count``."""
    norm, names = normalized_rows(df, by)
    return norm.groupBy(*[col(b) for b in by], *[col(n) for n in names]).agg(F.count(F.lit(1)).alias("_count"))


def row_duplicate_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``row_count``, ``unique_rows``, ``total_duplicates``, ``removable_duplicates``."""
    g = row_groups(df, by)
    agg = group_agg(g, by,
                    F.sum("_count").alias("_n"),
                    F.count(F.lit(1)).alias("unique_rows"),
                    F.sum(F.when(F.col("_count") >= 2, F.col("_count"))).alias("_dups"))
    return agg.select(*keys(by),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("row_count"),
                      F.col("unique_rows").cast("long").alias("unique_rows"),
                      F.coalesce(F.col("_dups"), F.lit(0)).cast("long").alias("total_duplicates"),
                      (F.coalesce(F.col("_n"), F.lit(0)) - F.col("unique_rows")).cast("long")
                      .alias("removable_duplicates"))


def row_duplicate_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows, rows in duplicate sets, removable rows and the removable share."""
    c = row_duplicate_counts(df, by)
    out = c.select(*keys(by), "unique_rows", "total_duplicates", "removable_duplicates",
                   pct(F.col("removable_duplicates"), F.col("row_count")).alias("duplicate_percentage"))
    return drop_group_key(out, by)


def flag_duplicate_rows(df: DataFrame, position: str, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: whether it is in a set of identical rows, and whether it is not the first.

    ``position`` names a column holding the row's position; it is not compared. The set
    sizes and first positions are aggregated per set and part, summed over the parts, and joined
    back on both (the row is a struct, so NULL fields match), so a set that holds a large share
    of the table is spread over ``SET_PARTS`` join keys.
    """
    fields = [f for f in df.schema.fields if f.name != position]
    key = F.struct(*[nan_as_null(f.name, f.dataType).alias(f.name) for f in fields])
    part = F.pmod(F.xxhash64(col(position)), F.lit(SET_PARTS))
    keyed = df.select(col(position).alias("_pos"), *[col(c).alias(c) for c in carry], key.alias("_row"), part.alias("_part"))
    parts = keyed.groupBy("_row", "_part").agg(F.count(F.lit(1)).alias("_count"), F.min("_pos").alias("_first"))
    whole = Window.partitionBy("_row")
    sets = parts.select("_row", "_part", F.sum("_count").over(whole).alias("_count"), F.min("_first").over(whole).alias("_first"))
    joined = keyed.join(sets, on=["_row", "_part"])
    return joined.select(F.col("_pos").alias(position), *[col(c) for c in carry],
                         (F.col("_count") >= 2).alias("in_duplicate_set"),
                         (F.col("_pos") > F.col("_first")).alias("is_repeat"))


def duplicate_examples(df: DataFrame, position: str, k: int = 5) -> DataFrame:
    """The first ``k`` sets of identical rows in value order, with size and positions.

    Sets holding any missing value are left out. The top ``k`` is a distributed
    take-ordered over the grouped rows; positions come from joining the ``k`` kept sets
    (a broadcast bounded by ``k``) back to the rows.
    """
    fields = [f for f in df.schema.fields if f.name != position]
    names = [f.name for f in fields]
    norm = df.select(col(position).alias("_pos"), *[nan_as_null(f.name, f.dataType).alias(f.name) for f in fields])
    complete = norm.where(~F.exists(F.array(*[col(n).isNull() for n in names]), lambda x: x)) \
        if names else norm
    sets = complete.groupBy(*[col(n) for n in names]).agg(F.count(F.lit(1)).alias("row_count")) \
        .where(F.col("row_count") >= 2)
    top = sets.orderBy(*[col(n).asc() for n in names]).limit(k)
    ranked = top.withColumn("example_rank", F.row_number().over(Window.orderBy(*[col(n) for n in names])))
    members = complete.join(F.broadcast(ranked.select("example_rank", *[col(n) for n in names])), on=names)
    positions = members.groupBy("example_rank").agg(F.sort_array(F.collect_list("_pos")).alias("row_positions"))
    out = ranked.join(positions, on="example_rank")
    return out.select(F.col("example_rank").cast("int").alias("example_rank"), *[col(n) for n in names],
                      F.col("row_count").cast("long").alias("row_count"),
                      F.col("row_positions").cast("array<bigint>").alias("row_positions"))


# ---------------------------------------------------------------- column pairs

def _pair_equal(a: T.StructField, b: T.StructField) -> Column:
    """Cells agree: as text, missing equal to missing. Same non-float types compare natively."""
    same_native = (a.dataType == b.dataType and not is_float(a.dataType)
                   and not isinstance(a.dataType, (T.MapType, T.ArrayType, T.StructType)))
    if same_native:
        return col(a.name).eqNullSafe(col(b.name))
    left = as_text(a.name, a.dataType)
    right = as_text(b.name, b.dataType)
    if is_float(a.dataType):
        left = F.when(missing(a.name, a.dataType), F.lit(None).cast("string")).otherwise(left)
    if is_float(b.dataType):
        right = F.when(missing(b.name, b.dataType), F.lit(None).cast("string")).otherwise(right)
    return left.eqNullSafe(right)


def column_agreement(df: DataFrame, by: Sequence[str] = (), chunk: int = PAIR_CHUNK,
                     extra: Sequence[Column] = ()) -> DataFrame:
    """Per group and column pair ``i < j``: rows where the two columns agree as text.

    Columns: by..., ``row_count``, ``column_a``, ``column_b``, ``ordinal_a``, ``ordinal_b``,
    ``matches``, plus any ``extra`` aggregates (named), computed in the same pass and repeated
    on every pair row of the first chunk. Each chunk of pairs is one aggregate pass with a
    ``count_if`` per pair; wide tables are split into chunks so generated code stays small.
    """
    fields = data_fields(df, by)
    pairs = [(i, j) for i in range(len(fields)) for j in range(i + 1, len(fields))]
    spark = df.sparkSession
    extra_names = [e._jc.toString().split(" AS ")[-1].strip("`") for e in extra]
    if not pairs:
        schema = ", ".join([f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by] +
                           ["row_count bigint, column_a string, column_b string, ordinal_a int, "
                            "ordinal_b int, matches bigint"] + [f"`{n}` bigint" for n in extra_names])
        return spark.createDataFrame([], schema)
    parts = []
    for start in range(0, len(pairs), chunk):
        batch = pairs[start:start + chunk]
        carried = list(extra) if start == 0 else []
        agg = group_agg(df, by, F.count(F.lit(1)).alias("row_count"), *carried,
                        *[F.count_if(_pair_equal(fields[i], fields[j])).alias(f"_p{n}")
                          for n, (i, j) in enumerate(batch)])
        cells = [F.struct(F.lit(fields[i].name).alias("column_a"), F.lit(fields[j].name).alias("column_b"),
                          F.lit(i + 1).alias("ordinal_a"), F.lit(j + 1).alias("ordinal_b"),
                          F.col(f"_p{n}").cast("long").alias("matches"))
                 for n, (i, j) in enumerate(batch)]
        extras = [F.col(n).cast("long").alias(n) if start == 0 else F.lit(None).cast("long").alias(n)
                  for n in extra_names]
        parts.append(drop_group_key(agg.select(*keys(by), F.col("row_count").cast("long").alias("row_count"),
                                               *extras, stack(cells)), by))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_columns(df: DataFrame, by: Sequence[str] = (), agreement: DataFrame | None = None) -> DataFrame:
    """Column pairs equal on every row (none on an empty table).

    Wide tables (more pairs than one aggregate holds) use column fingerprints instead of
    comparing every pair; see :func:`identical_column_groups`.
    """
    n = len(data_fields(df, by))
    if agreement is None and n * (n - 1) // 2 > PAIR_CHUNK:
        return identical_column_groups(df, by).where(F.col("row_count") > 0).drop("row_count")
    a = agreement if agreement is not None else column_agreement(df, by)
    return a.where((F.col("row_count") > 0) & (F.col("matches") == F.col("row_count"))) \
        .select(*[col(b) for b in by], "column_a", "column_b", "ordinal_a", "ordinal_b")


def similar_columns(df: DataFrame, threshold: float = 80.0, by: Sequence[str] = (),
                    agreement: DataFrame | None = None) -> DataFrame:
    """Non-identical pairs agreeing on at least ``threshold`` percent of rows (tested unrounded)."""
    a = agreement if agreement is not None else column_agreement(df, by)
    sim = pct(F.col("matches"), F.col("row_count"))
    return a.where((F.col("row_count") > 0) & (F.col("matches") < F.col("row_count")) & (sim >= threshold)) \
        .select(*[col(b) for b in by], "column_a", "column_b",
                pct_round2(F.col("matches"), F.col("row_count")).alias("similarity"))


def similarity_matrix(df: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Symmetric matrix over the columns in an identical or similar pair.

    Built from the pair aggregate itself (every pair ``i < j`` is already a row there), so
    no cross join is needed: keep pairs whose both ends are nodes, mirror them, add the diagonal.
    The aggregate has one row per column pair, so it is cached and the table is read once.
    """
    a = column_agreement(df).cache()
    sim = pct(F.col("matches"), F.col("row_count"))
    flagged = a.where((F.col("row_count") > 0) & (sim >= threshold))
    nodes = flagged.select(F.col("column_a").alias("node")).union(flagged.select(F.col("column_b"))).distinct()
    value = F.when(F.col("matches") == F.col("row_count"), F.lit(100.0)) \
        .when(sim >= threshold, pct_round2(F.col("matches"), F.col("row_count"))).otherwise(F.lit(0.0))
    inner = a.join(nodes.withColumnRenamed("node", "column_a"), "column_a", "left_semi") \
        .join(nodes.withColumnRenamed("node", "column_b"), "column_b", "left_semi") \
        .select("column_a", "column_b", value.alias("similarity"))
    both = inner.select(F.col("column_a").alias("row_column"), F.col("column_b").alias("col_column"), "similarity") \
        .unionByName(inner.select(F.col("column_b").alias("row_column"), F.col("column_a").alias("col_column"),
                                  "similarity"))
    diagonal = nodes.select(F.col("node").alias("row_column"), F.col("node").alias("col_column"),
                            F.lit(100.0).alias("similarity"))
    return both.unionByName(diagonal)


# ---------------------------------------------------------------- repeated values

def _with_row_count(df: DataFrame, target: DataFrame, by: Sequence[str]) -> DataFrame:
    """``target`` with ``_n``, the row count of its group of ``df`` (whole table without ``by``)."""
    if not by:
        return with_group_key(with_row_of(target, df.agg(F.count(F.lit(1)).alias("_n"))), by)
    n = group_agg(df, by, F.count(F.lit(1)).alias("_n"))
    return target.join(n, on=list(by))


def repeated_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every non-missing value seen in two or more rows of its column, with its share of all rows."""
    v = value_counts(df, by).where(F.col("occurrences") >= 2)
    joined = _with_row_count(df, v, by)
    out = joined.select(*keys(by), "column_name", "value", F.col("occurrences").cast("long").alias("occurrences"),
                        pct_round2(F.col("occurrences"), F.col("_n")).alias("percentage"))
    return drop_group_key(out, by)


def repeated_value_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per column with repeats: repeated values, rows they cover and that share of all rows."""
    v = value_counts(df, by).where(F.col("occurrences") >= 2)
    per_col = v.groupBy(*[col(b) for b in by], "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("repeated_values"),
        F.sum("occurrences").cast("long").alias("rows_covered"))
    joined = _with_row_count(df, per_col, by)
    out = joined.select(*keys(by), "column_name", "repeated_values", "rows_covered",
                        pct_round2(F.col("rows_covered"), F.col("_n")).alias("percentage"))
    return drop_group_key(out, by)


__all__ = ["normalized_rows", "row_groups", "row_duplicate_counts", "row_duplicate_stats",
           "flag_duplicate_rows", "duplicate_examples", "column_agreement", "duplicate_columns",
           "similar_columns", "similarity_matrix", "repeated_values", "repeated_value_summary", "stack"]


def identical_column_groups(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Identical column pairs of wide tables in two passes instead of one per chunk of pairs.

    Pass 1 fingerprints every column (per group): two independent XOR aggregates of 64-bit
    hashes of (row id, cell text), with missing cells hashed as a marker, so equal columns get
    equal prints (XOR is order-free and cannot overflow).
    Columns sharing a print are candidates; pass 2 checks each candidate exactly against the
    first column of its candidate group. Output rows as in :func:`duplicate_columns`, plus
    ``row_count``.
    """
    fields = data_fields(df, by)
    texts = [as_text(f.name, f.dataType) if not is_float(f.dataType) else
             F.when(missing(f.name, f.dataType), F.lit(None).cast("string")).otherwise(as_text(f.name, f.dataType))
             for f in fields]
    rid = F.monotonically_increasing_id()
    base = df.select(*[col(b) for b in by], rid.alias("_rid"), *[t.alias(f"_t{i}") for i, t in enumerate(texts)])
    marker = F.lit("\u0000missing")
    prints = group_agg(base, by, F.count(F.lit(1)).alias("row_count"), *[e for i in range(len(fields)) for e in (
        F.bit_xor(F.xxhash64("_rid", F.coalesce(f"_t{i}", marker))).alias(f"_a{i}"),
        F.bit_xor(F.xxhash64(F.coalesce(f"_t{i}", marker), F.lit("print"), "_rid")).alias(f"_b{i}"))])
    cells = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("ordinal"), F.col(f"_a{i}").alias("a"),
                      F.col(f"_b{i}").alias("b")) for i, f in enumerate(fields)]
    per_column = prints.select(*keys(by), "row_count", stack(cells))
    groups = per_column.groupBy(*keys(by), "a", "b").agg(F.min(F.struct("ordinal", "column")).alias("rep"),
                                                         F.count(F.lit(1)).alias("k"))
    candidates = per_column.join(groups.where(F.col("k") >= 2), [*keys(by), "a", "b"]) \
        .where(F.col("ordinal") != F.col("rep.ordinal")) \
        .select(*keys(by), "row_count", F.col("rep.column").alias("column_a"), F.col("rep.ordinal").alias("ordinal_a"),
                F.col("column").alias("column_b"), F.col("ordinal").alias("ordinal_b"))
    found = candidates.collect()
    if not found:
        return candidates.drop("row_count").withColumn("row_count", F.lit(0).cast("long")).limit(0) \
            .select(*[col(b) for b in by], "column_a", "column_b", "ordinal_a", "ordinal_b", "row_count")
    checks = sorted({(r.column_a, r.ordinal_a, r.column_b, r.ordinal_b) for r in found}, key=lambda x: (x[1], x[3]))
    index = {f.name: f for f in fields}
    verified = group_agg(df, by, F.count(F.lit(1)).alias("row_count"),
                         *[F.count_if(_pair_equal(index[a], index[b])).alias(f"_v{n}")
                           for n, (a, _, b, _) in enumerate(checks)])
    rows = [F.struct(F.lit(a).alias("rep"), F.lit(oa).alias("rep_ordinal"), F.lit(b).alias("column"),
                     F.lit(ob).alias("ordinal"), F.col(f"_v{n}").alias("m")) for n, (a, oa, b, ob) in enumerate(checks)]
    members = verified.select(*keys(by), "row_count", stack(rows)) \
        .where((F.col("row_count") > 0) & (F.col("m") == F.col("row_count")))
    # Every verified member equals its group's first column, so all members of a group are equal:
    # the pairs are the representative with each member, and each two members with each other.
    reps = members.select(*keys(by), "row_count", F.col("rep").alias("column"), F.col("rep_ordinal").alias("ordinal"),
                          F.col("rep").alias("_g")).distinct()
    all_members = members.select(*keys(by), "row_count", "column", "ordinal", F.col("rep").alias("_g")).unionByName(reps)
    a, b = all_members.alias("x"), all_members.alias("y")
    cond = [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys(by)] + \
        [F.col("x._g") == F.col("y._g"), F.col("x.ordinal") < F.col("y.ordinal")]
    pairs = a.join(b, cond).select(*[F.col(f"x.{k}").alias(k) for k in keys(by)],
                                   F.col("x.column").alias("column_a"), F.col("y.column").alias("column_b"),
                                   F.col("x.ordinal").alias("ordinal_a"), F.col("y.ordinal").alias("ordinal_b"),
                                   F.col("x.row_count").alias("row_count"))
    # A column can equal the first columns of several candidate groups, which then name the same pair.
    return drop_group_key(pairs.distinct(), by)

"""Compact per-dataset digests for the commentary model.

A digest is one JSON text per dataset: its name and shape, its first three rows, each
column's type, distinct count and first three values, and its quality counts. Every part is
a grouped aggregate keyed by dataset; the top-3 picks use ``row_number`` limits that Spark
applies per task before shuffling, so hot datasets cost no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritable.functions.columns import col
from veritable.operators import profile as prof
from veritable.operators.cell_profile import cell_table_health
from veritable.operators.scoring import health_metrics

SAMPLE_ROWS = 3
SAMPLE_VALUES = 3
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _shown(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    types = dict(df.dtypes)
    return [F.date_format(col(c), TIME_FORMAT).alias(c) if types[c].startswith("timestamp") else col(c)
            for c in columns]


def table_digests(df: DataFrame, by: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Digest per value of ``by`` over ``columns``, rows ordered by ``order_by`` (stored order)."""
    first = Window.partitionBy(col(by)).orderBy(*[col(o) for o in order_by])
    samples = df.select(col(by), *[col(o) for o in order_by], F.struct(*_shown(df, columns)).alias("row")) \
        .withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= SAMPLE_ROWS) \
        .groupBy(col(by)).agg(F.array_sort(F.collect_list(F.struct("_r", "row"))).alias("_s")) \
        .select(col(by), F.col("_s.row").alias("sample_rows"))
    data = df.select(col(by), *[col(c) for c in columns])
    types = dict(data.dtypes)
    values = prof.column_samples(df.select(col(by), *[col(o) for o in order_by], *[col(c) for c in columns]),
                                 order_by=list(order_by), k=SAMPLE_VALUES, by=[by]) \
        .groupBy(col(by), "column_name").agg(F.array_sort(F.collect_list(F.struct("sample_rank", "value"))).alias("_v"))
    cards = prof.column_value_stats(data, [by])
    dtype = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))]), F.col("column_name"))
    per_column = values.join(cards, [by, "column_name"], "full").select(
        col(by), F.struct("column_name", dtype.alias("type"),
                          F.coalesce("distinct_values", F.lit(0)).alias("unique_values"),
                          F.col("_v.value").alias("sample_values")).alias("c"))
    described = per_column.groupBy(col(by)).agg(F.sort_array(F.collect_list("c")).alias("columns"))
    health = health_metrics(data, [by]).select(
        col(by), "row_count", "column_count",
        F.struct("missing_cells", "missing_percentage", "removable_duplicates", "removable_percentage",
                 "identical_pairs", "repeat_columns", "quality_score").alias("quality_issues"))
    out = health.join(samples, by, "left").join(described, by, "left")
    digest = F.to_json(F.struct(F.struct(col(by).cast("string").alias("name"), "row_count", "column_count")
                                .alias("metadata"), "sample_rows", "columns", "quality_issues"))
    return out.select(col(by), "row_count", "column_count", digest.alias("digest"))


def cell_digests(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Digest per table held in long cell format (row 0 is the header)."""
    keys = list(keys)
    data = cells.where(F.col("row_number") >= 1)
    samples = data.where(F.col("row_number") <= SAMPLE_ROWS).groupBy(*keys, "row_number").agg(
        F.array_sort(F.collect_list(F.struct("column_number", "column_name", "value"))).alias("_cells")) \
        .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("row_number", "_cells"))).alias("_s")) \
        .select(*keys, F.transform("_s", lambda r: F.transform(r["_cells"], lambda c: F.struct(
            c["column_name"].alias("column"), c["value"].alias("value")))).alias("sample_rows"))
    present = data.where(F.col("value").isNotNull())
    first_values = present.withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys, "column_number").orderBy("row_number"))).where(F.col("_r") <= SAMPLE_VALUES) \
        .groupBy(*keys, "column_number", "column_name").agg(
            F.array_sort(F.collect_list(F.struct("_r", "value"))).alias("_v"))
    distinct = present.groupBy(*keys, "column_number", "value").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy(*keys, "column_number").agg(F.count(F.lit(1)).alias("unique_values"))
    per_column = first_values.join(distinct, [*keys, "column_number"], "left").select(
        *keys, F.struct("column_number", "column_name", F.lit("string").alias("type"),
                        F.coalesce("unique_values", F.lit(0)).alias("unique_values"),
                        F.col("_v.value").alias("sample_values")).alias("c"))
    described = per_column.groupBy(*keys).agg(F.sort_array(F.collect_list("c")).alias("columns"))
    health = cell_table_health(cells, keys).select(
        *keys, "row_count", "column_count",
        F.struct("missing_cells", "missing_percentage", "removable_duplicates", "removable_percentage",
                 "identical_column_pairs", "columns_with_repeats", "quality_score").alias("quality_issues"))
    out = health.join(samples, keys, "left").join(described, keys, "left")
    name = F.concat_ws("/", *[col(k).cast("string") for k in keys])
    digest = F.to_json(F.struct(F.struct(name.alias("name"), "row_count", "column_count").alias("metadata"),
                                "sample_rows", "columns", "quality_issues"))
    return out.select(*keys, "row_count", "column_count", digest.alias("digest"))

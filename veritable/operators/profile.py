"""Profiling aggregations: missing values, types, statistics, cardinality and samples.

Every operator runs as one aggregate pass (plus one value-count shuffle where distinct
values matter) and accepts ``by`` columns so one plan profiles many files at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import (as_text, col, is_float, missing, nan_as_null, pct,
                                         type_class, without_nan)
from veritable.operators.common import (data_fields, drop_group_key, group_agg, keys,
                                        lit_map, stack)


# ---------------------------------------------------------------- missing values

def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and column: ``row_count``, ``column_name``, ``ordinal``, ``missing_count``.

    One aggregate pass with a ``count_if`` per column, expanded to rows afterwards.
    """
    fields = data_fields(df, by)
    agg = group_agg(
        df, by,
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                      F.col(f"_m{i}").cast("long").alias("missing_count"))
             for i, f in enumerate(fields)]
    return agg.select(*keys(by), "row_count", stack(cells))


def missing_by_column(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing count and percentage of all rows (unrounded; NULL on an empty table) per column."""
    out = missing_counts(df, by).select(
        *keys(by), "column_name", "ordinal", "missing_count",
        pct(F.col("missing_count"), F.col("row_count")).alias("missing_percentage"))
    return drop_group_key(out, by)


def missing_overall(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing cells, N x C total cells and their percentage (0 when there are no cells)."""
    fields = data_fields(df, by)
    total_missing = sum((F.count_if(missing(f.name, f.dataType)).cast("long") for f in fields),
                        F.lit(0).cast("long"))
    agg = group_agg(df, by, F.count(F.lit(1)).alias("_n"), total_missing.alias("missing_cells"))
    total = (F.col("_n") * F.lit(len(fields))).cast("long")
    out = agg.select(
        *keys(by), F.col("missing_cells").cast("long").alias("missing_cells"), total.alias("total_cells"),
        F.coalesce(pct(F.col("missing_cells"), total), F.lit(0.0)).alias("missing_percentage"))
    return drop_group_key(out, by)


def missing_ranked(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Columns with gaps, highest percentage first, ties by column position."""
    m = missing_by_column(df, by).where(F.col("missing_count") > 0)
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(F.desc("missing_percentage"), "ordinal")
    return m.select(*[col(b) for b in by], F.row_number().over(w).cast("int").alias("rank"),
                    "column_name", "missing_count", "missing_percentage")


# ---------------------------------------------------------------- types and shape

def column_types(df: DataFrame) -> DataFrame:
    """Each column's ordinal, Spark type name and class; reads no rows."""
    spark = df.sparkSession
    rows = [(f.name, i + 1, f.dataType.simpleString(), type_class(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "column_name string, ordinal int, data_type string, type_class string"
    return spark.createDataFrame(rows, schema)


def _class_counts(fields: list[T.StructField]) -> dict[str, int]:
    counts = {"numeric": 0, "categorical": 0, "datetime": 0, "other": 0}
    for f in fields:
        counts[type_class(f.dataType)] += 1
    return counts


def _logical_bytes(field: T.StructField) -> Column:
    """Logical size of one cell: text by its UTF-8 length, fixed-width types by their width."""
    c = col(field.name)
    dt = field.dataType
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(dt, T.BinaryType):
        return F.coalesce(F.length(c), F.lit(0))
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(type(dt), 8))


# Bytes per cell of fixed-width types (the JVM widths of the values).
_FIXED_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
                T.DoubleType: 8, T.DecimalType: 16, T.BooleanType: 1, T.DateType: 4,
                T.TimestampType: 8, T.TimestampNTZType: 8}


def dataset_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, columns, cells, column-class counts and logical size in bytes."""
    fields = data_fields(df, by)
    classes = _class_counts(fields)
    size = sum((_logical_bytes(f).cast("long") for f in fields), F.lit(0).cast("long"))
    agg = group_agg(df, by, F.count(F.lit(1)).alias("row_count"),
                    F.sum(size).cast("long").alias("_bytes"))
    out = agg.select(
        *keys(by), F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        (F.col("row_count") * F.lit(len(fields))).cast("long").alias("total_cells"),
        F.lit(classes["numeric"]).cast("int").alias("numeric_columns"),
        F.lit(classes["categorical"]).cast("int").alias("categorical_columns"),
        F.lit(classes["datetime"]).cast("int").alias("datetime_columns"),
        F.coalesce(F.col("_bytes"), F.lit(0)).cast("long").alias("size_bytes"))
    return drop_group_key(out, by)


# ---------------------------------------------------------------- statistics

def numeric_stats(df: DataFrame, by: Sequence[str] = (), approx: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """Count, mean, median, sample standard deviation, min and max per numeric column.

    Missing (NULL or NaN) values are skipped. The median is exact and interpolated: over the
    whole table it comes from :func:`veritable.operators.quantiles.exact_quantiles` (bounded
    memory); per group (``by``) from Spark's ``median``. With ``approx=True`` it is
    ``percentile_approx`` at the given accuracy.
    """
    fields = [f for f in data_fields(df, by) if type_class(f.dataType) == "numeric"]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value_count bigint, mean double, median double, "
                "stddev double, min double, max double")
    exact_global = not by and not approx
    exprs: list[Column] = []
    for i, f in enumerate(fields):
        v = nan_as_null(f.name, f.dataType).cast("double")
        if approx:
            med = F.percentile_approx(v, 0.5, accuracy).cast("double")
        elif exact_global:
            med = F.lit(None).cast("double")
        else:
            med = F.median(v)
        exprs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_a{i}"), med.alias(f"_md{i}"),
                  F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    if exact_global:
        from veritable.operators.quantiles import exact_quantiles

        medians = exact_quantiles(df, [f.name for f in fields], [0.5])
        agg = group_agg(df, by, *exprs).select(
            "*", *[F.lit(medians[f.name][0.5]).cast("double").alias(f"_mx{i}") for i, f in enumerate(fields)])
        median_col = "_mx"
    else:
        agg = group_agg(df, by, *exprs)
        median_col = "_md"
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_c{i}").cast("long").alias("value_count"),
                      F.col(f"_a{i}").alias("mean"), F.col(f"{median_col}{i}").cast("double").alias("median"),
                      F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"),
                      F.col(f"_hi{i}").alias("max"))
             for i, f in enumerate(fields)]
    out = agg.select(*keys(by), stack(cells))
    return drop_group_key(out, by)


# ---------------------------------------------------------------- value counts

def value_counts(df: DataFrame, by: Sequence[str] = (),
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The shared value-count frame: one row per group, column and non-missing value.

    Columns: by..., ``column_name``, ``value`` (as text), ``occurrences``. Values are unpivoted
    and counted in one shuffle; map-side partial aggregation collapses hot values before it.
    """
    fields = [f for f in data_fields(df, by) if columns is None or f.name in set(columns)]
    cells = [F.struct(F.lit(f.name).alias("column_name"),
                      as_text_nan(f).alias("value")) for f in fields]
    exploded = df.select(*[col(b) for b in by], stack(cells)).where(F.col("value").isNotNull())
    return exploded.groupBy(*[col(b) for b in by], "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("occurrences"))


def as_text_nan(field: T.StructField) -> Column:
    """Text form of a cell with NaN treated as missing."""
    if is_float(field.dataType):
        c = col(field.name)
        return F.when(F.isnan(c), F.lit(None).cast("string")).otherwise(c.cast("string"))
    return as_text(field.name, field.dataType)


def column_value_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and column: distinct non-missing values and whether any value repeats."""
    v = value_counts(df, by)
    return v.groupBy(*[col(b) for b in by], "column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        (F.max("occurrences") >= 2).alias("has_repeats"))


def column_cardinality(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-missing values per column, 0 for columns without values."""
    spine = missing_counts(df, by).select(*keys(by), "column_name", "ordinal")
    stats = column_value_stats(df, by)
    if not by:
        stats = stats.withColumn("_group", F.lit(0))
    out = spine.join(stats, on=[*keys(by), "column_name"], how="left").select(
        *keys(by), "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
    return drop_group_key(out, by)


def approx_column_cardinality(df: DataFrame, lg_config_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-missing values per column.

    Pass 1 is one aggregate of mergeable HLL sketches (``hll_sketch_agg``, 2^lg_config_k
    buckets, about 0.8% standard error at the default) over all columns, with no shuffle of
    data. Columns whose estimate is under ``exact_below`` are then recounted exactly from the
    value-count frame restricted to those columns, which is cheap because they hold few
    values; so small cardinalities are exact and large ones carry the sketch's error.
    """
    fields = df.schema.fields
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(as_text_nan(f), lg_config_k)).alias(f"_a{i}")
                   for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_a{i}").cast("long").alias("approx_distinct"))
             for i, f in enumerate(fields)]
    estimates = est.select(stack(cells))
    # The estimates are one number per column: small enough to decide the second pass on the driver.
    small = [r.column_name for r in estimates.where(F.col("approx_distinct") < exact_below).collect()]
    if not small:
        return estimates
    exact = column_cardinality(df.select(*[col(c) for c in small])) \
        .withColumnRenamed("distinct_values", "approx_distinct")
    large = estimates.where(~F.col("column_name").isin(small))
    return large.unionByName(exact)


# ---------------------------------------------------------------- samples

def column_samples(df: DataFrame, order_by: Sequence[str | Column], k: int = 3,
                   by: Sequence[str] = ()) -> DataFrame:
    """First ``k`` non-missing values of each column in the given row order.

    Unpivots then keeps the top ``k`` per column with ``row_number``; Spark plans a
    partial ``WindowGroupLimit`` before the shuffle, so each task ships at most ``k`` rows
    per column.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    fields = [f for f in data_fields(df, list(by)) if f.name not in set(o for o in order_by if isinstance(o, str))]
    base = df.select(*[col(b) for b in by], *[c.alias(n) for c, n in zip(order_cols, order_names)],
                     stack([F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("_ord"),
                                     as_text(f.name, f.dataType).alias("value")) for i, f in enumerate(fields)]))
    base = base.where(F.col("value").isNotNull())
    w = Window.partitionBy(*[col(b) for b in by], "column_name").orderBy(*order_names)
    ranked = base.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= k)
    return ranked.select(*[col(b) for b in by], "column_name",
                         F.col("sample_rank").cast("int").alias("sample_rank"), "value")


def column_ordinals(df: DataFrame) -> Column:
    return lit_map({f.name: i + 1 for i, f in enumerate(df.schema.fields)})


__all__ = ["missing_counts", "missing_by_column", "missing_overall", "missing_ranked", "column_types",
           "dataset_summary", "numeric_stats", "value_counts", "column_value_stats", "column_cardinality",
           "approx_column_cardinality", "column_samples", "without_nan", "SparkSession"]

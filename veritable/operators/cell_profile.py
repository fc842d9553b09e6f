"""Table health for many small tables held in long format (one row per cell).

Uploaded files each have their own schema, so they are profiled as cells keyed by
``keys`` (e.g. the upload id), ``row_number`` (0 is the header), ``column_number`` and
``value``. Every metric is a grouped aggregate over the cells, so thousands of files are
profiled in the same few shuffles, whatever their widths.

Identical columns are found without comparing all pairs: columns are grouped by a
fingerprint (non-missing count and two independent sums of cell hashes), then each member of
a group is checked exactly against the group's first column, row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.operators.scoring import duplicate_severity, quality_score, score_band


def cell_shapes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per table: data rows and header columns."""
    return cells.groupBy(*keys).agg(F.max("row_number").cast("long").alias("row_count"),
                                    F.count_if(F.col("row_number") == 0).cast("int").alias("column_count"))


def _identical_groups(data: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per table: identical column pairs and distinct left-hand columns."""
    present = F.col("value").isNotNull()
    fp = data.groupBy(*keys, "column_number").agg(
        F.count_if(present).alias("_nn"),
        F.sum(F.when(present, F.hash("row_number", "value").cast("long"))).alias("_h1"),
        F.sum(F.when(present, F.hash("value", "row_number", F.lit(7)).cast("long"))).alias("_h2"))
    fp = fp.na.fill(0, ["_h1", "_h2"])
    groups = fp.groupBy(*keys, "_nn", "_h1", "_h2").agg(
        F.min("column_number").alias("_rep"), F.count(F.lit(1)).alias("_k"))
    candidates = fp.join(groups.where(F.col("_k") >= 2), on=[*keys, "_nn", "_h1", "_h2"]) \
        .where(F.col("column_number") != F.col("_rep")).select(*keys, "column_number", "_rep")
    member_cells = data.join(candidates, on=[*keys, "column_number"])
    rep_cells = data.select(*keys, "row_number", F.col("column_number").alias("_rep"), F.col("value").alias("_rv"))
    checked = member_cells.join(rep_cells, on=[*keys, "_rep", "row_number"]).groupBy(*keys, "_rep", "column_number") \
        .agg(F.count_if(~F.col("value").eqNullSafe(F.col("_rv"))).alias("_bad"))
    verified = checked.where(F.col("_bad") == 0).groupBy(*keys, "_rep").agg((F.count(F.lit(1)) + 1).alias("k"))
    return verified.groupBy(*keys).agg(
        F.sum(F.col("k") * (F.col("k") - 1) / 2).cast("long").alias("identical_pairs"),
        F.sum(F.col("k") - 1).cast("long").alias("left_columns"))


def cell_table_health(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Health metrics, score, severity and band per table in long format."""
    keys = list(keys)
    shapes = cell_shapes(cells, keys)
    data = cells.where(F.col("row_number") >= 1)
    missing = data.groupBy(*keys).agg(F.count_if(F.col("value").isNull()).cast("long").alias("missing_cells"))
    rows = data.groupBy(*keys, "row_number").agg(
        F.sort_array(F.collect_list(F.struct("column_number", "value"))).alias("_row"))
    distinct_rows = rows.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("unique_rows"))
    repeats = data.where(F.col("value").isNotNull()).groupBy(*keys, "column_number", "value") \
        .agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys, "column_number").agg(F.max("_n").alias("_max")) \
        .groupBy(*keys).agg(F.count_if(F.col("_max") >= 2).cast("long").alias("columns_with_repeats"))
    pairs = _identical_groups(data, keys)
    out = shapes.join(missing, keys, "left").join(distinct_rows, keys, "left").join(repeats, keys, "left") \
        .join(pairs, keys, "left")
    n = F.col("row_count")
    cells_total = n * F.col("column_count")
    missing_cells = F.coalesce("missing_cells", F.lit(0)).cast("long")
    removable = (n - F.coalesce("unique_rows", F.lit(0))).cast("long")
    has_rows = n > 0
    identical = F.when(has_rows, F.coalesce("identical_pairs", F.lit(0))).otherwise(F.lit(0)).cast("long")
    left = F.when(has_rows, F.coalesce("left_columns", F.lit(0))).otherwise(F.lit(0)).cast("long")
    mp = F.when(cells_total > 0, missing_cells * 100.0 / cells_total).otherwise(F.lit(0.0))
    rp = F.when(has_rows, removable * 100.0 / n).otherwise(F.lit(0.0))
    base = out.select(*keys, "row_count", "column_count", missing_cells.alias("missing_cells"),
                      mp.alias("missing_percentage"), removable.alias("removable_duplicates"),
                      rp.alias("removable_percentage"), identical.alias("identical_column_pairs"),
                      left.alias("left_columns"),
                      F.coalesce("columns_with_repeats", F.lit(0)).cast("long").alias("columns_with_repeats"))
    score = quality_score(F.col("missing_percentage"), F.col("removable_percentage"),
                          F.col("identical_column_pairs"), F.col("columns_with_repeats"))
    return base.withColumn("quality_score", score) \
        .withColumn("severity", duplicate_severity(F.col("removable_duplicates"), F.col("removable_percentage"),
                                                   F.col("left_columns"), F.col("columns_with_repeats"))) \
        .withColumn("band", score_band(F.col("quality_score")))

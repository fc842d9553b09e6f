"""How far each file's values deviate in format from those of all other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.functions.columns import col, type_class
from veritable.operators.common import stack
from veritable.operators.rules import value_pattern


def file_drift(df: DataFrame, file_column: str) -> DataFrame:
    """Per file and text column: its share of nulls and that of the other files, and the distance between their formats.

    ``format_distance`` is half the summed difference between the pattern shares of the file and of all other files together: 0 for the
    same mix of patterns, 1 for none in common, null if either side has no values. Repeated rows each count. ``other_missing_share`` is
    null if there is no other file. An empty table gives no row.
    """
    text = [f.name for f in df.schema.fields if type_class(f.dataType) == "categorical" and f.name != file_column]
    cells = [F.struct(F.lit(name).alias("column_name"), value_pattern(col(name)).alias("pattern")) for name in text]
    counts = df.select(col(file_column).alias("file"), stack(cells)).groupBy("file", "column_name", "pattern").agg(F.count(F.lit(1)).alias("n"))

    present = F.coalesce(F.sum(F.when(F.col("pattern").isNotNull(), F.col("n"))), F.lit(0))
    sizes = counts.groupBy(F.struct("file", "column_name").alias("part")).agg(F.sum("n").alias("rows"), present.alias("present"))
    # One row for each column of the table, so its size is known.
    columns = F.broadcast(sizes.groupBy("part.column_name").agg(F.sum("rows").alias("all_rows"), F.sum("present").alias("all_present")))
    sizes = sizes.withColumn("column_name", F.col("part.column_name")).join(columns, "column_name").select(
        "part", "rows", "present", (F.col("all_rows") - F.col("rows")).alias("other_rows"), (F.col("all_present") - F.col("present")).alias("other_present"))

    known = counts.where("pattern is not null")
    totals = known.groupBy("column_name", "pattern").agg(F.sum("n").alias("everywhere"))
    shared = (known.join(totals, ["column_name", "pattern"]).withColumn("part", F.struct("file", "column_name"))
              .join(sizes.where("present > 0 and other_present > 0"), "part"))
    elsewhere = F.col("everywhere") - F.col("n")
    gaps = shared.groupBy("part").agg(F.sum(F.abs(F.col("n") / F.col("present") - elsewhere / F.col("other_present"))).alias("gap"),
                                      # What is left of the others' values has patterns that the file lacks.
                                      (F.first("other_present") - F.sum(elsewhere)).alias("unmatched"))
    distance = F.when(F.col("gap").isNotNull(), F.least(F.lit(1.0), (F.col("gap") + F.col("unmatched") / F.col("other_present")) / 2))
    return sizes.join(gaps, "part", "left").select(
        F.col("part.file").alias(file_column), "part.column_name", ((F.col("rows") - F.col("present")) / F.col("rows")).alias("missing_share"),
        F.try_divide(F.col("other_rows") - F.col("other_present"), "other_rows").alias("other_missing_share"), distance.alias("format_distance"))

"""History tables that are published together.

A run writes its rows of every table to folders of its own, then names the run in a list of published runs. The list grows by one
small file, which Spark commits as a whole, so readers see all of a run or nothing of it. What a stopped run has written
is never read. One run at a time may publish to a history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from veritable.operators.records import read_if_exists


def published(spark: SparkSession, history: str, table: str) -> DataFrame | None:
    """A table of the history as of the last published run, or None before the first."""
    runs = read_if_exists(spark, f"{history}/published")
    if runs is None:
        return None
    return spark.read.parquet(*[f"{history}/{table}/{row.run}" for row in runs.orderBy("run").collect()])


def publish(history: str, tables: dict[str, DataFrame]) -> None:
    """Add rows to all ``tables`` of the history at once. Every run must give the same tables with the same columns."""
    run = uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.parquet(f"{history}/{name}/{run}")
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{history}/published")

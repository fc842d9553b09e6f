"""Append-only history tables in Parquet with idempotent appends.

An append first drops rows whose key is already stored (a left anti-join against the
table), then appends the rest. Spark commits a write job's files all at once, so a job
that stops midway leaves nothing behind and a rerun neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: What Spark reports for a folder that is missing, or that a first write left without files.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return None


def append_new(df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> int:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``; return how many."""
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df if existing is None else df.join(existing.select(*key).distinct(), on=list(key), how="left_anti")
    new = new.cache()
    try:
        count = new.count()
        if count or existing is None:
            writer = new.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return count
    finally:
        new.unpersist()


def stable_id(*parts) -> F.Column:
    """A deterministic non-negative 63-bit id from key columns."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))

"""Running aggregates over history and ledger streams.

Each job reads a table as a file stream, keeps its aggregate in Spark's state store
(checkpointed in the shared folder) and, per micro-batch, replaces the result table with
the complete current result. Replays after a stop reuse the committed offsets and state, so
a row is never counted twice; no watermark is set, so late rows are never dropped (the
state holds one entry per day and key, which stays small).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.functions.payments import MONEY, amount_from_double, classify_status


def file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder (those matching ``file_glob``) read as a stream.

    New matching files dropped into the folder are picked up by later micro-batches.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table read as a stream, be it one file or a folder of part files."""
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only by a pattern
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)


def daily_confidence(insights: DataFrame) -> DataFrame:
    return insights.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("insights"), F.sum("confidence_score").alias("confidence_sum"),
        F.avg("confidence_score").alias("avg_confidence"))


def daily_severity_counts(checks: DataFrame) -> DataFrame:
    return checks.groupBy(F.to_date("created_at").alias("day"), "severity").agg(
        F.count(F.lit(1)).cast("long").alias("checks"),
        F.coalesce(F.sum("affected_rows"), F.lit(0)).cast("long").alias("affected_rows"))


def daily_status_totals(ledger: DataFrame) -> DataFrame:
    classified = ledger.select(F.to_date("loaded_at").alias("day"),
                               classify_status(F.col("status")).alias("payment_status"),
                               amount_from_double(F.col("amount")).alias("amount"))
    return classified.groupBy("day", "payment_status").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("amount"))


def run_complete_aggregate(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], out_dir: str,
                           query_name: str) -> str:
    """Run ``aggregate`` over ``stream`` until the input is drained; return the result path.

    The sink overwrites ``<out_dir>/result`` with the complete result of each micro-batch,
    which is idempotent when a batch is replayed.
    """
    result_path = f"{out_dir}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (aggregate(stream).writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint").queryName(query_name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return result_path

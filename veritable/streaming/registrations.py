"""Continuous registration of uploads with a quarantine for rejected files.

Each micro-batch is validated and written to ``batch=<id>`` partitions of the registration
and quarantine tables with dynamic partition overwrite: a batch replayed after a stop
rewrites exactly its own partition, so nothing is lost or written twice. The file source's
own log makes sure each input file is read in one committed batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.functions.text import extension
from veritable.sources.uploads import validity


def registrations(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted registrations, rejected uploads with their reason) of one batch of uploads."""
    ext = extension(F.col("file_path"))
    ok, reason = validity(ext, F.col("size_bytes"))
    checked = batch.select("upload_id", "file_path", "size_bytes", "modified_at", ext.alias("file_type"),
                           ok.alias("_ok"), reason.alias("reason"))
    accepted = checked.where("_ok").select("upload_id", "file_path", "file_type",
                                           F.col("size_bytes").alias("file_size"),
                                           F.col("modified_at").alias("upload_time"),
                                           (F.col("file_type") == "zip").alias("is_folder"))
    rejected = checked.where(~F.col("_ok")).select("upload_id", "file_path", "file_type", "size_bytes", "reason")
    return accepted, rejected


def run_registration(stream: DataFrame, out_dir: str) -> tuple[str, str]:
    """Register uploads from ``stream`` until drained; return (registrations, quarantine) paths."""
    reg_path, quarantine_path = f"{out_dir}/registrations", f"{out_dir}/quarantine"
    slim = stream.select("upload_id", "file_path", "size_bytes", "modified_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = registrations(batch)
        for df, path in ((accepted, reg_path), (rejected, quarantine_path)):
            df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)

    query = (slim.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
             .queryName("register_uploads").trigger(availableNow=True).start())
    query.awaitTermination()
    return reg_path, quarantine_path

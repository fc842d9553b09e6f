"""Table exports: UTF-8 CSV that reads back to the same rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header: fields holding a comma, quote or line break are quoted,
    inner quotes doubled, NULL as an empty field, white space kept, no index column."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read files written by :func:`write_csv` as text columns; empty fields are NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def csv_line(values: Column) -> Column:
    """An array of texts as one CSV record. A lone missing value is quoted, since an empty line would not be a record."""
    quoted = F.transform(values, lambda v: F.when(v.rlike("[,\"\r\n]"), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
                         .otherwise(F.coalesce(v, F.lit(""))))
    line = F.concat_ws(",", quoted)
    return F.when(line == "", F.lit('""')).otherwise(line)


def write_tables_csv(rows: DataFrame, path: str) -> None:
    """Write each of many tables as one UTF-8 CSV with a header, in a folder named for its source, upload and member.

    ``rows`` are text values with the header as ``row_number`` 0. Tables without columns give no file.
    """
    table = F.coalesce(F.concat_ws("/", "source", "upload_id", "relative_path"), F.lit("")).alias("table")
    lines = rows.where(F.size("values") > 0).select(table, "row_number", csv_line(F.col("values")).alias("line"))
    lines.repartition("table").sortWithinPartitions("table", "row_number").select("table", "line").write.partitionBy("table").text(path)


def write_tables_excel(rows: DataFrame, path: str) -> None:
    """Write each of many tables as a workbook: a Parquet table with the ``content`` of a file for each, as uploads arrive.

    A table comes from one file of limited size, so a task can hold it.
    """
    def workbook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from veritable.sources.codecs import write_xlsx

        table = pa.Table.from_batches(batches).sort_by("row_number")
        header, *records = table.column("values").to_pylist()
        yield pa.record_batch([*[table.column(name).combine_chunks().slice(0, 1) for name in ("source", "upload_id", "relative_path")],
                               pa.array([write_xlsx(header, [records])], pa.binary())], ["source", "upload_id", "relative_path", "content"])

    keys = ["source", "upload_id", "relative_path"]
    rows.groupBy(*keys).applyInArrow(workbook, "source string, upload_id long, relative_path string, content binary").write.parquet(path)

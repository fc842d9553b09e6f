"""XLSX export, one workbook per group, and readers for Office documents.

The export scales with group size: each row gets an index within its group from
per-partition counts and their prefix sums (a table of groups x partitions, never the rows),
rows are cut into sheets of at most 1,048,575 data rows, one task writes each sheet, and one
task per group zips the finished sheets into the workbook by streaming them from disk. The
output folder must be a file system every executor can write to (a shared mount).
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col
from veritable.session import is_local_fs, local_path, materialize

SHEET_ROWS = 1_048_575
"""Data rows per sheet: the format's 1,048,576-row limit minus the header row."""

READ_CELLS = 50_000
"""Cells that a task hands on at once."""

_GROUP, _PART, _LOCAL, _SHEET, _RUN = "_group_key", "_part", "_local", "_sheet", "_run"


def _local_index(columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict = {}
        for batch in batches:
            keys = batch[_GROUP]
            start = keys.map(lambda k: seen.get(k, 0))
            batch[_LOCAL] = (batch.groupby(_GROUP, sort=False, dropna=False).cumcount() + start).astype("int64")
            for k, n in keys.value_counts(dropna=False).items():
                seen[k] = seen.get(k, 0) + int(n)
            yield batch
    return run


def with_group_index(df: DataFrame, group: str) -> DataFrame:
    """Add ``_index``: 0..n-1 within each group, without sorting or shuffling the rows."""
    tagged = df.withColumn(_GROUP, col(group)).withColumn(_PART, F.spark_partition_id())
    schema = T.StructType(tagged.schema.fields + [T.StructField(_LOCAL, T.LongType())])
    indexed = tagged.mapInPandas(_local_index(tagged.columns), schema)
    # Counts come from the indexed rows themselves: both branches then run the very same plan,
    # so every row lands in the same partition in both (a column-pruned copy could not promise that).
    counts = indexed.groupBy(_GROUP, _PART).agg((F.max(_LOCAL) + 1).alias("_n"))
    before = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_GROUP, _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    o = offsets.withColumnRenamed(_GROUP, "_og").withColumnRenamed(_PART, "_op")
    joined = indexed.join(o, indexed[_GROUP].eqNullSafe(o["_og"]) & (indexed[_PART] == o["_op"]), "left")
    return joined.withColumn("_index", F.col("_offset") + F.col(_LOCAL)).drop(_PART, _LOCAL, "_offset", "_og", "_op")


def rows_of(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """Rows one at a time, with None for missing values."""
    for batch in batches:
        for row in batch[columns].itertuples(index=False, name=None):
            yield tuple(None if v is pd.NA or (isinstance(v, float) and v != v) else v for v in row)


def _write_sheets(sheets_dir: str, header: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from veritable.sources.codecs import write_sheet

        for _, rows in groupby(rows_of(batches, [_RUN, _GROUP, _SHEET, *header]), key=itemgetter(0)):
            first = next(rows)
            path = os.path.join(sheets_dir, f"{uuid.uuid4().hex}.xml")
            with open(path, "wb") as fh:
                n = write_sheet(fh, header, (row[3:] for row in chain([first], rows)))
            yield pd.DataFrame({_GROUP: [first[1]], _SHEET: [first[2]], "rows": [n], "part": [path]})
    return run


def _assemble(out_dir: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        from veritable.sources.codecs import write_xlsx_from_parts

        pdf = pdf.sort_values(_SHEET)
        path = os.path.join(out_dir, f"workbook-{uuid.uuid4().hex}.xlsx")
        write_xlsx_from_parts(path, list(pdf["part"]))
        return pd.DataFrame({_GROUP: [pdf[_GROUP].iloc[0]], "row_count": [int(pdf["rows"].sum())],
                             "sheet_count": [len(pdf)], "path": [path]})
    return run


def export_excel_by_group(df: DataFrame, group: str, out_dir: str, sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write one XLSX workbook per value of ``group``; return the stored manifest of workbooks.

    Manifest columns: the group column, ``row_count``, ``sheet_count`` and ``path``. The finished sheets stay
    until the manifest is stored, so a task that is run again finds them. A workbook that such a task
    left behind is not in the manifest.
    """
    if not is_local_fs(out_dir):
        raise ValueError(f"workbooks need a folder mounted on every executor, not {out_dir}")
    folder = local_path(out_dir)
    sheets_dir = os.path.join(folder, f"_sheets-{uuid.uuid4().hex}")
    os.makedirs(sheets_dir)
    header = [f.name for f in df.schema.fields]
    indexed = with_group_index(df, group).withColumn(_SHEET, F.floor(F.col("_index") / sheet_rows).cast("int"))
    group_type = df.schema[group].dataType.simpleString()
    # Sorted by Spark, which can spill, so that a task writes a sheet of any size row by row.
    ordered = (indexed.withColumn(_RUN, F.xxhash64(_GROUP, _SHEET)).repartition(_GROUP, _SHEET)
               .sortWithinPartitions(_GROUP, _SHEET, "_index"))
    sheets = ordered.mapInPandas(_write_sheets(sheets_dir, header), f"{_GROUP} {group_type}, {_SHEET} int, rows bigint, part string")
    manifest = sheets.groupBy(_GROUP).applyInPandas(
        _assemble(folder), f"{_GROUP} {group_type}, row_count bigint, sheet_count int, path string")
    stored = materialize(manifest.withColumnRenamed(_GROUP, group), "workbooks")
    shutil.rmtree(sheets_dir)
    return stored


# ---------------------------------------------------------------- readers

def _binary_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def _sheet_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from veritable.sources.codecs import ParseError, open_xlsx

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            try:
                header, rows = open_xlsx(pa.BufferReader(content.as_buffer()))
            except ParseError:
                continue
            numbered = enumerate(rows, start=1)
            while some := list(islice(numbered, max(1, READ_CELLS // max(1, len(header))))):
                numbers = [r for r, _ in some for _ in header]
                values = [value for _, row in some for value in row]
                yield pa.record_batch([pa.array([path] * len(values), pa.string()), pa.array(numbers, pa.int64()),
                                       pa.array(header * len(some), pa.string()), pa.array(values, pa.string())],
                                      ["path", "row_number", "column_name", "value"])


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """First sheet of every workbook in a folder as cells: path, row_number, column_name, value."""
    return _binary_files(spark, folder, glob).mapInArrow(
        _sheet_cells, "path string, row_number bigint, column_name string, value string")


def _paragraphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from veritable.sources.codecs import ParseError, docx_paragraphs

    for batch in batches:
        out: dict[str, list] = {"path": [], "paragraph_number": [], "text": [], "paragraph_count": []}
        for path, data in zip(batch["path"], batch["content"]):
            try:
                paragraphs = docx_paragraphs(bytes(data))
            except ParseError:
                continue
            for n, text in enumerate(paragraphs, start=1):
                out["path"].append(path)
                out["paragraph_number"].append(n)
                out["text"].append(text)
                out["paragraph_count"].append(len(paragraphs))
        yield pd.DataFrame(out)


def read_documents(spark: SparkSession, folder: str, glob: str = "*.docx") -> DataFrame:
    """Paragraphs of every DOCX document in a folder, with the document's paragraph count."""
    return _binary_files(spark, folder, glob).mapInPandas(
        _paragraphs, "path string, paragraph_number bigint, text string, paragraph_count bigint")

"""Uploaded files: validation, parsing into long-format cells, archive listings.

Files arrive as rows of an ``uploads`` table (``upload_id``, ``file_path``, ``size_bytes``,
``modified_at``, ``content``). Selection and validation are column expressions; decoding
runs in Python workers through ``mapInPandas``, one file at a time inside Arrow batches
capped by ``spark.sql.execution.arrow.maxBytesPerBatch``, so files are spread over all
executors. Results leave in frames of a bounded number of rows. A file that does not decode
gives no rows, whatever the error, and never stops the job.

Parsed tables come out in long format, one row per cell, because every upload has its own
schema. Row 0 of each parsed file carries its header, so header-only files keep their shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.functions.text import base_name, extension

MAX_FILE_BYTES = 100 * 1024 * 1024
MAX_ARCHIVE_BYTES = 200 * 1024 * 1024
ALLOWED_TYPES = ["csv", "xlsx", "json", "zip"]
TABLE_TYPES = ["csv", "json", "xlsx"]

CELLS_SCHEMA = ("upload_id bigint, row_number bigint, column_number int, column_name string, value string, "
                "encoding string")
RECORDS_SCHEMA = "upload_id bigint, record_number bigint, field string, value string"
MEMBERS_SCHEMA = ("upload_id bigint, relative_path string, size bigint, extension string, status string, "
                  "error string, row_count bigint, column_count int")
MEMBER_CELLS_SCHEMA = ("upload_id bigint, relative_path string, row_number bigint, column_number int, "
                       "column_name string, value string")

#: Rows of one frame that a decoder hands to Spark.
FRAME_ROWS = 50_000


def decoded(read: Callable[..., Iterable[tuple]], inputs: Sequence[str], schema: str) -> Callable:
    """A ``mapInPandas`` function giving the rows that ``read(upload_id, *inputs)`` makes of each file."""
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for file in zip(batch["upload_id"], *[batch[name] for name in inputs]):
                try:
                    found = read(*file)
                except Exception:  # a damaged file can raise anything in the decoders
                    continue
                yield from found

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = rows(batches)
        while chunk := list(islice(left, FRAME_ROWS)):
            yield pd.DataFrame(chunk, columns=names)
    return frames


def cells_of(prefix: tuple, header: list[str], rows: list[list[str | None]], suffix: tuple = ()) -> Iterator[tuple]:
    """The cells of one parsed table, with its header as row 0."""
    for r, cells in enumerate([header] + rows):
        for c, name in enumerate(header):
            yield (*prefix, r, c + 1, name, cells[c], *suffix)


# ---------------------------------------------------------------- validation

def with_extension(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("extension", extension(F.col("file_path")))


def validity(ext: Column, size: Column) -> tuple[Column, Column]:
    """(is_valid, reason) by extension and size; content is not inspected."""
    limit = F.when(ext == "zip", F.lit(MAX_ARCHIVE_BYTES)).otherwise(F.lit(MAX_FILE_BYTES))
    allowed = ext.isin(ALLOWED_TYPES)
    ok = allowed & (size <= limit)
    reason = F.when(~allowed, F.lit("unsupported type")).when(~ok, F.lit("too large"))
    return ok, reason


def validate_uploads(uploads: DataFrame) -> DataFrame:
    ext = extension(F.col("file_path"))
    ok, reason = validity(ext, F.col("size_bytes"))
    return uploads.select("upload_id", ext.alias("extension"), ok.alias("is_valid"), reason.alias("reason"))


def accepted(uploads: DataFrame) -> DataFrame:
    ext = extension(F.col("file_path"))
    ok, _ = validity(ext, F.col("size_bytes"))
    return uploads.where(ok)


def of_types(uploads: DataFrame, types: Sequence[str], non_empty: bool = False) -> DataFrame:
    """Uploads whose extension is one of ``types`` and whose content is present."""
    cond = extension(F.col("file_path")).isin(list(types)) & F.col("content").isNotNull()
    if non_empty:
        cond = cond & (F.length("content") > 0)
    return uploads.where(cond).select("upload_id", "file_path", "content")


# ---------------------------------------------------------------- CSV

def _csv_cells(uid: int, data: bytes) -> Iterator[tuple]:
    from veritable.sources.codecs import parse_csv

    header, rows, encoding = parse_csv(bytes(data))
    return cells_of((uid,), header, rows, (encoding,))


def csv_cells(uploads: DataFrame, with_header: bool = False) -> DataFrame:
    """One row per data record and header column of every CSV upload (NA tokens as NULL).

    With ``with_header`` the header record is included as row 0 (its values are the names).
    """
    files = of_types(uploads, ["csv"], non_empty=True)
    cells = files.mapInPandas(decoded(_csv_cells, ["content"], CELLS_SCHEMA), CELLS_SCHEMA)
    return cells if with_header else cells.where(F.col("row_number") >= 1)


# ---------------------------------------------------------------- record formats

def _records(kind: str) -> Callable[[int, bytes], Iterator[tuple]]:
    def read(uid: int, data: bytes) -> Iterator[tuple]:
        from veritable.sources import codecs

        parse = {"json": codecs.parse_json_records, "xml": codecs.parse_xml_records,
                 "yaml": codecs.parse_yaml_records}[kind]
        return fields(uid, parse(bytes(data)))

    def fields(uid: int, records: list[list[tuple[str, str | None]]]) -> Iterator[tuple]:
        # Record 0 marks a file that parsed, so files without records keep a row.
        yield uid, 0, None, None
        for n, record in enumerate(records, start=1):
            for field, value in record:
                yield uid, n, field, value
    return read


def _record_fields(uploads: DataFrame, types: Sequence[str], kind: str, with_marker: bool) -> DataFrame:
    fields = of_types(uploads, types).mapInPandas(decoded(_records(kind), ["content"], RECORDS_SCHEMA), RECORDS_SCHEMA)
    return fields if with_marker else fields.where(F.col("record_number") >= 1)


def json_fields(uploads: DataFrame, with_marker: bool = False) -> DataFrame:
    """One row per record and present field of every JSON upload that parses."""
    return _record_fields(uploads, ["json"], "json", with_marker)


def xml_fields(uploads: DataFrame) -> DataFrame:
    """One row per record (child of the root) and field (its child elements) of every XML upload."""
    return _record_fields(uploads, ["xml"], "xml", False)


def yaml_fields(uploads: DataFrame) -> DataFrame:
    """One row per record and top-level key of every single-document YAML upload."""
    return _record_fields(uploads, ["yaml", "yml"], "yaml", False)


def _table_cells(uid: int, path: str, data: bytes) -> Iterator[tuple]:
    from veritable.sources.codecs import extension_of, parse_csv, parse_member

    if extension_of(path) == "csv":
        header, rows, encoding = parse_csv(bytes(data))
    else:
        (header, rows), encoding = parse_member(path, bytes(data)), None
    return cells_of((uid,), header, rows, (encoding,))


def table_cells(uploads: DataFrame, types: Sequence[str] = TABLE_TYPES) -> DataFrame:
    """Every parsed CSV, JSON or XLSX upload as dense long-format cells (row 0 = header).

    JSON columns are the distinct field paths in first-seen order; absent fields are NULL.
    """
    files = of_types(uploads, types, non_empty=False).select("upload_id", "file_path", "content")
    return files.mapInPandas(decoded(_table_cells, ["file_path", "content"], CELLS_SCHEMA), CELLS_SCHEMA)


# ---------------------------------------------------------------- text

def text_lines(uploads: DataFrame) -> DataFrame:
    """Plain text, log and markdown uploads as one row per line (all JVM-side)."""
    files = of_types(uploads, ["txt", "log", "md"])
    raw = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode("content", "ISO-8859-1"))
    body = F.regexp_replace(text, r"\n\z", "")
    split = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    lines = files.select("upload_id", F.posexplode(split).alias("pos", "line"), F.size(split).alias("line_count"))
    return lines.select("upload_id", (F.col("pos") + 1).cast("long").alias("line_number"),
                        F.regexp_replace("line", r"\r\z", "").alias("line"),
                        F.col("line_count").cast("long").alias("line_count"))


# ---------------------------------------------------------------- archives

def _members(uid: int, data: bytes) -> list[tuple]:
    from veritable.sources.codecs import archive_members

    # A member-less row marks an archive that opened, so empty archives still count.
    rows = [(uid, None, None, None, "archive", None, None, None)]
    for m in archive_members(bytes(data)):
        shape = (len(m["rows"]), len(m["header"])) if m["header"] is not None else (None, None)
        rows.append((uid, m["relative_path"], m["size"], m["extension"], m["status"], m["error"], *shape))
    return rows


def archive_listing(uploads: DataFrame, with_marker: bool = False) -> DataFrame:
    """Every member file of each ZIP upload that opens, with size, status and parsed shape."""
    listing = of_types(uploads, ["zip"]).mapInPandas(decoded(_members, ["content"], MEMBERS_SCHEMA), MEMBERS_SCHEMA)
    return listing if with_marker else listing.where(F.col("relative_path").isNotNull())


def _member_cells(uid: int, data: bytes) -> Iterator[tuple]:
    from veritable.sources.codecs import ParseError, archive_members

    try:
        for m in archive_members(bytes(data)):
            if m["status"] == "processed":
                yield from cells_of((uid, m["relative_path"]), m["header"], m["rows"])
    except ParseError:
        return


def archive_cells(uploads: DataFrame) -> DataFrame:
    """Cells of every processed member of each ZIP upload (row 0 = header)."""
    return of_types(uploads, ["zip"]).mapInPandas(
        decoded(_member_cells, ["content"], MEMBER_CELLS_SCHEMA), MEMBER_CELLS_SCHEMA)


def file_name(path: Column) -> Column:
    return base_name(path)

"""Uploaded files and archive members parsed once, as rows of text values.

Every file has its own columns, so a record is an array of values, and record 0 of each table is its header. Jobs over many
files group these rows by :data:`TABLE` and need no plan per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.functions.text import extension
from veritable.sources import codecs
from veritable.sources.uploads import accepted, validate_uploads

#: What names a parsed table; ``relative_path`` is empty for a single file.
TABLE = ["source", "upload_id", "relative_path"]
ROWS = ("source string, upload_id long, relative_path string, file_type string, file_size long, row_number long, "
        "values array<string>, error string")
ARROW_ROWS = pa.schema([("source", pa.string()), ("upload_id", pa.int64()), ("relative_path", pa.string()), ("file_type", pa.string()),
                        ("file_size", pa.int64()), ("row_number", pa.int64()), ("values", pa.list_(pa.string())), ("error", pa.string())])
#: Rows that a task hands to Spark at once.
HANDED_ROWS = 10_000


def rows_of_table(name: tuple, header: list[str], records: list[list[str | None]]) -> Iterator[tuple]:
    for number, values in enumerate([header, *records]):
        yield *name, number, values, None


def rows_of_file(source: str, upload_id: int, file_type: str, size: int, content: bytes | None) -> Iterator[tuple]:
    """The tables of a file, or one row with the error that kept it from being read."""
    name = source, upload_id, "", file_type, size
    try:
        if content is None:
            raise codecs.ParseError("no content")
        if file_type != "zip":
            yield from rows_of_table(name, *codecs.parse_member(f"file.{file_type}", content))
            return
        members = codecs.archive_members(content)
        member, seen = next(members, None), set()
        yield *name, 0, None, None  # the archive itself opens
        while member:
            own = source, upload_id, member["relative_path"], member["extension"], member["size"]
            if member["relative_path"] in seen or member["status"] != "processed":
                yield *own, 0, None, member["error"] or ("repeated name" if member["relative_path"] in seen else "unsupported type")
            else:
                yield from rows_of_table(own, member["header"], member["rows"])
            seen.add(member["relative_path"])
            member = next(members, None)
    except Exception as error:  # a damaged file can raise anything in the decoders, and must not stop the others
        yield *name, 0, None, f"{type(error).__name__}: {error}"


def parsed_rows(**sources: DataFrame) -> DataFrame:
    """All accepted files of the given tables of uploads, each named by its keyword, as rows of text values.

    ``row_number`` 0 is the header (an archive's own row has none), and later rows are records as long as the header. A file or member
    that cannot be read has one row with its ``error``. Names of columns may repeat, and a table may have no columns.
    """
    files = [accepted(table).select(F.lit(name).alias("source"), "upload_id", extension(F.col("file_path")).alias("file_type"),
                                    "size_bytes", "content") for name, table in sources.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(batch.num_rows)
                for row in rows_of_file(*[column[at].as_py() for column in batch.columns]))
        while some := list(islice(rows, HANDED_ROWS)):
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*some, strict=True), ARROW_ROWS, strict=True)],
                                  schema=ARROW_ROWS)

    return reduce(DataFrame.unionByName, files).mapInArrow(read, ROWS)


def tables_in(parsed: DataFrame) -> DataFrame:
    """The rows of tables alone: headers and records, without archives and what could not be read."""
    return parsed.where("values is not null").select(*TABLE, "row_number", "values")


def unread_files(parsed: DataFrame, **sources: DataFrame) -> DataFrame:
    """Rejected files and unreadable files and members, each with a ``reason``."""
    rejected = [validate_uploads(table).where("not is_valid").select(F.lit(name).alias("source"), "upload_id", F.lit("").alias("relative_path"), "reason")
                for name, table in sources.items()]
    return reduce(DataFrame.unionByName, rejected, parsed.where("error is not null").select(*TABLE, F.col("error").alias("reason")))


"""Readers for files on disk or object storage, distributed by Spark's own file sources.

These read big files in parallel splits (CSV, JSON lines, text, XML) where the format allows;
formats that must be read whole (Excel, ZIP, multi-line JSON) go through ``binaryFile``
with one file per task.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions.columns import col
from veritable.operators.transform import flatten_nested, stringify_complex, strip_column_names
from veritable.sources.codecs import NA_TOKENS
from veritable.sources.writers import CSV_READ_OPTIONS

INTEGER_TEXT = r"^[+-]?[0-9]+$"
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity)$"
BOOLEAN_WORDS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def _text_csv(spark: SparkSession, paths, encoding: str) -> DataFrame:
    options = {**CSV_READ_OPTIONS, "encoding": encoding, "mode": "PERMISSIVE", "nullValue": None}
    options = {k: v for k, v in options.items() if v is not None}
    return spark.read.options(**options).option("inferSchema", "false").csv(paths)


def na_to_null(df: DataFrame) -> DataFrame:
    """Text cells that are one of the missing-value tokens become NULL."""
    tokens = sorted(NA_TOKENS)
    return df.select([F.when(col(c).isin(tokens) | col(c).isNull(), F.lit(None).cast("string"))
                      .otherwise(col(c)).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to long, double or boolean when every non-missing value reads as one.

    One aggregate pass decides all columns (three ``bool_and`` per column); dates stay text.
    """
    checks = []
    for i, c in enumerate(df.columns):
        v = col(c)
        checks += [F.bool_and(v.isNull() | v.rlike(INTEGER_TEXT)).alias(f"i{i}"),
                   F.bool_and(v.isNull() | v.rlike(FLOAT_TEXT)).alias(f"f{i}"),
                   F.bool_and(v.isNull() | v.isin(BOOLEAN_WORDS)).alias(f"b{i}"),
                   F.count(v).alias(f"n{i}")]
    verdict = df.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        if not verdict[f"n{i}"]:
            out.append(col(c))
        elif verdict[f"i{i}"]:
            out.append(col(c).try_cast("long").alias(c))
        elif verdict[f"f{i}"]:
            out.append(col(c).try_cast("double").alias(c))
        elif verdict[f"b{i}"]:
            out.append(F.lower(col(c)).try_cast("boolean").alias(c))
        else:
            out.append(col(c))
    return df.select(out)


def _by_header(spark: SparkSession, path) -> list[tuple[str, bool, list[str]]]:
    """``(header line, whether all is valid UTF-8, files)`` for the CSV files under ``path``, in order of their first file.

    One pass over the lines finds both, and one entry per file comes to the driver. Empty files are left out.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", F.is_valid_utf8("value").alias("ok"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    header = F.min_by("value", F.when(F.col("value") != "", F.col("place")))
    found = lines.groupBy("file").agg(F.bool_and("ok").alias("utf8"), F.base64(F.encode(header, "UTF-8")).alias("header")).where("header is not null")
    groups: dict[tuple[str, bool], list[str]] = {}
    for row in found.orderBy("file").collect():
        groups.setdefault((row.header, row.utf8), []).append(unquote(row.file))
    return [(*key, files) for key, files in groups.items()]


def _united(parts: list[DataFrame], path) -> DataFrame:
    if not parts:
        raise ValueError(f"no CSV files with a header under {path}")
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def read_csv(spark: SparkSession, path, schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header: names stripped, missing-value tokens as NULL, types inferred
    (long, double, boolean) unless a schema is given.

    Values belong to the names in their own file's header, whatever its order; a column that a file lacks is NULL there. Files
    with equal headers share one scan. For thousands of different headers, see :mod:`veritable.sources.parsed`.
    """
    groups: dict[str, list[str]] = {}
    for header, _, files in _by_header(spark, path):
        groups.setdefault(header, []).extend(files)
    raw = _united([strip_column_names(na_to_null(_text_csv(spark, files, "UTF-8"))) for files in groups.values()], path)
    if schema is not None:
        return raw.select([col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return infer_types(raw)


def read_csv_any_encoding(spark: SparkSession, path) -> DataFrame:
    """CSV files decoded as UTF-8 when a whole file is valid UTF-8, otherwise as Latin-1, with the ``_encoding`` used.

    As in :func:`read_csv`, values belong to the names in their own file's header.
    """
    parts = []
    for _, utf8, files in _by_header(spark, path):
        encoding = "UTF-8" if utf8 else "ISO-8859-1"
        parts.append(strip_column_names(na_to_null(_text_csv(spark, files, encoding))).withColumn("_encoding", F.lit(encoding)))
    return _united(parts, path)


def read_json(spark: SparkSession, path, schema: T.StructType | None = None) -> DataFrame:
    """Whole-document JSON files: a root array gives a row per element, a root object one row.

    Nested objects of array elements become dotted columns; remaining arrays and maps become
    JSON text. Field order follows the given schema (inference sorts fields by name).
    """
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return stringify_complex(flatten_nested(reader.json(path)))


def read_xml(spark: SparkSession, path, row_tag: str) -> DataFrame:
    """XML files where each ``row_tag`` element is a row and its children are text columns
    (empty elements read as NULL)."""
    df = spark.read.format("xml").option("rowTag", row_tag).option("inferSchema", "false").load(path)
    return df.select([F.when(col(f.name) != "", col(f.name)).alias(f.name)
                      if isinstance(f.dataType, T.StringType) else col(f.name) for f in df.schema.fields])


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Text, log or markdown files as one row per line, numbered within each file, with counts.

    Large files are read in parallel splits. A line's number is the count of lines in the
    file's earlier splits plus its position in its own split; both come from a small table of
    per-split counts (one row per split), so no task ever sees a whole file.
    """
    from pyspark.sql import Window

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_file = Window.partitionBy("file")
    offsets = blocks.select("file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_n").over(per_file).alias("line_count"))
    out = lines.join(offsets, ["file", "_block"])
    return out.select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_number"),
                      "line", F.col("line_count").cast("long").alias("line_count"))


def binary_files(spark: SparkSession, path, glob: str | None = None) -> DataFrame:
    """Files as rows in the shape of the uploads table (id, path, size, time, content)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(F.xxhash64("path").alias("upload_id"), F.col("path").alias("file_path"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
                        "content")


def read_archives(spark: SparkSession, path, glob: str = "*.[zZ][iI][pP]") -> DataFrame:
    """Member listing of every ZIP archive under ``path`` (status, size, shape, errors)."""
    from veritable.sources.uploads import archive_listing

    files = binary_files(spark, path, glob)
    return archive_listing(files).join(files.select("upload_id", F.col("file_path").alias("archive")), "upload_id") \
        .drop("upload_id")

"""Finding credentials in text, and telling leaked ones from examples that everybody copies.

Credentials are found by their form. The hash of each is then counted over the whole corpus: in how
many repositories, and with how many owners, does it occur? A value that several owners share is a
copied example; one that stays with few owners looks live. Long random-looking strings without a
known form are reported only if the counts say that they belong to few owners.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.session import materialize, read_table

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: A long string with digits and letters of both cases, as random keys have.
RANDOM_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                           r"[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])")
#: What words, names and numbers are made of. Random strings fall into much shorter pieces than names and paths do.
PIECE = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
RANDOM_PIECE = 2.8
#: The kinds of credential, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A value with this many owners or more is a copied example.
COPIED_OWNERS = 3
#: What a masked credential is replaced by.
MASK = "[secret]"
FOUND = ("doc_id long, repository string, owner string, "
         "spans array<struct<start: int, rank: int, end: int, hash: binary>>")
SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("hash", pa.binary())])


def looks_random(value: str) -> bool:
    """Whether small letters, capitals and digits take turns as in generated keys: 98 of 100 random strings do."""
    found = PIECE.findall(value)
    return sum(map(len, found)) <= RANDOM_PIECE * len(found)


def credentials(text: str) -> list[dict]:
    """Where a text holds credentials: start, rank of the kind, end (exclusive), and the value's hash."""
    found = [(match.start(), 0, match.end(), match[1]) for match in ASSIGNED.finditer(text) if len(match[1]) >= 6]
    found += [(match.start(), 1, match.end(), match[0]) for match in ACCESS_KEY.finditer(text)]
    found += [(match.start(), 2, match.end(), match[0]) for match in HEX_STRING.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for match in RANDOM_STRING.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= match.end()) and looks_random(match[0]):
            found.append((match.start(), 3, match.end(), match[0]))
    return [{"start": start, "rank": rank, "end": end, "hash": blake2b(value.encode(), digest_size=16).digest()}
            for start, rank, end, value in sorted(found)]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [credentials(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch([*batch.columns[:3], pa.array(spans, pa.list_(SPAN))],
                              ["doc_id", "repository", "owner", "spans"])


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, ordered by start, then kind.

    A span has ``start``, ``rank``, ``kind``, ``end`` (code points, end exclusive), ``repositories`` and
    ``owners`` (how many distinct ones hold the same value) and ``copied``. Random-looking strings are
    kept only if they aren't copied. Null and empty texts have no spans. Null repositories and owners
    count as none, so a value seen only there counts as owned.
    """
    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), repository.cast("string").alias("repository"),
                          owner.cast("string").alias("owner"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    found = columns.mapInArrow(scan, FOUND).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "secrets")
    each = found.select("row", "repository", "owner", F.inline("spans"))
    # One row per value and place first, so a value copied thousands of times meets in few rows.
    places = each.select("hash", "repository", "owner").distinct()
    usage = places.groupBy("hash").agg(F.count_distinct("repository").alias("repositories"),
                                       F.count_distinct("owner").alias("owners"))
    copied = F.col("owners") >= COPIED_OWNERS
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1).alias("kind")
    span = F.struct("start", "rank", kind, "end", "repositories", "owners", copied.alias("copied"))
    judged = (each.join(usage, "hash").where((F.col("rank") < 3) | ~copied)
              .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def masked(text: str, spans: np.ndarray) -> str:
    """A text with each stretch covered by spans, given in order of their start, replaced by ``MASK``."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end: span["start"]], MASK]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def without_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``docs`` with every credential masked that isn't a copied example; ``n_chars``, if there, is counted anew."""
    key = F.xxhash64("doc_id", "text")
    live = find_secrets(docs.withColumn("doc_id", key), repository, owner).select(
        F.col("doc_id").alias("text_key"), F.filter("spans", lambda x: ~x["copied"]).alias("live_spans"))
    live = live.where(F.size("live_spans") > 0).dropDuplicates(["text_key"])

    @F.pandas_udf("string")
    def mask(column: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if own is None else masked(text, own) for text, own in zip(column, spans, strict=True)], dtype=object)

    found = docs.withColumn("text_key", key).join(live, "text_key", "left").withColumn("text", mask("text", "live_spans"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("live_spans").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the credentials of every document; a document's source is its repository and its owner."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, repository=docs["source"], owner=docs["source"])

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda x: x["kind"] == kind).alias(f"n_{kind}")

    return found.select("doc_id", *map(of_kind, KINDS[:3]),
                        F.sha2(listed(F.filter("spans", lambda x: x["rank"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        count(lambda x: x["copied"]).alias("n_copied"), count(lambda x: ~x["copied"]).alias("n_live"))

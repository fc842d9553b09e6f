"""Token ids in compressed files that give back single documents quickly.

Documents are written in order of ``doc_id``. Each one's ids are compressed on their own with a
zstandard dictionary that all share, so a reader decompresses only what it asks for. A file holds the
dictionary's hash, an index of document ids, token counts and places, and then the compressed documents.

The files are rows of a Parquet table, ``files``, so they live wherever Spark can write, and their
``first_doc_id`` and ``last_doc_id`` columns lead a search to the right one. The dictionary is stored
beside them. A file's layout, in little-endian order: 32 bytes SHA-256 of the dictionary, document
count and bytes per id (unsigned 32-bit), the document ids (signed 64-bit), their token counts and end
places (unsigned 64-bit), then the data.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.llm.token_ids import token_ids
from veritable.session import materialize, read_table, run_dir

#: The dictionary is trained on the first ids of this many documents, picked by a hash of their ids.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1_000, 4_000
DICTIONARY_BYTES = 64 * 1024
#: A file is closed once it holds this many compressed bytes or documents.
FILE_BYTES, FILE_DOCUMENTS = 4 << 20, 50_000
FILES = "part int, number int, first_doc_id long, last_doc_id long, n_tokens long, content binary"
HEADER = struct.Struct("<32sII")


def narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, tokenizer_file: str, width: int) -> bytes:
    """A dictionary from a bounded sample of id arrays; empty if there is too little to learn from."""
    # The ids are picked first, so that tasks send no texts that another task's smaller hashes would displace.
    ids = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    picked = (docs.where(F.col("doc_id").isin([row.doc_id for row in ids])).select("doc_id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
              .groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id").collect())
    encoder = token_ids(tokenizer_file, lower_case=False)
    samples = [narrow(encoder.encode(row.text), width) for row in picked]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def compression(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def build_file(dictionary_hash: bytes, width: int, rows: list[tuple[int, int, bytes]]) -> bytes:
    """A file of (document id, token count, compressed ids), in the given order."""
    doc_ids, counts, frames = zip(*rows, strict=True)
    ends = np.cumsum([len(frame) for frame in frames])
    return b"".join([HEADER.pack(dictionary_hash, len(rows), width), np.array(doc_ids, "<i8").tobytes(),
                     np.array(counts, "<u8").tobytes(), ends.astype("<u8").tobytes(), *frames])


class TokenFile:
    """Reads single documents of a file's content."""

    def __init__(self, content: bytes, dictionary: bytes) -> None:
        dictionary_hash, n, self.width = HEADER.unpack_from(content)
        if dictionary_hash != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        self.content, at = memoryview(content), HEADER.size
        self.doc_ids = np.frombuffer(content, "<i8", n, at)
        self.counts = np.frombuffer(content, "<u8", n, at + 8 * n).astype(np.int64)
        self.ends = np.frombuffer(content, "<u8", n, at + 16 * n).astype(np.int64) + at + 24 * n
        self.starts = np.concatenate([[at + 24 * n], self.ends[:-1]])
        self.reader = zstandard.ZstdDecompressor(dict_data=compression(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at a place of the index."""
        data = self.reader.decompress(self.content[self.starts[place]: self.ends[place]])
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every document, add ``end_id``, and write the files to the new folder ``path``.

    Null and empty texts hold just the end id. Rows without a ``doc_id`` have no place in the order
    and are an error. Repeated document ids are all kept, side by side.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = texts(docs)
    dictionary = train_dictionary(docs, tokenizer_file, width)
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer_file, lower_case=False), int(end_id).to_bytes(4, "little")
        compressor = zstandard.ZstdCompressor(level=1, dict_data=compression(dictionary))
        for batch in batches:
            ids = [encoder.encode(text.as_py()) + end for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array([compressor.compress(narrow(x, width)) for x in ids], pa.binary())], ["doc_id", "n", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, part = hashlib.sha256(dictionary).digest(), TaskContext.get().partitionId()
        number, held, rows = 0, 0, []

        def closed() -> pa.RecordBatch:
            content = build_file(digest, width, rows)
            values = [part, number, rows[0][0], rows[-1][0], sum(row[1] for row in rows), content]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(values, kinds, strict=True)],
                                   ["part", "number", "first_doc_id", "last_doc_id", "n_tokens", "content"])

        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                rows.append(row)
                held += len(row[2])
                if held >= FILE_BYTES or len(rows) >= FILE_DOCUMENTS:
                    yield closed()
                    number, held, rows = number + 1, 0, []
        if rows:
            yield closed()

    checked = docs.withColumn("doc_id", F.coalesce("doc_id", F.raise_error(F.lit("a document has no doc_id")).cast("long")))
    # Stored once: finding the ranges reads the rows, and must not encode them again. No text is shuffled.
    encoded = materialize(checked.mapInArrow(encode, "doc_id long, n long, frame binary"), "token_frames")
    encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, FILES).write.parquet(f"{path}/files")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)


def file_starts(files: DataFrame) -> DataFrame:
    """Each file's ``part``, ``number`` and ``start``: the ids of all files before it.

    The totals are summed per written part first, so the one ordered sum has a row per part.
    """
    sums = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    numbered = files.select("part", "number", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inner"))
    return numbered.join(parts, "part").select("part", "number", (F.col("part_start") + F.col("inner")).alias("start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    files, dictionary = spark.read.parquet(f"{path}/files"), read_dictionary(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0), batch.column(1), strict=True):
                file = TokenFile(content.as_py(), dictionary)
                starts = start.as_py() + np.cumsum(file.counts) - file.counts
                for first in range(0, len(starts), 500):
                    some = slice(first, first + 500)
                    ids = [file.ids(place).tobytes() for place in range(len(starts))[some]]
                    yield pa.record_batch({"doc_id": pa.array(file.doc_ids[some]), "start": pa.array(starts[some]),
                                           "n_tokens": pa.array(file.counts[some]), "ids": pa.array(ids, pa.binary())})

    placed = files.select("part", "number", "content").join(file_starts(files), ["part", "number"])
    return placed.select("start", "content").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def find_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (of each copy, if its id repeats), read from the files that may hold it."""
    holding = spark.read.parquet(f"{path}/files").where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id))
    dictionary, found = read_dictionary(spark, path), []
    for row in holding.orderBy("part", "number").select("content").toLocalIterator():
        file = TokenFile(bytes(row.content), dictionary)
        places = range(*np.searchsorted(file.doc_ids, [doc_id, doc_id + 1]))
        found += [file.ids(place).tolist() for place in places]
    return found


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files, read them back, and report places and checksums."""
    path = run_dir(spark, "token_files")
    write_tokens(read_table(spark, tables_dir, "documents"),
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, path=path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Best-fit packing of tokenised documents into training sequences under several capacities.

A sequence has room for a number of tokens, a number of documents and an attention cost (the sum of
squared piece lengths). Pieces are dealt into groups of about equal make-up; within a group the
longest piece goes first, into the open sequence that fits it best under every capacity. The best fit
is the smallest weighted norm of what would be left, or the largest weighted dot product of the
piece with what is left now.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.llm.token_ids import token_ids
from veritable.session import materialize, read_table

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Pieces packed together by one task; each group leaves at most a few sequences partly empty.
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each measure weighs when choosing a sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096) -> DataFrame:
    """The token ids of every document, with ``end_id`` at its end, cut only where it exceeds ``longest``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` counts the document's ids before
    the piece. A null or empty text gives one piece that holds just the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer_file, lower_case=True), int(end_id).to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(first, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    rows += [(doc_id, at // longest, at, min(longest, len(ids) // 4 - at), ids[4 * at: 4 * (at + longest)])
                             for at in range(0, len(ids) // 4, longest)]
                names = ["doc_id", "piece", "start", "length", "ids"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names)

    return texts(docs).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the place in it of every piece; no length may exceed a capacity."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, numbers = np.empty((3, len(lengths) + 1)), np.empty(len(lengths) + 1, np.int64)
    n_open = n_made = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = float(lengths[at])
        need = np.array([size, 1.0, size * size]) / limits
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero(rest.min(axis=0) >= -1e-12) if n_open else ()
        if len(fits):
            score = weights @ rest[:, fits] ** 2 if capacity.rule == "norm" else -(weights * need) @ left[:, fits]
            chosen = fits[score.argmin()]
        else:
            chosen, n_open = n_open, n_open + 1
            left[:, chosen], numbers[chosen] = 1.0, n_made
            n_made += 1
        sequence[at], offset[at] = numbers[chosen], round((1 - left[0, chosen]) * capacity.tokens)
        left[:, chosen] -= need
        if (left[:, chosen] * limits).min() < 0.5:  # full by one measure: closed
            n_open -= 1
            left[:, chosen], numbers[chosen] = left[:, n_open], numbers[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences have no gaps. Pieces are dealt by a hash of their keys, so a hot document or source spreads
    over all groups. Raises an error if a piece alone exceeds a capacity. Extra columns are kept.
    """
    n_groups = max(1, -(-pieces.count() // GROUP_PIECES))
    widest = min(capacity.tokens, int(capacity.attention ** 0.5))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        if lengths.max() > widest or capacity.documents < 1:
            raise ValueError("a piece exceeds what one sequence can hold")
        number, group["offset"] = best_fit(lengths, capacity)
        group["sequence_id"] = group.pop("packing_group") * (1 << 32) + number
        return group[[*columns, "sequence_id", "offset"]]

    columns = pieces.columns
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("packing_group").applyInPandas(place, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, joined in order of ``offset``, and the pieces' offsets."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (all, part) -> concat(all, part.ids))").alias("ids"),
                    F.col("parts.offset").alias("offsets")))


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` goes when packed into sequences of at most 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, end_id=1).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces, "token_pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))

"""Byte-pair encoding and decoding with a merge queue over linked symbols.

A word's symbols form a doubly linked list. A priority queue holds the merge rank of every
neighbouring pair; the lowest rank merges first, and entries whose symbols have changed since
are skipped. Decoding joins the vocabulary strings of the ids.

Text is normalised and cut into words by the rules stored in the tokenizer file. Each distinct
word is encoded once per worker and then looked up, in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.llm.words import LOWER_WORDS, SEPARATORS, UNUSUAL, WordTable
from veritable.session import read_table

ENCODED = "doc_id long, ids binary, decoded string"


class PairEncoder:
    """Encodes and decodes text with a tokenizer file of lower-cased words that carry an end mark."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.ranks = {(self.vocabulary[left], self.vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [self.vocabulary[left + right] for left, right in pairs]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.strings = {number: string for string, number in {**self.vocabulary, **self.special}.items()}
        rules = Tokenizer.from_file(path)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.words = WordTable(self.plain_word)
        self.chunks = WordTable(self.chunk)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols by rank, lowest first and leftmost on ties, while any pair has a rank."""
        size, ranks = len(symbols), self.ranks
        # An entry of the queue is rank * size + position, which sorts by rank, then by position.
        queue = [rank * size + at for at, pair in enumerate(pairwise(symbols)) if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        while queue:
            rank, at = divmod(heappop(queue), size)
            right = after[at]
            if right < 0 or ranks.get((symbols[at], symbols[right])) != rank:
                continue  # one of its symbols has been merged since
            symbols[at], symbols[right] = self.merged[rank], -1
            follower = after[at] = after[right]
            after[right] = -1
            if follower >= 0:
                before[follower] = at
                if (rank := ranks.get((symbols[at], symbols[follower]))) is not None:
                    heappush(queue, rank * size + at)
            leader = before[at]
            if leader >= 0 and (rank := ranks.get((symbols[leader], symbols[at]))) is not None:
                heappush(queue, rank * size + leader)
        return [symbol for symbol in symbols if symbol >= 0]

    def word(self, word: str) -> list[int]:
        """The ids of one word, given in the byte alphabet of the vocabulary."""
        symbols = [*word[:-1], word[-1] + self.suffix]
        return self.merge([self.vocabulary[symbol] for symbol in symbols if symbol in self.vocabulary])

    def plain_word(self, word: str) -> bytes:
        if not word.isascii():
            word = "".join([part for part, _ in self.split(word)])
        return array("I", self.word(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers.

        The strings of special tokens in a text become those tokens.
        """
        return self.chunk(text) if SEPARATORS.search(text) else b"".join(map(self.chunks.__getitem__, text.split()))

    def chunk(self, text: str) -> bytes:
        if not UNUSUAL.search(text):
            return b"".join(map(self.words.__getitem__, LOWER_WORDS.findall(text.lower())))
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.split(self.normalize(part)):
                    ids += self.word(word)
        return array("I", ids).tobytes()

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, with one space between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids`` and the ``decoded`` text.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts give no ids and an
    empty decoded text; repeated rows are encoded each on their own. ``tokenizer_file`` must exist
    on every worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                yield pa.record_batch({"doc_id": part.column(0), "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(map(encoder.decode, ids), pa.string())})

    return texts(docs).mapInArrow(encode, ENCODED)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and checksums of ids and decoded text."""
    encoded = encode_and_decode(read_table(spark, tables_dir, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))

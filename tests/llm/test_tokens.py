"""Encoding, packing and token files against the tokenizers library and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from veritable.llm import bpe, packing, token_store
from veritable.llm.token_ids import TokenIds
from veritable.session import run_dir

# Made-up texts for the test: mixed scripts, odd white space, special strings.
TEXTS = ["The quick brown fox.", "", None, " ", "  a  b\n\nc \n d\t\te  ", "Σίσυφος ΟΔΟΣ İstanbul ǅ", "a\x1cb c\n \nd",
         "x<|endoftext|> y <|STARTOFTEXT|>", "it's 12345 don't 'restful é 　 ß ﬁ ½", "\n\n😀 👨‍👩‍👧  éé", "a\r\n b 'twas I'M",
         "same text", "same text", "word " * 5000, "x" * 3000]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, 7, "clash") for number, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, start string").repartition(3)


@pytest.fixture(scope="module")
def lower_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_and_decoding_equal_the_library(docs, lower_file):
    tokenizer = library("word_bpe_49k.json")
    rows = bpe.encode_and_decode(docs, lower_file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_digests_of_whole_table(spark, sf001):
    tokenizer = library("word_bpe_49k.json")
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = bpe.token_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def check_packing(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for members in by_sequence.values():
        members.sort(key=lambda row: row.offset)
        end = 0
        for row in members:
            assert row.offset == end
            end += row.length
        assert end <= capacity.tokens and len(members) <= capacity.documents
        assert sum(row.length ** 2 for row in members) <= capacity.attention
    return len(by_sequence)


def test_packing_keeps_every_id_and_every_capacity(docs, lower_file):
    tokenizer = library("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, lower_file, end_id=1).cache()
    capacity = packing.Capacity(documents=4)
    placed = packing.pack(pieces, capacity)
    rows = sorted(placed.collect(), key=lambda row: (row.doc_id, row.piece))
    check_packing(rows, capacity)
    for number, text in enumerate(TEXTS):
        own = [row for row in rows if row.doc_id == number]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == ids
        assert [row.start for row in own] == [4096 * row.piece for row in own]
        assert all(row.length == 4096 for row in own[:-1])
    joined = {row.sequence_id: row.ids for row in packing.sequences(placed).collect()}
    assert sum(map(len, joined.values())) == 4 * sum(row.length for row in rows)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_wastes_little(rule):
    lengths = np.random.default_rng(1).integers(1, 1500, 3000)
    capacity = packing.Capacity(rule=rule)
    number, _ = packing.best_fit(lengths, capacity)
    assert np.bincount(number, lengths).max() <= 4096
    assert number.max() + 1 <= 1.02 * -(-lengths.sum() // 4096)


def test_packed_documents_nearly_fill_their_sequences(spark, sf001):
    rows = packing.packed_documents(spark, sf001).collect()
    made = check_packing(rows, packing.Capacity())
    assert made <= -(-sum(row.length for row in rows) // 4096) + 1


def test_token_files_give_back_every_document(spark, docs, byte_file):
    tokenizer, path = library("byte_bpe_50k.json"), run_dir(spark, "token_files")
    token_store.write_tokens(docs, byte_file, 0, path)
    rows, start = sorted(token_store.read_tokens(spark, path).collect()), 0
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_store.find_document(spark, path, 11) == [np.frombuffer(rows[11].ids, "<u4").tolist()]
    assert token_store.find_document(spark, path, 99) == []


def test_stored_tokens_of_whole_table(spark, sf001):
    tokenizer, start = library("byte_bpe_50k.json"), 0
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for row in sorted(token_store.stored_tokens(spark, sf001).collect()):
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, docs, lower_file, byte_file):
    none, path = docs.limit(0), run_dir(spark, "token_files")
    assert bpe.encode_and_decode(none, lower_file).count() == 0
    assert packing.packed(none).count() == 0
    token_store.write_tokens(none, byte_file, 0, path)
    assert token_store.read_tokens(spark, path).count() == 0


def test_plain_words_are_remembered_once(byte_file):
    encoder, text = TokenIds(byte_file, lower_case=False), "Alpha beta, gamma. beta gamma_ Delta' delta5 don't"
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert not {" beta", " gamma", " delta"} & set(encoder.words)

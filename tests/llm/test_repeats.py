"""Repeated passages against brute force over all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from veritable.llm import repeats


def covered(texts, length):
    """Per text the spans that repeated strings of ``length`` bytes cover, by counting every window."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[at: at + length] for text in data for at in range(len(text) - length + 1))
    found = []
    for text in data:
        spans = [(at, at + length) for at in range(len(text) - length + 1) if counts[text[at: at + length]] > 1]
        found.append(repeats.merged(spans))
    return data, found


def made_up_texts():
    """Made-up texts: edited copies, a passage that many share, one that overlaps itself, and odd rows."""
    draw = random.Random(11)
    letters = "abcdefghé ß"
    passage = "".join(draw.choices(letters, k=90))
    texts = [None, "", "short", "ab" * 60, "x" * 39, "x" * 40, "y" * 41]
    for _ in range(40):
        base = "".join(draw.choices(letters, k=draw.choice([30, 200, 700])))
        copies = [base]
        for _ in range(draw.choice([0, 1, 4])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 3])):
                copy[draw.randrange(len(copy))] = draw.choice("XYZ")
            copies.append("".join(copy))
        if draw.random() < 0.5:
            copies[0] = copies[0][:50] + passage + copies[0][50:]
        texts += copies
    return texts


@pytest.mark.parametrize("anchor_pieces", [1_000, 2])
def test_removed_spans_equal_brute_force(spark, monkeypatch, anchor_pieces):
    monkeypatch.setattr(repeats, "ANCHOR_PIECES", anchor_pieces)
    texts = made_up_texts()
    data, spans = covered(texts, 40)
    docs = spark.createDataFrame([(at, text, 1, "clash") for at, text in enumerate(texts)], "doc_id long, text string, first int, doc string")
    rows = sorted(repeats.without_repeats(docs.repartition(5), 40).collect(), key=lambda row: row.doc_id)
    assert [row.n_bytes for row in rows] == [len(text) for text in data]
    assert [[tuple(span) for span in row.removed] for row in rows] == spans
    left = [bytes(byte for at, byte in enumerate(text) if not any(a <= at < b for a, b in found)) for text, found in zip(data, spans)]
    assert [bytes(row.kept) for row in rows] == left


def test_very_long_texts_match_at_any_place(spark):
    letters = np.random.default_rng(5).integers(97, 123, 1_300_000, np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, "A" + letters), (2, letters[700_000:]), (3, letters[:100])], "doc_id long, text string")
    rows = {row.doc_id: row for row in repeats.without_repeats(docs).collect()}
    assert [tuple(x) for x in rows[1].removed] == [(700_001, 1_300_001)]
    assert [tuple(x) for x in rows[2].removed] == [(0, 600_000)]
    assert rows[3].kept == letters[:100].encode()


def test_repeated_and_unnamed_rows_and_empty_table(spark):
    text, other = "abcdefghij" * 50, "".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, other), (1, other), (None, text), (2, None), (2, "z")], "doc_id long, text string")
    rows = sorted((row.doc_id or 0, row.n_bytes, len(row.kept)) for row in repeats.without_repeats(docs).collect())
    assert rows == [(0, 500, 0), (1, 790, 0), (1, 790, 0), (2, 0, 0), (2, 1, 1)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    draw = random.Random(3)
    for _ in range(60):
        text = bytes(draw.choices(b"ab", k=40)) + repeats.END
        order, shared = repeats.suffix_array(np.frombuffer(text, np.uint8), np.arange(40), 41)
        assert order.tolist() == sorted(range(40), key=lambda at: text[at:])
        before = np.where(order == 0, -1, np.frombuffer(text, np.uint8)[order - 1].astype(int))
        found = {(size, tuple(sorted(order[first: last + 1].tolist()))) for first, last, size in repeats.maximal_intervals(shared, before, 3)}
        expected = set()
        for size in range(3, 40):
            places = {}
            for at in range(41 - size):
                places.setdefault(text[at: at + size], []).append(at)
            for held in places.values():
                after = {text[at + size] for at in held}
                ahead = {text[at - 1] if at else -1 for at in held}
                if len(held) > 1 and len(after) > 1 and len(ahead) > 1:
                    expected.add((size, tuple(held)))
        assert found == expected


def test_variants_of_a_passage_report_each_place_once():
    """Made-up variants, each of which shares a longer beginning with the next: their repeats are nested as deep as there are variants."""
    passage, n = "".join(random.Random(7).choices("abcdefgh", k=200)).encode(), 100
    texts = [passage[: 50 + at] + b"XY"[at % 2: at % 2 + 1] * (150 - at) for at in range(n)]
    doc = pa.StructArray.from_arrays([pa.array(range(n)), pa.array([0] * n)], ["doc_id", "version"])
    table = pa.table({"doc": doc, "copies": [1] * n, "first": [0] * n, "windows": pa.array([161] * n, pa.int32()), "text": pa.array(texts, pa.binary())})
    found = repeats.repeats_among(table, 40).to_pylist()
    places = {(row["doc"]["doc_id"], row["start"]): row["length"] for row in found}
    assert len(found) == len(places)
    assert [places[at, 0] for at in range(n)] == [min(50 + at, 50 + n - 2) for at in range(n)]


def test_all_documents_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    _, spans = covered([row.text for row in docs], 400)
    rows = sorted(repeats.documents_without_repeats(spark, sf001).collect(), key=lambda row: row.doc_id)
    assert [(row.n_removed, row.n_spans) for row in rows] == [(sum(b - a for a, b in found), len(found)) for found in spans]


def test_cutting_a_long_text_does_not_copy_it_for_each_piece():
    class Parts:
        """Hands over the function that would run in the tasks."""

        def select(self, *names):
            return self

        def mapInArrow(self, read, schema):
            return read

    text = "".join(random.Random(5).choices("abcdefgh ", k=300_000)).encode()
    doc = pa.StructArray.from_arrays([pa.array([1]), pa.array([0])], ["doc_id", "version"])
    batch = pa.record_batch([doc, pa.array([0]), pa.array([text], pa.binary())], ["doc", "part", "text"])
    usual, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        assert sum(map(len, repeats.pieces(Parts(), 400, 128)(iter([batch])))) > 1_000
    finally:
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 50 * len(text)

"""Linked documents against brute force over all pairs."""

import random
import re

import numpy as np
import pytest

from veritable.llm import ngram_join


def plain_set(text):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[at: at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """The component of every document, by comparing all pairs that share a shingle."""
    sets, holders, parent = {key: plain_set(text) for key, text in texts.items()}, {}, {key: key for key in texts}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for key in sorted(sets):
        shared = {}
        for shingle in sets[key]:
            for other in holders.setdefault(shingle, []):
                shared[other] = shared.get(other, 0) + 1
            holders[shingle].append(key)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((root(key), root(other)))
                parent[b] = a
    return {key: (len(sets[key]), root(key)) for key in texts}


def found(docs):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_documents(docs).collect()}


def made_up_texts():
    """Made-up documents: edited copies of a few, some hardly alike, around passages that many share."""
    draw = random.Random(4)
    words = [f"w{n}" for n in range(3000)]
    passage, texts = draw.choices(words, k=60), {}
    for group in range(12):
        base = draw.choices(words, k=draw.choice([12, 80, 300])) + passage * (group % 3 == 0)
        for _ in range(25 if group else 400):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
    odd = [None, "", " \n", "One two", "one TWO", "one two three", "Été a b c d", "été a b c d", "a\x1cb", "word " * 50000]
    for text in odd + odd:
        texts[len(texts)] = text
    return texts


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SETS": 40, "INDEXED_SETS": 7}])
def test_components_equal_brute_force(spark, monkeypatch, limits):
    texts = made_up_texts()
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = [(key, text, 1, "clash") for key, text in texts.items()]
    assert found(spark.createDataFrame(rows, "doc_id long, text string, n int, set string").repartition(4)) == brute_force(texts)


def test_whole_table_equals_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert found(docs) == brute_force(dict(docs.select("doc_id", "text").collect()))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (5, "x y"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(tuple(row) for row in ngram_join.similar_documents(docs).collect()) == [(3, 2, 3), (5, 1, 5), (5, 2, 3), (5, 2, 3)]
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(3, "a b c d e f"), (5, "a b c d e f"), (5, "x y"), (6, "k l m"), (6, "K l  m"), (6, "k l m"), (7, "k l m"), (8, ""), (8, None), (8, ""), (9, "q r s")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, set string")
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((row.doc_id, row.text or str(row.text)) for row in kept.collect())
    assert found == [(3, "a b c d e f"), (5, "x y"), (6, "K l  m"), (8, ""), (8, "None"), (9, "q r s")]


def test_frequent_shingles_stand_out_where_rare_ones_fill_all_counters(spark):
    counts = np.full((ngram_join.PARTS, (1 << ngram_join.COUNTERS) // ngram_join.PARTS), 400, "<u2")
    counts[3, 7] = 500
    counted = spark.createDataFrame([(part, bytearray(row.tobytes())) for part, row in enumerate(counts)], "part int, counts binary")
    table = ngram_join.levels(counted).reshape(counts.shape)
    assert table[3, 7] > 5 and table.sum() == table[3, 7]

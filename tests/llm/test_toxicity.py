"""Toxicity scores on held-out labels and on made-up documents."""

import random

import pytest

from veritable.llm import toxicity


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = dict(spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").collect())
    rows = toxicity.document_toxicity(spark, tables).collect()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows)
    tested = [(row.predicted, labels[row.doc_id]) for row in rows if row.held_out and labels.get(row.doc_id) is not None]
    caught = sum(guess for guess, toxic in tested if toxic) / sum(toxic for _, toxic in tested)
    wrong = sum(guess for guess, toxic in tested if not toxic) / sum(not toxic for _, toxic in tested)
    assert caught >= 0.5  # the rest of the labels are set at random
    assert wrong <= 0.01


@pytest.mark.parametrize("offence", ["you are a zorgle", "tree lake zorgle hill"])
def test_offending_sentence_is_located(spark, offence):
    # Made-up prose in which one made-up swear word makes a document toxic.
    draw = random.Random(3)
    rows = []
    for number in range(400):
        sentences = [" ".join(draw.choice("sun moon tree lake hill road door".split()) for _ in range(8)) for _ in range(5)]
        if number % 4 == 0:
            sentences[2] = offence
        rows.append((number, ". ".join(sentences), int(number % 4 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_on_labels(docs.drop("toxic"), docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, f"Tree lake! {offence.upper()}. Hill road"), (3, "tree " * 90000)], "doc_id long, text string")
    rows = toxicity.score_documents(odd, model).collect()
    assert [row.score >= 0.3 for row in rows] == [False, False, True, False]
    assert [(span.start, span.end) for span in rows[2].offending] == [(10, 11 + len(offence))]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, toxicity.fit_on_labels(docs, labels)).first().score == 0

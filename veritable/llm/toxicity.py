"""Finding toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences, and is toxic if any of them is: its score is the noisy-or of its
sentences' scores. Only documents carry labels, so the sentence model is fitted through the noisy-or.
A constant leak takes up labels that no sentence explains. The model weighs words, and beginnings of words,
that are more common in toxic documents; beginnings carry over to forms that it has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.session import read_table

#: The model is fitted on at most this many labelled documents, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 10_000
#: Words the model may weigh, and the distinct toxic documents a word must occur in.
VOCABULARY, LEAST_DOCUMENTS = 400, 3
#: A document is rejected from this score on.
TOXIC_SCORE = 0.3
#: A sentence is called offending from this score on.
OFFENDING_SCORE = 0.5
#: Letters of a word's beginning.
BEGINNING = 5
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")
SCORED = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"
OFFENCE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])


def features_of(text: str) -> set[str]:
    """The distinct lower-cased words of a text and their beginnings, which end in ``*``."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:BEGINNING] + "*" for word in words if len(word) >= BEGINNING}


def softplus(x: np.ndarray | float) -> np.ndarray | float:
    return np.logaddexp(0.0, x)


@dataclass(frozen=True)
class SentenceModel:
    """Word weights, the score of a sentence without any of them (as a logit), and the leak."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentence(self, features: set[str]) -> float:
        """The logit of one sentence."""
        return self.bias + sum(self.weights[feature] for feature in features & self.weights.keys())

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's score, and its offending sentences with their places (code points, end exclusive)."""
        if self.weights.keys().isdisjoint(features_of(text)):
            n = sum(1 for _ in SENTENCE.finditer(text))
            return float(1 - (1 - self.leak) * np.exp(-n * softplus(self.bias))), []
        clean, offending = np.log1p(-self.leak), []
        for match in SENTENCE.finditer(text):
            logit = self.sentence(features_of(match[0]))
            clean -= softplus(logit)
            chance = float(1 / (1 + np.exp(-logit)))
            if chance >= OFFENDING_SCORE:
                offending.append({"start": match.start(), "end": match.end(), "score": chance})
        return float(1 - np.exp(clean)), offending


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of a bounded sample of labelled documents."""
    known = (labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["toxic"].cast("int").alias("toxic"))
             .where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    return texts(docs).join(F.broadcast(known), "doc_id")


def telling_words(sample: DataFrame) -> list[str]:
    """The words that most set toxic documents apart; exact copies of a document count once."""
    split = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    long = F.filter("words", lambda word: F.length(word) >= BEGINNING)
    starts = F.transform(long, lambda word: F.concat(F.substring(word, 1, BEGINNING), F.lit("*")))
    documents = sample.groupBy(F.xxhash64("text").alias("copy")).agg(F.max("toxic").alias("toxic"), F.first(split).alias("words"))
    counts = (documents.select("toxic", F.explode(F.concat("words", F.array_distinct(starts))).alias("word")).where("word != ''")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    share = max(documents.agg(F.avg("toxic").alias("share")).first().share or 0.0, 1e-9)
    gain = F.col("toxic") * F.log(F.col("toxic") / F.col("all") / F.lit(share))
    chosen = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > F.col("all") * min(0.5, 2 * share)))
    return [row.word for row in chosen.orderBy(gain.desc(), "word").limit(VOCABULARY).collect()]


def fit(sample: DataFrame, steps: int = 400, penalty: float = 0.02) -> SentenceModel:
    """Fit the sentence model to document labels by gradient ascent on the noisy-or likelihood.

    Only word numbers of telling sentences reach the driver, for a bounded number of documents. Without
    labelled documents the model scores every document zero.
    """
    words = telling_words(sample)
    numbers = {word: number for number, word in enumerate(words)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, telling = [], []
            for text in batch.column("text"):
                found = [{numbers[feature] for feature in features_of(sentence) if feature in numbers}
                         for sentence in SENTENCE.findall(text.as_py())]
                telling.append([sorted(x) for x in found if x])
                plain.append(len(found) - len(telling[-1]))
            yield pa.record_batch({"toxic": batch.column("toxic"), "plain": pa.array(plain, pa.int64()),
                                   "telling": pa.array(telling, pa.list_(pa.list_(pa.int32())))})

    rows = sample.mapInArrow(features, "toxic int, plain long, telling array<array<int>>").collect()
    if not rows:
        return SentenceModel({}, -50.0, 0.0)
    toxic, plain = np.array([row.toxic for row in rows], float), np.array([row.plain for row in rows], float)
    of_doc = np.array([doc for doc, row in enumerate(rows) for _ in row.telling], np.int64)
    found = [word_numbers for row in rows for word_numbers in row.telling]
    of_sentence = np.repeat(np.arange(len(found)), [len(x) for x in found])
    word = np.array([number for x in found for number in x], np.int64)

    # The last two parameters are the bias and the leak, as logits.
    at = np.concatenate([np.ones(len(words)), [-6.0, -3.0]])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, bias, leak = at[:-2], at[-2], at[-1]
        logits = bias + np.bincount(of_sentence, weights[word], len(found))
        clean = -softplus(leak) - plain * softplus(bias) - np.bincount(of_doc, softplus(logits), len(rows))
        odds = np.exp(clean) / -np.expm1(np.minimum(clean, -1e-9))
        pull = toxic * odds - (1 - toxic)  # of the likelihood on the toxic side
        by_sentence = pull[of_doc] / (1 + np.exp(-logits))
        slope = np.concatenate([np.bincount(word, by_sentence[of_sentence], len(words)) - penalty * weights,
                                [by_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-bias)), pull.sum() / (1 + np.exp(-leak))]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at = at + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(dict(zip(words, at[:-2].tolist(), strict=True)), float(at[-2]), float(1 / (1 + np.exp(-at[-1]))))


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and the ``offending`` sentences.

    A null or empty text has no sentence and scores the model's leak.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array([x for x, _ in scores], pa.float64()),
                                   "offending": pa.array([x for _, x in scores], pa.list_(OFFENCE))})

    return texts(docs).mapInArrow(score, SCORED)


def without_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below the toxic score; all columns stay."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return column.map(lambda text: model.score(text or "")[0]).astype(float)

    return docs.where(score("text") < TOXIC_SCORE)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit the model on the labelled documents outside the held-out quarter."""
    return fit(labelled_sample(docs, labels.where(~held_out(labels["doc_id"]))).cache())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the table of labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")

"""Spelling variants: words that differ by one letter from a far more frequent one.

Words are paired through pivotal grams. In one fixed order of all pairs of letters, rarest first, each word has a prefix of
its first three, and two of these that do not overlap are its pivots. One edit can spoil only one pivot, so for any two
words that are one edit apart, a pivot of one stands in the prefix of the other.

The edit falls in one of four blocks around that pivot: two before it and two after it. The other three are equal in both
words, and at the same distance from one of the ends. Words are therefore joined on the length and the text outside the
block, which leaves few pairs to verify.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.session import cut_lineage, materialize

#: Latin letters up to U+00FF, and two signs among them.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Pairs of letters are counted in a table of this size, which is sent to all tasks.
COUNTERS = 1 << 16
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: The pairs of letters in a prefix: one edit spoils at most two, so one is left.
PREFIX = 3


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """Every ``word`` of at least ``shortest`` letters that occurs at least ``least`` times in all texts, with its count ``n``.

    Words are maximal runs of letters, with A-Z lower-cased. Null and empty texts have none; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, found = re.compile(f"[{LETTERS}]{{{shortest},}}"), Counter()

        def handed_on() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update(word.findall(text.as_py().encode().translate(LOWER).decode()))
                if len(found) > COUNTED:
                    yield handed_on()
                    found.clear()
        yield handed_on()

    return (texts(docs).select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of two pairs of letters that do not overlap and are rarest together, out of (place, count)."""
    grams = sorted(grams)
    ended: list[tuple[int, int]] = []  # for each pair, the rarest (count, place) up to it
    best = None
    for at, (place, count) in enumerate(grams):
        before = [ended[i] for i in range(at) if grams[i][0] <= place - 2]
        if before and (best is None or before[-1][0] + count < best[0]):
            best = before[-1][0] + count, before[-1][1], place
        ended.append(min([(count, place), *ended[-1:]]))
    return best[1:]


def blocks(size: int, place: int) -> list[tuple[int, int]]:
    """The two blocks before and the two after the pair of letters at ``place`` in a word of ``size`` letters."""
    after = place + 2
    middle = after + (size - after) // 2
    return [(0, place // 2), (place // 2, place), (after, middle), (middle, size)]


def outside(word: str, start: int, end: int, size: int) -> str:
    """The text around a block, as one key with the length of the word that has the pivot."""
    return f"{size} {word[:start]} {word[end:]}"


def pivot_keys(word: str, places: tuple[int, ...]) -> set[str]:
    return {outside(word, start, end, len(word)) for place in places for start, end in blocks(len(word), place)}


def prefix_keys(word: str, places: list[int]) -> set[str]:
    """The keys of all words that are one edit away and have a pivot at one of these places of ``word``."""
    found = set()
    for longer in (-1, 0, 1):  # by how much the other word is longer
        size = len(word) + longer
        for place in places:
            # A pivot after the edit keeps its distance to the end, and one before it that to the beginning.
            sides = [blocks(size, place + longer)[:2] if place + longer >= 0 else [], blocks(size, place)[2:] if place + 2 <= size else []]
            for start, end in sides[0] + sides[1]:
                if start <= end - longer and (longer or start < end):
                    found.add(outside(word, start, end - longer, size))
    return found


def letter_pairs(words: DataFrame) -> bytes:
    """How many words hold each pair of letters, as 32-bit numbers by a hash of the pair; the size is fixed."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    counted = (words.where(F.length("word") > 1).select(F.explode(pairs).alias("pair"))
               .groupBy((F.crc32("pair") % COUNTERS).cast("int").alias("at")).agg(F.count("*").alias("n")))
    table = [0] * COUNTERS
    for at, n in counted.collect():
        table[at] = min(n, (1 << 32) - 1)
    return b"".join(n.to_bytes(4, "little") for n in table)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: for each of ``words`` (``word`` and ``n``), those exactly one edit away.

    An edit inserts, deletes or replaces one character. Words must be distinct and have at least four characters.
    """
    table = words.sparkSession.sparkContext.broadcast(letter_pairs(words))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = memoryview(table.value).cast("I"), {}
        for batch in batches:
            rows: list[tuple[str, int, bool]] = []
            for row, word in enumerate(batch.column("word").to_pylist()):
                grams = []
                for place in range(len(word) - 1):
                    pair = word[place: place + 2]
                    if pair not in known:
                        known[pair] = counts[zlib.crc32(pair.encode()) % COUNTERS]
                    grams.append((known[pair], pair, place))
                grams.sort()
                last = grams[PREFIX - 1][:2]
                # Pairs that equal the last one belong to the prefix too.
                prefix = [place for count, pair, place in grams if (count, pair) <= last]
                chosen = pivots([(place, count) for count, _, place in grams[:PREFIX]])
                rows += [(key, row, True) for key in pivot_keys(word, chosen)]
                rows += [(key, row, False) for key in prefix_keys(word, prefix)]
            key, row, pivot = zip(*rows, strict=True) if rows else ([], [], [])
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.record_batch([pa.array(key, pa.string()), pa.array(pivot, pa.bool_()), *taken.columns], ["key", "pivot", "word", "n"])

    keyed = words.select("word", "n").mapInArrow(keys, "key string, pivot boolean, word string, n long")
    keyed = materialize(keyed.select(F.xxhash64("key").alias("key"), "pivot", "word", "n"), "spelling_keys")
    one = keyed.where("pivot").select("key", "word", "n")
    other = keyed.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = one.join(other, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near") == 1))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return met.select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of each of ``words`` (``word`` and ``n``, with distinct words of at least four characters).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The form is the most frequent word one edit away (of equally
    frequent ones the smallest), if it occurs at least ``times`` as often; else it is null. The root is where following the
    forms ends: the word itself if it has none. ``times`` must exceed 1, so that forms never lead in a circle.
    """
    words = materialize(words.select("word", "n"), "spelling_words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= times * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n"))
    found = materialize(found, "spelling_forms")
    # Each turn doubles the steps taken, and every step multiplies the count, so few turns are needed.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

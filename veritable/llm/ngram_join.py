"""Joining documents whose sets of word shingles overlap, by searching for shared elements.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join is exact,
up to collisions of 64-bit hashes, and never writes out all pairs of a group:

1. Documents with equal sets are one from here on.
2. In one fixed order of all shingles, linked sets share one among the first few of each (the prefix). The
   order puts shingles that many documents hold last; how many is estimated in a table of fixed size.
3. Each shingle's list of prefixes gives candidates. Sets that share a short list need enough lists in
   common; sets that share a long list are candidates at once, through the list's first set.
4. Candidates form blocks. In a block every set is compared with the most central one, and only those that do not link
   with it search the block for others. The search takes the query's inverted lists, merges the short ones,
   looks candidates up in the long ones, and keeps the sets that reach the needed overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.graph import components
from veritable.llm.near_vectors import smallest_linked
from veritable.llm.runs import runs
from veritable.llm.shingles import shingles
from veritable.llm.tables import texts
from veritable.session import materialize, read_table

#: Counters of the frequency table, as a power of two, and the parts in which it is summed.
COUNTERS, PARTS = 22, 64
#: A list of more sets than this is long.
LONG_LIST = 50
#: Rows of one long list that a task holds before it writes their links.
HELD_ROWS = 200_000
#: Sets of a block that one task searches, and searching sets that it indexes at once.
BLOCK_SETS, INDEXED_SETS = 2_000, 500


def set_id(found: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's size and name; and per task, counts of the shingles (``part`` and ``counts``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << COUNTERS, np.uint32), set()
        for batch in batches:
            sizes, names = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                names.append(set_id(found))
                if names[-1] not in seen:
                    seen.add(names[-1])
                    np.add.at(counts, (found >> np.uint64(64 - COUNTERS)).astype(np.int64), 1)
            empty = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), *empty],
                                  ["doc_id", "n", "set", "part", "counts"])
        if seen:
            parts = [part.tobytes() for part in np.minimum(counts, 65535).astype("<u2").reshape(PARTS, -1)]
            nothing = [pa.nulls(PARTS, pa.int64())] * 3
            yield pa.record_batch([*nothing, pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())],
                                  ["doc_id", "n", "set", "part", "counts"])

    return docs.mapInArrow(read, "doc_id long, n long, set long, part int, counts binary")


def levels(counted: DataFrame) -> np.ndarray:
    """The frequency table: for each counter the binary logarithm of what its sum has above the usual. Its size is fixed.

    In a large corpus many rare shingles share each counter. Their number is much the same everywhere, so the median is
    taken off; else it would hide all shingles that fewer sets hold.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), "<u2").astype(np.int64)
        parts = [np.log2(np.maximum(x - int(np.median(x)), 1)).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array(parts, pa.binary())], ["part", "levels"])

    summed = counted.select("part", "counts").repartition(PARTS, "part").mapInArrow(add, "part int, levels binary").collect()
    table = np.zeros((PARTS, (1 << COUNTERS) // PARTS), np.uint8)
    for row in summed:
        table[row.part] = np.frombuffer(row.levels, np.uint8)
    return table.ravel()


def prefix_lists(docs: DataFrame, size: int, percent: int, table: np.ndarray) -> DataFrame:
    """A row for each shingle in the prefix of each set: the ``shingle``, the ``set``, its size ``n`` and prefix's ``last``."""
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, frequent = set(), sent.value
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                name, n = set_id(found), len(found)
                if not n or name in seen:
                    continue
                seen.add(name)
                level = frequent[(found >> np.uint64(64 - COUNTERS)).astype(np.int64)].astype(np.uint64)
                place = (level << np.uint64(57)) | (found >> np.uint64(7))
                kept = n + percent * n // -100 + 1
                first = np.argpartition(place, kept - 1)[:kept]
                rows.append((found[first].view(np.int64), np.full(kept, name), np.full(kept, n), np.full(kept, place[first].max().astype(np.int64))))
            if rows:
                columns = [np.concatenate(x) for x in zip(*rows, strict=True)]
                yield pa.record_batch([pa.array(x) for x in columns], ["shingle", "set", "n", "last"])

    return docs.mapInArrow(read, "shingle long, set long, n long, last long")


def candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs ``a``, ``b`` that share a list, with the number of shared lists that they ``need``.

    The rows come sorted by shingle and set. In a long list each set, the first too, is paired with the first; it needs nothing more.
    """
    def pairs(shingle: np.ndarray, name: np.ndarray, n: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        lengths = np.diff(np.append(starts, len(shingle)))
        first, length = np.repeat(starts, lengths), np.repeat(lengths, lengths)
        long = np.flatnonzero(length > LONG_LIST)
        if len(long):
            yield pa.record_batch([pa.array(name[long]), pa.array(name[first[long]]), pa.array(np.zeros(len(long), np.int64))],
                                  ["a", "b", "need"])
        short = np.flatnonzero((length > 1) & (length <= LONG_LIST))
        shingle, name, n, last = shingle[short], name[short], n[short], last[short]
        for step in range(1, LONG_LIST):
            a = np.flatnonzero(shingle[step:] == shingle[:-step])
            if not len(a):
                break
            b = a + step
            fits = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
            a, b = a[fits], b[fits]
            # Past the prefix that ends first, at most the rest of its set can be shared.
            ends = np.where(last[a] <= last[b], n[a], n[b])
            overlap = -(-percent * (n[a] + n[b]) // (100 + percent))
            need = np.maximum(1, overlap - (-(percent * ends // -100) - 1))
            yield pa.record_batch([pa.array(name[a]), pa.array(name[b]), pa.array(need)], ["a", "b", "need"])

    held = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        rows = [np.concatenate([old, batch.column(name).to_numpy()]) for old, name in zip(held, ["shingle", "set", "n", "last"], strict=True)]
        if not len(rows[0]):
            continue
        same = np.concatenate([[False], (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])])
        rows = [column[~same] for column in rows]
        tail = np.searchsorted(rows[0], rows[0][-1])  # this list may go on in the next batch
        yield from pairs(*[column[:tail] for column in rows])
        held = [column[tail:] for column in rows]
        if len(held[0]) > HELD_ROWS:
            yield from pairs(*held)
            held = [np.concatenate([column[:LONG_LIST + 1], column[-1:]]) for column in held]
    yield from pairs(*held)


def linked(overlap: np.ndarray, n: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (n + other - overlap)


def search(query: np.ndarray, keys: np.ndarray, ends: np.ndarray, members: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The indexed sets that link with a query set.

    ``keys`` are the indexed shingles in order, ``ends`` where their lists of ``members`` end. The longest lists,
    fewer than the overlap that is needed, are set aside; a set must then occur often enough in the others.
    """
    place = np.minimum(np.searchsorted(keys, query), len(keys) - 1)
    place = place[keys[place] == query]
    least = -(-percent * len(query) // 100)
    if len(place) < least:
        return np.zeros(0, np.int64)
    starts, stops = ends[place], ends[place + 1]
    order = np.argsort(stops - starts, kind="stable")
    aside = min(least - 1, int(least / (0.01 * np.log2(len(members) + 1) + 1)))
    short, long = order[:len(order) - aside], order[len(order) - aside:]
    merged, counts = np.unique(np.concatenate([members[starts[at]: stops[at]] for at in short]), return_counts=True)
    found = merged[counts >= least - aside]
    counts = counts[counts >= least - aside]
    for at in long:
        if not len(found):
            break
        list_ = members[starts[at]: stops[at]]
        probe = np.searchsorted(list_, found)
        counts += list_[np.minimum(probe, len(list_) - 1)] == found
    return found[linked(counts, np.int64(len(query)), sizes[found], percent)]


def search_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """In each run, search the ``far`` sets from all others; name the smallest set that each is linked with."""
    for run in runs(batches, "run"):
        names, far = run.column("set").to_numpy(), run.column("far").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in run.column("shingles")]
        order = np.argsort(names, kind="stable")
        indexed = [at for at in order if far[at]]
        if not indexed:
            continue
        sizes = np.array([len(sets[at]) for at in indexed])
        elements, members = np.concatenate([sets[at] for at in indexed]), np.repeat(np.arange(len(indexed)), sizes)
        by_element = np.lexsort((members, elements))
        keys, starts = np.unique(elements[by_element], return_index=True)
        ends, members = np.append(starts, len(elements)), members[by_element]
        left, right = [], []
        for at in range(len(sets)):
            for other in search(sets[at], keys, ends, members, sizes, percent):
                left.append(at)
                right.append(indexed[other])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        least = smallest_linked(len(order), rank[np.array(left, np.int64)], rank[np.array(right, np.int64)])
        yield pa.record_batch([pa.array(names[order]), pa.array(names[order][least])], ["a", "b"])


def set_links(docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between names of sets, enough of them to connect every two sets that linked sets connect."""
    table = levels(signed.where("part is not null"))
    lists = prefix_lists(docs, size, percent, table).repartition("shingle").sortWithinPartitions("shingle", "set")
    shared = lists.mapInArrow(lambda batches: candidates(batches, percent), "a long, b long, need long")
    pairs = materialize(shared.groupBy("a", "b").agg(F.count("*").alias("lists"), F.min("need").alias("need"))
                        .where("lists >= need"), "shingle_candidates")
    blocks = components(pairs.select("a", "b")).select(F.col("node").alias("set"), F.col("component").alias("block"))
    central = pairs.groupBy(F.col("a").alias("set")).agg(F.sum("lists").alias("lists"))
    # Sets alone in their block have nothing to be compared with.
    counts = blocks.groupBy("block").agg(F.count("*").alias("sets")).where("sets > 1")
    holders = signed.where("part is null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    wanted = blocks.join(counts, "block").join(central, "set", "left").join(holders, "set").fillna(0, ["lists"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), size) for text in batch.column("text")]
            right = pa.array([set_id(x) for x in found], pa.int64()).equals(batch.column("set"))
            kept = [right or set_id(x) == name for x, name in zip(found, batch.column("set").to_pylist(), strict=True)]
            sets = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.record_batch([*batch.select(["set", "block", "sets", "lists"]).columns, sets],
                                  ["set", "block", "sets", "lists", "shingles"]).filter(pa.array(kept))

    # A repeated doc_id may stand for several texts: the one with the wanted set counts, once.
    held = docs.join(wanted, "doc_id").mapInArrow(read, "set long, block long, sets long, lists long, shingles binary")
    held = materialize(held.dropDuplicates(["set"]), "shingle_sets")

    middle = held.groupBy("block").agg(F.max(F.struct("lists", "set")).getField("set").alias("middle"))
    middle = middle.join(held.select(F.col("set").alias("middle"), F.col("shingles").alias("near")), "middle")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = []
            for one, other in zip(batch.column("shingles"), batch.column("near"), strict=True):
                a, b = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                far.append(not linked(shared, len(a), len(b), percent))
            yield pa.record_batch([*batch.select(["set", "middle", "block"]).columns, pa.array(far)], ["set", "middle", "block", "far"])

    compared = materialize(held.join(middle, "block").mapInArrow(compare, "set long, middle long, block long, far boolean"),
                           "shingle_links")
    parts = compared.groupBy("block").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("blocks"),
                                          F.ceil(F.count_if("far") / F.lit(INDEXED_SETS)).cast("int").alias("indexes")).where("indexes > 0")
    rows = held.select("set", "shingles").join(compared.join(parts, "block"), "set")

    def spread(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    def own(column: str) -> Column:
        return F.pmod(F.xxhash64("set"), F.col(column)).cast("int")

    queries = rows.select("block", "set", "shingles", F.lit(False).alias("far"), own("blocks").alias("part"), spread("indexes").alias("index"))
    indexed = rows.where("far").select("block", "set", "shingles", "far", own("indexes").alias("index"), spread("blocks").alias("part"))
    searched = (queries.unionByName(indexed).withColumn("run", F.xxhash64("block", "part", "index"))
                .select("run", "set", "shingles", "far").repartition("run").sortWithinPartitions("run")
                .mapInArrow(lambda batches: search_blocks(batches, percent), "a long, b long"))
    return compared.where("not far").select(F.col("set").alias("a"), F.col("middle").alias("b")).unionByName(searched)


def grouped_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, the name of its ``set``, its size ``n``, and the ``first`` of its group: its smallest ``doc_id``, then ``set``.

    One row comes back for each row of ``docs``. Sets without shingles have no ``first``.
    """
    docs = texts(docs)
    signed = materialize(signatures(docs, size), "shingle_signatures")
    groups = components(set_links(docs, signed, size, percent)).select(F.col("node").alias("set"), "component")
    rows = (signed.where("part is null").join(groups, "set", "left")
            .select("doc_id", "set", "n", F.when(F.col("n") > 0, F.coalesce("component", "set")).alias("group")))
    firsts = rows.where("n > 0 and doc_id is not null").groupBy("group").agg(F.min(F.struct("doc_id", "set")).alias("first"))
    return rows.join(firsts, "group", "left").select("doc_id", "set", "n", "first")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable through linked documents.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more. One
    row comes back for each row of ``docs``. Null and empty texts have no shingles and link with nothing.
    """
    return grouped_sets(docs, size, percent).select("doc_id", F.col("n").alias("n_shingles"),
                                                    F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked ones, the one with the smallest ``doc_id``; all columns stay.

    A ``doc_id`` may stand for several texts, which are judged one by one. Rows that repeat both a ``doc_id`` and its
    text are one document. Documents without shingles all stay, and so do those without a ``doc_id``.
    """
    @F.pandas_udf("long")
    def name(column: pd.Series) -> pd.Series:
        return pd.Series([set_id(shingles(text, size)) for text in column], dtype="int64")

    kept = F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "set"))
    sets = grouped_sets(docs, size, percent).where("doc_id is not null").select("doc_id", "set", "n", kept.alias("kept"))
    sets = materialize(sets, "document_groups")
    ids = sets.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    single = docs.join(ids.where("rows > 1 or not kept"), "doc_id", "left_anti")

    # Only rows that share their doc_id need their set's name to be told apart.
    text = F.coalesce("text", F.lit(""))
    shared = docs.join(ids.where("rows > 1"), "doc_id", "left_semi").select(
        "doc_id", F.col("text"), name(text).alias("set"), F.struct(*docs.columns).alias("document"))
    chosen = shared.join(sets.where("kept").select("doc_id", "set", "n").distinct(), ["doc_id", "set"])
    once = chosen.groupBy("doc_id", "set", F.when(F.col("n") == 0, F.struct("text"))).agg(F.min_by("document", text).alias("document"))
    return single.select(docs.columns).unionByName(once.select("document.*"))

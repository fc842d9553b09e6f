"""Long repeated passages, found in suffix arrays of the texts that may hold them.

A passage repeats when ``length`` or more bytes of it also start somewhere else, in the same document or another.
No single task could sort the suffixes of a corpus, so they are dealt out in whole groups:

1. Among the short strings inside each window of ``length`` bytes, the one with the smallest hash is its anchor. Equal windows
   have equal anchors, and neighbouring windows mostly share theirs; those that do form a piece of text.
2. Pieces with equal bytes are one from here on. Where an anchor has a single piece, nothing else can match it.
3. The other pieces are sent to their anchor. Their suffixes are sorted, and the common prefixes of neighbours
   form a tree of intervals, which one scan with a stack walks through. An interval whose members are
   preceded by different bytes is a maximal repeat, with all of its members as occurrences. Each place is reported once, with
   the longest repeat that starts there.
4. An anchor with too many different pieces for one task has them cut again, by longer anchors that fewer pieces share. The last
   anchors are as long as a window, so that nothing is left to compare.

A repeat longer than a piece is reported in overlapping parts, one from each piece; together they cover it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.shingles import mixed
from veritable.llm.tables import texts
from veritable.session import materialize, read_table

#: Anchors are strings of this share of a window: at first, and where pieces are cut again.
ANCHOR_SHARES = (0.32, 0.9, 0.99, 1)
#: Bytes that are hashed at once, as a power of two.
SLICE_BITS = 20
#: Different pieces of one anchor whose suffixes a task sorts; and bytes sorted at once, if no single anchor has more.
ANCHOR_PIECES, SORTED_BYTES = 1_000, 1 << 20
#: Ends every piece in a suffix array; UTF-8 never holds this byte.
END = b"\xff"

DOC = "doc struct<doc_id: long, version: long>"
BYTE_VALUES = np.random.default_rng(400).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    found = np.ones(n, np.uint64)
    found[1:] = np.uint64(base)
    return np.multiply.accumulate(found)


class RollingHashes:
    """Hashes of any strings within a buffer: differences of a running polynomial, shifted to a common place."""

    up, down = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def __init__(self, buffer: np.ndarray) -> None:
        if len(self.up) <= len(buffer):
            n = max(2 * len(buffer), 1 << SLICE_BITS) + 1
            type(self).up, type(self).down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[buffer] * self.up[: len(buffer)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the string of ``size`` bytes at every place."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, from running minima of blocks in both directions."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    forwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backwards[:n], forwards[width - 1: width - 1 + n])


def cut(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts between ``starts`` and ``ends``, by anchors of ``size`` bytes: their first window, number of windows,
    and hashes of anchor and content."""
    hashes = RollingHashes(buffer)
    anchors = hashes.every(size)
    # The place stands in for the low bits, so that of equal anchors the leftmost counts.
    low = np.uint64(max(SLICE_BITS + 1, int(len(buffer)).bit_length()))
    placed = (anchors >> low << low) | np.arange(len(anchors), dtype=np.uint64)
    chosen = (least_in_window(placed, length - size + 1) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.append(True, chosen[1:] != chosen[:-1])
    new[starts[long]] = True
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    anchor = chosen[first]
    # Pieces are equal when their bytes are and the anchor stands at the same place.
    content = mixed(hashes.between(first, last + length) + (anchor - first).astype(np.uint64))
    return first, last - first + 1, anchors[anchor], content


def pieces(parts: DataFrame, length: int, size: int) -> DataFrame:
    """Every piece of every part, by its document, place there and hashes. A part has ``doc``, ``part`` (its place) and ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = []
            for row, text in enumerate(batch.column("text")):
                data = text.as_py()
                slices += [(row, at, data[at: at + (1 << SLICE_BITS) + length - 1])
                           for at in range(0, len(data) - length + 1, 1 << SLICE_BITS)]
            while slices:
                n, held = 1, len(slices[0][2])
                while n < len(slices) and held + len(slices[n][2]) <= 1 << SLICE_BITS:
                    held += len(slices[n][2])
                    n += 1
                rows, places, data = zip(*slices[:n], strict=True)
                slices = slices[n:]
                ends = np.cumsum([len(x) for x in data])
                starts = np.append(0, ends[:-1])
                first, windows, anchor, content = cut(np.frombuffer(b"".join(data), np.uint8), starts, ends, length, size)
                own = np.searchsorted(ends, first, side="right")
                # Without the text, which would be copied for every piece.
                of = batch.select(["doc", "part"]).take(pa.array(np.array(rows)[own]))
                place = first - starts[own] + np.array(places)[own] + of.column("part").to_numpy()
                yield pa.record_batch([of.column("doc"), of.column("part"), pa.array(place), pa.array(windows.astype(np.int32)),
                                       pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                                      ["doc", "part", "first", "windows", "anchor", "content"])

    return parts.select("doc", "part", "text").mapInArrow(read, f"{DOC}, part long, first long, windows int, anchor long, content long")


def suffix_array(text: np.ndarray, starts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their suffixes, and what each shares with the one before it (0 for the first).

    Ranks of the strings of 8, 16, 32 ... bytes at every place give the order, and the shared prefixes by halving.
    Suffixes are told apart by their first ``longest`` bytes.
    """
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for at in range(8):
        words = (words << np.uint64(8)) | padded[at: at + len(text)]
    ranks, size = [np.unique(words, return_inverse=True)[1]], 8

    def moved(rank: np.ndarray, by: int) -> np.ndarray:
        return np.append(rank[by:] + 1, np.zeros(min(by, len(rank)), np.int64))

    while size < longest:
        ranks.append(np.unique((ranks[-1] << 32) | moved(ranks[-1], size), return_inverse=True)[1])
        size *= 2
    order = starts[np.argsort(ranks[-1][starts], kind="stable")]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), np.int64)
    for rank in reversed(ranks):
        equal = (np.maximum(left, right) < len(text)) & (rank[np.minimum(left, len(text) - 1)] == rank[np.minimum(right, len(text) - 1)])
        shared += size * equal
        left += size * equal
        right += size * equal
        size //= 2
    different = words[np.minimum(left, len(text) - 1)] ^ words[np.minimum(right, len(text) - 1)]
    for at in range(1, 8):  # bytes that the next words share
        shared += (different >> np.uint64(64 - 8 * at)) == 0
    return order, np.append(0, shared)


def maximal_intervals(shared: np.ndarray, before: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """The maximal repeats of a suffix array: first and last place (inclusive) and the length that all of them share.

    ``before`` is the byte before each suffix, or -1 where its piece begins. An interval is maximal to the right by
    the way it is built, and to the left if not all of its members follow the same byte.
    """
    varied = np.cumsum(np.append(0, (before[1:] != before[:-1]) | (before[1:] < 0)))
    near = np.flatnonzero(shared >= length)
    stack: list[tuple[int, int]] = []  # (shared length, first place) of the open intervals
    last = -2
    for at, now in zip([*near.tolist(), len(shared) + 1], [*shared[near].tolist(), 0], strict=True):
        if at != last + 1:  # the suffix before this one shares too little: everything open ends
            while stack:
                size, first = stack.pop()
                if varied[last] > varied[first]:
                    yield first, last, size
        first = at - 1
        while stack and stack[-1][0] > now:
            size, first = stack.pop()
            if varied[at - 1] > varied[first]:
                yield first, at - 1, size
        if not stack or stack[-1][0] < now:
            stack.append((now, first))
        last = at


def repeats_among(table: pa.Table, length: int) -> pa.RecordBatch | None:
    """Every place where maximal repeats among pieces start, with the longest of them: ``repeat`` (a hash of its text), its
    ``length``, the piece's ``doc`` and number of ``copies``, and the place (``start``).

    Shorter ones that start there are its beginnings and cover nothing more. Listing them too would take, for a passage with many
    variants, rows by the square of their number.
    """
    sizes = table.column("windows").to_numpy().astype(np.int64)
    data = b"".join(x.as_py() + END for x in table.column("text"))
    text = np.frombuffer(data, np.uint8)
    begins = np.cumsum(sizes + length) - sizes - length
    piece = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[piece]
    order, shared = suffix_array(text, starts, int(sizes.max()) + length)
    own = np.searchsorted(begins, order, side="right") - 1
    left = begins[own] + sizes[own] + length - 1 - order  # bytes to the end of the piece
    shared[1:] = np.minimum(shared[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(order == begins[own], -1, text[order - 1].astype(np.int64))
    found = list(maximal_intervals(shared, before, length))
    if not found:
        return None
    first, _, size = np.array(found).T
    # Nested repeats come with the inner, longer ones first. Set in reverse, they leave each suffix with its longest one.
    longest = np.full(len(order), -1)
    for number in reversed(range(len(found))):
        longest[found[number][0]: found[number][1] + 1] = number
    place = np.flatnonzero(longest >= 0)
    which = longest[place]
    hashes = RollingHashes(text)
    names = hashes.between(order[first], order[first] + size)
    rows = pa.array(own[place])
    start = table.column("first").to_numpy()[own[place]] + order[place] - begins[own[place]]
    return pa.record_batch([pa.array(names[which].view(np.int64)), pa.array(size[which]),
                            table.column("doc").combine_chunks().take(rows), table.column("copies").combine_chunks().take(rows),
                            pa.array(start)], ["repeat", "length", "doc", "copies", "start"])


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole anchors, many at a time. The rows come sorted by ``anchor``."""
    held, size = [], 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        begin = 0
        for end in ends if len(anchors) else []:
            if held and size > SORTED_BYTES and anchors[begin] != held[-1].column("anchor")[-1].as_py():
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(begin, end - begin))
            size += held[-1].column("text").nbytes
            begin = end
    if held:
        yield pa.Table.from_batches(held)


def texts_of_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the wanted ``pieces`` out of each part."""
    names = ["anchor", "copies", "first", "windows", "frequent"]
    for batch in batches:
        for row, part in enumerate(batch.column("part").to_pylist()):
            data, found = batch.column("text")[row].as_py(), batch.column("pieces")[row].values
            places = zip(found.field("first").to_numpy() - part, found.field("windows").to_numpy(), strict=True)
            cut_out = [data[first: first + windows + length - 1] for first, windows in places]
            doc = batch.column("doc").take(pa.array(np.full(len(cut_out), row)))
            yield pa.record_batch([doc, *[found.field(name) for name in names], pa.array(cut_out, pa.binary())], ["doc", *names, "text"])


def search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches):
        found = repeats_among(table, length)
        if found:
            yield found


class Repeats(NamedTuple):
    """The repeated passages of a table of texts, each with ``doc``, ``start`` and ``length`` in bytes."""

    #: The pieces that occur more than once as a whole, by ``anchor`` and ``content``.
    copied: DataFrame
    #: Every place among pieces that differ where a maximal repeat starts, once, with the longest ``repeat`` there. One piece
    #: stands for all its ``copies``, which ``copied`` names.
    maximal: DataFrame


def find_repeats(docs: DataFrame, length: int) -> Repeats:
    """The strings of ``length`` bytes or more that occur at several places of ``docs`` (``doc`` and ``text``)."""
    parts = docs.select("doc", F.lit(0).cast("long").alias("part"), F.col("text").cast("binary").alias("text"))
    found: list[Repeats] = []
    for share in ANCHOR_SHARES:
        cut_up = materialize(pieces(parts, length, max(1, int(length * share))), "text_pieces")
        # One piece stands for all with the same content.
        one = F.min(F.struct("doc", "part", "first", "windows")).alias("one")
        contents = materialize(cut_up.groupBy("anchor", "content").agg(F.count("*").alias("copies"), one), "text_contents")
        several = contents.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
        piece = F.struct("anchor", "copies", "one.first", "one.windows", (F.col("different") > ANCHOR_PIECES).alias("frequent"))
        wanted = contents.join(several, "anchor").groupBy("one.doc", "one.part").agg(F.collect_list(piece).alias("pieces"))
        compared = parts.join(wanted, ["doc", "part"]).dropDuplicates(["doc", "part"]).mapInArrow(
            lambda batches: texts_of_pieces(batches, length),
            f"{DOC}, anchor long, copies long, first long, windows int, frequent boolean, text binary")
        compared = materialize(compared, "text_compared")
        rare = compared.where("not frequent").repartition("anchor").sortWithinPartitions("anchor")
        copied = cut_up.join(contents.where("copies > 1"), ["anchor", "content"], "left_semi").select(
            "anchor", "content", "doc", F.col("first").alias("start"), (F.col("windows") + length - 1).cast("long").alias("length"))
        maximal = rare.mapInArrow(lambda batches: search(batches, length), f"repeat long, length long, {DOC}, copies long, start long")
        found.append(Repeats(copied, maximal))
        parts = compared.where("frequent").select("doc", F.col("first").alias("part"), "text")
        if parts.isEmpty():
            break
    return Repeats(*[reduce(DataFrame.unionByName, tables) for tables in zip(*found, strict=True)])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of start and end, in order, with those that touch joined."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def versioned(docs: DataFrame) -> DataFrame:
    """``doc`` (the id with a hash of the text, as an id may repeat) and ``text``."""
    docs = texts(docs)
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each text without the bytes that any repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (spans of start and end in UTF-8 bytes) and ``kept`` (the remaining bytes, which
    may cut a character). Every occurrence goes, the first one too, and overlapping ones count. One row comes back for each row
    of ``docs``; rows that repeat another as a whole are copies of it. Null and empty texts, and shorter ones, stay as they are.
    """
    docs = versioned(docs)
    found = find_repeats(docs, length)
    once = found.maximal.where("copies = 1").groupBy("doc", "start").agg(F.max("length").alias("length"))
    spans = found.copied.select("doc", "start", "length").unionByName(once)
    spans = spans.distinct().groupBy("doc").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py().encode()
                removed = merged([(span["start"], span["end"]) for span in found.as_py() or []])
                edges = [0, *[edge for span in removed for edge in span], len(data)]
                rows.append((len(data), [{"start": start, "end": end} for start, end in removed],
                             b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True))))
            sizes, removed, kept = zip(*rows, strict=True) if rows else ([], [], [])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(spans, "doc", "left").select("doc.doc_id", "text", "spans").mapInArrow(
        take_out, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all passages of 400 bytes or more that repeat out of all documents; report how much went, and a digest of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))

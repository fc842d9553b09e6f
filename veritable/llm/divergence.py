"""How the sources of a corpus differ in the words they use.

Within each language, every source gets a smoothed share for each term that enough documents use. Two sources are as far
apart as their shares differ, summed over all kept terms. Each pair of sources is one small task: their lists of
terms, sorted by number, are merged by searching the longer one for the terms of the shorter. Terms that both have,
that only one has, and that neither has are priced apart, so lists stay as short as the sources' own vocabularies.
The terms of a language are dealt out to many parts, and the parts' sums are added, so no task holds a whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.llm.shingles import LOWER
from veritable.session import materialize, read_table

#: ASCII letters and all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers out of this many.
WHOLE = 1_000_000_000
#: Distinct terms that a task counts before it hands them on, and terms of a language in one part.
COUNTED, PART_TERMS = 500_000, 5_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of ``docs`` with it; a null term for each source of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, n, held, size = re.compile(TERM), {}, {}, 0

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in n.items():
                inside, terms = held[lang, source], [None, *found]
                yield pa.record_batch([pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                                       pa.array(terms, pa.string()), pa.array([0, *found.values()], pa.int64()),
                                       pa.array([0, *map(inside.__getitem__, found)], pa.int64())], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*[batch.column(name).to_pylist() for name in ("lang", "source", "text")], strict=True):
                found, inside = n.setdefault((lang, source), Counter()), held.setdefault((lang, source), Counter())
                size -= len(found)
                own = Counter(term.findall(text.encode().translate(LOWER).decode()))
                found.update(own)
                inside.update(own.keys())
                size += len(found)
                if size > COUNTED:
                    yield from handed_on()
                    n.clear()
                    held.clear()
                    size = 0
        yield from handed_on()

    named = docs.select(*[F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counted = named.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: Column | str, smoothing: int) -> Column:
    """``1 + floor(WHOLE * (n + smoothing) / total)``, exact for any counts."""
    n, total = (F.col(x) if isinstance(x, str) else x for x in (n, total))
    scaled = (n + smoothing).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def merged_distance(a: np.ndarray, a_share: np.ndarray, b: np.ndarray, b_share: np.ndarray, a_none: int, b_none: int) -> tuple[int, int]:
    """The summed difference over the terms that either list has, and their number.

    ``a`` and ``b`` are sorted numbers of terms; ``a_none`` and ``b_none`` are the shares of terms that a list does not have.
    """
    if len(a) > len(b):
        a, a_share, a_none, b, b_share, b_none = b, b_share, b_none, a, a_share, a_none
    # Each search through the longer list starts where the one before it ended.
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[place] == a
    shared = np.abs(a_share[both] - b_share[place[both]]).sum()
    only_b = np.ones(len(b), bool)
    only_b[place[both]] = False
    one_sided = np.abs(a_share[~both] - b_none).sum() + np.abs(b_share[only_b] - a_none).sum()
    return int(shared + one_sided), len(a) + len(b) - int(both.sum())


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [[row.values for row in batch.column(name)] for name in ("terms", "other_terms")]
        found = [merged_distance(*[x.field(name).to_numpy() for x in pair for name in ("term", "share")], none, other_none)
                 for *pair, none, other_none in zip(*lists, batch.column("none").to_pylist(), batch.column("other_none").to_pylist(), strict=True)]
        value, terms = zip(*found, strict=True) if found else ([], [])
        yield pa.record_batch([*batch.select(["lang", "source", "other"]).columns, pa.array(value, pa.int64()), pa.array(terms, pa.int64())],
                              ["lang", "source", "other", "value", "terms"])


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``value``, the distance of every two sources (``source`` < ``other``) of a language.

    ``groups`` has ``lang``, ``source``, the number of ``kept`` terms of the language and the share ``none`` of a term without occurrences;
    ``shares`` has ``lang``, ``source``, ``term`` (a number), its ``share``, ``none`` and ``kept``.
    """
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / PART_TERMS)).alias("part")
    lists = shares.groupBy("lang", "source", "none", part).agg(F.array_sort(F.collect_list(F.struct("term", "share"))).alias("terms"))
    # A source without terms in a part still differs there, so it takes part with an empty list.
    parts = groups.where("kept > 0").select("lang", "source", "none", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("kept") / PART_TERMS) - 1)).alias("part"))
    lists = parts.join(lists.select("lang", "source", "part", "terms"), ["lang", "source", "part"], "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<struct<term: long, share: long>>")))
    lists = materialize(lists, "divergence_lists")
    others = lists.select("lang", "part", *[F.col(old).alias(new) for old, new in (("source", "other"), ("none", "other_none"), ("terms", "other_terms"))])
    pairs = lists.join(others, ["lang", "part"]).where((F.col("source") < F.col("other")) & (F.greatest(F.size("terms"), F.size("other_terms")) > 0))
    merged = pairs.mapInArrow(merge, "lang string, source string, other string, value long, terms long")
    sums = merged.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    every = groups.join(other, "lang").where("source < other").join(sums, ["lang", "source", "other"], "left").fillna(0, ["value", "terms"])
    absent = (F.col("kept") - F.col("terms")) * F.abs(F.col("none") - F.col("other_none"))
    return every.select("lang", "source", "other", (F.col("value") + F.when(F.col("kept") > 0, absent).otherwise(0)).alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and which terms each one uses more than its language does.

    Terms are kept if ``least_docs`` documents of the language have them. A term's share is ``1 + floor(10^9 * (n + smoothing) / (all kept
    occurrences + smoothing * kept terms))``, in whole numbers. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source (``item``) of the language, with the summed difference of their shares;
    - part ``term``: the ``top`` terms whose share is most above that in the whole language, with the difference.

    Ranks go by value, largest first, then by item. Null languages, sources and texts are read as empty; a source
    whose documents hold no terms still has its pairs. Repeated rows count each time.
    """
    counts = materialize(term_counts(docs), "term_counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    kept = materialize(kept.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("number")), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    used = materialize(counts.where("term is not null").join(kept, ["lang", "term"]).select("lang", "source", "term", "number", "n", "lang_n"), "used_terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
              .fillna(0, ["kept", "total", "lang_total"]).withColumn("all", F.col("total") + smoothing * F.col("kept")))
    groups = materialize(groups.withColumn("none", F.when(F.col("kept") > 0, share(F.lit(0), "all", smoothing))), "divergence_groups")

    priced = used.join(groups, ["lang", "source"]).withColumn("share", share("n", "all", smoothing))
    distances = source_distances(groups, priced.select("lang", "source", F.col("number").alias("term"), "share", "none", "kept"))
    both = F.inline(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = distances.select("lang", both, F.lit("pair").alias("part"), "value")
    above = F.col("share") - share("lang_n", F.col("lang_total") + smoothing * F.col("kept"), smoothing)
    terms = priced.select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), above.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [pairs.withColumn("rank", F.row_number().over(order)), terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents by the terms they use, language by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))

"""Finding personal data by form, and unseen identifiers by the words that introduce them.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are the seeds: the
two words before each form a pattern. Patterns and the identifier-like strings that follow them make a
graph, scored in turns: a pattern is as good as the strings it introduces, and a string as good as the
patterns that introduce it. Patterns that score high and have enough seeds mark further strings. These are
seeds for other patterns, until no new pattern scores high.

Everything here is built-in Spark functions. Regular expressions use possessive repeats, so long runs
of one character class take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.llm.tables import texts
from veritable.session import cut_lineage, materialize, read_table

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this string has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: A word that holds a digit, up to its last letter or digit.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9](?:\S*[A-Za-z0-9])?"
LAST_WORDS = r"(\S+\s+\S+)\s*$"
#: Turns of scoring, the least score of a pattern that marks strings, and the least seeds it needs.
TURNS, GOOD_PATTERN, LEAST_SEEDS = 2, 0.6, 3
#: Digits that a string needs to be marked.
LEAST_DIGITS = 4


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern, with the text before it since the last match."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("before"))
    return F.filter(found, lambda x: x["value"].isNotNull())


def located(rank: int, kind: str, pattern: str) -> Column:
    """The matches of one kind: their order, value, length, distance from the last one, and words before."""
    def describe(x: Column, at: Column) -> Column:
        words = F.lower(F.regexp_extract(F.right(x["before"], F.lit(80)), LAST_WORDS, 1))
        return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), at.alias("at"), x["value"].alias("value"),
                        F.length(x["before"]).alias("gap"), F.length(x["value"]).alias("size"),
                        (words if kind == "id" else F.lit(None).cast("string")).alias("pattern"))

    found = F.transform(matches(F.col("text"), pattern), describe)
    return F.when(F.contains("text", F.lit(NEEDS[kind])), found) if kind in NEEDS else found


def plausible() -> Column:
    """Whether a match of its kind is valid: IP parts up to 255, card numbers with a right check digit."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    small = F.forall(part, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(True))


def score_patterns(edges: DataFrame) -> DataFrame:
    """The good patterns of a graph with ``pattern``, ``instance`` and ``seed`` (1 or 0)."""
    scores = edges.groupBy("instance").agg(F.max("seed").cast("double").alias("score"))
    for turn in range(TURNS):
        patterns = (edges.join(scores, "instance").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.sum("seed").alias("seeds")))
        if turn < TURNS - 1:
            doubt = F.exp(F.sum(F.log(1 - F.col("trust") * 0.9)))
            scores = (edges.join(patterns, "pattern").groupBy("instance")
                      .agg(F.when(F.max("seed") == 1, 1.0).otherwise(1 - doubt).alias("score")))
    return patterns.where((F.col("trust") >= GOOD_PATTERN) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")


def grown_patterns(edges: DataFrame) -> DataFrame:
    """The good patterns of a graph as in ``score_patterns``, with ``markable`` strings of good patterns as further seeds.

    More seeds never lower a score, so the patterns only grow, and scoring ends when a round adds none.
    """
    edges, before = materialize(edges, "personal_data"), 0
    while True:
        good = cut_lineage(score_patterns(edges))
        found = good.count()
        if found == before:
            return good
        before = found
        marked = edges.where("markable").join(good, "pattern", "left_semi").select("instance", F.lit(1).alias("marked")).distinct()
        edges = cut_lineage(edges.join(marked, "instance", "left").select(
            "pattern", "instance", F.greatest("seed", "marked").alias("seed"), "markable"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, ordered by kind, then start.

    A span has ``rank``, ``start``, ``kind`` and ``end`` (code points, end exclusive). The kinds are email, ip,
    card, phone, and ``id`` for strings found by the words before them. Null and empty texts have none.
    """
    docs = texts(docs)
    kinds = {**PATTERNS, "id": IDENTIFIER}
    columns = [located(rank, kind, pattern) for rank, (kind, pattern) in enumerate(kinds.items())]
    row = F.monotonically_increasing_id().alias("row")
    stored = materialize(docs.select(row, "doc_id", *[column.alias(kind) for kind, column in zip(kinds, columns, strict=True)]),
                         "personal_data")

    each = stored.select("row", F.explode(F.flatten(F.array_compact(F.array(*kinds)))).alias("x")).select("row", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    spans = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    spans = spans.withColumn("start", F.col("end") - F.col("size")).where(plausible())

    # An identifier-like string is a seed if a match starts in it, and known if it overlaps a match.
    known = F.col("kind") != "id"
    by_place = Window.partitionBy("row").orderBy("start", "rank")
    reached = F.max(F.when(known, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    instance = F.xxhash64("value")
    coming = F.min(F.when(known, F.struct("start", instance.alias("instance")))).over(Window.partitionBy("row").orderBy(F.desc("start"), "rank"))
    spans = spans.withColumns({"coming": coming, "known": F.coalesce(reached > F.col("start"), F.lit(False))})
    seed = F.coalesce(F.col("coming.start") < F.col("end"), F.lit(False))
    spans = materialize(spans.select("row", "rank", "kind", "start", "end", "known", "pattern", seed.cast("int").alias("seed"),
                                     F.when(seed, F.col("coming.instance")).otherwise(instance).alias("instance"),
                                     F.length(F.regexp_replace("value", "[^0-9]", "")).alias("digits")), "personal_data")
    strings = spans.where("kind = 'id' and pattern != '' and (seed = 1 or not known)")
    good = grown_patterns(strings.groupBy("pattern", "instance").agg(
        F.max("seed").alias("seed"), F.max(F.col("digits") >= LEAST_DIGITS).alias("markable")))
    unseen = strings.where((F.col("seed") == 0) & (F.col("digits") >= LEAST_DIGITS)).join(good, "pattern", "left_semi")

    span = F.struct("rank", "start", "kind", "end")
    listed = (spans.where("kind != 'id'").select("row", span.alias("span")).unionByName(unseen.select("row", span.alias("span")))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    none = F.array().cast(listed.schema["spans"].dataType)
    return stored.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the personal data of every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed_spans(F.filter("spans", lambda x: x["kind"] != "id"))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"),
                        listed_spans(F.col("spans")).alias("spans"), count("id"))

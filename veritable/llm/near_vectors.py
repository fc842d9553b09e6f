"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the vectors at random onto eight dimensions and decodes them to the nearest
point of the E8 lattice, the densest packing there. Near vectors fall on the same or on neighbouring
points, so a vector is posted under its own point and visits the nearest points around it. Vectors that
meet are compared by cosine, and links are counted where two vectors meet first.

Points that hold many vectors are cut into blocks, and each task compares two blocks; pairs are
counted in place and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm.graph import components
from veritable.llm.nearest import unit
from veritable.llm.runs import runs
from veritable.llm.tables import vectors
from veritable.session import materialize, read_table

#: With these, a pair just at the threshold is missed about twice in a thousand, and nearer ones far less.
TABLES, VISITS = 6, 2
#: Vectors of one lattice point that are compared with each other at once.
BLOCK = 1_000
#: Linked pairs whose earlier meetings are looked up at once.
PAIRS = 100_000
#: The shortest vectors between lattice points, by which a point's neighbours differ.
ROOTS = np.array([[a * (at == i) + b * (at == j) for at in range(8)]
                  for i, j in combinations(range(8), 2) for a, b in product((1.0, -1.0), repeat=2)]
                 + [signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0])


def even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(x - point)[odd].argmax(axis=1)
    point[odd, worst] += np.where(x[odd, worst] >= point[odd, worst], 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: whole numbers with an even sum, or those moved by a half."""
    whole, half = even_point(x), even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def codes(x: np.ndarray) -> np.ndarray:
    """For every row the code of its own point, then those of the nearest points around it."""
    point = lattice_point(x)
    distance = (ROOTS ** 2).sum(axis=1) - 2 * (x - point) @ ROOTS.T
    around = point[:, None] + ROOTS[np.argpartition(distance, VISITS, axis=1)[:, :VISITS]]
    points = np.concatenate([point[:, None], around], axis=1)
    return ((2 * points).astype(np.int64) & 255) @ (1 << np.arange(0, 64, 8, dtype=np.int64))


def projections(size: int, threshold: float) -> list[np.ndarray]:
    """Random projections, scaled so that linked vectors fall on the same or neighbouring points."""
    draw = np.random.default_rng(size)
    scale = 4 * np.sqrt(size / 64) * np.sqrt(0.14 / (2 - 2 * threshold))
    full = [np.linalg.qr(draw.normal(size=(max(size, 8), 8)))[0][:size] for _ in range(TABLES)]
    return [scale * matrix for matrix in full]


def meet_here_first(codes_of: np.ndarray, left: np.ndarray, right: np.ndarray, table: int, here: int) -> np.ndarray:
    """Which pairs of rows meet first at point ``here`` of ``table``; ``codes_of`` has the shape (tables, rows, points)."""
    first = np.ones(len(left), bool)
    for start in range(0, len(left), PAIRS):
        part = slice(start, start + PAIRS)
        for at in range(table + 1):
            a, b = codes_of[at][left[part]], codes_of[at][right[part]]
            a_visits, b_visits = (a[:, 1:] == b[:, :1]).any(axis=1), (b[:, 1:] == a[:, :1]).any(axis=1)
            if at < table:
                first[part] &= ~(a_visits | b_visits | (a[:, 0] == b[:, 0]))
            else:  # if each visits the other's point, they count at the smaller one
                first[part] &= ~(a_visits & b_visits) | (np.minimum(a[:, 0], b[:, 0]) == here)
    return first


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row it is linked with through others."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        least = least[least]
        if (least == before).all():
            return least


def post(table: DataFrame, threshold: float) -> DataFrame:
    """Every usable vector once for each point where it lives (``home``) or that it visits."""
    kind = dict(table.dtypes)["vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                by_size[int(size)] = np.flatnonzero(lengths == size)
            for size, rows in by_size.items():
                own = batch.take(pa.array(rows))
                data = unit(own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float))
                for number, matrix in enumerate(projections(size, threshold)):
                    for visit, point in enumerate(codes(data @ matrix).T):
                        columns = [pa.array(np.full(len(rows), number, np.int32)), pa.array(point),
                                   pa.array(np.full(len(rows), visit == 0)), *own.columns]
                        yield pa.record_batch(columns, ["table", "point", "home", *own.schema.names])

    schema = f"table int, point long, home boolean, vec_id long, vector {kind}, label string"
    return table.where("vec_id is not null and label is not null and vector is not null").mapInArrow(place, schema)


def compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Count the links of the vectors in each run, and name the smallest vector that each is linked with."""
    for run in runs(batches, "run"):
        ids, home, chunk = (run.column(name).to_numpy() for name in ("vec_id", "home", "chunk"))
        if len(ids) < 2 or not home.any():
            continue
        order = np.argsort(ids, kind="stable")
        ids, home, chunk = ids[order], home[order], chunk[order]
        data = unit(run.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
                    .reshape(len(ids), -1)[order].astype(float))
        compared = np.triu(data @ data.T >= threshold, 1) & (home[:, None] | home)
        if run.column("crossed")[0].as_py():
            compared &= chunk[:, None] != chunk
        left, right = np.nonzero(compared)
        if not len(left):
            continue
        used, places = np.unique(np.concatenate([left, right]), return_inverse=True)
        left, right = places[:len(left)], places[len(left):]
        table, here = run.column("table")[0].as_py(), run.column("point")[0].as_py()
        codes_of = np.stack([codes(data[used] @ matrix) for matrix in projections(data.shape[1], threshold)[:table + 1]])
        first = meet_here_first(codes_of, left, right, table, here)
        links = np.bincount(left[first], minlength=len(used)) + np.bincount(right[first], minlength=len(used))
        yield pa.record_batch({"vec_id": pa.array(ids[used]), "links": pa.array(links.astype(np.int64)),
                               "least": pa.array(ids[used][smallest_linked(len(used), left, right)])})


def near_duplicates(table: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of the same label at ``threshold`` or nearer) and ``component_id``.

    ``table`` has ``vec_id`` (which should be unique), ``embedding`` and ``label``; one row comes back for each of its
    rows. Rows with a null label, or with a vector that is null, zero or not finite, are linked with
    nothing. Vectors of different lengths are never linked.
    """
    rows = vectors(table, "label").withColumn("label", F.col("label").cast("string"))
    posted = post(rows, threshold)
    key = F.xxhash64("label", "table", "point", F.size("vector"))
    # Points with many vectors are cut into chunks, and a row goes to every pair of chunks that has its own.
    large = (posted.groupBy(key.alias("key")).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("chunks"))
             .where("chunks > 1"))
    placed = posted.withColumn("key", key).join(large, "key", "left").fillna(1, ["chunks"])
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    run = F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other"))
    # Two chunks are compared only with each other; a chunk is compared with itself in a run of its own.
    placed = placed.select(run.alias("run"), "table", "point", "home", "chunk", (F.col("chunk") != F.col("other")).alias("crossed"),
                           "vec_id", "vector")
    found = (placed.repartition("run").sortWithinPartitions("run")
             .mapInArrow(lambda batches: compare(batches, threshold), "vec_id long, links long, least long"))
    found = materialize(found, "near_vectors")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    joined = links.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    return rows.select("vec_id").join(joined, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is 0.93 or more, and keep the first of each group."""
    found = near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))

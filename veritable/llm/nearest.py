"""Approximate nearest neighbours with a permutation index.

A vector is described by how it orders a fixed set of pivots, nearest first: vectors that see the pivots in a
similar order are near each other. Every pivot has an inverted file of the ranks that the vectors give
it. A query opens the files of its nearest pivots, adds up the differences in rank (the footrule
distance), and the best candidates are ranked again by their cosine. Equal vectors are indexed once.

Queries and vectors are dealt into blocks, and each task searches one block of vectors for one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veritable.llm.tables import vectors
from veritable.session import materialize, read_table

#: Pivots, taken from the table by a hash of the ids, and how many of them a query looks up.
PIVOTS, OPENED = 256, 64
#: The share of a block's vectors, and the least number of them, that are ranked again by cosine.
SHARE, LEAST = 0.1, 1000
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1_024
FOUND = "query_id long, vec_id long, score double"


def as_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class PermutationIndex:
    """A block of distinct vectors, each with the ids of its copies, and an inverted file of ranks for each pivot."""

    def __init__(self, copies: list[np.ndarray], rows: np.ndarray, pivots: np.ndarray) -> None:
        self.copies, self.rows, self.pivots = copies, rows, pivots
        self.ids = np.concatenate(copies)
        self.files = np.ascontiguousarray(self.ranks(rows).T)

    def ranks(self, rows: np.ndarray) -> np.ndarray:
        order = np.argsort(-(rows @ self.pivots.T), axis=1, kind="stable")
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
        return ranks

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, and the ids and cosines of the ``k`` nearest found."""
        kept = min(len(self.rows), max(LEAST, int(SHARE * len(self.rows))))
        nearest = np.argsort(self.ranks(queries), axis=1)[:, :OPENED]
        for number, (query_id, query, pivots) in enumerate(zip(query_ids, queries, nearest, strict=True)):
            places = np.arange(len(pivots), dtype=np.int16)[:, None]
            footrule = np.abs(self.files[pivots] - places).sum(axis=0, dtype=np.int32)
            near = np.flatnonzero(footrule <= np.partition(footrule, kept - 1)[kept - 1])
            scores = np.clip(self.rows[near] @ query, -1, 1)
            # Each vector gives an id at least, except where its only one is the query's own.
            enough = min(len(near), k + np.count_nonzero(self.ids == query_id))
            best = np.flatnonzero(scores >= np.partition(scores, -enough)[-enough])
            copies = [self.copies[at] for at in near[best]]
            ids, scores = np.concatenate(copies), np.repeat(scores[best], [len(x) for x in copies])
            ids, scores = ids[ids != query_id], scores[ids != query_id]
            best = np.lexsort((ids, -scores))[:k]
            yield number, ids[best], scores[best]


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each distinct ``vector`` with its smallest ``vec_id`` and, as ``copies``, its ``k`` + 1 smallest: a query leaves out its own."""
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (rows.withColumn("place", place).where(F.col("place") <= k + 1)
            .groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("copies")))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row of ``queries`` by cosine.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    nearest first and ties to the smaller id. Rows with a query's own id are not its neighbours. Vectors
    that are null, zero or not finite take no part; all others must have the same length.
    """
    rows = materialize(distinct_vectors(vectors(table).where("vec_id is not null and vector is not null"), k), "distinct_vectors")
    asked = vectors(queries).where("vec_id is not null and vector is not null")
    pivots = [row.vector for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    pivots = unit(np.array(pivots, float)) if pivots else np.zeros((0, 1))
    row_blocks = max(1, -(-rows.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        is_query = group["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, data = group["vec_id"].to_numpy(), unit(as_matrix(group["vector"]))
        index = PermutationIndex(group["copies"][~is_query].to_list(), data[~is_query], pivots)
        found = list(index.search(ids[is_query], data[is_query], k))
        return pd.DataFrame({"query_id": np.repeat(ids[is_query], [len(x) for _, x, _ in found]),
                             "vec_id": np.concatenate([x for _, x, _ in found]),
                             "score": np.concatenate([x for _, _, x in found])})

    def blocks(n: int, own: str) -> tuple:
        """The row's own block, and every block of the other table."""
        other = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        return F.pmod(F.xxhash64("vec_id"), F.lit({"row": row_blocks, "query": query_blocks}[own])).cast("int"), other

    own, others = blocks(query_blocks, "row")
    placed = rows.select("vec_id", "vector", "copies", F.lit(False).alias("is_query"), own.alias("row_block"), others.alias("query_block"))
    own, others = blocks(row_blocks, "query")
    placed = placed.unionByName(asked.select("vec_id", "vector", F.lit(None).alias("copies"), F.lit(True).alias("is_query"), own.alias("query_block"),
                                             others.alias("row_block")))
    found = placed.groupBy("row_block", "query_block").applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all embeddings."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5)

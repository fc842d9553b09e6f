"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from veritable.llm import graph, near_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [(9001, None, 1, "x"), (9002, [0.0] * 16, 1, "x"), (9003, [float("nan")] + [1.0] * 15, 1, "x"), (9004, [None] + [1.0] * 15, 1, "x"),
       (9005, [float("inf")] * 16, 1, "x")]


def clustered(n=600, size=16, seed=5):
    """Made-up vectors: noise, exact copies, near copies on both sides of the threshold, and chains."""
    draw = np.random.default_rng(seed)
    data = draw.normal(size=(n, size))
    data[100:160] = data[99] + draw.normal(size=(60, size)) * 0.12
    data[200:230] = data[199]
    data[300:400] = data[299] + draw.normal(size=(100, size)) * 0.26
    return data.astype(np.float32)


def cosines(data):
    data = data.astype(float)
    data /= np.linalg.norm(data, axis=1)[:, None]
    return data @ data.T


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7), *[(100 + n, 101 + n) for n in range(40)]]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {5: 3, 4: 3, 3: 3, 9: 3, 20: 20, 21: 20, 7: 7, **{100 + n: 100 for n in range(41)}}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [1000, 25])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    data = clustered()
    labels = [None if n % 50 == 7 else n % 2 if n < 100 else 3 for n in range(len(data))]
    rows = [(n, row.tolist(), label, "x") for n, (row, label) in enumerate(zip(data, labels, strict=True))] + ODD
    linked = cosines(data) >= 0.93
    np.fill_diagonal(linked, False)
    linked &= np.array([[a is not None and a == b for b in labels] for a in labels])
    component = np.arange(len(data))
    for _ in range(len(data)):
        component = np.minimum(component, np.where(linked, component, len(data)).min(axis=1))
    found = {row.vec_id: row for row in near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), 0.93).collect()}
    assert len(found) == len(rows)
    counted = np.array([found[n].n_links for n in range(len(data))])
    assert (counted <= linked.sum(axis=1)).all() and counted.sum() >= 0.995 * linked.sum()
    assert np.mean([found[n].component_id == component[n] for n in range(len(data))]) >= 0.995
    assert all(found[row[0]].n_links == 0 and found[row[0]].component_id == row[0] for row in ODD)


def test_neighbours_have_high_recall_and_exact_scores(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").collect()
    ids, exact = np.array([row.vec_id for row in rows]), cosines(np.array([row.embedding for row in rows]))
    np.fill_diagonal(exact, -2)
    hits, found = 0, {}
    for row in nearest.embedding_neighbours(spark, tables).collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == {n for n in ids if n % 50 == 0}
    for query, near in found.items():
        near.sort(key=lambda row: row.rank)
        place = np.searchsorted(ids, query)
        assert [row.rank for row in near] == [1, 2, 3, 4, 5]
        assert np.allclose([row.score for row in near], exact[place][np.searchsorted(ids, [row.vec_id for row in near])], atol=1e-12)
        hits += len({row.vec_id for row in near} & set(ids[np.argsort(-exact[place])[:5]]))
    assert hits >= 0.95 * 5 * len(found)


def test_copies_and_recall_in_several_full_blocks(spark, tmp_path):
    # Made-up vectors around 400 centres; a third of all rows are copies of one vector, with ids spread over the table.
    draw, n = np.random.default_rng(3), 3 * nearest.VECTOR_BLOCK
    data = (draw.normal(size=(400, 32))[draw.integers(400, size=n)] + 0.5 * draw.normal(size=(n, 32))).astype(np.float32)
    data[::3] = data[0]
    pq.write_table(pa.table({"vec_id": np.arange(n), "embedding": list(data)}), tmp_path / "vectors.parquet")
    table = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = {}
    for row in nearest.nearest_neighbours(table, table.where("vec_id % 500 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, n, 500))
    rows, hits = data / np.linalg.norm(data.astype(float), axis=1)[:, None], []
    for query, near in found.items():
        if query % 3 == 0:
            assert near == [at for at in range(0, 18, 3) if at != query][:5]
        else:
            scores = rows @ rows[query]
            scores[query] = -2
            hits.append(len(set(near) & set(np.argsort(-scores, kind="stable")[:5])))
    assert np.mean(hits) >= 0.95 * 5


def test_few_tied_and_odd_vectors(spark):
    rows = [(n, [1.0, 2.0], 1, "x") for n in (4, 3, 2, 50)] + ODD
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest.nearest_neighbours(table, table.where("vec_id = 50 or vec_id > 9000"), 5).collect()
    assert sorted((row.query_id, row.rank, row.vec_id) for row in found) == [(50, 1, 2), (50, 2, 3), (50, 3, 4)]
    assert nearest.nearest_neighbours(table.limit(0), table, 5).count() == 0
    assert near_vectors.near_duplicates(table.limit(0), 0.93).count() == 0

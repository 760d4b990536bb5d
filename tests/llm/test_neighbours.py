"""Recall against brute force, and odd vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from gwasflow.llm import neighbours


def test_recall_and_exact_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).toPandas()
    ids, data = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_numpy()).astype(float)
    out = neighbours.embedding_neighbours(spark, folder).toPandas()
    hits = total = 0
    for query in ids[ids % 100 == 0]:
        distances = np.sqrt(((data - data[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:10]
        own = out[out.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, [distances[ids == v][0] for v in own.vec_id], atol=1e-14)
        assert (np.diff(own.score) >= 0).all()
        hits, total = hits + len(set(own.vec_id) & set(ids[order])), total + 10
    assert hits >= 0.9 * total


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 2)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0], "x") for i in range(40)] + [(100, None, "x"), (101, [0.0, 0.0, 0.0], "x"), (102, [1.0, None, 2.0], "x")]
    rows += [(103, [nan, 1.0, 1.0], "x"), (104, [inf, 1.0, 1.0], "x"), (105, [1.0, 2.0], "x"), (None, [1.0, 2.0, 3.0], "x"), (50, [-3.0, 0.0, 1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    out = neighbours.nearest(table, F.col("vec_id").isin(3, 50, 100, 105)).collect()
    by = {q: [(r.vec_id, r.score) for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == q] for q in (3, 50)}
    assert len(out) == 20
    assert by[3] == [(i, 0.0) for i in range(11) if i != 3]
    assert [v for v, _ in by[50]] == list(range(10)) and by[50][0][1] == 24**0.5
    few = neighbours.nearest(table.where("vec_id in (1, 2, 50)"), F.col("vec_id") == 50).collect()
    assert [r.vec_id for r in sorted(few, key=lambda r: r["rank"])] == [1, 2]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_share_of_vectors_compared_falls_as_they_grow():
    """Random unit vectors; recall of the 10 nearest stays at 0.9 or more."""
    shares = []
    for count in (2_000, 20_000):
        data = np.random.default_rng(7).normal(size=(count, 24))
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        cells = neighbours.Cells(count, 24, neighbours.TABLES, neighbours.PROBES)
        seen = np.zeros((100, count), dtype=bool)
        for table in range(neighbours.TABLES):
            own, probed = cells.nearest(data, table, 1)[:, 0], cells.nearest(data[:100], table, cells.probes)
            seen |= np.stack([np.isin(own, wanted) for wanted in probed])
        order = np.argsort(-(data[:100] @ data.T), axis=1)[:, 1:11]
        assert np.take_along_axis(seen, order, axis=1).mean() >= 0.9
        shares.append(seen.mean())
    assert shares[1] < 0.7 * shares[0]

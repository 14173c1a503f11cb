import numpy as np
from pyspark.sql import functions as F

from readerpulse.llm import graph_search


def by_hand(rows, queries, k):
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    out = {}
    for q in queries:
        far = np.sqrt(((data - data[ids == q][0]) ** 2).sum(axis=1))
        out[q] = [(d, i) for d, i in sorted(zip(far.tolist(), ids.tolist())) if i != q][:k]
    return out


def check(found, expected, recall):
    got = {}
    for r in sorted(found.collect()):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.score, r.vec_id))
    assert got.keys() == expected.keys()
    assert all(len(got[q]) == len(expected[q]) and got[q] == sorted(got[q]) for q in got)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in got)
    assert hits >= recall * sum(map(len, expected.values()))


def test_recall_on_embeddings(spark, data_dir, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 900)
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    queries = table.where("vec_id % 20 = 0")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)]
    check(graph_search.nearest(table, queries), by_hand(rows, [i for i, _ in rows if i % 20 == 0], 10), 0.95)


def test_ties_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0] if i % 3 else [float(i), 0.5]) for i in range(60)]  # two thirds are one vector
    odd = [(100, None), (200, [0.0, 0.0]), (300, [1.0, None]), (400, [float("nan"), 1.0]), (500, [float("inf"), 1.0]), (None, [1.0, 1.0]), (600, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + rows[:9] + odd], "vec_id long, embedding array<float>, rank int")
    found = graph_search.nearest(table, table.where("vec_id % 10 = 0"))
    check(found, by_hand(rows, range(0, 60, 10), 10), 1.0)
    assert graph_search.nearest(table.limit(0), table).count() == 0
    assert graph_search.nearest(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3


def test_recall_with_full_shards(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()
            if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)]
    given, rng = np.array([v for _, v in rows]), np.random.default_rng(1)
    noisy = np.concatenate([given + rng.normal(0, given.std() / 3, given.shape) for _ in range(-(-10_000 // len(given)))])[:10_000]
    rows = list(enumerate(noisy.tolist()))  # copies of the given vectors with noise, so that two shards are full
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    check(graph_search.nearest(table, table.where("vec_id % 100 = 0")), by_hand(rows, range(0, 10_000, 100), 10), 0.95)


def test_very_large_and_very_small_vectors(spark):
    rng = np.random.default_rng(2)
    for size in (1e25, 1e-25):
        rows = [(i, (v * size).tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))] + [(300, [1.0] * 8)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        check(graph_search.nearest(table, table.where("vec_id % 20 = 0")), by_hand(rows, range(0, 301, 20), 10), 0.95)

"""Approximate nearest neighbours by a robust-pruned directed graph in every shard.

Vectors are dealt into shards of bounded size. Each shard starts from random edges; then
greedy searches for every vector propose neighbours, of which pruning keeps the nearest and
drops those that a kept one makes redundant: a candidate goes if it is closer to a kept
neighbour, by a factor, than to the vector itself. Queries walk every shard's graph with a
beam, and their best results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.components import kept

SHARD = 5000  # vectors
QUERIES = 2000  # searched together
DEGREE, BEAM, AT_ONCE = 32, 64, 4
RELAXED = (1.0, 1.2)  # factors of the two building passes


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row's vector and its own list of vectors."""
    difference = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", difference, difference)


def precision(vectors: np.ndarray) -> type:
    """32-bit floats where squared distances fit them, and 64-bit ones for shards with very large or very small vectors."""
    sizes = np.abs(vectors).max(axis=1)
    return np.float32 if sizes.min() > 1e-12 and sizes.max() < 1e12 else np.float64


def walk(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest vectors that a greedy walk meets (-1: none), and their squared distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, vectors.dtype)
    ids[:, 0], far[:, 0] = start, distances(queries, np.broadcast_to(vectors[start], (n, 1, vectors.shape[1])))[:, 0]
    done, seen = np.zeros((n, beam), bool), np.zeros((n, len(vectors) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    while True:
        waiting = np.where(done | (ids < 0), np.inf, far)
        next_up = np.argsort(waiting, axis=1)[:, :AT_ONCE]
        open_ = np.isfinite(np.take_along_axis(waiting, next_up, 1))
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            return ids, far
        next_up, open_, at = next_up[active], open_[active], active[:, None]
        done[at, next_up] |= open_
        near = np.where(open_[:, :, None], edges[ids[at, next_up]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        new = np.where(near >= 0, distances(queries[active], vectors[near]), np.inf).astype(vectors.dtype)
        all_ids, all_far = np.concatenate([ids[active], near], 1), np.concatenate([far[active], new], 1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[active], far[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_far, best, 1)
        old = np.concatenate([done[active], np.zeros_like(near, bool)], 1)
        done[active] = np.take_along_axis(old, best, 1)


def prune(points: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, factor: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each point, from its candidates (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == points[:, None]] = -1
    theirs = vectors[candidates]
    far = np.where(candidates >= 0, distances(vectors[points], theirs), np.inf)
    out, rows = np.full((len(points), DEGREE), -1), np.arange(len(points))
    alive = far.copy()
    for i in range(DEGREE):
        best = alive.argmin(axis=1)
        some = np.isfinite(alive[rows, best])
        if not some.any():
            break
        out[some, i] = candidates[rows, best][some]
        between = distances(theirs[rows, best], theirs)
        alive[(factor**2 * between <= far) & some[:, None]] = np.inf
        alive[rows, best] = np.inf
    return out


def build(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of the graph over distinct vectors, and where walks start: the vector nearest to the mean."""
    n, rng = len(vectors), np.random.default_rng(seed)
    start = int(distances(vectors.mean(axis=0)[None], vectors[None])[0].argmin())
    edges = rng.integers(0, n, (n, DEGREE))
    for factor in RELAXED:
        for points in np.array_split(rng.permutation(n), n // 500 + 1):
            met, _ = walk(vectors[points], vectors, edges, start, BEAM)
            edges[points] = prune(points, np.concatenate([met, edges[points]], 1), vectors, factor)
            source, target = np.repeat(points, DEGREE), edges[points].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), count.max(initial=0)), -1)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            edges[ends] = prune(ends, np.concatenate([edges[ends], back], 1), vectors, factor)
    return edges, start


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector) as doubles, one for each id: NULL ids and NULL, zero, or not fully finite vectors are left out."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropna()
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query by Euclidean distance, nearest first.

    Ties go to the smaller id, and a query never finds its own id. Of several rows with one
    id the smallest vector counts; vectors of different lengths are never compared. Equal
    vectors stand in a graph once and are all found together.
    """
    rows, asked = kept(usable(vectors, vec_id, vector)), usable(queries, vec_id, vector)
    shards, blocks = rows.count() // SHARD + 1, asked.count() // QUERIES + 1

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, data = table["id"].to_numpy(), np.array(table["vector"].to_pylist())
        distinct, member = np.unique(data, axis=0, return_inverse=True)
        edges, start = build(distinct.astype(precision(distinct)))
        order = np.argsort(member.ravel(), kind="stable")  # ids stay in order within a vector
        pack = lambda a, kind: [a.astype(kind).tobytes()]
        return pa.table({"length": [data.shape[1]], "shard": [table["shard"][0].as_py()], "start": [start], "ids": pack(ids[order], np.int64),
                         "member": pack(member.ravel()[order], np.int64), "vectors": pack(distinct, np.float64), "edges": pack(edges, np.int64)})

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        for g in graph.to_pylist() if asked.num_rows else []:
            load = lambda name, kind: np.frombuffer(g[name], kind)
            ids, member = load("ids", np.int64), load("member", np.int64)
            data = load("vectors", np.float64).reshape(-1, g["length"])
            first = np.searchsorted(member, np.arange(len(data) + 1))
            data_kind = precision(data)
            edges = load("edges", np.int64).reshape(len(data), -1)
            wanted, own = np.array(asked["vector"].to_pylist()), asked["id"].to_numpy()
            for a in range(0, len(own), 200):
                part = wanted[a:a + 200]
                kind = max(precision(part), data_kind, key=lambda k: np.dtype(k).itemsize)
                found, _ = walk(part.astype(kind), data.astype(kind), edges, g["start"], BEAM)
                exact = np.where(found >= 0, np.sqrt(distances(part, data[found])), np.inf)
                for q, near, far in zip(own[a:a + 200].tolist(), found, exact):
                    best = [(d, i) for v, d in zip(near, far) if v >= 0 for i in ids[first[v]:first[v + 1]][:k + 1].tolist() if i != q]
                    for d, i in sorted(best)[:k]:
                        out["query_id"].append(q), out["vec_id"].append(i), out["score"].append(d)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("long")
    graphs = kept(rows.select("id", "vector", F.size("vector").cast("long").alias("length"), deal(shards).alias("shard")).groupBy("length", "shard").applyInArrow(
        index, "length long, shard long, start long, ids binary, member binary, vectors binary, edges binary"))
    asked = asked.select("id", "vector", F.size("vector").cast("long").alias("length"), deal(blocks).alias("block"), each(shards).alias("shard"))
    keys = ["length", "shard", "block"]
    found = graphs.withColumn("block", each(blocks)).groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

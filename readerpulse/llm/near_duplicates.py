"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Banding needs many table keys of several minhashes each. Here two small collections of
TABLES hashes of HALF minhashes each are computed, and every pair of one hash from each
forms a key: TABLES**2 keys for 2 * TABLES * HALF minhashes. A pair of documents with
similarity s shares a key unless one collection has no match, which happens with a chance
of at most 2 * (1 - s**HALF)**TABLES: 0.0004 at 0.8, 0.00002 at 0.85.

Documents with one key are first compared with the smallest document of the key. That
settles most clusters of candidates. In the others, every document outside the cluster's
largest component is compared with the whole cluster, by counting common shingles in bulk
and without a row for each pair, so no link between documents that share a key is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.components import components, kept
from readerpulse.llm.packed_text import LOWER, mix, slices, text_bytes, window_hashes, word_hashes, words
from readerpulse.llm.shared_keys import ENTRY, find, holders, received, shared, to_shards

TABLES, HALF = 12, 3
SKETCHES_PER_BLOCK = 2000
BROADCAST_IDS = 500_000  # 8 bytes each
CHUNK = 2000  # documents of a cluster compared with as many others in one task

_NUMBERS = np.random.default_rng(8).integers(0, 2**63, (2, 2 * TABLES * HALF), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.default_rng(9).integers(0, 2**63, HALF, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, sorted, end to end, and where each text's begin (plus the end).

    Long columns come in several parts.
    """
    data, rows = text_bytes(column)
    for a, b in slices(rows):
        yield sets_of(LOWER[data[rows[a]:rows[b]]], rows[a:b + 1] - rows[a], size)


def sets_of(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = words(data, rows)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    windows = np.maximum(counts - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(len(row)) + np.repeat(first[:-1] - np.append(0, np.cumsum(windows))[:-1], windows)
    found = window_hashes(hashes, size)[start] if len(row) else np.zeros(0, np.uint64)
    for n in range(1, size):  # a shorter text is one shingle of all its words
        short = np.flatnonzero(counts == n)
        if len(short):
            row = np.append(row, short)
            found = np.append(found, mix(window_hashes(hashes, n)[first[short]] + np.uint64(n)))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def sketch(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set that isn't empty: a digest of the set, then the two collections of hashes."""
    out = np.zeros((len(first) - 1, 1 + 2 * TABLES), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    at = first[full]
    out[full, 0] = mix(np.add.reduceat(mix(values), at) + np.diff(first)[full].astype(np.uint64))
    for t in range(2 * TABLES):
        key = np.zeros(len(full), np.uint64)
        for i in range(HALF):
            a, b = _NUMBERS[:, t * HALF + i]
            key += mix(np.minimum.reduceat(values * a + b, at)) * _FACTORS[i]
        out[full, 1 + t] = mix(key + np.uint64(t))
    return out


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, sketch) of ``docs`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for values, first in shingle_sets(batch.column("text"), size):
                counts.extend(np.diff(first))
                found += [s.tobytes() for s in sketch(values, first)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(found, pa.binary())],
                                             names=["id", "n_shingles", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, sketch binary")


def shared_buckets(found: DataFrame) -> DataFrame:
    """(key, id, first): every document whose key a smaller document ``first`` holds too.

    A document whose whole set an earlier one has appears only once, with key NULL: that
    one stands for it everywhere else.
    """
    count = found.count() // SKETCHES_PER_BLOCK + 1
    bits = max(1, (count - 1).bit_length() + 1)
    blocks = found.where("n_shingles > 0 AND id IS NOT NULL").select(
        F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"), "id", "sketch").groupBy("block")

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by([("id", "ascending")])
        s = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        pairs = mix(s[:, 1:TABLES + 1, None] + mix(s[:, None, TABLES + 1:] + np.uint64(1)))
        return np.concatenate([s[:, :1], pairs.reshape(len(s), -1)], axis=1), table["id"].to_numpy()

    def send(table: pa.Table) -> pa.Table:
        keys, ids = keys_of(table)
        keys, docs = holders(keys.ravel(), np.repeat(ids, keys.shape[1]))
        return to_shards(table["block"][0].as_py(), keys, docs, bits)

    def read(table: pa.Table, back: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        whole = np.zeros(0, bool)
        if table.num_rows and back.num_rows:
            keys, ids = keys_of(table)
            known, smallest = received(back, bits)
            at, there = find(known, keys)
            there &= smallest[at] < ids[:, None]
            whole = there[:, 0]
            there[whole, 1:] = False
            row, column = np.nonzero(there)
            out, whole = [keys[row, column].view(np.int64), ids[row], smallest[at[row, column]]], column == 0
        return pa.table({"key": pa.array(out[0], mask=whole), "id": out[1], "first": out[2]})

    return blocks.cogroup(shared(blocks.applyInArrow(send, ENTRY)).groupBy("block")).applyInArrow(
        read, "key long, id long, first long")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``."""
    ids = kept(ids.distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [values[a:b].tobytes() for values, first in shingle_sets(batch.column("text"), size)
                     for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    return docs.join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles binary")


def confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are at least ``percent`` % alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = int(find(x, y)[1].sum())
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sets = full_sets(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), size)
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    possible = (F.length("x") * 100 >= F.length("y") * percent) & (F.length("y") * 100 >= F.length("x") * percent)
    return pairs.join(y, "b").join(x, "a").where(possible).select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long").distinct()


def unsettled(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, cluster, component, outside, chunks, parts) of clusters of over two documents in several components."""
    rows = clusters.withColumnRenamed("node", "id").withColumnRenamed("component", "cluster").join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
    sizes = sizes.where("all > 2 AND all > main.n").select(
        "cluster", F.col("main.component").alias("main"), F.ceil((F.col("all") - F.col("main.n")) / CHUNK).cast("int").alias("chunks"),
        F.ceil(F.col("all") / CHUNK).cast("int").alias("parts"))
    return rows.join(sizes, "cluster").withColumn("outside", F.col("component") != F.col("main")).drop("main")


def links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents outside their cluster's largest component, one for each component they reach."""

    def compare(table: pa.Table) -> pa.Table:
        mine = table["mine"].to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()]
        ids, component = table["id"].to_numpy(), table["component"].to_numpy()
        size = np.array([len(s) for s in sets])
        xs, ys = np.flatnonzero(mine), np.flatnonzero(~mine)
        links = set()
        if len(xs) and len(ys):
            index, owner = np.concatenate([sets[x] for x in xs]), np.repeat(np.arange(len(xs)), size[xs])
            order = np.argsort(index, kind="stable")
            index, owner = index[order], owner[order]
            for y in ys:
                low = np.searchsorted(index, sets[y])
                count = np.searchsorted(index, sets[y], "right") - low
                at = np.arange(count.sum()) + np.repeat(low - np.append(0, np.cumsum(count))[:-1], count)
                common = np.bincount(owner[at], minlength=len(xs))
                alike = xs[100 * common >= percent * (size[xs] + size[y] - common)]
                links.update((x, component[y]) for x in ids[alike[component[alike] != component[y]]])
        a, b = np.array(sorted(links), np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    chunk = F.pmod(F.xxhash64("id"), "chunks")
    part = F.pmod(F.xxhash64("id"), "parts")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - F.lit(1).cast("long")))
    rows = members.join(sets, "id")
    work = rows.where("outside").select("cluster", "id", "component", "shingles", F.lit(True).alias("mine"),
                                        chunk.alias("chunk"), every("parts").alias("part"))
    work = work.union(rows.select("cluster", "id", "component", "shingles", F.lit(False), every("chunks").alias("chunk"), part.alias("part")))
    return work.groupBy("cluster", "chunk", "part").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are compared by their sets of ``size``-word shingles after lower-casing A-Z; two
    documents are linked when they share at least ``percent`` % of their joint shingles. A
    text with fewer words is one shingle; a NULL, empty or blank text has none and is linked
    with nothing. The component is the smallest id reachable over links, and the document
    with that id is kept. Rows that share an id are one document with several texts. A NULL
    id is linked with nothing, has a NULL component and is kept.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = kept(sketches(texts, size))
    buckets = kept(shared_buckets(found))
    copies = buckets.where("key IS NULL").select(F.col("first").alias("a"), F.col("id").alias("b"))
    tried = buckets.where("key IS NOT NULL").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = kept(confirmed(texts, tried, size, percent))
    members = kept(unsettled(components(tried), components(links)))
    if not members.isEmpty():
        links = links.union(links_within(members, full_sets(texts, members.select("id"), size), percent))
    groups = components(links.union(copies))
    return (found.select(F.col("id"), "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True))))

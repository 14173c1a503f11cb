"""Blocks of documents, and a distributed directory of the 64-bit keys that several documents share.

A block is a bounded share of the documents, fixed by a hash of each row, so that several
passes over the texts see the same blocks. What a block wants to compare with all others it
reduces to sorted keys; the keys of all blocks meet by their leading bits, and a block gets
back only those that another document holds too. A key that every document holds costs one
entry per block, however many documents the block has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.packed_text import sliding_min, window_hashes

BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max  # stands for a NULL id: after every other document

ENTRY = "shard int, block int, keys binary, docs binary"


class Blocks:
    """``docs`` with a ``__block`` column; about ``size`` text bytes share a block.

    ``finer`` doubles the number of key shards so many times, where shards hold more than keys.
    """

    def __init__(self, docs: DataFrame, doc_id: str, text: str, size: int = BLOCK_BYTES, finer: int = 0):
        total = docs.select(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
        self.count = total // size + 1
        self.bits = max(1, (self.count - 1).bit_length() + finer)  # of a key, that pick its shard
        self.columns = docs.columns
        # Copies of a text differ in their ids and so spread over the blocks.
        self.rows = docs.withColumn("__block", F.pmod(F.xxhash64(doc_id, text), F.lit(self.count)).cast("int"))

    def apply(self, function: Callable[[pa.Table], Iterator[pa.Table] | pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("__block").applyInArrow(function, schema)

    def apply_with(self, other: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
        return self.rows.groupBy("__block").cogroup(other.groupBy("block")).applyInArrow(function, schema)


def ids_of(table: pa.Table, doc_id: str) -> np.ndarray:
    return table[doc_id].cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()


def in_id_order(table: pa.Table, doc_id: str) -> pa.Table:
    return table.sort_by([(doc_id, "ascending")])


def holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, each with its smallest document; twice where several documents hold it.

    ``docs`` must be in ascending order.
    """
    if not len(keys):
        return keys, docs
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys)) - 1
    times = 1 + (docs[starts] != docs[ends])
    return np.repeat(keys[starts], times), np.repeat(docs[starts], times)


def to_shards(block: int, keys: np.ndarray, docs: np.ndarray | None, bits: int, short: bool = False) -> pa.Table:
    """One row per shard of sorted ``keys``. Short keys lose all but the 32 bits after those of the shard."""
    cuts = np.searchsorted(keys, np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits))
    cuts = np.append(cuts, len(keys))
    full = np.flatnonzero(np.diff(cuts))
    sent = (keys >> np.uint64(32 - bits)).astype(np.uint32) if short else keys
    part = lambda values: pa.array([values[cuts[s]:cuts[s + 1]].tobytes() for s in full], pa.binary())
    return pa.table({"shard": pa.array(full, pa.int32()), "block": pa.array(np.full(len(full), block, np.int32)),
                     "keys": part(sent), "docs": pa.nulls(len(full), pa.binary()) if docs is None else part(docs)})


def shared(entries: DataFrame, many: int | None = None) -> DataFrame:
    """For each block and shard: its keys that several documents hold, with the smallest document of each.

    Short keys with at least ``many`` entries come back twice; every block has one or two entries of a key it holds.
    """

    def meet(table: pa.Table) -> pa.Table:
        short = table["docs"].null_count > 0
        kind = np.uint32 if short else np.uint64
        blobs = table["keys"].to_pylist()
        keys = np.concatenate([np.frombuffer(b, kind) for b in blobs])
        sizes = np.array([len(b) for b in blobs]) // keys.itemsize
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
        times = np.diff(np.append(starts, len(keys)))
        several = np.empty(len(keys), bool)
        several[order] = np.repeat(times > 1, times)
        copies = np.ones(len(keys), np.int64)
        if short and many is not None:
            copies[order] = np.repeat(1 + (times >= many), times)
        first = None
        if not short:
            docs = np.concatenate([np.frombuffer(b, np.int64) for b in table["docs"].to_pylist()])
            first = np.empty(len(keys), np.int64)
            first[order] = np.repeat(np.minimum.reduceat(docs[order], starts), times)
        out, at = [], 0
        for block, size in zip(table["block"].to_pylist(), sizes):
            mine = several[at:at + size].copy()
            held = keys[at:at + size]
            mine[1:] &= held[1:] != held[:-1]
            if mine.any():
                out.append((block, np.repeat(held[mine], copies[at:at + size][mine]).tobytes(), None if short else first[at:at + size][mine].tobytes()))
            at += size
        shard = table["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard] * len(out), pa.int32()), "block": pa.array([o[0] for o in out], pa.int32()),
                         "keys": pa.array([o[1] for o in out], pa.binary()), "docs": pa.array([o[2] for o in out], pa.binary())})

    return entries.groupBy("shard").applyInArrow(meet, ENTRY)


def received(table: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray | None]:
    """All keys that came back to a block, sorted, and their smallest documents (short keys: none, and shifted)."""
    table = table.sort_by([("shard", "ascending")])
    if table["docs"].null_count:
        parts = [np.frombuffer(k, np.uint32) + (np.uint64(s) << np.uint64(32))
                 for s, k in zip(table["shard"].to_pylist(), table["keys"].to_pylist())]
        return np.concatenate(parts), None
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return join("keys", np.uint64), join("docs", np.int64)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Anchors:
    """Every window of ``size`` values inside one row, and its anchor: the smallest hash of ``gram`` values in it.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
    anchors are few. A window whose anchor no other document has is in no other document.
    """

    def __init__(self, values: np.ndarray, first: np.ndarray, size: int, gram: int):
        counts = np.maximum(np.diff(first) - size + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.row)) + np.repeat(first[:-1] - np.append(0, np.cumsum(counts))[:-1], counts)
        grams = window_hashes(values, gram)
        width = size - gram + 1
        self.key = sliding_min(grams, width)[self.start] if len(self.row) else np.zeros(0, np.uint64)

    def runs(self) -> np.ndarray:
        """The first window of each run of neighbouring windows with one anchor."""
        new = np.ones(len(self.row), bool)
        new[1:] = (self.key[1:] != self.key[:-1]) | (self.row[1:] != self.row[:-1])
        return np.flatnonzero(new)


def shared_anchors(blocks: Blocks, doc_id: str, anchors: Callable[[pa.Table], Anchors], many: int | None = None) -> DataFrame:
    """For each block, the short keys of its anchors that several documents hold; twice from ``many`` entries on."""
    bits = blocks.bits

    def send(table: pa.Table) -> pa.Table:
        table = in_id_order(table, doc_id)
        found = anchors(table)
        runs = found.runs()
        keys, _ = holders(found.key[runs], ids_of(table, doc_id)[found.row[runs]])
        return to_shards(table["__block"][0].as_py(), keys, None, bits, short=True)

    return shared(blocks.apply(send, ENTRY), many)


def with_shared_anchor(found: Anchors, back: pa.Table, bits: int) -> np.ndarray:
    """Which windows have an anchor that other documents hold too."""
    if not back.num_rows:
        return np.zeros(len(found.key), bool)
    return find(received(back, bits)[0], found.key >> np.uint64(32 - bits))[1]

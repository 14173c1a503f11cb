"""Removal of word passages that an earlier document already has.

Every window of 50 consecutive words is hashed with a rolling polynomial hash, and the
hashes are counted across all documents; a window that also starts in a document with a
smaller id is removed, and touching windows merge into maximal intervals. Windows whose
anchor (see ``Anchors``) no other document has can't repeat, so their hashes need not
travel. Two different windows share a 64-bit hash with a chance of 1 in 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.packed_text import text_bytes, window_hashes, word_hashes, words
from readerpulse.llm.shared_keys import (ENTRY, Anchors, Blocks, find, holders, ids_of, in_id_order, received, shared,
                                         shared_anchors, to_shards, with_shared_anchor)

GRAM = 20
RESULT = "n_words long, n_removed long, removed array<struct<start:int,stop:int>>, kept_text string"


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    return np.cumsum(change[:-1]) > 0


def intervals(gone: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Maximal removed runs of each row, as positions in the row."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[first] = True
    begin = gone & (edge[:-1] | ~np.append(False, gone[:-1]))
    end = gone & (edge[1:] | ~np.append(gone[1:], False))
    start, stop = np.flatnonzero(begin), np.flatnonzero(end) + 1
    lists = np.searchsorted(start, first)
    base = np.repeat(first[:-1], np.diff(lists))
    spans = pa.StructArray.from_arrays([pa.array(start - base, pa.int32()), pa.array(stop - base, pa.int32())], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    starts, lengths = starts[keep], (ends - starts)[keep]
    at = np.append(0, np.cumsum(lengths))
    out = np.full(at[-1] + len(lengths), 0x20, np.uint8)
    step = np.arange(at[-1])
    out[step + np.repeat(np.arange(len(lengths)), lengths)] = data[step + np.repeat(starts - at[:-1], lengths)]
    rows = np.append(0, np.cumsum(keep))[first]  # kept words before each row
    begin = at[rows] + rows
    return pa.array([out[a:max(a, b - 1)].tobytes() for a, b in zip(begin[:-1], begin[1:])], pa.binary()).cast(pa.string())


def remove_repeats(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus n_words, n_removed, removed (word intervals) and kept_text (kept words joined by one space).

    Every row gives one row. Windows are judged on the input, not on what is left, and
    lie within one text; a text under ``size`` words keeps all of them. NULL and empty
    texts have no words. Rows that share an id never take words from each other; a NULL
    id counts as larger than all others. Input columns named like the results are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "removed", "kept_text", "__block")
    blocks = Blocks(docs, doc_id, text)
    bits, names = blocks.bits, docs.columns

    def read(table: pa.Table):
        data, rows = text_bytes(table[text].cast(pa.string()))
        starts, ends, first = words(data, rows)
        return data, starts, ends, first, word_hashes(data, starts, ends)

    def anchors(table: pa.Table) -> Anchors:
        *_, first, hashes = read(table)
        return Anchors(hashes, first, size, min(GRAM, size))

    def candidates(table: pa.Table, back: pa.Table) -> pa.Table:
        if not table.num_rows or not back.num_rows:
            return to_shards(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), bits)
        table = in_id_order(table, doc_id)
        *_, first, hashes = read(table)
        found = Anchors(hashes, first, size, min(GRAM, size))
        some = np.flatnonzero(with_shared_anchor(found, back, bits))
        keys, ids = holders(window_hashes(hashes, size)[found.start[some]], ids_of(table, doc_id)[found.row[some]])
        return to_shards(table["__block"][0].as_py(), keys, ids, bits)

    def remove(table: pa.Table, back: pa.Table) -> pa.Table:
        data, starts, ends, first, hashes = read(table)
        gone = np.zeros(len(starts), bool)
        if back.num_rows:
            keys, earliest = received(back, bits)
            counts = np.maximum(np.diff(first) - size + 1, 0)
            row = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(len(row)) + np.repeat(first[:-1] - np.append(0, np.cumsum(counts))[:-1], counts)
            at, known = find(keys, window_hashes(hashes, size)[start])
            gone = covered(start[known & (earliest[at] < ids_of(table, doc_id)[row])], size, len(starts))
        return pa.table([*(table[c] for c in names), pa.array(np.diff(first)),
                         pa.array(np.diff(np.append(0, np.cumsum(gone))[first])), intervals(gone, first),
                         join_words(data, starts, ends, ~gone, first)],
                        names=[*names, "n_words", "n_removed", "removed", "kept_text"])

    entries = blocks.apply_with(shared_anchors(blocks, doc_id, anchors), candidates, ENTRY)
    schema = docs.withColumns({c.split()[0]: F.lit(None).cast(c.split()[1]) for c in RESULT.split(", ")}).schema
    return blocks.apply_with(shared(entries), remove, schema)

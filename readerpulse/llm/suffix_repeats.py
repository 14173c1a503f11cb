"""Removal of byte strings that an earlier document already has, found with suffix arrays.

Neighbouring 50-byte windows that share an anchor (see ``Anchors``) form a stretch of text.
Stretches whose anchor several documents hold meet in the shard of that anchor, so all
copies of a window are in one shard. They meet as digests first. Where all holders of an
anchor have the same stretch, its smallest document is known at once. Only where stretches
differ is their text sent, each once, and the shard sorts its suffixes by induced sorting;
permuted common prefixes then show which neighbours in that order share 50 bytes, and so
the smallest document of every window.

An anchor that many blocks hold may have a stretch from nearly every document. Its stretches
are cut into single windows, which meet by a hash of their own bytes instead, spread over all
shards, and need no sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.packed_text import _BASE, binary_array, byte_values, mix, powers, text_bytes
from readerpulse.llm.repeated_windows import intervals
from readerpulse.llm.shared_keys import Anchors, Blocks, find, ids_of, received, shared_anchors

GRAM = 24
MANY = 64  # entries of an anchor, one or two a block, from which its stretches are cut into windows
SENT = "shard int, block int, keys binary, anchors binary, docs binary, several binary"
ASKED = "block int, shard int, keys binary"
TEXTS = "shard int, keys binary, lengths binary, texts binary"
FOUND = "block int, keys binary, docs binary, starts binary, stops binary"
WHOLE = 0  # as the end of a run of windows: that of the stretch


def induce(text: np.ndarray, order: np.ndarray, smaller: np.ndarray, heads: np.ndarray, backwards: bool) -> None:
    """One pass over the suffix array: each suffix places the one before it, if of the type being induced.

    Runs of the array are handled together, up to the first place that such a run fills itself.
    """
    n, at, step, heads = len(text), 0, 64, heads.copy()
    view = order[::-1] if backwards else order
    while at < n:
        found = view[at:at + step]
        here = np.flatnonzero(found > 0)
        before = found[here] - 1
        right = smaller[before] == backwards
        here, before = here[right], before[right]
        letter = text[before]
        rank = np.argsort(letter, kind="stable")
        letter, before, here = letter[rank], before[rank], here[rank]
        new = np.ones(len(letter), bool)
        new[1:] = letter[1:] != letter[:-1]
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(letter)))
        target = heads[letter] + np.arange(len(letter)) - np.repeat(first, count)
        end = min(at + len(found), int(target.min(initial=n)))
        done = here + at < end
        view[target[done]] = before[done]
        np.add.at(heads, letter[done], 1)
        step = min(1 << 18, max(64, 2 * (end - at)))
        at = end


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order; its last value must be its only 0."""
    n, size = len(text), int(text.max()) + 1
    if n < 3:
        return np.arange(n)[::-1]
    change = np.sign(text[1:].astype(np.int64) - text[:-1])
    next_change = np.where(change != 0, np.arange(n - 1), n - 1)
    next_change = np.minimum.accumulate(next_change[::-1])[::-1]
    smaller = np.append(np.append(change, -1)[next_change] > 0, True)  # than the suffix after it
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1  # of the leftmost smaller ones
    ends = np.cumsum(np.bincount(text, minlength=size))
    heads, tails = np.append(0, ends[:-1]), n - ends  # tails count from the end

    def sort(leftmost: np.ndarray) -> np.ndarray:
        order = np.full(n, -1)
        by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
        letter = text[by_letter]
        order[ends[letter] - 1 - (np.searchsorted(letter, letter, "right") - 1 - np.arange(len(letter)))] = by_letter
        induce(text, order, smaller, heads, backwards=False)
        order[smaller[order] & (order >= 0)] = -1
        order[0] = n - 1
        induce(text, order, smaller, tails, backwards=True)
        return order

    order = sort(starts)
    leftmost = np.zeros(n, bool)
    leftmost[starts] = True
    ranked = order[leftmost[order]]
    # Equal pieces, each up to and with the next leftmost start, get equal names.
    total = np.append(np.uint64(0), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), dtype=np.uint64))
    stops = np.append(starts[1:] + 1, n)
    place = np.empty(n, np.int64)
    place[starts] = np.arange(len(starts))
    piece = ((total[stops] - total[starts]) * powers(pow(_BASE, -1, 2**64), n)[starts]) + mix((stops - starts).astype(np.uint64))
    piece = piece[place[ranked]]
    names = np.empty(len(starts), np.int64)
    names[place[ranked]] = np.cumsum(np.append(False, piece[1:] != piece[:-1]))
    if names.max() + 1 == len(names):
        return sort(ranked) if len(ranked) > 1 else order
    return sort(starts[suffix_array(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, by its start, how long a prefix it shares with the one before it in order; ``most`` at most."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    length, open_ = np.zeros(len(text), np.int64), np.flatnonzero(before >= 0)
    padded = np.append(text, np.zeros(most, text.dtype))
    for i in range(most):
        open_ = open_[padded[open_ + i] == padded[before[open_] + i]]
        length[open_] = i + 1
    return length


def first_documents(stretches: pa.Array, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document of the window at each byte of the stretches, and where each stretch begins (plus the end)."""
    data, rows = text_bytes(stretches)
    lengths = np.diff(rows)
    text = np.ones(len(data) + len(lengths) + 1, np.int64)  # 1 ends a stretch, 0 the text
    text[np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)] = data.astype(np.int64) + 2
    text[-1] = 0
    order = suffix_array(text)
    alike = common_prefixes(text, order, size)[order] >= size
    owner = np.append(np.repeat(docs, lengths + 1), np.iinfo(np.int64).max)
    starts = np.flatnonzero(~alike)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.append(starts, len(text))))
    return first, rows + np.arange(len(rows))


def remove_repeated_bytes(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus n_bytes, n_removed, removed (byte intervals) and kept_bytes (the remaining UTF-8 bytes).

    A byte goes if it lies in a string of ``size`` bytes that also starts in a document with
    a smaller id; strings overlap freely, lie within one text and are judged on the input.
    Every row gives one row; NULL and empty texts have no bytes. Rows that share an id never
    take bytes from each other; a NULL id counts as larger than all others. Input columns
    named like the results are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "removed", "kept_bytes", "__block")
    blocks = Blocks(docs, doc_id, text, 4 << 20, finer=1)
    bits, names, gram = blocks.bits, docs.columns, min(GRAM, size)

    def anchors(table: pa.Table) -> Anchors:
        data, rows = text_bytes(table[text].cast(pa.string()))
        return Anchors(byte_values(data), rows, size, gram)

    def stretches(table: pa.Table):
        """Bytes, row bounds and windows; for each stretch its row, first and last byte (plus one) and anchor; a hash of byte ranges."""
        data, rows = text_bytes(table[text].cast(pa.string()))
        values = byte_values(data)
        found = Anchors(values, rows, size, gram)
        runs = found.runs()
        begin, end = found.start[runs], found.start[np.append(runs[1:], len(found.start)) - 1] + size if len(runs) else runs
        total = np.append(np.uint64(0), np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64))

        def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            hashes = (total[end] - total[begin]) * powers(pow(_BASE, -1, 2**64), len(values) + 1)[begin]
            return mix(hashes + mix((end - begin).astype(np.uint64)))

        return data, rows, found, found.row[runs], begin, end, found.key[runs], hashed

    def by_shard(shards: np.ndarray) -> list[tuple[int, slice]]:
        cuts = np.searchsorted(shards, np.arange(2**bits + 1))
        return [(int(s), slice(cuts[s], cuts[s + 1])) for s in np.flatnonzero(np.diff(cuts))]

    def send(table: pa.Table, back: pa.Table) -> pa.Table:
        """Rows for the shards, with each distinct key once; windows of frequent anchors are their own anchors."""
        out = []
        if table.num_rows and back.num_rows:
            _, _, _, row, begin, end, anchor, hashed = stretches(table)
            known, wanted = received(back, bits)[0], anchor >> np.uint64(32 - bits)
            at, held = find(known, wanted)
            cut = held & (np.append(known, known[-1:] + np.uint64(1))[at + 1] == wanted)  # came back twice
            whole, cut = np.flatnonzero(held & ~cut), np.flatnonzero(cut)
            count = end[cut] - begin[cut] - size + 1
            single = np.repeat(begin[cut] - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())
            keys = hashed(np.append(begin[whole], single), np.append(end[whole], single + size))
            anchors, ids = np.append(anchor[whole], keys[len(whole):]), ids_of(table, doc_id)[np.append(row[whole], np.repeat(row[cut], count))]
            order = np.lexsort((keys, anchors))
            keys, anchors, ids = keys[order], anchors[order], ids[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
            if len(starts):
                first, last = np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)
                keys, anchors, block = keys[starts], anchors[starts], table["__block"][0].as_py()
                short = (anchors >> np.uint64(32 - bits)).astype(np.uint32)  # the bits after those of the shard
                out = [{"shard": s, "block": block, "keys": keys[part].tobytes(), "anchors": short[part].tobytes(),
                        "docs": first[part].tobytes(), "several": np.packbits(first[part] != last[part]).tobytes()}
                       for s, part in by_shard((anchors >> np.uint64(64 - bits)).astype(np.int64))]
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int32()), ("block", pa.int32()), *((c, pa.binary()) for c in ("keys", "anchors", "docs", "several"))]))

    def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all rows of a shard, and where each row's begin (plus the end)."""
        keys = table["keys"].to_pylist()
        return np.frombuffer(b"".join(keys), np.uint64), np.append(0, np.cumsum([len(k) // 8 for k in keys]))

    def ask(table: pa.Table) -> pa.Table:
        """For each stretch that differs from another with its anchor: its key, to one of the blocks that hold it."""
        keys, rows = entries(table)
        anchors = np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint32)
        keys, at = np.unique(keys, return_index=True)
        _, group, times = np.unique(anchors[at], return_inverse=True, return_counts=True)
        differ = times[group] > 1
        keys, row = keys[differ], np.searchsorted(rows, at[differ], "right") - 1
        order = np.argsort(row, kind="stable")
        keys, row = keys[order], row[order]
        holders = np.unique(row)
        parts = np.split(keys, np.searchsorted(row, holders[1:]))
        return pa.table({"block": table["block"].combine_chunks().take(pa.array(holders)), "shard": pa.array([table["shard"][0].as_py()] * len(holders), pa.int32()),
                         "keys": pa.array([p.tobytes() for p in parts[:len(holders)]], pa.binary())})

    def give(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if table.num_rows and asked.num_rows:
            data, _, _, _, begin, end, _, hashed = stretches(table)
            keys, at = np.unique(hashed(begin, end), return_index=True)
            for shard, wanted in zip(asked["shard"].to_pylist(), asked["keys"].to_pylist()):
                place, held = find(keys, np.frombuffer(wanted, np.uint64))
                one = at[place[held]]
                lengths = end[one] - begin[one]
                text = data[np.repeat(begin[one] - np.append(0, np.cumsum(lengths))[:-1], lengths) + np.arange(lengths.sum())]
                out.append({"shard": shard, "keys": keys[place[held]].tobytes(), "lengths": lengths.astype(np.int32).tobytes(), "texts": text.tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("keys", "lengths", "texts"))]))

    def meet(table: pa.Table, texts: pa.Table) -> pa.Table:
        held, rows = entries(table)
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        several = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(table["several"].to_pylist(), np.diff(rows).tolist())]).astype(bool)
        keys, code = np.unique(held, return_inverse=True)
        smallest = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(smallest, code, docs)
        # Runs of windows with one smallest document, for each distinct stretch: those that differ from none are one run.
        load = lambda name, kind: np.frombuffer(b"".join(texts[name].to_pylist()), kind)
        met, lengths = np.searchsorted(keys, load("keys", np.uint64)), load("lengths", np.int32).astype(np.int64)
        whose = np.delete(np.arange(len(keys)), met)
        start, stop, run_doc = np.zeros(len(whose), np.int64), np.full(len(whose), WHOLE), smallest[whose]
        if len(met):
            windows = lengths - size + 1
            first, bounds = first_documents(binary_array(load("texts", np.uint8), np.append(0, np.cumsum(lengths))), smallest[met], size)
            begin = np.append(0, np.cumsum(windows))
            at = np.repeat(bounds[:-1] - begin[:-1], windows) + np.arange(begin[-1])
            owner = np.repeat(np.arange(len(met)), windows)
            run = np.flatnonzero(np.append(True, (first[at[1:]] != first[at[:-1]]) | (owner[1:] != owner[:-1])))
            last, owner = at[np.append(run[1:], len(at)) - 1], owner[run]
            start, stop = np.append(start, at[run] - bounds[owner]), np.append(stop, last - bounds[owner] + 1)
            whose, run_doc = np.append(whose, met[owner]), np.append(run_doc, first[at[run]])
            order = np.argsort(whose, kind="stable")
            start, stop, whose, run_doc = start[order], stop[order], whose[order], run_doc[order]
        bounds = np.searchsorted(whose, np.arange(len(keys) + 1))
        count = np.diff(bounds)[code]
        each = np.repeat(bounds[code] - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())
        item = np.repeat(np.arange(len(code)), count)
        told = (run_doc[each] < docs[item]) | several[item]
        each, item = each[told], item[told]
        cuts = np.searchsorted(item, rows)
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        pack = lambda values: pa.array([values[p].tobytes() for p in parts], pa.binary())
        return pa.table({"block": table["block"], "keys": pack(held[item]), "docs": pack(run_doc[each]),
                         "starts": pack(start[each].astype(np.int32)), "stops": pack(stop[each].astype(np.int32))})

    def remove(table: pa.Table, back: pa.Table) -> pa.Table:
        data, rows, found, row, begin, end, _, hashed = stretches(table)
        change = np.zeros(len(data) + 1, np.int32)
        load = lambda name, kind: np.frombuffer(b"".join(back[name].to_pylist()), kind)
        keys = load("keys", np.uint64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        # Stretches that were sent whole, and windows that were sent alone; most windows fail a look at their leading bits.
        key, window = hashed(begin, end), hashed(found.start, found.start + size)
        leading = np.zeros(1 << 20, bool)
        leading[keys >> np.uint64(44)] = True
        alone = np.flatnonzero(leading[window >> np.uint64(44)])
        row, begin, key = np.append(row, found.row[alone]), np.append(begin, found.start[alone]), np.append(key, window[alone])
        end = np.append(end, found.start[alone] + size)
        low = np.searchsorted(keys, key)
        count = np.searchsorted(keys, key, "right") - low
        entry = order[np.repeat(low - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())]
        item = np.repeat(np.arange(len(key)), count)
        later = load("docs", np.int64)[entry] < ids_of(table, doc_id)[row[item]]
        entry, item = entry[later], item[later]
        stop = load("stops", np.int32)[entry]
        np.add.at(change, begin[item] + load("starts", np.int32)[entry], 1)
        np.subtract.at(change, np.where(stop == WHOLE, end[item], begin[item] + stop - 1 + size), 1)
        gone = np.cumsum(change[:-1]) > 0
        kept = np.append(0, np.cumsum(~gone))[rows]
        return pa.table([*(table[c] for c in names), pa.array(np.diff(rows)), pa.array(np.diff(rows) - np.diff(kept)), intervals(gone, rows),
                         binary_array(data[~gone], kept).cast(pa.binary())], names=[*names, "n_bytes", "n_removed", "removed", "kept_bytes"])

    sent = blocks.apply_with(shared_anchors(blocks, doc_id, anchors, MANY), send, SENT)
    types = {"n_bytes": "long", "n_removed": "long", "removed": "array<struct<start:int,stop:int>>", "kept_bytes": "binary"}
    schema = docs.withColumns({c: F.lit(None).cast(t) for c, t in types.items()}).schema
    texts = blocks.apply_with(sent.groupBy("shard").applyInArrow(ask, ASKED), give, TEXTS)
    return blocks.apply_with(sent.groupBy("shard").cogroup(texts.groupBy("shard")).applyInArrow(meet, FOUND), remove, schema)

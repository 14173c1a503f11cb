"""Token counts of whole texts under a byte-level BPE, mostly without running its merges.

A text is cut before each white-space run; no token of a byte-level BPE spans such a
cut, so every distinct piece is counted once per batch. Pieces split further into
pre-tokens. Which vocabulary strings encode alone as exactly one token is proved once,
before the job starts, by encoding the whole vocabulary; a pre-token among them counts
as one, and only the remaining distinct pre-tokens go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readerpulse.llm.packed_text import IS_SPACE, binary_array, slices, text_bytes

# The split rule of byte-level BPE vocabularies, with white space as Unicode defines it.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

ENCODED_AT_ONCE = 10_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode, alone, as exactly one token."""
    special = set(tokenizer.get_added_tokens_decoder())
    texts = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()) if i not in special]
    texts = [t for t in texts if t and "�" not in t and regex.fullmatch(PRE_TOKENS, t)]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False))
                     if len(e.ids) == 1)


def pieces(data: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each space that follows a character other than white space.

    Characters whose first byte may begin a Unicode space are never cut after, so
    white-space runs stay whole whatever they are made of.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        solid = ~IS_SPACE[data]
        doubtful = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        cut[3:-1] = (data[3:] == 0x20) & solid[2:-1] & ~doubtful[1:-2] & ~doubtful[:-3]
    cut[rows] = True
    starts = np.flatnonzero(cut)
    return binary_array(data, starts), np.searchsorted(starts, rows)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[rows[1:]] - total[rows[:-1]]


def count_pieces(texts: list[str], tokenizer: Tokenizer, single: frozenset[str],
                 special: list[str]) -> np.ndarray:
    """Tokens of each distinct piece."""
    split = regex.compile(PRE_TOKENS).findall
    counts, rest, where = np.ones(len(texts), np.int64), {}, []
    for i, text in enumerate(texts):
        if text in single:
            continue
        if any(s in text for s in special):
            counts[i] = len(tokenizer.encode(text, add_special_tokens=False).ids)
            continue
        parts = split(text)
        counts[i] = len(parts)
        for part in parts:
            if part not in single:
                where.append((i, rest.setdefault(part, len(rest))))
    if where:
        rest = list(rest)
        merged = np.array([len(e.ids) - 1 for a in range(0, len(rest), ENCODED_AT_ONCE) for e in
                           tokenizer.encode_batch_fast(rest[a:a + ENCODED_AT_ONCE], add_special_tokens=False)])
        at = np.array(where)
        np.add.at(counts, at[:, 0], merged[at[:, 1]])
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` without its text, plus n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Every row of ``docs`` gives one row, repeated ones included. A NULL or empty text has
    no bytes and no tokens. Special strings inside a text count as the one token they
    stand for, as the tokenizer's default is. The counts replace input columns of the
    same names. The tokenizer must be a byte-level BPE without a normalizer.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.normalizer is not None:
        raise ValueError(f"{tokenizer_file}: texts are cut before counting, which a normalizer could undo")
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if any(s.split() != [s] for s in special):
        raise ValueError(f"{tokenizer_file}: a special token holds white space")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, single = shared.value
        model = Tokenizer.from_str(model)
        for batch in batches:
            data, rows = text_bytes(batch.column(batch.num_columns - 1))
            tokens = [np.zeros(0, np.int64)]
            for a, b in slices(rows):
                if rows[a] == rows[b]:
                    tokens.append(np.zeros(b - a, np.int64))
                    continue
                cut, first = pieces(data[rows[a]:rows[b]], rows[a:b + 1] - rows[a])
                coded = cut.dictionary_encode()
                sizes = count_pieces(coded.dictionary.cast(pa.large_string()).to_pylist(), model, single, special)
                tokens.append(row_sums(sizes[coded.indices.to_numpy()], first))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(rows)), pa.array(np.concatenate(tokens))], names=names)

    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]
    names = [*kept, "n_bytes", "n_tokens"]
    schema = docs.select(*kept).schema.add("n_bytes", "long").add("n_tokens", "long")
    counted = docs.select(*kept, F.col(text).cast("string").alias("__text")).mapInArrow(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

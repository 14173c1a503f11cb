"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on text that is typical of toxic documents and
one on ordinary text. Both compress every window of a few words, and a window that gets
shorter with the toxic one leans towards toxic by the bytes it saves. How many of a text's
windows pass each threshold of saved bytes gives its score, calibrated by logistic
regression on labelled documents that the dictionaries have not seen.

What is typical is found by pieces of words, since insults come in many forms of one stem.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.packed_text import IS_SPACE, LOWER, binary_array, slices, text_bytes, words

SAMPLE = 2000  # labelled documents of each class that are read for training, at most
DICTIONARY_BYTES = 60_000
THRESHOLDS = (1, 2, 4, 6)  # bytes saved
WINDOW = 3  # words
PIECE = 6  # bytes of a word, with a space at either end, whose documents are counted
EVIDENCE = 10  # log-likelihood ratio from which a piece is typical: eight toxic documents of a thousand, if no ordinary one has it
FORM = 2  # toxic documents with a typical word, from which it stands whole in the dictionary
CALIBRATION = 4  # one in so many documents read sets the weights, the others train the dictionaries
TAIL = b"\0" * 12  # no match begins in the last bytes of a window or of a dictionary


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    weights: np.ndarray


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary + b"\1" * len(TAIL), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def saved_bytes(windows: list[bytes], toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    return np.fromiter((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), np.int64, len(windows))


def features(column: pa.Array, model: Model) -> Iterator[np.ndarray]:
    """For each text: how many windows pass each threshold, absolutely and by length, and its length in windows."""
    toxic, ordinary = compressor(model.toxic), compressor(model.ordinary)
    data, rows = text_bytes(column)
    for a, b in slices(rows, 4 << 20):
        part = LOWER[data[rows[a]:rows[b]]]
        starts, ends, first = words(part, rows[a:b + 1] - rows[a])
        count = -(-np.diff(first) // WINDOW)
        of = np.append(0, np.cumsum(count))
        begin = np.repeat(first[:-1] - WINDOW * of[:-1], count) + WINDOW * np.arange(of[-1])
        end = np.minimum(begin + WINDOW, np.repeat(first[1:], count)) - 1
        text = part.tobytes()
        saved = saved_bytes([b" " + text[i:j] + b" " + TAIL for i, j in zip(starts[begin].tolist(), ends[end].tolist())], toxic, ordinary)
        passed = [np.diff(np.append(0, np.cumsum(saved >= t))[of]) for t in THRESHOLDS]
        yield np.column_stack([np.ones(b - a), *map(np.log1p, passed), *(10 * c / (count + 5) for c in passed), np.log1p(count)])


def without_copies(texts: list[bytes]) -> list[bytes]:
    """One of each group of near copies, which would make every word they share look frequent.

    Two texts count as copies if a smallest hash of their five-word shingles agrees, under one of three hash functions.
    """
    seen, kept = set(), []
    for text in texts:
        found = text.split()
        shingles = np.array([zlib.crc32(b" ".join(found[i:i + 5])) for i in range(max(1, len(found) - 4))], np.uint32)
        smallest = {(k, int((shingles * np.uint32(k)).min())) for k in (2654435761, 2246822519, 3266489917)}
        if seen.isdisjoint(smallest):
            kept.append(text)
        seen |= smallest
    return kept


def evidence(toxic: int, ordinary: int, share: float) -> float:
    """Log-likelihood ratio that more than chance puts a piece in so many toxic documents, at ``share`` of them for each ordinary one.

    Only the piece's own counts matter, so a language or topic with few toxic documents has its pieces too.
    """
    expected = share * (ordinary + 1)
    return toxic * math.log(toxic / expected) - (toxic - expected) if toxic > 5 * expected and toxic >= 3 else 0.0


def pieces(word: bytes) -> list[bytes]:
    word = b" " + word + b" "
    return [word[i:i + PIECE] for i in range(max(1, len(word) - PIECE + 1))]


def typical_part(word: bytes, leaning: set[bytes]) -> bytes:
    """A word from its first typical piece to its last."""
    found = [i for i, p in enumerate(pieces(word)) if p in leaning]
    return (b" " + word + b" ")[found[0]:found[-1] + PIECE] if found else b""


def trained(samples: list[bytes]) -> bytes:
    """What zstandard's training selects from ``samples``; all of them, the most frequent last, if that is no more."""
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()


def dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionaries trained on toxic and on ordinary text. The toxic one ends in the ordinary one, so only typical text differs."""
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    of = {w: pieces(w) for text in (*toxic, *ordinary) for w in set(text.split())}
    held = [Counter(p for text in texts for p in set().union(*map(of.__getitem__, set(text.split())))) for texts in (toxic, ordinary)]
    share = len(toxic) / max(1, len(ordinary))
    least = min(EVIDENCE, 2 + math.log(1 + len(held[0])))  # among few pieces, less is needed to tell chance apart
    leaning = {p for p, n in held[0].items() if evidence(n, held[1][p], share) > least}
    part = {w: typical_part(w, leaning) for w in of}
    # Forms that return stand whole, as a longer match saves more; others leave their typical part.
    forms = Counter(w for text in toxic for w in set(text.split()) if part[w])
    times = Counter()
    for word, n in forms.items():
        times[b" " + word + b" " if n >= FORM else part[word]] += n
    plain = trained([b" " + w + b" " for w, n in reversed(Counter(w for text in ordinary for w in set(text.split())).most_common()) if n > 1 and not part[w]])
    return plain + trained([p for p, _ in reversed(times.most_common())]), plain


def fit(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (importance * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(slope, x.T @ (importance * (y - p)) - weights)
    return weights


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """A model from at most ``SAMPLE`` documents of each class, chosen by a hash of their ids.

    Rows of ``labels`` whose label is neither 0 nor 1 are left out. If one class has no
    document, every text scores the share of the other.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    total = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        some = labels.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", F.lit(1)), "id", "text").collect()  # SAMPLE bounds it
    ready = {v: [LOWER[np.frombuffer((r.text or "").encode(), np.uint8)].tobytes() for r in rows if r.label == v] for v in (0, 1)}
    if not ready[0] or not ready[1]:
        share = (total.get(1, 0) + 0.5) / (sum(total.values()) + 1)
        return Model(b" ", b" ", np.zeros(2 + 2 * len(THRESHOLDS)), np.array([math.log(share / (1 - share))] + [0.0] * (1 + 2 * len(THRESHOLDS))))
    learned = [[t for i, t in enumerate(ready[v]) if i % CALIBRATION] or ready[v] for v in (1, 0)]
    model = Model(*dictionaries(*learned), np.zeros(0), np.zeros(0))
    rest = [(t, v) for v in (0, 1) for t in ready[v][::CALIBRATION]]
    x = np.concatenate(list(features(pa.array([t for t, _ in rest], pa.large_binary()), model)))
    y = np.array([v for _, v in rest])
    model.centre = np.append(0, x[:, 1:].mean(axis=0))
    importance = np.where(y == 1, total[1] / max(1, y.sum()), total[0] / max(1, (1 - y).sum()))
    model.weights = fit(x - model.centre, y, importance / importance.mean())
    return model


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; only the text counts. NULL and empty texts score as texts without windows.

    An input column named ``score`` is replaced; every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text)).cast(pa.string())
            found = [np.zeros(0), *((x - model.centre) @ model.weights for x in features(column, model))]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.select("*").schema.add("score", "double"))

import random

import numpy as np
import pytest

from readerpulse.llm import suffix_repeats
from readerpulse.llm.shared_keys import Blocks
from readerpulse.llm.suffix_repeats import common_prefixes, remove_repeated_bytes, suffix_array


@pytest.mark.parametrize("letters,length", [(1, 50), (2, 300), (4, 2000), (200, 500)])
def test_suffix_array_and_prefixes(letters, length):
    rng = np.random.default_rng(letters)
    text = rng.integers(1, letters + 1, length)
    text = np.concatenate([text, text[: length // 2], text[length // 4:], [0]])
    plain = text.tolist()
    order = sorted(range(len(text)), key=lambda i: plain[i:])
    assert suffix_array(text).tolist() == order
    shared = common_prefixes(text, np.array(order), 20)
    for a, b in zip(order, order[1:]):
        n = next((i for i in range(20) if plain[a + i:a + i + 1] != plain[b + i:b + i + 1]), 20)
        assert shared[b] == n


def by_hand(rows, size):
    first, out = {}, []
    key = lambda i: float("inf") if i is None else i
    for i, t in rows:
        t = (t or "").encode()
        for k in range(len(t) - size + 1):
            first[t[k:k + size]] = min(first.get(t[k:k + size], key(i)), key(i))
    for i, t in rows:
        t = (t or "").encode()
        gone = {k + j for k in range(len(t) - size + 1) if first[t[k:k + size]] < key(i) for j in range(size)}
        out.append((i, len(t), len(gone), bytes(b for k, b in enumerate(t) if k not in gone)))
    return sorted(out, key=str)


def test_matches_comparison_of_all_strings(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: rng.choice(["a ", "the ", "öl", "日本", "\n", *(f"{i} " for i in range(300))])
    passages = ["".join(word() for _ in range(rng.randint(10, 60))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "x" * 300), (3, "x" * 200), (None, "x" * 200), (4, "short")]  # made-up texts
    for i in range(5, 60):
        rows.append((i, "".join(p for _ in range(rng.randint(0, 3)) for p in ("".join(word() for _ in range(rng.randint(0, 30))), rng.choice(passages)))))
    rows += [(rng.randint(0, 80), t) for _, t in rng.choices(rows, k=10)] + rows[-3:]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, removed int").repartition(4)
    found = remove_repeated_bytes(docs).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in found), key=str) == by_hand(rows, 50)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed for r in found)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_frequent_passage_is_not_sorted_in_one_piece(spark, monkeypatch):
    sort = suffix_repeats.first_documents

    def small_only(stretches, docs, size):
        assert len(stretches) < 100
        return sort(stretches, docs, size)

    monkeypatch.setattr(suffix_repeats, "first_documents", small_only)
    monkeypatch.setattr(suffix_repeats, "MANY", 4, raising=False)
    monkeypatch.setattr(suffix_repeats, "Blocks", lambda docs, doc_id, text, size, finer: Blocks(docs, doc_id, text, 10_000, finer))
    rng = random.Random(5)
    noise = lambda: "".join(rng.choice("abcdefghij klmnop") for _ in range(40))
    rows = [(i, f"{noise()}A passage that every one of these made-up texts holds, each between other words.{noise()}") for i in range(400)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in found), key=str) == by_hand(rows, 50)

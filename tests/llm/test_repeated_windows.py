import random
import re
from collections import defaultdict

import pytest

from readerpulse.llm.repeated_windows import remove_repeats


def by_hand(rows, size):
    """Every window of every text compared as a tuple of words."""
    first, split = defaultdict(lambda: float("inf")), []
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        i = float("inf") if i is None else i
        split.append((i, found))
        for k in range(len(found) - size + 1):
            key = tuple(found[k:k + size])
            first[key] = min(first[key], i)
    out = []
    for i, found in split:
        gone = {k + j for k in range(len(found) - size + 1) if first[tuple(found[k:k + size])] < i for j in range(size)}
        out.append((None if i == float("inf") else i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return out


def made_up(seed, size):
    """Made-up texts that share passages, with repeats, copies, odd white space and odd ids."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "the", "öl", "x" * 30, "日本", *map(str, range(60))])
    passages = [[word() for _ in range(rng.randint(size - 2, 3 * size))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 4 * size), (4, "a " * 3 * size), (None, "a " * 3 * size), (None, "a " * size)]
    for i in range(5, 60):
        parts = [[word() for _ in range(rng.randint(0, size))]]
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            parts += [p, [word() for _ in range(rng.randint(0, 5))]]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    return rows + [(rng.randint(0, 70), t) for _, t in rng.choices(rows, k=12)] + rows[-3:]


@pytest.mark.parametrize("size", [3, 50])
def test_matches_comparison_of_all_windows(spark, size, monkeypatch):
    monkeypatch.setattr("readerpulse.llm.shared_keys.Blocks.__init__.__defaults__", (5000, 0))
    rows = made_up(size, size)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_words int")
    found = remove_repeats(docs, size).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found), key=key) == sorted(by_hand(rows, size), key=key)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == 0

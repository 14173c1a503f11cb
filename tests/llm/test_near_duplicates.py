import random
import re

import pytest

from readerpulse.llm.components import components
from readerpulse.llm.near_duplicates import near_duplicate_groups


def shingles(text, size):
    found = [w for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


def by_hand(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in rows}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


@pytest.mark.parametrize("size", [2, 5])
def test_matches_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    word = lambda: rng.choice(["a", "The", "öl", *map(str, range(300))])
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "two one")]
    for group in range(30):  # made-up chains of edits, so that neighbours are alike and ends are not
        text = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 8)):
            text = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 7 % 10007 + 10, rng.choice([" ", "\t", " \n "]).join(text)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicate_groups(docs, size).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, size)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "made up words that repeat in this text"
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)], "doc_id long, text string")
    found = [tuple(r) for r in near_duplicate_groups(docs, 2).collect()]
    assert sorted(found, key=str) == sorted([(7, 7, 7, True)] * 2 + [(9, 7, 7, False), (None, 7, None, True)], key=str)
    assert near_duplicate_groups(docs.limit(0), 2).count() == 0


@pytest.mark.parametrize("one_partition", [0, 1000])
def test_components_of_chains_stars_and_rings(spark, monkeypatch, one_partition):
    monkeypatch.setattr("readerpulse.llm.components.ONE_PARTITION", one_partition)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 60)}, 70: 70, 71: 70, 72: 70}

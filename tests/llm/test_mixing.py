import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from readerpulse.llm import mixing


@pytest.fixture
def docs(spark):
    """Made-up documents: sources of 80,000, 8,000 and 8,000 words, one NULL and one without words."""
    rows = [(i, "w " * 80, "large", 1) for i in range(1000)] + [(2000 + i, "w\n" * 80, None if i % 2 else "small", 2) for i in range(200)]
    return spark.createDataFrame(rows + [(5000, None, "blank", 3), (5001, " ", "blank", 3), (None, "w", "large", 1)],
                                 "doc_id long, text string, source string, slot int").repartition(5)


def test_repetition_limit_is_met_and_all_documents_stay(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 400)
    found = mixing.mix_sources(docs, max_repeats=2.5)
    assert found.columns == ["doc_id", "text", "source", "pass", "slot"]
    times = Counter((r.source, r.doc_id) for r in found.collect())
    assert len(times) == docs.count()
    assert {n for (s, _), n in times.items() if s in ("large", "blank")} == {1}
    for name in ("small", None):
        counts = [n for (s, _), n in times.items() if s == name]
        assert set(counts) == {2, 3} and 2.5 <= sum(counts) / 100 <= 2.6
    assert found.agg(F.min("slot") >= 0, F.max("slot") < 1).first() == (True, True)


def test_weights_meet_the_target_entropy(docs):
    rows = mixing.source_weights(mixing.source_words(docs, "source", "text"), target_entropy=0.9).collect()
    weights = [r.weight for r in rows if r.weight]
    assert sum(weights) == pytest.approx(1) and -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-9)


def test_budget_and_its_passes(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 400)
    found = mixing.mix_sources(docs, max_repeats=1.0, budget=48_000)
    assert found.groupBy().agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == pytest.approx(48_000, rel=0.05)


def test_shuffle_join_gives_the_same_rows_and_empty_table(docs, monkeypatch):
    rows = lambda: sorted(map(str, mixing.mix_sources(docs).collect()))
    before = rows()
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    assert rows() == before
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_any_column_name_and_the_order_by_hand(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_BLOCKS", 4)
    names = ["blocks", "last", "passes", "from", "block", "c0", "a.b", "Words", "chosen_from"]  # names that the mixing uses itself
    rows = [(i, "w " * 10, "ab"[i % 5 == 0], *[f"{n}{i}" for n in names]) for i in range(200)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = mixing.mix_sources(docs, max_repeats=2.0)
    assert found.columns == docs.columns + ["pass", "slot"]
    found = found.collect()
    assert {tuple(r)[:-2] for r in found} == set(rows)
    # Source b has a quarter of the words of a, so it is read exactly twice while a is read once.
    assert Counter((r.source, r["pass"]) for r in found) == {("a", 0): 160, ("b", 0): 40, ("b", 1): 40}
    slots = {}
    for r in found:
        slots.setdefault((r.source, r["pass"], r.slot), set()).add(r.doc_id)
    assert sorted({s for n, _, s in slots if n == "b"}) == [i / 8 for i in range(8)]
    passes = [{frozenset(d) for (n, p, _), d in slots.items() if (n, p) == ("b", i)} for i in (0, 1)]
    assert passes[0] == passes[1]  # the same blocks in another order

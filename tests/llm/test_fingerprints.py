import random

import pytest
from pyspark.sql import functions as F

from readerpulse.llm import fingerprints as fp


def test_estimates_against_exact_sets(spark):
    rng = random.Random(4)
    rows = [(0, None, ""), (1, " ", "a"), (2, "a b", "a b"), (3, "a b c d e f", "b c d e f g")]
    for i in range(4, 24):  # made-up texts with a shared middle
        draw = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
        middle = draw(rng.choice([50, 2000]))
        rows.append((i, "\n".join(draw(300) + middle), "  ".join(middle + draw(rng.choice([0, 900])))))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, a string, b string, __words string")
    docs = fp.add_fingerprint(fp.add_fingerprint(docs, "fa", "a"), "fb", "b")
    a, b = F.col("fa"), F.col("fb")
    found = docs.select("doc_id", fp.resemblance(a, b), fp.containment(b, a), fp.distinct_shingles(fp.merge(a, b)), F.size("fa")).collect()

    def exact(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for (_, x, y), (_, alike, inside, total, size) in zip(rows, sorted(map(tuple, found))):
        x, y = exact(x), exact(y)
        assert size == min(len(x), fp.K)
        assert alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert inside == pytest.approx(len(x & y) / len(y) if y else 1, abs=0.25)
        assert total == pytest.approx(len(x | y), rel=0.35)


def test_parts_merge_into_the_whole(spark):
    rows = spark.createDataFrame([(" ".join(map(str, range(500))), " ".join(map(str, range(496, 900))), " ".join(map(str, range(900))))], "a string, b string, c string")
    for name in "abc":
        rows = fp.add_fingerprint(rows, f"f{name}", name)
    assert rows.select(fp.merge(F.col("fa"), F.col("fb")) == F.col("fc")).first()[0]
    assert fp.add_fingerprint(rows.limit(0), "f", "a").count() == 0

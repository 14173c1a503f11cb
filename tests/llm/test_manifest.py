"""Merkle manifests against a plain Python tree."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from readerpulse.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """The root of ``hashes`` and the siblings of each on the way up."""
    groups, proofs = [[i] for i in range(len(hashes))], ["" for _ in hashes]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    proofs[leaf] += "".join(hashes[n] for n in run if n != node)
        hashes, groups = [digest(*[hashes[n] for n in run]) for run in runs], [sum((groups[n] for n in run), []) for run in runs]
    return hashes[0], proofs


def expected(rows):
    """(id, leaf, subroot, root, siblings) of every (id, source, text)."""
    sources = defaultdict(list)
    for row in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, above = tree([subtrees[s][0] for s in names])
    return sorted((leaf, subtrees[s][0], root, own + up) for s, up in zip(names, above)
                  for (*_, leaf), own in zip(sorted(sources[s]), subtrees[s][1]))


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    docs = docs.withColumn("leaf", manifest.record_hash(F.col("doc_id"), F.col("source"), F.col("text")))
    return manifest.with_proofs(docs)


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (3, 4, 1, 10), (800, 1, 30, 2, 9)])
def test_roots_and_proofs(spark, sizes):
    rows = [(k * 1000 + i, None if k == 1 else f"sourcé{k}", f"text {i}\n" if i % 7 else None) for k, n in enumerate(sizes) for i in range(n)]
    found = proofs(spark, rows).select("*", manifest.sibling_text(F.col("steps")).alias("siblings"),
                                       manifest.folded_root(F.col("leaf"), F.col("steps")).alias("folded"),
                                       manifest.folded_root(F.sha2("leaf", 256), F.col("steps")).alias("changed")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == expected(rows)
    assert all(r.folded == r.root != r.changed for r in found)


def test_many_sources(spark):
    rows = [(i, f"s{i % 300}", "x") for i in range(700)]
    found = proofs(spark, rows).select("leaf", "subroot", "root", manifest.sibling_text(F.col("steps")))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, None, None), (5, "a", ""), (5, "a", ""), (5, "a", "x" * 200_000), (None, "", "y")]
    found = proofs(spark, rows).withColumn("siblings", manifest.sibling_text(F.col("steps")))
    assert sorted(map(tuple, found.select("leaf", "subroot", "root", "siblings").collect())) == expected(rows)
    assert proofs(spark, []).count() == 0
    # Columns named like results are replaced, others kept whatever their name.
    docs = spark.createDataFrame([(1, "a", "h", 2, 3, 4, 5)], "doc_id long, source string, leaf string, root int, tree int, hash int, file int")
    found = manifest.with_proofs(docs).first().asDict()
    assert (found["tree"], found["hash"], found["file"], found["root"], found["subroot"], found["steps"]) == (3, 4, 5, "h", "h", [])

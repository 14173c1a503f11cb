"""Document fingerprints: bottom-k sketches of shingle hashes, in built-in expressions only.

A fingerprint is the sorted array of the K smallest distinct hashes of a text's shingles.
Sketches of parts merge into the sketch of the whole, and estimate how alike two texts are,
how much of one is in the other, and how many distinct shingles there are. With under K
shingles all estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 128


def add_fingerprint(docs: DataFrame, name: str, text: str = "text", size: int = 5, k: int = K) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``.

    Shingles are ``size`` consecutive words, separated by ASCII white space and unchanged; a
    shorter text is one shingle. NULL and blank texts have an empty fingerprint.
    """
    split = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = docs.withColumn("__words", split)
    at = F.sequence(F.lit(1), F.greatest(F.size("__words") - (size - 1), F.lit(1)))
    hashes = F.transform(at, lambda i: F.xxhash64(F.slice("__words", i, size)))
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    return docs.withColumn(name, F.when(F.size("__words") > 0, sketch).otherwise(F.array().cast("array<long>"))).drop("__words")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of the texts of both together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the joint shingles that both texts have; 1 for two empty texts."""
    joint = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), joint))
    return F.when(F.size(joint) == 0, 1.0).otherwise(common / F.size(joint))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below k, else from how low the k-th hash is."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    return F.array_join(F.transform(a, F.hex), "")

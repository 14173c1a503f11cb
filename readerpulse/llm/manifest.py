"""A Merkle manifest of a dataset: one hash for each row, source and for the whole, with proofs.

Every row has a leaf hash. The leaves of a source, in order, are hashed in runs of ``FANOUT``
until one hash is left, the source's subroot; the subroots, in order of source, give the root
the same way. Rows know their place, so the slot of a node among its parent's children is a
digit of that place. Conditional aggregates spread the children of each parent into one column
a slot. All columns together hash to the parent; all but the own slot are the siblings.

``LEVELS`` levels are worked out within chunks of neighbouring rows, on one shuffle; the heads
of the chunks are the rows of the next round. So no task sees more of a source than a chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.operators.joins import broadcast_if_small
from readerpulse.operators.places import in_order

FANOUT = 3
LEVELS = 5
CHUNK = FANOUT**LEVELS


def record_hash(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of a record: each value as its UTF-8 length, ``:`` and text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` (tree, place, nodes, hash) with ``hash`` now that of the tree's root, and the ``steps`` up to it.

    ``nodes`` counts those of the tree, ``most`` of the largest tree. A step holds the siblings before and after.
    """
    slots = [f"slot{s}" for s in range(FANOUT)]
    found = nodes.withColumns({f"run{j}": F.floor(F.col("place") / FANOUT**j) for j in range(1, LEVELS + 1)})
    # A shuffle by chunk and one sort serve all levels, as the runs of a level lie within those of the next.
    found = found.repartition("tree", f"run{LEVELS}").withColumn("steps", F.array().cast("array<struct<before:string,after:string>>"))
    for level in range(LEVELS):
        slot = F.floor(F.col("place") / FANOUT**level) % FANOUT
        parent = Window.partitionBy("tree", *[f"run{j}" for j in range(LEVELS, level, -1)])
        found = found.withColumns({c: F.max(F.when(slot == s, F.col("hash"))).over(parent) for s, c in enumerate(slots)})
        siblings = F.struct(F.concat_ws("", *[F.when(slot > s, F.col(c)) for s, c in enumerate(slots)]).alias("before"),
                            F.concat_ws("", *[F.when(slot < s, F.col(c)) for s, c in enumerate(slots)]).alias("after"))
        several = F.col("nodes") > FANOUT**level
        found = found.withColumns({"steps": F.when(several, F.array_append("steps", siblings)).otherwise(F.col("steps")),
                                   "hash": F.when(several, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("hash"))})
    found = found.withColumnRenamed(f"run{LEVELS}", "chunk").drop(*slots, *[f"run{j}" for j in range(1, LEVELS)])
    if most > CHUNK:
        heads = found.where(F.col("place") % CHUNK == 0).select(
            "tree", F.col("chunk").alias("place"), F.ceil(F.col("nodes") / CHUNK).alias("nodes"), "hash")
        above = climb(heads, -(-most // CHUNK)).select("tree", F.col("place").alias("chunk"), F.col("steps").alias("more"), F.col("hash").alias("top"))
        found = found.join(above, ["tree", "chunk"]).withColumns({"steps": F.concat("steps", "more"), "hash": F.col("top")}).drop("more", "top")
    return found.drop("chunk")


def with_proofs(rows: DataFrame, source: str = "source", order: Sequence[str] = ("doc_id",), leaf: str = "leaf") -> DataFrame:
    """``rows`` plus ``subroot`` (of the row's source), ``root`` and ``steps``, which prove the row's ``leaf`` hash.

    Within a source, rows follow ``order``, then their leaf; NULLs come first, also among sources. Repeated
    rows are leaves of their own. Without rows there is no root. Input columns named like the results are replaced.
    """
    results = ["subroot", "root", "steps"]
    kept = [F.col(c) for c in rows.columns if c not in results]
    rows = in_order(rows.select(F.col(source).alias("source"), F.struct(*order).alias("key"), F.col(leaf).alias("hash"), F.struct(*kept).alias("row")),
                    F.col("source"), F.col("key"), F.col("hash")).drop("key")
    sources = rows.groupBy("source").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    most = sources.agg(F.max("nodes")).first()[0] or 0
    same = rows["source"].eqNullSafe(sources["source"])
    leaves = rows.join(broadcast_if_small(sources), same).select("row", "tree", (F.col("at") - F.col("tree")).alias("place"), "nodes", "hash")
    leaves = climb(leaves, most)
    subroots = in_order(leaves.where("place = 0").select("tree", "hash"), F.col("tree"))
    count = subroots.count()
    tops = climb(subroots.select(F.lit(0).alias("tree"), F.col("at").alias("place"), F.lit(count).alias("nodes"), "hash", F.col("tree").alias("of")), count)
    tops = tops.select(F.col("of").alias("tree"), F.col("hash").alias("root"), F.col("steps").alias("more"))
    return leaves.join(broadcast_if_small(tops), "tree").select(
        "row.*", F.col("hash").alias("subroot"), "root", F.concat("steps", "more").alias("steps"))


def sibling_text(steps: Column) -> Column:
    """All sibling hashes of a proof, level by level and left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s.before, s.after)), "")


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf hash and its proof; another root than the manifest's shows a changed row."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256))

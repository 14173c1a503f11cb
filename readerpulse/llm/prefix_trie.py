"""The trie of shared conversation prefixes: what training on each prefix once would save.

A prefix is known by a digest of its turns. Most prefixes belong to one conversation, so they
are screened first: a count-min sketch counts the digests in two rows of cells, and a prefix
with a cell of its own, an estimate of one, is proved to have no second member. From there on
the conversation is alone, and its tail is emitted where it stands. Only the prefixes before,
which may be shared, are shuffled and grouped exactly; a prefix that the sketch could not
clear costs a little work but no correctness.

Sums over subtrees double their reach: after each round a node holds the sum over the nodes
less than twice as far below it as before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.manifest import record_hash
from readerpulse.session import run_dir

MOST_CELLS = 1 << 27  # of a sketch row; both rows reach the driver and the executors as 32 MB of bits, at most
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path) with the digest of the prefix up to each turn and the turn's length, but no text."""
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", blank("role"), blank("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("depth", F.count(F.lit(1)).over(order).cast("int"))
    turns = turns.withColumn("hash", record_hash(F.col("depth"), F.col("role"), F.col("text")))
    half = lambda start: F.bit_xor(F.conv(F.substring("hash", start, 15), 16, 10).cast("long")).over(order)
    turns = turns.select("conv_id", F.struct("depth", F.struct(half(1).alias("a"), half(16).alias("b")).alias("key"),
                                             F.length("text").alias("chars")).alias("step"))
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("path"))
    if conversations is not None:
        paths = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(paths, "conv_id", "left")
    return paths.withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))


def cells(hashed: Column, width: int) -> list[Column]:
    """The cell of a digest in each row of the sketch, counted from 1 through both rows."""
    mask = F.lit(width - 1).cast("long")
    return [hashed.bitwiseAND(mask) + 1, F.shiftrightunsigned(hashed, 32).bitwiseAND(mask) + 1 + width]


def crowded_cells(paths: DataFrame, width: int) -> np.ndarray:
    """The sketch's cells with a count over one, as bits."""
    digests = paths.select(F.explode("path").alias("step")).select(F.xxhash64("step.key").alias("hashed"))
    full = digests.select(F.explode(F.array(*cells(F.col("hashed"), width))).alias("cell")).groupBy("cell").count().where("count > 1")
    parts = full.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(max(2 * width // 8, 4096), np.uint8)
    for part in parts.toLocalIterator():  # MOST_CELLS bounds their number
        bits[(part.part - 1) * 4096:part.part * 4096] = np.frombuffer(part.bits, np.uint8)
    return bits


def screen(paths: DataFrame, width: int) -> DataFrame:
    """``paths`` with ``shared``: how many of a conversation's prefixes, from the first, are not proved to be its own."""
    bits = paths.sparkSession.sparkContext.broadcast(crowded_cells(paths, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.schema.get_field_index("hashes"))
            starts = np.append(0, np.cumsum(np.array(hashes.value_lengths(), np.int64)))
            value, alone = hashes.flatten().to_numpy().view(np.uint64), np.zeros(starts[-1], bool)
            for row in range(2):
                cell = (value >> np.uint64(32 * row) & np.uint64(width - 1)).astype(np.int64) + row * width
                alone |= (bits.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1) == 0
            first = np.append(np.flatnonzero(alone), starts[-1])
            shared = np.minimum(first[np.searchsorted(first, starts[:-1])], starts[1:]) - starts[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared, pa.int32())], names=[*batch.schema.names, "shared"])

    hashed = paths.withColumn("hashes", F.transform("path", lambda p: F.xxhash64(p.key)))
    return hashed.mapInArrow(run, hashed.select("*").schema.add("shared", "integer")).drop("hashes")


def digests_of_ends(ended: DataFrame) -> DataFrame:
    """(key, ends_sha256) from the (key, conv_id) of conversations that end at a node.

    The ids are hashed as they stream by in order, so a node where many end needs no memory for them.
    """
    kind = ended.schema["key"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        table = lambda key, digest: pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)
        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field("key"), ("ends_sha256", pa.string())])
            a, b = (batch.column("key").field(i).to_numpy() for i in range(2))
            ids = batch.column("conv_id").to_pylist()
            cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(ids)] if ids else []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                key, text = {"a": int(a[start]), "b": int(b[start])}, ",".join(map(str, ids[start:stop])).encode()
                if key == current:
                    digest.update(b"," + text)
                    continue
                if current is not None:
                    yield table(current, digest)
                current, digest = key, hashlib.sha256(text)
        if current is not None:
            yield table(current, digest)

    rows = ended.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return rows.mapInArrow(run, rows.select("key").schema.add("ends_sha256", "string"))


def with_subtree_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """``nodes`` whose ``n_leaves`` and ``saved_tokens`` cover their subtrees; ``above[k]`` is the node 2**k levels up."""
    for k in range(max(0, deepest - 1).bit_length()):
        nodes = nodes.checkpoint()  # each round reads the nodes twice
        below = nodes.select(F.get("above", F.lit(k)).alias("key"), "n_leaves", "saved_tokens").where("key IS NOT NULL").groupBy("key").agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        nodes = nodes.join(below, "key", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation with the prefix and, with ``depth`` (turns), names the node;
    parent_conv_id is that of the prefix one turn shorter. n_convs conversations have the prefix, n_children
    longer prefixes follow it directly, and n_leaves of all that follow have none behind them (itself, if
    childless). saved_tokens is what its subtree saves if each node's last turn is trained on once, counted in
    code points. ends_sha256 digests the comma-joined conv_ids that end here, in order.

    Turns follow their number, NULL first, ties their role and text; repeated rows are turns of their own. A NULL
    role or text is empty, and rows without a conv_id belong to no conversation. ``conversations`` (conv_id)
    may add some without turns, which are members of the root. Other columns are ignored. Without any
    conversation there is no root.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefixes")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    count = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    screen(paths, min(most_cells, 1 << max(12, (8 * count).bit_length()))).write.parquet(f"{folder}/screened")
    paths = spark.read.parquet(f"{folder}/screened").withColumn("turns", F.size("path"))
    deepest = paths.agg(F.max("shared")).first()[0] or 0

    at = lambda d: F.get("path", F.col("depth") - 1 - F.lit(d)).key  # the key so many levels up; none at the root
    up = F.when(F.col("depth") > 1, at(1))
    own = paths.select("*", F.posexplode(F.slice("path", F.lit(1), F.col("shared")))).withColumn("depth", F.col("pos") + 1)
    own = own.select("conv_id", "depth", "col.key", "col.chars", up.alias("parent"),
                     F.array(*[F.when(F.col("depth") > 2**k, at(2**k)) for k in range(max(1, deepest.bit_length()))]).alias("above"),
                     ((F.col("depth") == F.col("shared")) & (F.col("turns") > F.col("shared"))).cast("int").alias("tail"))
    nodes = own.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                                   F.first("chars").alias("chars"), F.first("parent").alias("parent"), F.first("above").alias("above"), F.sum("tail").alias("tails"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("children", F.lit(0)) + F.col("tails"))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = nodes.select("key", "conv_id", "depth", "parent", "n_convs", "n_children", "above", saved.alias("saved_tokens"),
                         F.when(F.col("n_children") == 0, 1).otherwise(F.col("tails")).alias("n_leaves"))

    # The root's own numbers, which need no grouping.
    first = paths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if((F.col("shared") == 0) & (F.col("turns") > 0)).alias("tails"))
    totals = nodes.agg(F.count_if(F.col("parent").isNull()).alias("tops"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
                       F.coalesce(F.sum("n_leaves"), F.lit(0)).alias("leaves"))
    root_id = first.first().conv_id
    sums = with_subtree_sums(nodes, deepest).drop("above")
    no_key = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))  # stands for the root
    ends = digests_of_ends(paths.where("shared = turns").select(
        F.coalesce(F.when(F.col("turns") > 0, F.element_at("path", -1).key), no_key).alias("key"), "conv_id"))
    root = first.join(F.broadcast(totals)).select(
        no_key.alias("key"), "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("tops") + F.col("tails")).alias("n_children"), F.greatest(F.col("leaves") + F.col("tails"), F.lit(1)).alias("n_leaves"), "saved_tokens").where("n_convs > 0")

    # Tails: the first node hangs from a node that others may share, the rest from the conversation itself.
    tails = paths.where("turns > shared").select("conv_id", "turns", "shared", F.explode(F.sequence(F.col("shared") + 1, F.col("turns"))).alias("depth"),
                                                 F.when(F.col("shared") > 0, F.get("path", F.col("shared") - 1).key).alias("parent"))
    tails = tails.select("conv_id", "depth", "parent", (F.col("depth") == F.col("shared") + 1).alias("top"), F.lit(1).alias("n_convs"),
                         (F.col("depth") < F.col("turns")).cast("int").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
                         F.when(F.col("depth") == F.col("turns"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    def with_parent(rows: DataFrame) -> DataFrame:
        return rows.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(root_id)))

    numbers = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = with_parent(sums).select("key", *numbers).unionByName(root).join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*numbers, "ends_sha256")
    found = found.union(with_parent(tails.where("top")).select(*found.columns))
    found = found.union(tails.where("NOT top").withColumn("parent_conv_id", F.col("conv_id")).select(*found.columns))
    return found.select(*[F.col(c).cast("long") for c in numbers], "ends_sha256")

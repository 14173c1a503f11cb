"""BPE encoding and decoding through a table of the corpus's distinct words.

Texts are cut at white space, which no token of the supported vocabularies spans. Each
task replaces the words of a block of texts by positions in the block's own word list. The
lists of all blocks meet in shards of one table of distinct words, where each word is
encoded once, and its ids return to the blocks in the order of their lists. Decoding looks
every id up in the id-to-piece table of the vocabulary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from readerpulse.llm.packed_text import IS_SPACE, binary_array, slices, text_bytes, word_hashes, words

BLOCK_BYTES = 8 << 20
ENCODED_AT_ONCE = 10_000  # words
DECODED_AT_ONCE = 1_000_000  # ids

Run = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Step = Callable[[SparkSession, StructType], tuple[Run, StructType]]  # from the schema before a step: its function, the schema after it


def load_tokenizer(path: str) -> Tokenizer:
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    if any(t.content.split() != [t.content] for t in model.get_added_tokens_decoder().values()):
        raise ValueError(f"{path}: a special token holds white space")
    if model.encode("a b", add_special_tokens=False).ids != model.encode("a\n\n b ", add_special_tokens=False).ids:
        raise ValueError(f"{path}: white space between words changes the ids, so words can't be encoded alone")
    return model


@lru_cache(1)
def parsed(model: str) -> Tokenizer:
    """The tokenizer, built once in each Python worker."""
    return Tokenizer.from_str(model)


def pack_block(kept: pa.RecordBatch, data: np.ndarray, rows: np.ndarray, bits: int) -> tuple[int, list[tuple[int, bytes]], bytes]:
    """A block's id, its distinct words by shard, and its rows with words as positions in that list.

    The id is a digest of the block, so a block made anew after a lost executor keeps it.
    """
    starts, ends, first = words(data, rows)
    coded = binary_array(data[~IS_SPACE[data]], np.append(0, np.cumsum(ends - starts))).dictionary_encode()
    body, cuts = text_bytes(coded.dictionary)
    shard = (word_hashes(body, cuts[:-1], cuts[1:]) >> np.uint64(64 - bits)).astype(np.int64)
    order = pc.sort_indices(pa.table({"shard": shard, "word": coded.dictionary}),
                            [("shard", "ascending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    codes = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(place[coded.indices.to_numpy()]))
    table = pa.RecordBatch.from_arrays([*kept.columns, codes], names=[*kept.schema.names, "__codes"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(table)
    payload = sink.getvalue().to_pybytes()
    bounds = np.searchsorted(shard[order], np.arange(2**bits + 1))
    distinct = coded.dictionary.take(pa.array(order))
    pack = zstandard.ZstdCompressor().compress
    lists = [(s, pack(b" ".join(distinct[bounds[s]:bounds[s + 1]].to_pylist()))) for s in np.flatnonzero(np.diff(bounds))]
    digest = hashlib.blake2b(payload, digest_size=8)
    for _, text in lists:
        digest.update(text)
    return int.from_bytes(digest.digest(), "little", signed=True), lists, payload


def encode_shard(lists: list[bytes], tokenizer: Tokenizer, kind: type) -> list[bytes]:
    """The ids of every list's words, each word followed by the largest number of ``kind``."""
    unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor().compress
    data, rows = text_bytes(pa.array(map(unpack, lists), pa.large_binary()))
    starts, ends, first = words(data, rows)
    coded = binary_array(data[~IS_SPACE[data]], np.append(0, np.cumsum(ends - starts))).dictionary_encode()
    distinct, flat, lengths = coded.dictionary.cast(pa.large_string()), [], []
    for at in range(0, len(distinct), ENCODED_AT_ONCE):
        for found in tokenizer.encode_batch_fast(distinct[at:at + ENCODED_AT_ONCE].to_pylist(), add_special_tokens=False):
            flat += [*found.ids, np.iinfo(kind).max]
            lengths.append(len(found.ids) + 1)
    flat, begin, lengths = np.array(flat, kind), np.append(0, np.cumsum(lengths)), np.array(lengths, np.int64)
    code = coded.indices.to_numpy()
    return [pack(gather(flat, begin[part], lengths[part])[0].tobytes()) for part in np.split(code, first[1:-1])]


def gather(flat: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``flat`` that begin at ``begin``, end to end, and where each ends up (plus the end)."""
    ends = np.append(0, np.cumsum(lengths)).astype(np.int64)
    taken = np.repeat(begin - ends[:-1], lengths)
    taken += np.arange(len(taken))
    return flat[taken], ends


def fill_block(payload: bytes, shards: pa.Table, kind: type) -> pa.Table:
    """The block's rows with every word replaced by its ids."""
    block = pa.ipc.open_stream(payload).read_next_batch()
    codes = block.column(block.num_columns - 1)
    word, first = codes.values.to_numpy(), codes.offsets.to_numpy()
    unpack = zstandard.ZstdDecompressor().decompress
    flat = np.frombuffer(b"".join(map(unpack, shards.sort_by("shard")["ids"].to_pylist())), kind)
    stops = np.flatnonzero(flat == np.iinfo(kind).max)
    if len(stops) != (word.max() + 1 if len(word) else 0):
        raise RuntimeError("a block changed between two readings of the documents; store the table before encoding it")
    begin = np.append(0, stops[:-1] + 1) if len(stops) else stops
    ids, ends = gather(flat, begin[word], (stops - begin)[word])
    lists = pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids.astype(np.int32)))
    return pa.table([*block.columns[:-1], lists], names=[*block.schema.names[:-1], "ids"])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", then: Step | None = None) -> DataFrame:
    """``docs`` with an ``ids`` column (array of int) in place of its text.

    Every row gives one row, repeated rows included; NULL and empty texts give an empty
    array; an input column named ``ids`` is replaced. ``docs`` needs a column besides its text. ``docs`` is read twice and must give
    the same rows in the same order both times, as a stored table does; otherwise the job
    fails rather than mix up ids. ``then`` is a further step on the result, such as a
    :func:`decoder`, that runs in the same Python process.
    """
    model = load_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(model.to_str())
    kind = np.uint16 if model.get_vocab_size() < 2**16 else np.uint32
    kept = [c for c in docs.columns if c not in (text, "ids")]
    source = docs.select(*kept, F.col(text).cast("string").alias("__text"))
    total = source.select(F.sum(F.octet_length("__text"))).first()[0] or 0
    bits = max(1, (total // BLOCK_BYTES).bit_length())
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))
    run, schema = then(docs.sparkSession, schema) if then else (None, schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]], bytes]]:
        for batch in batches:
            data, rows = text_bytes(batch.column(batch.num_columns - 1))
            head = batch.select(range(batch.num_columns - 1))
            for a, b in slices(rows, BLOCK_BYTES):
                yield pack_block(head.slice(a, b - a), data[rows[a]:rows[b]], rows[a:b + 1] - rows[a], bits)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, payload in blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": [block], "payload": [payload]})

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, _ in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in found], pa.int32()), pa.array([block] * len(found), pa.int64()),
                 pa.array([w for _, w in found], pa.binary())], names=["shard", "block", "words"])

    def encode_words(table: pa.Table) -> pa.Table:
        ids = encode_shard(table["words"].to_pylist(), parsed(shared.value), kind)
        return pa.table({"shard": table["shard"], "block": table["block"], "ids": pa.array(ids, pa.binary())})

    def fill(texts: pa.Table, shards: pa.Table) -> pa.Table:
        # Equal blocks of repeated rows share an id, and so have each shard as often as there are blocks.
        shards = shards.group_by("shard", use_threads=False).aggregate([("ids", "first")]).rename_columns(["shard", "ids"])
        filled = pa.concat_tables([fill_block(p, shards, kind) for p in texts["payload"].to_pylist()])
        return pa.Table.from_batches(run(filled.to_batches())) if run else filled

    found = source.mapInArrow(lists, "shard int, block long, words binary").groupBy("shard").applyInArrow(
        encode_words, "shard int, block long, ids binary")
    return source.mapInArrow(texts, "block long, payload binary").groupBy("block").cogroup(
        found.groupBy("block")).applyInArrow(fill, schema)


def id_digests(lists: pa.Array) -> tuple[pa.Array, pa.Array]:
    """How many ids each list has, and their SHA-256 as little-endian 32-bit integers (NULL as -1)."""
    flat = lists.flatten().fill_null(-1).to_numpy().astype("<u4", copy=False)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return pa.array(np.diff(bounds), pa.int64()), pa.array(
        [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def decoder(tokenizer_file: str, ids: str = "ids", digest: bool = False) -> Step:
    """The step that :func:`decode` runs on Arrow batches."""
    model = load_tokenizer(tokenizer_file)
    if model.decoder is not None:
        raise ValueError(f"{tokenizer_file}: pieces are not simply joined by spaces")
    table = [model.id_to_token(i) for i in range(model.get_vocab_size())]

    def step(spark: SparkSession, schema: StructType) -> tuple[Run, StructType]:
        fields = [f for f in schema if not (digest and f.name == ids)]
        fields += [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType())] if digest else []
        out = StructType([*fields, StructField("decoded", StringType())])
        return look_up(spark.sparkContext.broadcast(table), ids, digest, out.names), out

    return step


def look_up(shared: Broadcast, ids: str, digest: bool, names: list[str]) -> Run:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.string())
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            step = max(1, batch.num_rows * DECODED_AT_ONCE // max(1, len(batch.column(at).flatten())))
            for start in range(0, max(1, batch.num_rows), step):
                part = batch.slice(start, step)
                rows = part.column(at).fill_null([])
                columns = part.columns
                if digest:
                    columns = [*columns[:at], *columns[at + 1:], *id_digests(rows)]
                flat = rows.flatten()
                bounds = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
                known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))).fill_null(False)
                if not pc.all(known).as_py() and len(flat):
                    bounds = np.concatenate([[0], np.cumsum(known.to_numpy(zero_copy_only=False))])[bounds]
                    flat = flat.filter(known)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces.take(flat)), " ")
                yield pa.RecordBatch.from_arrays([*columns, texts], names=names)

    return run


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", digest: bool = False) -> DataFrame:
    """``encoded`` with a ``decoded`` text column, special tokens kept.

    Ids outside the vocabulary and NULL ids give nothing; NULL or empty arrays give an
    empty text. Only vocabularies whose pieces are joined by spaces are supported. With
    ``digest``, n_tokens and ids_sha256 (see :func:`id_digests`) take the place of the ids.
    """
    encoded = encoded.drop("decoded", *(["n_tokens", "ids_sha256"] if digest else []))
    run, schema = decoder(tokenizer_file, ids, digest)(encoded.sparkSession, encoded.select("*").schema)
    return encoded.mapInArrow(run, schema)

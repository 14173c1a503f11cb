import hashlib
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readerpulse.llm.bpe_words import decode, decoder, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: special strings, contractions, accents in both forms, several scripts.
TEXTS = [None, "", " \t", "Hello World", "it's WE'LL 'stop'", "É é é İ ß", "a<|endoftext|>b <|startoftext|>",
         "the " * 3000, "x" * 5000, "日本語 テキスト 123 4567", "a b　c\u0085d \x1c e", "😀 👍🏽ok", "Hello World"]


def same(spark, docs):
    model = Tokenizer.from_file(FILE)
    found = decode(encode(docs, FILE), FILE)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted(((r.doc_id, list(r.ids), r.decoded) for r in found.collect()), key=key)
    want = []
    for i, t in docs.select("doc_id", "text").collect():
        ids = model.encode(t or "", add_special_tokens=False).ids
        want.append((i, ids, model.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want, key=key)
    return found


def test_ids_and_texts_match_the_tokenizer(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, ids string")
    found = same(spark, docs)
    want = [(r.doc_id, r.decoded, len(r.ids), hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()) for r in found.collect()]
    for digests in decode(found, FILE, digest=True), encode(docs, FILE, then=decoder(FILE, digest=True)):
        assert sorted((r.doc_id, r.decoded, r.n_tokens, r.ids_sha256) for r in digests.collect()) == sorted(want)
        assert "ids" not in digests.columns


def test_corpus_and_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    same(spark, docs)
    assert encode(docs.limit(0), FILE).count() == 0


def test_unknown_and_null_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, [320, None, 10**6, 321]), (2, None), (3, [])], "doc_id long, ids array<int>")
    model = Tokenizer.from_file(FILE)
    assert {r.doc_id: r.decoded for r in decode(rows, FILE).collect()} == {
        1: model.decode([320, 321], skip_special_tokens=False), 2: "", 3: ""}

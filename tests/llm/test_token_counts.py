import os

import pytest
from tokenizers import Tokenizer

from readerpulse.llm.token_counts import count_tokens, whole_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts: white space of every kind, special strings, contractions, several scripts.
TEXTS = [None, "", " ", "  ", "a", "\n\n  word  two \t three  ", "it's we'll 'stop' o'clock", "the " * 3000,
         "x" * 5000, "a  b　 c   d\u0085 e", "é è  ça  fin", "<|endoftext|>", "a <|endoftext|> b",
         "  <|endoftext|>  <|endoftext|>x", "日本語 テキスト 123 4567", "\x1c\x1d a \x1f b", "a\r\nb\x0b c", "😀 😀  👍🏽 ok", "the"]


@pytest.mark.parametrize("repeat", [1, 3])
def test_counts_match_the_tokenizer(spark, repeat):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] * repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    model = Tokenizer.from_file(FILE)
    expected = sorted((i, len((t or "").encode()), n := len(model.encode(t or "", add_special_tokens=False).ids), n > 512)
                      for i, t, _ in rows)
    found = count_tokens(docs, FILE)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, found.collect())) == expected


def test_corpus_and_empty_table(spark, data_dir):
    model = Tokenizer.from_file(FILE)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = count_tokens(docs, FILE).select("doc_id", "n_tokens").collect()
    texts = docs.select("doc_id", "text").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    counts = [len(e.ids) for e in model.encode_batch([t or "" for _, t in texts], add_special_tokens=False)]
    assert sorted(map(tuple, found), key=key) == sorted(zip([i for i, _ in texts], counts), key=key)
    assert count_tokens(docs.limit(0), FILE).count() == 0


def test_whole_tokens_encode_alone():
    model = Tokenizer.from_file(FILE)
    single = whole_tokens(model)
    assert " the" in single and len(single) > 40_000
    assert all(len(model.encode(t, add_special_tokens=False).ids) == 1 for t in list(single)[::50])

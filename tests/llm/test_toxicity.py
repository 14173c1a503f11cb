from pyspark.sql import functions as F

from readerpulse.llm import toxicity


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    rows = toxicity.score(docs.join(labels.where(held_out), "doc_id"), model).select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == v] for v in (1, 0))
    assert sum(a > b for a in toxic for b in clean) / len(toxic) / len(clean) > 0.93
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) / len(rows) > 0.93


def test_odd_rows(spark):
    # Made-up texts and labels; "vile" stands for an insult.
    rows = [(i, f"word{i % 7} is a vile thing" if i % 2 else f"word{i % 7} is a fine thing", i % 2) for i in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (90, "", "x"), (91, "vile " * 50_000, "x")] * 2,
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, v) for i, _, v in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels))
    scores = found.collect()
    assert found.columns == ["doc_id", "text", "score"] and len(scores) == 86 and all(0 <= r.score <= 1 for r in scores)
    assert min(r.score for r in scores if r.text and "vile" in r.text) > max(r.score for r in scores if r.text and "fine" in r.text)
    one = toxicity.score(docs, toxicity.train(docs, labels.where("toxic = 0"))).select("score").distinct().collect()
    assert len(one) == 1 and one[0].score < 0.05
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels.limit(0))).count() == 0


def test_words_of_a_language_with_few_toxic_documents():
    # Made-up texts: "vile" and the invented words "gronk" and "copied" stand for insults.
    text = lambda i, last: b" ".join(b"word%d" % (i * k % 997) for k in range(3, 12)) + b" " + last
    toxic = [text(i, b"gronk" if i % 100 == 0 else b"vile") for i in range(1000)]
    leaning, plain = toxicity.dictionaries(toxic + [b"one text with many copies copied"] * 30, [text(i, b"fine") for i in range(1000, 2000)])
    assert b" gronk " in leaning and b" vile " in leaning and b" copied " not in leaning
    assert b" gronk " not in plain and b" fine " in plain

import corpus_pipeline


def test_stages_over_the_odd_corpus(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "source_mixture", "token_ids"]
    assert found.columns == ["doc_id", "source", "ids"]
    assert 0.5 * docs.select("doc_id").distinct().count() < found.select("doc_id").distinct().count()
    assert found.select("doc_id").subtract(docs.select("doc_id")).isEmpty()


def test_token_ids_keep_the_order_of_the_mixture(spark, tmp_path):
    # Made-up documents of two sources.
    docs = spark.createDataFrame([(i, f"text {i}", "large" if i % 4 else "small", 9) for i in range(400)], "doc_id long, text string, source string, n_chars int")
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    slots = {}
    for r in mixed.collect():
        slots.setdefault(r.doc_id, []).append(r.slot)
    found = [r.doc_id for r in corpus_pipeline.encode(spark, mixed, "").collect()]
    assert len(found) == mixed.count() and max(map(len, slots.values())) == 2
    last = 0
    for i in found:
        last = min(s for s in slots[i] if s >= last)

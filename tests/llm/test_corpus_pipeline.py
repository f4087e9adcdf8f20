"""Steps of the corpus pipeline on small tables."""

import corpus_pipeline


def test_near_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(100)]
    # 87 of 105 shingles are in both of the first two texts (0.83), 84 of 108 in the first and third (0.78).
    texts = [words, words[:91] + [f"x{i}" for i in range(9)], words[12:] + [f"y{i}" for i in range(12)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_null_and_shared_ids_and_repeated_rows(spark, scratch):
    a, b, c, passage = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcp")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(None, passage, "x"), (None, a, "x"), (5, passage, "x"), (5, b, "x")], schema)
    assert sorted(r.text for r in corpus_pipeline.keep_free_of_benchmarks(spark, docs, scratch).collect()) == [a, b]

    rows = [(None, a), (4, a), (3, a), (3, b), (4, c), (4, c), (None, c), (None, None), (None, None), (7, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame([(*r, "x") for r in rows], schema), scratch)
    assert sorted(map(str, kept.collect())) == sorted(f"Row(doc_id={i}, text={t!r}, source='x')" for i, t in [(3, a), (3, b), (4, c), (None, None), (7, None)])


def test_language_and_quality_are_judged_by_row(spark, scratch):
    good, bad = "this is a plain sentence of words", "$$$ 123 ###"
    docs = spark.createDataFrame([(i, good, "en") for i in range(5)] + [(None, bad, "en"), (None, good, "en"), (2, bad, "en")], "doc_id long, text string, lang string")
    assert [r.text for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()] == [good] * 6
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    texts = [(i, good if i % 2 else bad) for i in range(20)] + [(None, good), (None, bad), (1000, good), (1000, bad)]
    kept = corpus_pipeline.keep_good_quality(spark, spark.createDataFrame(texts, "doc_id long, text string"), scratch)
    assert [r.text for r in kept.collect()] == [good] * 12

"""The whole pipeline over a small folder."""

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    out = corpus_pipeline.run(spark, folder)
    assert out.where("not round_trip").isEmpty() and 0 < out.count() < docs.count()


def test_rows_with_nulls(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    rows = [(None, None, None, None, None), (5, "one two three", None, None, 13), (5, "one two three", None, None, 13), (6, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 5, 6]


def test_edited_copies_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    # Made-up texts: 100 words, of which a copy has two changed (0.811 of the 5-word shingles, 0.885 of the 3-word ones).
    words = [f"w{k}" for k in range(100)]
    copy, other = list(words), list(words)
    copy[30] = copy[70] = "changed"
    other[20] = other[50] = other[80] = "changed"
    rows = [(k, " ".join(text), "en", "s", 0) for k, text in enumerate([words, copy, other], 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, schema), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_benchmark_items_without_an_id_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first().text
    rows = [(None, item, "en", "s", 0), (None, "a clean text", "en", "s", 0), (None, None, None, None, None), (1, item, "en", "s", 0), (2, "a clean text", "en", "s", 0)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, schema), folder)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "a clean text"), (2, "a clean text")]


def test_texts_under_one_id_are_kept_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    # Made-up texts: row 7 is there with a copy of row 1 and with a text of its own.
    copy, own = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    rows = [(1, copy, "en", "s", 0), (7, copy, "en", "s", 0), (7, own, "en", "s", 0), (None, copy, "en", "s", 0), (None, "x", None, None, 1), (8, "long " * 100_000, "en", "s", 0)]
    df = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, folder)
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept.collect()) == [(0, "x"), (1, "a0"), (7, "b0"), (8, "lo")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, df.limit(0), folder).count() == 0

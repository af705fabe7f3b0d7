"""Language identification on made-up texts and on held-out documents."""

import os

from pyspark.sql import functions as F

from viewlens.llm.language import document_languages, fit, identify

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    found = document_languages(spark, FOLDER).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, ["the cat and the dog", "der hund und die katze"][i % 2] * (i % 4 + 1), ["en", "de"][i % 2]) for i in range(40)]
    rows += [(90, None, "en"), (91, "", None), (92, "12 !?", "de"), (93, "the dog " * 9000, None), (None, "die katze", None), (0, rows[0][1], "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, identified string")
    model = fit(df, "text", "identified", "doc_id")
    got = identify(df, model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.identified for r in got}
    assert [by_id[i].language for i in (90, 91, 92)] == ["und"] * 3 and by_id[92].rejected and by_id[92].score == 0
    assert by_id[93].language == "en" and by_id[None].language == "de"
    assert all(0 <= r.identified.score <= 1 for r in got)
    assert {r.identified.language for r in identify(df, fit(df.limit(0), "text", "identified", "doc_id")).collect()} == {"und"}
    assert identify(df.limit(0), model).count() == 0

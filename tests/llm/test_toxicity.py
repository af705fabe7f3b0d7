"""The clause grammar, odd rows, and accuracy on held-out labels."""

import os

from pyspark.sql import functions as F

from viewlens.llm.toxicity import INSULT, NEGATION, OTHER, REPORT, TARGET, document_toxicity, fit, grammar, score_toxicity

ROOT = os.environ["TEST_DATA_DIR"]


def weigh(*words):
    step, state, total = grammar().step, 0, 0.0
    for word in words:
        state, factor, more = step[state, word]
        total += (word == INSULT) * factor + more
    return total


def test_grammar():
    assert weigh(OTHER, INSULT) == 1
    assert weigh(TARGET, OTHER, INSULT) == 1.5 and weigh(INSULT, TARGET) == 2
    assert weigh(NEGATION, OTHER, INSULT) == 0.5 and weigh(NEGATION, OTHER, OTHER, INSULT) == 1
    assert weigh(REPORT, TARGET, INSULT) == 0.75


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{ROOT}/sf0.1/labels.parquet")
    found = document_toxicity(spark, f"{ROOT}/sf0.1").join(labels, "doc_id").where("held_out and toxic is not null")
    r = found.agg(F.sum(F.expr("toxic * predicted")).alias("both"), F.sum("toxic").alias("toxic"), F.sum("predicted").alias("predicted")).first()
    assert r.both / r.toxic > 0.85 and r.both / r.predicted > 0.85


def test_odd_rows_and_empty_tables(spark):
    # Made-up texts.
    rows = [(i, f"this is fine, {'you lout' if i % 3 == 0 else 'dear friend'} {i}", i % 3 == 0) for i in range(300)]
    odd = [(900, None), (901, ""), (902, " ,,, "), (903, "you lout " * 9000), (None, "you lout, you lout"), (0, "you lout")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn("toxicity", F.lit("x"))
    labels = spark.createDataFrame([(i, int(t), 1) for i, _, t in rows] + [(900, 1, 1), (901, 0, 1), (None, 1, 1), (4, None, 1)], "doc_id long, toxic int, text int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit(docs, labels)).collect()}
    assert got[903] > 0.5 and got[None] > 0.5 and got[3] > 0.5 and max(got[1], got[900], got[901], got[902]) < 0.5
    none = score_toxicity(docs, fit(docs, labels.limit(0)))
    assert none.count() == len(rows) + len(odd) and none.agg(F.max("toxicity")).first()[0] < 0.5
    assert score_toxicity(docs.limit(0), fit(docs, labels)).count() == 0


def test_rare_insults_are_learned(spark):
    # Made-up texts: one insult in all toxic texts, another in few of them.
    rows = [(i, f"this is fine, {'you lout' if i % 2 else 'dear friend'} {'knave' if i % 80 == 1 else 'there'} {i}", i % 2) for i in range(4000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(known, known.select("doc_id", "toxic"), per_class={1: 100, 0: 100})
    asked = spark.createDataFrame([(1, "a knave"), (2, "a friend")], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in score_toxicity(asked, model).collect()}
    assert got[1] > 2 * got[2]

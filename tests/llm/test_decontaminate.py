"""Benchmark items in documents: exact, re-parameterised and inconsistent ones. All texts are made up."""

import os
import random

from viewlens.llm.decontaminate import contaminated, contaminated_documents

ITEM = "A train leaves Rome at 9 and travels 300 km towards Paris with Anna on board. How far does Anna travel if the train stops after 300 km?"


def test_matches(spark):
    changed = ITEM.replace("Rome", "Oslo").replace("300", "450").replace("Anna", "Otto").replace("9", "11")
    mixed = ITEM.replace("300 km towards", "450 km towards").replace("Anna on", "Otto on")
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(["some", "words", "of", "filler", "text", "7", "Bob"]) for _ in range(40))
    rows = [(1, f"{filler()} {ITEM} {filler()}"), (2, f"{filler()}\n{changed}"), (3, f"{filler()} {mixed} {filler()}"), (4, filler()), (5, None), (6, ""), (None, ITEM), (1, f"{filler()} {ITEM}"), (7, "Bob " * 9000), (8, " ".join(ITEM.split()[:9]))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, ITEM, 1), (11, None, 1), (12, "too short", 1), (None, filler(), 1), (10, ITEM, 1), (13, "Bob " * 30, 2)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): (r.share > 0.9, r.changed) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 10): (True, False), (2, 10): (True, True), (None, 10): (True, False), (7, 13): (True, False)}
    assert contaminated(docs.limit(0), benchmark).count() == 0 and contaminated(docs, benchmark.limit(0)).count() == 0


def test_names_that_open_sentences(spark):
    item = "Anna buys 12 apples at the market on a sunny day. Anna then gives 5 of them to her oldest brother. How many are left? Anna eats one more on the way home before dinner."
    texts = [item.replace("Anna", "Mia"), item.replace("Anna", "Mia").replace("12", "20"), item.replace("Anna then", "Mia then"), item.replace("Anna", "Mary Ann"), "Bob walks to the old market. Eve sleeps there at home. Why do they go? Tim reads one more book about the sea."]
    docs = spark.createDataFrame([(k, f"Some text. {text} More.") for k, text in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.changed) for r in contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert {(0, True), (1, True), (3, True)} <= got and 4 not in {d for d, _ in got}


def test_changed_word_counts(spark):
    longer = ITEM.replace("Paris", "New York").replace("Anna", "Mary Ann Smith")
    words = " ".join(f"word{k}" for k in range(38)).split()
    added = [*words[:19], "really", *words[19:]]
    twice = [*words[:13], "really", *words[13:26], "quite", *words[26:]]
    left_out = [*words[:19], *words[20:]]
    # Two halves that give the same number two values.
    mixed = ITEM.replace("300 km towards", "450 km towards").replace("Anna on", "Anna safely on")
    rows = [(1, longer), (2, " ".join(added)), (3, " ".join(twice)), (4, " ".join(left_out)), (5, mixed), (None, " ".join(words[:21])), (None, "so " + " ".join(words[19:]))]
    docs = spark.createDataFrame([(k, f"some text before {text} and after") for k, text in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, ITEM), (11, " ".join(words))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.share, 2), r.changed) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 10): (0.95, True), (2, 11): (0.77, False), (3, 11): (0.55, False), (4, 11): (0.74, False)}


def test_items_without_windows(spark):
    items = [(20, "What is 12 times 7?"), (21, "Anna, Bob, Carl, Dora, Emil, Fred, Gina, Hugo, Ida"), (22, "Where did Anna go after school?"), (23, ""), (24, None)]
    texts = ["Question 3 What is 12 times 7? Answer", "What is 13 times 7?", "They are Anna, Bob, Carl, Dora, Emil, Fred, Gina, Hugo, Ida and Jan", "Well. Where did Mary Ann go after school? Home.", "What is 12 times", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.share, r.changed) for r in contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(0, 20, 1.0, False), (2, 21, 1.0, False), (3, 22, 1.0, True)}


def test_items_in_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = {(d.doc_id, i) for d in docs for i, t in items if t in d.text and len(t.split()) >= 12}
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(spark, folder).collect()}
    assert expected and expected <= got and len(got - expected) <= 0.1 * len(expected)

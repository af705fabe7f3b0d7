"""Repeated passages against a plain search of every window."""

import random

import pytest

from viewlens.llm.repeats import remove_repeats


def plain(docs, window):
    split = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [300, 1_000_000])
def test_equals_plain_search(spark, shard_bytes):
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(40)]
    docs = []
    for i in range(120):
        words = [rng.choice(["a", "b", "é", "dd", "E", "f g"]) for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            cut = rng.randrange(30)
            words[5:5] = passage[cut : cut + rng.randrange(8, 25)]
        docs.append((i * 7 - 50, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(900, "x " * 50), (901, "x " * 40), (902, "y " + "x " * 13), (903, None), (904, ""), (905, " \n"), (None, docs[0][1]), (7, docs[3][1]), docs[9]]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = remove_repeats(df, joined=True, shard_bytes=shard_bytes).collect()
    assert sorted(((r.doc_id, r.repeats.n_words, r.repeats.n_removed, r.text) for r in got), key=str) == plain(docs, 13)


def test_layout_other_columns_and_empty_tables(spark):
    same = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"one\n{same}\nend", 5, None, "s"), (2, f"two\n{same}\nlast line", 6, 1, "t")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int, shard int, rest string")
    got = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert got[1].text == rows[0][1]
    assert got[2].text == "two\nlast line" and (got[2].n_words, got[2].shard, got[2].rest) == (6, 1, "t")
    assert remove_repeats(df.limit(0)).count() == 0

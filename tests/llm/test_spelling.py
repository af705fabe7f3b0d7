"""Spelling variants against plain Python over all pairs of words."""

import random
import re
import zlib
from collections import Counter

from viewlens.llm.spelling import document_spellings, group_spellings, word_counts

UPPER = {chr(c): chr(c + 32) for c in range(65, 91)}


def plain_counts(docs, every):
    found = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(str.maketrans(UPPER))
            number = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if every and number % every == 0:
                at = number % len(word)
                word = word[:at] + word[at + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def plain_groups(counts):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(rows)


def made_up_docs():
    """Texts made up for the test: few letters, so that many words are one edit apart."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aAbé×") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    docs = [(k, " ".join(rng.choices(words, weights=[1 / (r + 1) for r in range(400)], k=300)) + rng.choice([".", "\n", "ŝ", "1"])) for k in range(30)]
    long = "abc" * 700 + "d"
    return [*docs, (40, None), (41, ""), (None, "aaaaab " * 5), (42, f"{long} {long} {long}x {long}x {long} {long}x"), (43, f"{long} " * 9), docs[0]]


def test_counts_and_groups_equal_plain_search(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int")
    for every in (None, 7):
        found = word_counts(df, thin_every=every)
        counts = plain_counts(docs, every)
        assert {r.word: r.n for r in found.collect()} == counts
        assert sorted(map(tuple, group_spellings(found).collect())) == plain_groups(counts)


def test_long_chains_and_no_words(spark):
    # Each word is one letter longer and twice as frequent as the one before.
    counts = {"abcde" + "fghijklmnopqrstuvwxyz"[:k]: 3 * 2**k for k in range(20)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, group_spellings(words).collect())) == plain_groups(counts)
    assert group_spellings(words.limit(0)).collect() == []


def test_documents_query(spark, tmp_folder):
    docs = made_up_docs()[:20]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    got = document_spellings(spark, tmp_folder)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == plain_groups(plain_counts(docs, 97))

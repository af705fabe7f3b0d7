"""Classes of near duplicates against all pairs."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from viewlens.llm.near_duplicates import Parts, near_duplicate_classes, shingle_sets


def plain(docs, words=3, percent=90):
    sets = []
    for _, text in docs:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            least[top(i)] = min(least.get(top(i), doc), doc)
    return sorted(((doc, len(s), least.get(top(i), doc)) for i, ((doc, _), s) in enumerate(zip(docs, sets, strict=True))), key=str)


@pytest.mark.parametrize(("shard_bytes", "group"), [(3000, 4), (1_000_000, 512)])
def test_equals_all_pairs(spark, shard_bytes, group):
    rng = random.Random(11)
    docs = []
    for base in range(12):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.choice([9, 12, 30, 80, 150]))]
        for _ in range(20):
            own = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
            docs.append((rng.randrange(10**6), rng.choice([" ", "\n"]).join(own)))
            # A chain: each is an edit of the one before.
            words = own if base % 3 == 0 else words
    docs += [(7, None), (8, ""), (9, " "), (10, "one two"), (11, "ONE  two"), (12, "one"), (None, "one two"), (None, None), docs[0], (None, "alone here too"), (13, "a b c " * 3000), (14, "b c a " * 3000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = near_duplicate_classes(df, shard_bytes=shard_bytes, group=group).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs)


@pytest.mark.parametrize(("words", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_linked_sets_share_as_many_parts_as_told(words, threshold):
    rng, parts = random.Random(2), Parts(threshold)
    for size in [*range(1, 60), 200, 900]:
        for _ in range(20):
            text = [f"w{k}" for k in range(size + words - 1)]
            other = text + [f"y{k}" for k in range(rng.randrange(int(size / threshold) - size + 1))]
            other = other[rng.randrange(2) :]
            a, b = shingle_sets(pa.array([" ".join(text), " ".join(other)]), words)
            both = len(set(a.tolist()) & set(b.tolist()))
            if both >= threshold * (len(a) + len(b) - both):
                enough = [all(len(set(x.tolist()) & set(y.tolist())) >= least >= 1 for least in (m, n)) for x, m in parts.of(a) for y, n in parts.of(b)]
                assert any(enough)


def test_looser_limit_equals_all_pairs(spark):
    rng, docs = random.Random(5), []
    for _ in range(10):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 40, 100, 150]))]
        for _ in range(12):
            own = list(words)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
            docs.append((len(docs), " ".join(own)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = near_duplicate_classes(df, words=5, threshold=Fraction(4, 5), shard_bytes=3000, group=4).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(docs, 5, 80)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string, n int")).count() == 0

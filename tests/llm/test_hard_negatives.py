"""Hard negatives against all inner products, for every anchor."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.llm import hard_negatives as hn

INF, NAN = float("inf"), float("nan")


def plain(rows, is_anchor, positives=5, negatives=10):
    rows = [(i, v, l) for i, v, l in rows if i is not None and l is not None and v is not None and None not in v]
    width = max((len(v) for _, v, _ in rows), default=0)
    vectors = np.array([list(v) + [0] * (width - len(v)) for _, v, _ in rows], dtype=np.int64).reshape(len(rows), width)
    out = []
    for k in sorted({(i, tuple(v), l): k for k, (i, v, l) in enumerate(rows) if is_anchor(i)}.values()):
        scores = (vectors @ vectors[k]).tolist()
        order = sorted((j for j in range(len(rows)) if rows[j][0] != rows[k][0]), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == rows[k][2]][:positives]:
            found = [j for j in order if rows[j][2] != rows[k][2] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:negatives]
            out += [(rows[k][0], rows[p][0], r + 1, rows[j][0], scores[p], scores[j]) for r, j in enumerate(found)]
    return sorted(out)


def clustered(n, width, labels, spread, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels * 2, width))
    own = rng.integers(0, labels * 2, n)
    vectors = (centres[own] + spread * rng.normal(size=(n, width))) * rng.choice([1, 10, 40], n)[:, None]
    return [(k, v.astype(int).tolist(), int(c // 2)) for k, (v, c) in enumerate(zip(vectors, own, strict=True))]


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "LEAST", 100)
    monkeypatch.setattr(hn, "BLOCK", 300)
    rows = clustered(1500, 12, 4, spread, 3)
    df = spark.createDataFrame(rows, "id long, vector array<long>, label int")
    got = hn.hard_negatives(df, F.col("id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 3 == 0)


def test_pruning_leaves_few_candidates():
    rows = clustered(4000, 12, 10, 0.1, 5)
    vectors = np.array([v for _, v, _ in rows], float)
    bucket = hn.Bucket(vectors, np.arange(4000), np.zeros(4000))
    unit = bucket.units[0]
    found = bucket.candidates(unit, np.argsort(-np.abs(unit))[: hn.FOCUS], 0.95)
    assert set(np.flatnonzero(bucket.units @ unit >= 0.95)) <= set(found.tolist())
    assert len(found) < 1000


def test_ties_repeats_and_rows_that_take_no_part(spark):
    rng = random.Random(2)
    rows = [(k, [rng.randrange(-1, 3) for _ in range(3)], rng.randrange(2)) for k in range(300)]
    rows += [(5000 + k, [2, 2, 2], 1) for k in range(50)]
    rows += [rows[0], rows[0], rows[7], (None, [1, 1, 1], 1), (900, None, 1), (901, [1, None, 1], 1), (902, [1, 1, 1], None)]
    rows += [(1000, [], 1), (1001, [0, 0, 0], 0), (1010, [5], 0), (1100, [3, 3, 3, 3], 1), (1200, [2**20, 2**20, 1], 7)]
    df = spark.createDataFrame(rows, "id long, vector array<long>, label int").withColumn("row_block", F.lit("x"))
    got = hn.hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert hn.hard_negatives(df.limit(0), F.col("id") % 10 == 0).collect() == []


def test_embeddings_query(spark, tmp_folder):
    rng = np.random.default_rng(8)
    rows = [(k, rng.normal(size=6).tolist(), int(rng.integers(0, 10))) for k in range(900)]
    rows += [(1000, None, 1), (1001, [0.5, None], 1), (1002, [0.5, NAN], 1), (1003, [INF, 1.0], 1), (1100, [0.1] * 6, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_folder}/embeddings.parquet")
    finite = [(i, v, l) for i, v, l in rows if v and None not in v and np.isfinite(v).all() and l is not None]
    whole = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).tolist(), (l + 1) % 10 if i % 7 == 0 else l) for i, v, l in finite]
    got = hn.embedding_negatives(spark, tmp_folder)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(whole, lambda i: i % 100 == 0)

"""Quality of documents by co-training on two views.

One classifier sees only the text (shares of kinds of characters, word lengths),
the other only the page's metadata (language, source, length). Each learns from
the labelled rows, and then, for some rounds, labels the rows that it is surest
of for the other. Their scores are calibrated on labelled rows that neither
learned from, and combined into one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.folds import held_out, logistic, sample
from viewlens.llm.words import Words, by_size

#: Rows that are learned from: of each label, and without one.
SAMPLE = {1: 3000, 0: 3000, -1: 4000}
ROUNDS = 4
#: Share of the unlabelled rows that each view labels in a round, for either label.
SURE = 0.05
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|", b"#$%&*", b"\n", b" ", b"<>{}[]=/_", b"@:;-+()'\""]
SLOTS = 32


def text_view(texts: pa.Array) -> np.ndarray:
    """Features of each text; an empty one has those of no characters."""
    kind = np.full(256, len(KINDS))
    for i, own in enumerate(KINDS):
        kind[[*own]] = i
    found = [np.zeros((0, len(KINDS) + 4))]
    for part in by_size(texts):
        words = Words(part)
        of, rows = kind[words.data], np.zeros((len(part), len(KINDS) + 4))
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            rows[i, : len(KINDS)] = np.sqrt(np.bincount(of[a:b], minlength=len(KINDS) + 1)[:-1] / max(b - a, 1))
        count = np.diff(words.offsets)
        rows[:, -4], rows[:, -3] = 1, np.log1p(count) / 5
        rows[:, -2] = np.diff(words.bounds) / np.maximum(count, 1) / 10
        rows[:, -1] = count < 5
        found.append(rows)
    return np.vstack(found)


def page_view(languages: pa.Array, sources: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Features of each row's metadata; null is a value of its own."""
    rows = np.zeros((len(sizes), 2 * SLOTS + 3))
    for shift, column in ((0, languages), (SLOTS, sources)):
        slot = [zlib.crc32(repr(v).encode()) % SLOTS + shift for v in column.to_pylist()]
        rows[np.arange(len(slot)), slot] = 1
    size = np.log1p(np.array([max(v or 0, 0) for v in sizes.to_pylist()], float)) / 5
    rows[:, -3], rows[:, -2], rows[:, -1] = 1, size, size**2
    return rows


def _odds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(rows @ weights, -30, 30)


@dataclass
class Model:
    text: np.ndarray
    page: np.ndarray
    #: Weights of 1 and of both views' log odds.
    joint: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = np.column_stack([np.ones(len(text)), _odds(text, self.text), _odds(page, self.page)])
        return 1 / (1 + np.exp(-_odds(both, self.joint)))


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray) -> Model:
    """``label`` is 1, 0, or -1 for rows without one. Without both labels everything scores 0.5."""
    if not {0, 1} <= set(label.tolist()):
        return Model(np.zeros(text.shape[1]), np.zeros(page.shape[1]), np.zeros(3))
    views, own = (text, page), [label.copy(), label.copy()]
    known = np.flatnonzero(label >= 0)
    kept = known[::4]
    for labels in own:
        labels[kept] = -2
    fitted = lambda v: logistic(views[v][own[v] >= 0], own[v][own[v] >= 0] == 1)
    for _ in range(ROUNDS):
        for view in (0, 1):
            other = own[1 - view]
            free = np.flatnonzero(other == -1)
            most = int(len(free) * SURE)
            odds = _odds(views[view][free], fitted(view))
            order = np.argsort(odds, kind="stable")
            low, high = order[:most], order[len(order) - most :]
            other[free[low[odds[low] < -2]]] = 0
            other[free[high[odds[high] > 2]]] = 1
    weights = [fitted(0), fitted(1)]
    both = np.column_stack([np.ones(len(kept)), *(_odds(v[kept], w) for v, w in zip(views, weights, strict=True))])
    return Model(*weights, logistic(both, label[kept] == 1))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from bounded samples of labelled and unlabelled documents that are not held out."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max((F.col("quality") > 0).cast("int")).alias("_label"))
    drawn = docs.select("doc_id").where(~held_out("doc_id")).distinct().join(known, "doc_id", "left").fillna(-1, ["_label"])
    # The sample is bounded, so it can be sent to every executor.
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(sample(drawn, "doc_id", "_label", SAMPLE)), "doc_id")

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(text_view(texts).tolist(), pa.list_(pa.float64()))

    table = rows.select("doc_id", "_label", "lang", "source", "n_chars", F.arrow_udf(features, "array<double>")("text").alias("text")).toArrow().sort_by("doc_id")
    text = np.array(table["text"].to_pylist(), float).reshape(-1, len(KINDS) + 4)
    return co_train(text, page_view(table["lang"], table["source"], table["n_chars"]), table["_label"].to_numpy())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, higher for likelier label 1; held-out documents were not learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = spark.sparkContext.broadcast(fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))

    def score(texts: pa.Array, languages: pa.Array, sources: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text_view(texts), page_view(languages, sources, sizes)))

    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), F.arrow_udf(score, "double")("text", "lang", "source", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

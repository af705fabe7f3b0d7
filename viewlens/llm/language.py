"""Language of each text by the nearest centroid.

A text is a vector of its letter pairs and triples: term frequency times
inverse document frequency, scaled to length 1. Each language has several
centroids, clustered from a sample of its texts, so that prose, lists and
markup in one language need not share a mean. The language of the centroid with
the highest cosine is predicted; a text that is farther from it than nearly
all of that language's sample is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.folds import held_out, sample
from viewlens.llm.words import Words, by_size

#: Texts of each language that the centroids are made from.
PER_LANGUAGE = 400
CENTROIDS = 4
SIZE = 4096
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
_PART = np.full(256, 0x20, np.uint64)
_PART[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte pairs and triples of each text, signs and digits read as spaces."""
    words = Words(texts, lower=True)
    part = np.r_[_PART[words.data], np.full(2, 0x20, np.uint64)]
    pair = part[:-2] * np.uint64(257) + part[1:-1]
    slot = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int64)
    two, three = slot(pair), slot(pair * np.uint64(257) + part[2:]) + SIZE // 2
    out = np.zeros((len(texts), SIZE), np.float32)
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        out[i] = np.bincount(two[a:b], minlength=SIZE) + np.bincount(three[a:b], minlength=SIZE)
    return out


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids of up to k clusters by cosine, from far-apart starts, until no row moves."""
    centres = _scaled(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    own = None
    while own is None or (own != (now := (rows @ centres.T).argmax(axis=1))).any():
        own = (rows @ centres.T).argmax(axis=1)
        centres = _scaled(np.array([rows[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


@dataclass
class Centroids:
    weight: np.ndarray
    centres: np.ndarray
    language: list[str]
    least: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _scaled(np.sqrt(ngram_counts(texts)) * self.weight)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        near, cosine = [np.zeros(0, int)], [np.zeros(0)]
        for own in by_size(texts):
            for k in range(0, len(own), 512):
                found = self.vectors(own[k : k + 512]) @ self.centres.T
                near.append(found.argmax(axis=1))
                cosine.append(found.max(axis=1))
        near, cosine = np.concatenate(near), np.clip(np.concatenate(cosine), 0, 1).astype(float)
        letters = np.array([bool(LETTER.search(t.as_py() or "")) for t in texts], bool)
        names = [self.language[c] if ok else UNKNOWN for c, ok in zip(near, letters, strict=True)] if self.language else [UNKNOWN] * len(texts)
        far = cosine < self.least[near] if self.language else np.ones(len(texts), bool)
        score = np.where(letters, cosine, 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(far | ~letters)], names=["language", "score", "rejected"])


def fit(rows: DataFrame, text_col: str, language_col: str, id_col: str, per_language: int = PER_LANGUAGE) -> Centroids:
    """Centroids from ``per_language`` texts of each language; rows without a language or a letter don't count."""
    known = rows.where(F.col(language_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))

    def counts(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(own).astype(np.float32) for own in by_size(texts)]
        return pa.array([row.tobytes() for part in found for row in part], pa.binary())

    drawn = sample(known, id_col, language_col, per_language)
    table = drawn.select(F.col(language_col).alias("language"), F.arrow_udf(counts, "binary")(F.col(text_col)).alias("counts")).toArrow().sort_by([("language", "ascending"), ("counts", "ascending")])
    if not table.num_rows:
        return Centroids(np.ones(SIZE, np.float32), np.zeros((1, SIZE), np.float32), [], np.zeros(1))
    found = np.vstack([np.frombuffer(c, np.float32) for c in table["counts"].to_pylist()])
    weight = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, languages = _scaled(np.sqrt(found) * weight), np.array(table["language"].to_pylist())
    centres, names, least = [], [], []
    for language in sorted(set(languages)):
        own = vectors[languages == language]
        for centre in (made := _cluster(own, CENTROIDS)):
            centres.append(centre)
            names.append(str(language))
            least.append(np.quantile((own @ made.T).max(axis=1), 0.01))
    return Centroids(weight, np.array(centres, np.float32), names, np.array(least))


def identify(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``identified`` (language, score, rejected) added, or replaced if there is one.

    A null text or one without a letter has the language ``und``, score 0 and is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    udf = F.arrow_udf(predict, "language string, score double, rejected boolean")
    return docs.withColumn("identified", udf(F.col(text_col)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; the centroids are made without the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), "text", "lang", "doc_id")
    found = identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("identified.language").alias("lang_pred"), "identified.score", "identified.rejected")

"""Hard negatives of anchors among vectors, by coordinate pruning.

Vectors of like length form blocks. Within a block, cut into buckets in order of
length, every coordinate has a sorted list of its values. An inner product that an
anchor still needs bounds the cosine with the vectors of a bucket, and with it the values that
the anchor's largest coordinates may meet there: only vectors that are in the range of each
are multiplied in full. Buckets go from long vectors to short ones, and what an anchor
has found raises what it needs.

The anchors are a stated set of queries and meet all rows, block by block. Of each pair of
blocks only the best rows of every anchor go on.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import checkpoint_dir

#: Vectors and anchors that a task holds at most, and rows for which another task is worth it.
BLOCK, LEAST = 65_536, 4_096
BUCKET = 2_048
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Share of a bucket from which it is multiplied as a whole.
MOST = 0.25


class Bucket:
    """Vectors of like length with a sorted list of each coordinate."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        length = np.linalg.norm(vectors, axis=1)
        self.longest = length.max(initial=0.0)
        self.units = vectors / np.where(length > 0, length, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows whose cosine with ``unit`` may reach the given one; None for nearly all."""
        # The cosine is at most u*v + sqrt(1 - u^2) * sqrt(1 - v^2) for coordinates u and v.
        own = unit[focus]
        width = np.sqrt(np.maximum((1 - cosine * cosine) * (1 - own * own), 0)) + 1e-9
        low = np.where(-own >= cosine, -1.0, own * cosine - width)
        high = np.where(own >= cosine, 1.0, own * cosine + width)
        start = [int(np.searchsorted(self.sorted[:, f], a, "left")) for f, a in zip(focus, low, strict=True)]
        stop = [int(np.searchsorted(self.sorted[:, f], b, "right")) for f, b in zip(focus, high, strict=True)]
        best = int(np.argmin(np.subtract(stop, start)))
        if stop[best] - start[best] > MOST * len(self.ids):
            return None
        rows = self.order[start[best] : stop[best], focus[best]]
        inside = self.units[rows][:, focus]
        return rows[((inside >= low - 1e-9) & (inside <= high + 1e-9)).all(axis=1)]


class Found:
    """The best ``k`` rows so far for every wish, ordered by score and id. A wish belongs to an anchor and has limits."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.anchor, self.low, self.high, self.k = anchor, low, high, k
        self.wish, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.need, self.last = low.copy(), np.full(len(low), np.iinfo(np.int64).max)

    def add(self, wish: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        keep = (score <= self.high[wish]) & ((score > self.need[wish]) | (score == self.need[wish]) & (ids < self.last[wish]))
        if not keep.any():
            return
        wish, score, ids = np.r_[self.wish, wish[keep]], np.r_[self.score, score[keep]], np.r_[self.id, ids[keep]]
        order = np.lexsort((ids, -score, wish))
        wish, score, ids = wish[order], score[order], ids[order]
        place = np.arange(len(wish)) - np.searchsorted(wish, wish)
        full, keep = place == self.k - 1, place < self.k
        self.need[wish[full]], self.last[wish[full]] = score[full], ids[full]
        self.wish, self.score, self.id = wish[keep], score[keep], ids[keep]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    lists = lists.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def _search(rows: pa.Table, wishes: pa.Table, k: int, same_label: bool) -> Found:
    """The best rows of a block for each wish."""
    width = max((int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (rows, wishes)), default=0)
    vectors, queries = _matrix(rows["vector"], width), _matrix(wishes["vector"], width)
    ids, labels, own_id, own_label = (t[c].to_numpy() for t in (rows, wishes) for c in ("id", "label"))
    lists = wishes["limits"].combine_chunks()
    anchor = np.repeat(np.arange(len(queries)), np.diff(lists.offsets.to_numpy()))
    limits = lists.flatten()
    found = Found(anchor, limits.field("low").to_numpy(), limits.field("high").to_numpy(), k)
    wish_at = np.searchsorted(anchor, np.arange(len(queries) + 1))

    length = np.linalg.norm(vectors.astype(float), axis=1)
    query_length = np.linalg.norm(queries.astype(float), axis=1)
    # Sums of products below 2^53 are exact as floats, and faster.
    exact = np.float64 if length.max(initial=0) * query_length.max(initial=0) < 2**52 else np.int64
    vectors, queries = vectors.astype(exact), queries.astype(exact)
    units = queries / np.where(query_length > 0, query_length, 1)[:, None]
    focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
    order = np.argsort(-length, kind="stable")

    def add(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        keep = ((labels[row] == own_label[query]) == same_label) & (ids[row] != own_id[query])
        query, row, score = query[keep], row[keep], score[keep].astype(np.int64)
        size = wish_at[query + 1] - wish_at[query]
        at = np.repeat(np.arange(len(query)), size)
        wish = np.repeat(wish_at[query], size) + np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
        found.add(wish, score[at], ids[row[at]])

    for first in range(0, len(order), BUCKET):
        part = order[first : first + BUCKET]
        bucket = Bucket(vectors[part], ids[part], labels[part])
        need = np.minimum.reduceat(found.need, wish_at[:-1]).astype(float) if len(anchor) else np.zeros(0)
        reach = query_length * bucket.longest
        whole = []
        for q in np.flatnonzero(need <= reach * (1 + 1e-9)).tolist():
            rows_ = bucket.candidates(units[q], focus[q], min(need[q] / reach[q], 1.0) - 1e-9) if need[q] > 0 and reach[q] > 0 else None
            if rows_ is None:
                whole.append(q)
            elif len(rows_):
                add(np.full(len(rows_), q), part[rows_], bucket.vectors[rows_] @ queries[q])
        for start in range(0, len(whole), 256):
            some = np.array(whole[start : start + 256])
            scores = queries[some] @ bucket.vectors.T
            query, row = np.nonzero(scores >= need[some][:, None])
            add(some[query], part[row], scores[query, row])
    return found


def _floor(score: Column, share: Fraction) -> Column:
    """The largest integer that is at most the share of an integer score."""
    parts = score * share.numerator
    return (parts - F.pmod(parts, F.lit(share.denominator))) / share.denominator


FOUND = "anchor long, place int, id long, score long"


def _best(rows: DataFrame, wishes: DataFrame, k: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """(anchor, place, id, score): the best rows for each anchor and each of its limits."""
    n, m = blocks
    schema = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def search(rows: pa.Table, wishes: pa.Table) -> pa.Table:
        if not len(rows) or not len(wishes):
            return schema.empty_table()
        found = _search(rows, wishes, k, same_label)
        anchor = found.anchor[found.wish]
        place = found.wish - np.searchsorted(found.anchor, found.anchor)[found.wish]
        columns = [wishes["anchor"].to_numpy()[anchor], place.astype(np.int32), found.id, found.score]
        return pa.table([pa.array(c) for c in columns], schema)

    # Each block of anchors meets each block of rows in a task of its own.
    block = lambda column, other, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(other)
    left = rows.select("*", block("row_block", "anchor_block", m)).repartition(n * m, "row_block", "anchor_block")
    right = wishes.withColumn("anchor_block", F.pmod(F.xxhash64("anchor"), F.lit(m)).cast("int")).select("*", block("anchor_block", "row_block", n))
    # Columns of its own, since the anchors are some of the rows.
    right = right.select(*[F.col(c).alias(c) for c in right.columns]).repartition(n * m, "row_block", "anchor_block")
    keys = ["row_block", "anchor_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    ranked = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
    positives: int = 5, negatives: int = 10, low: Fraction = Fraction(3, 10), high: Fraction = Fraction(9, 10),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for integer vectors.

    A score is an inner product. The positives of an anchor are its ``positives`` best rows
    with its label. For each, the ``negatives`` best rows with another label follow whose
    score is from ``low`` to ``high`` times the positive's. Smaller ids come first among equal scores.

    Rows with a null id, label, vector or component take no part. A shorter vector counts
    as if it ended in zeros. A row that is there several times counts each time, but is an anchor
    once; rows with an anchor's id are never its partners.
    """
    checkpoint_dir(rows.sparkSession)
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.col(label_col).alias("label"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    # Labels of any type compare as numbers.
    rows = rows.withColumn("label", F.xxhash64("label"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.withColumn("band", F.when(squares > 0, F.floor(F.log2(squares))).otherwise(-1).cast("int"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # Vectors whose lengths differ by less than half share blocks; a band with many rows has several.
    bands = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("band")).collect()
    total, tasks = sum(b.n for b in bands), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(BLOCK, max(LEAST, total // tasks))
    first, block = 0, F.lit(0)
    for band in bands:
        blocks = -(-band.n // size)
        block = F.when(F.col("band") == band.band, (F.col("row") % blocks).cast("int") + first).otherwise(block)
        first += blocks
    anchors = rows.where("is_anchor").select("id", "vector", "label").distinct()
    anchors = anchors.withColumn("anchor", F.xxhash64("id", "vector", "label")).checkpoint()
    blocks = max(first, 1), anchors.count() // BLOCK + 1
    rows = rows.select("id", "vector", "label", block.alias("row_block"))

    limits = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(limits(F.lit(-(2**62)), F.lit(2**62)))
    best = _best(rows, anchors.withColumn("limits", everything), positives, True, blocks)
    partners = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")).checkpoint()
    wishes = anchors.join(partners, "anchor").withColumn("limits", F.transform("positives", lambda p: limits(-_floor(-p["score"], low), _floor(p["score"], high))))
    found = _best(rows, wishes.select("id", "vector", "label", "anchor", "limits"), negatives, False, blocks)
    positive = F.get("positives", F.col("place"))
    return found.join(wishes.select("anchor", F.col("id").alias("anchor_id"), "positives"), "anchor").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )


def quantised(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a vector with one that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels is moved on by one, as label noise."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", quantised(F.col("embedding")).alias("vector"), label.alias("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, id_col="vec_id")

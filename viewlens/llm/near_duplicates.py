"""Classes of documents whose shingle sets have a Jaccard similarity of 0.9 or more.

A set is compared by parts. Two sets of similar size that link differ in few
shingles; dealt over one part more than that, some part is equal in both. Equal
parts are therefore the only places to look, and they are rare by chance.

Method: a token-group matrix. Sets with equal parts are gathered in groups; the
matrix holds, for each part, the groups that have it. A set is sent only to
groups with a part in common. There the union of the group's shingles bounds the
overlap with any member: if it is too small, the group stays closed; otherwise
the members are compared one by one, exactly.

1. Each shard of documents asks which of its parts other shards have too, and
   passes on the sets with as many of these as linked sets have in common at
   least. Exact copies count once per shard.
2. Sets with a common part meet in the group of the set they share one with whose
   parts are the most common: the likely original of edited copies. A large
   group is split; the original goes to every split and joins what is linked
   with it across them.
3. Parts that still lie in several classes and several groups send the sets
   outside the largest class to the other groups.
4. Links become classes by Spark rounds that hang every set on its smallest neighbour.

No pair is left out, whatever the size of a group. Shingles are compared by
64-bit hash.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.exchange import SENT_SQL, SHARD_BYTES, Grouped, answered, compare_buckets, send, shard_of, shards_for
from viewlens.llm.words import RangeHash, U, Words, by_size, mix
from viewlens.session import checkpoint_dir, scratch_path

#: Sets that are compared in one group.
GROUP = 512
#: Text that is cut into shingles at once; that takes many times as much memory.
SLICE = 400_000


class Parts:
    """How sets of each size are cut into parts for a threshold."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        #: First size of each class; a linked partner is in the same class or the next.
        self.first = [1, 2]

    def _class(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(max(self.first[-1] + 1, int((self.first[-1] - 1) / self.threshold) + 1))
        return int(np.searchsorted(self.first, size, "right")) - 1

    @cache
    def _number(self, which: int) -> tuple[int, int]:
        """Number of parts, and how many of these are spare.

        There is one more than the shingles in which a set of this class and a partner not smaller
        can differ, besides the spare ones: no more parts than these stay empty by chance in nearly all sets.
        """
        most = self.first[which + 1] - 1
        number = int((most + int(most / self.threshold)) * (1 - self.threshold) / (1 + self.threshold)) + 1
        for spare in range(1, number + 1):
            empty = (number + spare) * exp(-self.first[which] / (number + spare))
            if spare >= empty + 2 * sqrt(empty):
                return number + spare, spare
        return number + 1, 1

    def of(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """For the set's own size and the next smaller one: hashes of the parts, and how many of them a linked set has too.

        Empty parts say nothing and are left out, unless there are more of them than spare ones.
        """
        if not len(shingles):
            return []
        own, found, mixed = self._class(len(shingles)), [], mix(shingles ^ U(0x5851F42D4C957F2D))
        for which in (own, own - 1) if own else (own,):
            number, spare = self._number(which)
            part = (((mixed >> U(32)) * U(number)) >> U(32)).astype(np.int64)
            total, count = np.zeros(number, np.uint64), np.bincount(part, minlength=number)
            np.add.at(total, part, mix(mixed))
            hashes = mix(total + mix(np.arange(number, dtype=np.uint64) + U(which << 32)))
            # 48 bits find the places to look; sets are compared in full there.
            hashes &= ~U(0xFFFF)
            empty = int((count == 0).sum())
            # Of all parts, one and the spare ones are equal at least, some of them perhaps because both are empty.
            found.append((hashes, 1 + spare) if empty > spare else (hashes[count > 0], 1 + spare - empty))
        return found


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer words has its whole sequence as one."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    return [own for chunk in chunks for part in by_size(chunk, SLICE) for own in _shingle_sets(part, words)]


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    read = Words(texts, lower=True)
    ranges, offsets = RangeHash(read.hashes()), read.offsets
    at = np.arange(len(read.start))
    every = ranges.of(at, np.minimum(at + words, len(at)))
    found = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= words:
            found.append(np.unique(every[a : b - words + 1]))
        else:
            found.append(ranges.of(np.array([a]), np.array([b])) ^ U(b - a) if b > a else np.zeros(0, np.uint64))
    return found


def _key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _set(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _linked(a: int, b: int, both: int, threshold: Fraction) -> bool:
    return both * threshold.denominator >= threshold.numerator * (a + b - both)


class Group:
    """A group's members with the union of their shingles."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.size, self.threshold = np.array([len(s) for s in sets]), threshold
        every = Grouped(np.concatenate(sets))
        # Which members hold each shingle of the union.
        order = np.argsort(every.group, kind="stable")
        self.union, self.member = every.values, np.repeat(np.arange(len(sets)), self.size)[order]
        self.start = np.r_[0, np.cumsum(np.bincount(every.group))]

    def links(self, own: np.ndarray) -> np.ndarray:
        """Members that link with a set; none are looked at if the union holds too little of it."""
        at = np.minimum(np.searchsorted(self.union, own), len(self.union) - 1)
        at = at[self.union[at] == own]
        if len(at) * self.threshold.denominator < self.threshold.numerator * len(own):
            return at[:0]
        count = self.start[at + 1] - self.start[at]
        places = np.repeat(self.start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(self.member[places], minlength=len(self.size))
        return np.flatnonzero(both * self.threshold.denominator >= self.threshold.numerator * (len(own) + self.size - both))


_LINKS = "a long, b long"


def _links(a: list[int], b: list[int]) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _chains(keys: list[int], found: list[np.ndarray]) -> pa.Table:
    """Links that keep together what ``found`` (the linked members of each member) does."""
    root = list(range(len(keys)))

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    a, b = [], []
    for i, others in enumerate(found):
        for j in others.tolist():
            if (x := top(i)) != (y := top(j)):
                root[max(x, y)] = min(x, y)
                a.append(keys[i])
                b.append(keys[j])
    return _links(a, b)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the smallest node that it is joined with.

    Every round hangs the larger neighbours of a node, and then the node and its smaller
    ones, on the smallest; a node's neighbours are never gathered in one place.
    """
    checkpoint_dir(links.sparkSession)
    edge = lambda: (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a != b").select(*edge()).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = small.where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, threshold: Fraction = Fraction(9, 10), shard_bytes: int = SHARD_BYTES, group: int = GROUP
) -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Texts are compared by distinct shingles of ``words`` words with A-Z in lower case.
    component_id is the smallest id that links lead to, itself included. Texts without
    words link with nothing. Rows without an id link too; their own component_id is null
    if they reach no id. An empty table gives an empty table.
    """
    spark, parts = docs.sparkSession, Parts(threshold)
    shards, buckets = shards_for(docs, text_col, shard_bytes)
    rows = docs.select(shard_of(id_col, text_col, shards).alias("shard"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def ask(key, table):
        hashes = [h for s in {_key(s): s for s in shingle_sets(table["text"], words)}.values() for h, _ in parts.of(s)]
        return send(key[0].as_py(), np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes])), None, buckets)

    def pick(table, answers):
        sets = shingle_sets(table["text"], words) if table.num_rows else []
        keys = [_key(s) for s in sets]
        first = {k: i for i, k in reversed(list(enumerate(keys)))}
        own = {i: parts.of(sets[i]) for i in first.values() if len(sets[i])}
        shared_parts, data = [None] * len(sets), [None] * len(sets)
        if own:
            every = Grouped(np.concatenate([h for found in own.values() for h, _ in found]))
            shared, end = (answered(every.values, answers, buckets) | (every.first != every.last))[every.group], 0
            for i, found in own.items():
                kept = []
                for hashes, least in found:
                    keep, end = shared[end : end + len(hashes)], end + len(hashes)
                    # Fewer common parts than this are no sign of a link.
                    if keep.sum() >= least:
                        kept.append(hashes[keep])
                if kept:
                    shared_parts[i], data[i] = np.concatenate(kept).view(np.int64), sets[i].tobytes()
        return pa.table(
            {"id": table["id"], "n": pa.array([len(s) for s in sets], pa.int64()), "key": pa.array([k if len(s) else None for k, s in zip(keys, sets, strict=True)], pa.int64()), "parts": pa.array(shared_parts, pa.list_(pa.int64())), "data": pa.array(data, pa.binary())}
        )

    by_shard = rows.groupBy("shard")
    answers = by_shard.applyInArrow(ask, SENT_SQL).groupBy("bucket").applyInArrow(compare_buckets, SENT_SQL)
    path = scratch_path(spark, "shingles")
    by_shard.cogroup(answers.groupBy("shard")).applyInArrow(pick, "id long, n long, key long, parts array<long>, data binary").write.parquet(path)
    read = spark.read.parquet(path)

    # Parts that several sets have; copies of one set don't count.
    held = read.where("parts is not null").select("key", F.explode("parts").alias("part")).distinct()
    held = held.join(held.groupBy("part").agg(F.count("*").alias("sets")).where("sets > 1"), "part").checkpoint()
    # The set whose parts most others have is the likely original of a group of edited copies.
    weight = held.groupBy("key").agg(F.sum("sets").alias("weight"))
    heads = held.join(weight, "key").groupBy("part").agg(F.max(F.struct("weight", "key")).alias("head"))
    homes = held.join(heads, "part").groupBy("key").agg(F.max("head").getField("key").alias("home"))
    splits = homes.groupBy("home").agg((F.count("*") / group).cast("long").alias("most"))
    placed = homes.join(splits, "home").select("key", "home", F.pmod(F.xxhash64("key"), F.col("most") + 1).alias("split")).checkpoint()
    heads = splits.select(F.col("home").alias("key"), "home", F.explode(F.sequence(F.lit(0).cast("long"), "most")).alias("split"))
    sets = read.where("data is not null").select("key", "data")

    def inside(table):
        own = dict(zip(table["key"].to_pylist(), table["data"].to_pylist(), strict=True))
        if len(own) < 2:
            return _links([], [])
        keys = sorted(own)
        every = [_set(own[k]) for k in keys]
        opened = Group(every, threshold)
        return _chains(keys, [opened.links(s) for s in every])

    near = placed.unionByName(heads).distinct().join(sets, "key").groupBy("home", "split").applyInArrow(inside, _LINKS).checkpoint()
    joined = components(near)

    # Parts in several classes and several groups: links between those may be missing.
    # Sets outside a part's largest class ask the other groups that have the part.
    cell = F.xxhash64("home", "split").alias("cell")
    where = placed.select("key", cell).join(joined.withColumnRenamed("node", "key"), "key", "left").select("key", "cell", F.coalesce("root", "key").alias("class"))
    spread = held.select("part", "key").join(where, "key")
    largest = spread.groupBy("part", "class").agg(F.count("*").alias("n"), F.min("cell").alias("c"), F.max("cell").alias("d")).groupBy("part")
    largest = largest.agg(F.max(F.struct("n", "class")).getField("class").alias("largest"), F.count("*").alias("n"), F.min("c").alias("c"), F.max("d").alias("d"))
    spread = spread.join(largest.where("n > 1 and c != d").select("part", "largest"), "part").checkpoint()
    matrix = spread.select("part", F.col("cell").alias("to_cell")).distinct()
    asks = spread.where("class != largest").join(matrix, "part").where("cell != to_cell").select("key", "to_cell").distinct().checkpoint()
    asked = asks.groupBy("to_cell").agg((F.count("*") / group).cast("long").alias("most"))
    left = asks.join(asked, "to_cell").withColumn("split", F.pmod(F.xxhash64("key"), F.col("most") + 1)).drop("most").join(sets, "key")
    members = where.withColumnRenamed("cell", "to_cell").join(asked, "to_cell")
    right = members.withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), "most"))).drop("most").join(sets, "key")
    # New column identities: both sides come from the same tables.
    right = right.toDF(*right.columns)

    def across(asking, table):
        own = {k: (c, d) for k, c, d in zip(table["key"].to_pylist(), table["class"].to_pylist(), table["data"].to_pylist(), strict=True)}
        if not own or not asking.num_rows:
            return _links([], [])
        keys, a, b = list(own), [], []
        classes = np.array([own[k][0] for k in keys])
        opened = Group([_set(own[k][1]) for k in keys], threshold)
        for key, data in dict(zip(asking["key"].to_pylist(), asking["data"].to_pylist(), strict=True)).items():
            found = opened.links(_set(data))
            # Members of one class are joined already, so one link with each class is enough.
            for j in found[np.unique(classes[found], return_index=True)[1]].tolist():
                a.append(key)
                b.append(keys[j])
        return _links(a, b)

    far = left.groupBy("to_cell", "split").cogroup(right.groupBy("to_cell", "split")).applyInArrow(across, _LINKS).checkpoint()
    if not far.isEmpty():
        joined = components(near.unionByName(far))

    docs_of = read.select("id", "n", "key").join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("class", F.coalesce("root", "key"))
    smallest = docs_of.where("class is not null").groupBy("class").agg(F.min("id").alias("smallest"))
    found = docs_of.join(smallest, "class", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of each document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

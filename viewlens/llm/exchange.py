"""Questions that shards of documents ask about hashes in all other shards.

A shard sends its distinct hashes, in order, as one binary value for each bucket
of the hash space; a bucket compares what it got and answers each shard. A
hash costs a few bytes, and one that most documents hold is sent once per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.words import U, pack, unpack

#: Text in a shard; what a task holds at once follows from it.
SHARD_BYTES = 2_000_000

#: Bits of a table of keys, as a power of two: 8 MB, whatever the number of keys.
TABLE = 26


def key_table(keys: DataFrame) -> np.ndarray:
    """A bit for each possible start of the 64-bit hashes ``key``, set for those there are."""
    start = F.shiftrightunsigned("key", 64 - TABLE)
    bits = keys.select(F.shiftright(start, 6).alias("place"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - TABLE}) & 63 as int))").alias("bit"))
    found = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << TABLE - 6, np.uint64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def may_have(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table; false only for keys that are not."""
    start = keys >> U(64 - TABLE)
    return (table[(start >> U(6)).astype(np.int64)] >> (start & U(63))) & U(1) > 0


def shards_for(docs: DataFrame, text_col: str, shard_bytes: int) -> tuple[int, int]:
    """Numbers of shards and of buckets for all the text."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    return shards, shards // 4 + 1


def shard_of(id_col: str, text_col: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text_col)), F.lit(shards))


class Grouped:
    """Distinct values in order, with the first and last place and the group of each place."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        edge = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(values) else np.zeros(0, int)
        self.values = ordered[edge]
        self.first, self.last = order[edge], order[np.r_[edge[1:], len(values)] - 1] if len(values) else edge
        self.group = np.empty(len(values), np.int64)
        self.group[order] = np.repeat(np.arange(len(edge)), np.diff(np.r_[edge, len(values)]))


def slices(values: np.ndarray, buckets: int):
    """Buckets of sorted 64-bit values, as (bucket, slice)."""
    bucket = ((values >> U(32)) * U(buckets)) >> U(32)
    edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(values) else []
    for a, b in zip(edge, np.r_[edge[1:], len(values)] if len(values) else [], strict=True):
        yield int(bucket[a]), slice(int(a), int(b))


def table_of(columns: dict, schema: pa.Schema) -> pa.Table:
    return pa.table({f.name: pa.array(columns[f.name], f.type) for f in schema}, schema)


SENT = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])
SENT_SQL = "bucket long, shard long, keys binary, ids binary"
SIGN = U(1 << 63)


def send(shard: int, keys: np.ndarray, ids: np.ndarray | None, buckets: int) -> pa.Table:
    rows = [(b, shard, pack(keys[s]), None if ids is None else pack(ids[s])) for b, s in slices(keys, buckets)]
    return table_of(dict(zip(SENT.names, zip(*rows, strict=True) if rows else [[]] * 4, strict=True)), SENT)


def compare_buckets(table: pa.Table) -> pa.Table:
    """For each hash a bit: whether another shard has it too."""
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    grouped = Grouped(np.concatenate(keys))
    shared = np.bincount(grouped.group)[grouped.group] > 1
    bits = [np.packbits(x).tobytes() for x in np.split(shared, np.cumsum([len(k) for k in keys])[:-1])]
    return table_of({"bucket": table["bucket"], "shard": table["shard"], "keys": bits, "ids": [None] * len(bits)}, SENT)


def answered(values: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The bits of ``compare_buckets`` for the sorted hashes that were sent."""
    bits = dict(zip(answers["bucket"].to_pylist(), answers["keys"].to_pylist(), strict=True))
    shared = np.zeros(len(values), bool)
    for b, s in slices(values, buckets):
        shared[s] = np.unpackbits(np.frombuffer(bits[b], np.uint8), count=s.stop - s.start).astype(bool)
    return shared

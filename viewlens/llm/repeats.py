"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A word goes if a
window over it also starts in a document with a smaller id. Windows are
judged on the input, not on what is left of it.

Method: recompression. Rounds name runs of equal symbols and pairs of
neighbours. A symbol's name is a hash of what it stands for, and whether two
neighbours pair up depends on their names alone, so all tasks parse equal
passages into equal interior symbols without talking to each other. For each
symbol the words that decided it are tracked; a window is looked up by the
highest symbol decided by its own words. Then

1. each shard of documents sends its distinct symbols to buckets of the symbol
   space, which answer with a bit each: also known to another shard or not;
2. only windows around shared symbols are sent, as hashes with the smallest
   document id of the shard, and buckets answer which started earlier elsewhere;
3. each shard removes the words covered by such windows.

A symbol or window is sent once per shard however often it occurs there, so a
passage in a third of all documents does not make a hot task. The texts are
shuffled once; all steps read the same shuffle files.

Windows are compared by 64-bit hash. Two different ones among n windows are
mistaken for each other with a probability of about n * n / 2^65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.exchange import SENT, SENT_SQL, SHARD_BYTES, SIGN, Grouped, answered, compare_buckets, send, shard_of, shards_for, table_of
from viewlens.llm.words import RangeHash, U, Words, mix, nullable, pack, unpack

ROUNDS = 2


def _runs(name, low, high):
    """One symbol for each run of equal symbols."""
    first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
    length = np.diff(np.r_[first, len(name)])
    named = np.where(length > 1, mix(name[first] + length.astype(np.uint64) * U(0xD6E8FEB86659FD93)), name[first])
    # Where a run ends is decided by the neighbours too.
    return named, np.r_[-1, low[first[1:] - 1]], np.r_[high[first[1:]], high[-1] + 1]


def _pairs(name, low, high, turn):
    """One symbol for each left symbol followed by a right one; which is which depends on the name."""
    left = (mix(name + U(turn)) & U(1)).astype(bool)
    pair = np.r_[left[:-1] & ~left[1:], False]
    keep = ~np.r_[False, pair[:-1]]
    after = np.r_[name[1:], U(0)]
    named = np.where(pair, mix(name * U(3) + mix(after)), name)
    low = np.where(left, low, np.r_[-1, low[:-1]])
    high = np.where(left, np.r_[high[1:], high[-1] + 1], high)
    return named[keep], low[keep], high[keep]


def symbols_of_windows(words: np.ndarray, hashes: RangeHash, window: int) -> np.ndarray:
    """For each window start, the name of the highest symbol that the window's words decide."""
    at = np.arange(len(words) - window + 1)
    found = hashes.of(at, at + window)
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for turn in range(1, ROUNDS + 1):
        name, low, high = _pairs(*_runs(name, low, high), turn)
        symbol = np.minimum(np.searchsorted(low, at), len(low) - 1)
        inside = (low[symbol] >= at) & (high[symbol] <= at + window)
        symbol = symbol[inside]
        found[inside] = hashes.of(low[symbol], high[symbol]) ^ mix(name[symbol])
    return found


class Shard:
    """Windows of some documents. Documents are taken in the order of their ids;
    one without an id is compared with none."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by("id")
        self.docs, self.words = docs, Words(docs["text"])
        known = docs["id"].is_valid().to_numpy()
        self.ids = docs["id"].fill_null(0).to_numpy()
        count = np.diff(self.words.offsets)
        doc = np.repeat(np.arange(len(count)), count)
        # One separator after each document; a window never holds one.
        place = np.arange(len(doc)) + doc
        self.sequence = mix(np.arange(len(doc) + len(count) + window, dtype=np.uint64) + U(1 << 40))
        self.sequence[place] = self.words.hashes()
        fits = np.arange(len(doc)) + window <= self.words.offsets[doc + 1]
        self.word = np.flatnonzero(fits & known[doc])
        self.doc, self.at = doc[self.word], place[self.word]
        self.hashes, self.window = RangeHash(self.sequence), window

    def symbols(self) -> Grouped:
        return Grouped(symbols_of_windows(self.sequence, self.hashes, self.window)[self.at])

    def windows(self, among=slice(None)) -> np.ndarray:
        at = self.at[among]
        return self.hashes.of(at, at + self.window)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, joined: bool = False, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``repeats`` beside it.

    ``repeats`` is a struct of n_words and n_removed; the other columns stay as
    they are (a column of that name is replaced). With ``joined`` the kept words
    are joined by one space; otherwise the white space after a kept word stays,
    and a text without repeats stays as it is. A null text has no words and
    stays null (empty if ``joined``). Rows without an id keep all their words.
    Rows that share an id are compared with other ids only. An empty table gives
    an empty table.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col, "repeats")]
    shards, buckets = shards_for(docs, text_col, shard_bytes)
    rows = docs.select(
        shard_of(id_col, text_col, shards).alias("shard"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("rest"),
    )

    def send_symbols(key, table):
        return send(key[0].as_py(), Shard(table, window).symbols().values, None, buckets)

    def send_windows(key, table, answers):
        if not table.num_rows:
            return send(0, np.zeros(0, np.uint64), None, buckets)
        shard = Shard(table, window)
        symbols = shard.symbols()
        shared = answered(symbols.values, answers, buckets) | (shard.doc[symbols.first] != shard.doc[symbols.last])
        among = np.flatnonzero(shared[symbols.group])
        windows = Grouped(shard.windows(among))
        ids = shard.ids[shard.doc[among[windows.first]]]
        return send(key[0].as_py(), windows.values, ids.view(np.uint64) ^ SIGN, buckets)

    def compare_windows(table):
        keys = [unpack(k) for k in table["keys"].to_pylist()]
        ids = np.concatenate([unpack(k) for k in table["ids"].to_pylist()])
        grouped = Grouped(np.concatenate(keys))
        least = np.full(len(grouped.values), ~U(0))
        np.minimum.at(least, grouped.group, ids)
        earlier = np.split(least[grouped.group] < ids, np.cumsum([len(k) for k in keys])[:-1])
        found = [pack(k[e]) for k, e in zip(keys, earlier, strict=True)]
        return table_of({"bucket": table["bucket"], "shard": table["shard"], "keys": found, "ids": [None] * len(found)}, SENT)

    def cut(table, answers):
        shard = Shard(table, window) if table.num_rows else None
        if not shard:
            return pa.table({"id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "rest": nullable(table["rest"]), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        hashes = shard.windows()
        windows = Grouped(hashes)
        earlier = np.concatenate([np.zeros(0, np.uint64), *(unpack(k) for k in answers["keys"].to_pylist())])
        gone = np.isin(windows.values, earlier)[windows.group]
        gone |= shard.ids[shard.doc] > shard.ids[shard.doc[windows.first]][windows.group]
        words = shard.words
        depth = np.zeros(len(words.start) + window + 1, np.int64)
        np.add.at(depth, shard.word[gone], 1)
        np.add.at(depth, shard.word[gone] + window, -1)
        removed = np.cumsum(depth)[: len(words.start)] > 0
        total = np.r_[0, np.cumsum(removed)]
        n_removed = total[words.offsets[1:]] - total[words.offsets[:-1]]
        texts = []
        for i, text in enumerate(shard.docs["text"].to_pylist()):
            if joined:
                own = (text or "").encode().split()
                if n_removed[i]:
                    own = [own[k] for k in np.flatnonzero(~removed[words.offsets[i] : words.offsets[i + 1]])]
                text = b" ".join(own).decode()
            elif n_removed[i]:
                a, b = words.offsets[i : i + 2]
                data = words.data[words.bounds[i] : words.bounds[i + 1]]
                edges = np.r_[words.start[a:b] - words.bounds[i], len(data)]
                kept = np.r_[np.ones(edges[0], bool), np.repeat(~removed[a:b], np.diff(edges))]
                text = data[kept].tobytes().decode()
            texts.append(text)
        return pa.table({"id": shard.docs["id"], "text": pa.array(texts, pa.string()), "rest": nullable(shard.docs["rest"]), "n_words": np.diff(words.offsets).astype(np.int64), "n_removed": n_removed.astype(np.int64)})

    by_shard = rows.groupBy("shard")
    shared = by_shard.applyInArrow(send_symbols, SENT_SQL).groupBy("bucket").applyInArrow(compare_buckets, SENT_SQL)
    sent = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(send_windows, SENT_SQL)
    earlier = sent.groupBy("bucket").applyInArrow(compare_windows, SENT_SQL)
    rest = rows.schema["rest"].dataType.simpleString()
    out = by_shard.cogroup(earlier.groupBy("shard")).applyInArrow(cut, f"id long, text string, rest {rest}, n_words long, n_removed long")
    named = {id_col: F.col("id"), text_col: F.col("text")}
    return out.select(
        *(named.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns if c != "repeats"),
        F.struct("n_words", "n_removed").alias("repeats"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = remove_repeats(docs, joined=True)
    return left.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("text", 256).alias("kept_sha256"))

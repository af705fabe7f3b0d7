"""Spelling variants of words, grouped under their most frequent form.

Letters map to a few symbols, so that a word becomes a shorter kind of string with
fewer possible neighbours. All strings one edit away from each reduced word are
generated and joined with the reduced vocabulary; words that are one edit apart
always meet there, and the original strings decide.

A generated string is a 64-bit sum over its symbols, from which each edit follows in
constant time; those that no word reduces to are left out by a bit table of fixed size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.exchange import key_table, may_have
from viewlens.llm.words import U, by_size, mix
from viewlens.session import checkpoint_dir

#: Symbols that letters map to.
SYMBOLS = 8
SHORTEST, RAREST = 5, 3
#: Runs of more bytes than this are counted one by one.
LONG = 64

_bytes = np.arange(256)
_LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: In UTF-8, U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3
_LETTER = (_LOWER >= 97) & (_LOWER <= 122) | (_bytes == ACCENTED)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _thinned(word: str, number: int, every: int) -> str:
    """The word, without one of its letters where ``every`` divides the number."""
    at = number % len(word)
    return word if number % every else word[:at] + word[at + 1 :]


def _counts(texts: pa.Array, ids: list, every: int | None) -> pa.RecordBatch:
    """Words of some texts, with how often they occur."""
    text = "\n".join([t or "" for t in texts.to_pylist()]).encode()
    data = _LOWER[np.frombuffer(text, np.uint8)]
    accent = data == ACCENTED
    letter = _LETTER[data]
    letter[1:] |= accent[:-1]
    edges = np.flatnonzero(np.diff(np.r_[False, letter, False]))
    start, end = edges[::2], edges[1::2]
    accents = np.r_[0, np.cumsum(accent, dtype=np.int32)]
    keep = end - start - (accents[end] - accents[start]) >= SHORTEST
    start, end = start[keep], end[keep]
    order = np.argsort(start - end, kind="stable")
    start, end = start[order], end[order]
    size = end - start
    lower = data.tobytes()

    # The number of a run goes on from that of its row's id.
    number = np.zeros(len(size), np.uint32)
    if every:
        prefix = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
        own = np.searchsorted(np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1), start, "right")
        number = ~prefix[own]
    key = np.full(len(size), 0xCBF29CE484222325, np.uint64)
    long = int(np.searchsorted(-size, -LONG))
    for k in range(int(size[long]) if long < len(size) else 0):
        now = slice(long, int(np.searchsorted(-size, -k)))
        byte = data[start[now] + k]
        key[now] = (key[now] ^ byte) * U(0x100000001B3)
        if every:
            number[now] = _CRC[(number[now] ^ byte) & 255] ^ (number[now] >> 8)
    number = ~number

    found = Counter()
    alone = np.arange(len(size)) < long
    if every:
        alone |= number % every == 0
    for k in np.flatnonzero(alone).tolist():
        word = lower[start[k] : end[k]]
        if every:
            found[_thinned(word.decode(), zlib.crc32(word, int(prefix[own[k]])), every)] += 1
        else:
            found[word.decode()] += 1
    together = np.flatnonzero(~alone)
    _, first, n = np.unique(key[together], return_index=True, return_counts=True)
    first = together[first]
    for a, b, count in zip(start[first].tolist(), end[first].tolist(), n.tolist(), strict=True):
        found[lower[a:b].decode()] += count
    kept = {word: count for word, count in found.items() if len(word) >= SHORTEST}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thin_every: int | None = None) -> DataFrame:
    """(word, n) for runs of letters from A to Z and U+00C0 to U+00FF in whole texts, with A to Z in lower case.

    Words have at least 5 letters and occur at least 3 times in all texts together. With
    ``thin_every``, a run loses one letter before it is counted where that number divides
    the CRC-32 of its row's id, a colon and the run, which plants misspellings.
    Null texts have no words; a null id counts as an empty one.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for texts in by_size(batch.column(1), 8_000_000):
                yield _counts(texts, ids[done : done + len(texts)], thin_every)
                done += len(texts)

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(make, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


_VALUE = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * U(0x9E3779B97F4A7C15))
_STEP = 0x2545F4914F6CDD1D
_BACK = U(pow(_STEP, -1, 1 << 64))


class Reduced:
    """Reduced words of a column, as one row of symbols with the sums up to each."""

    def __init__(self, words: pa.Array):
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.size = np.array([len(w) for w in words.to_pylist()])
        self.symbol = (points * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SYMBOLS)
        self.word = np.repeat(np.arange(len(self.size)), self.size)
        first = np.cumsum(self.size) - self.size
        self.at = np.arange(len(points)) - first[self.word]
        longest = int(self.size.max(initial=0)) + 1
        self.power = np.cumprod(np.r_[U(1), np.full(longest, _STEP, np.uint64)], dtype=np.uint64)
        sums = np.r_[U(0), np.cumsum(_VALUE[self.symbol] * self.power[self.at], dtype=np.uint64)]
        self.total = sums[first + self.size] - sums[first]
        self.before = sums[:-1] - sums[first][self.word]
        self.is_first = self.at == 0
        self.previous = np.r_[np.uint32(0), self.symbol[:-1]]

    def own(self) -> np.ndarray:
        return self._keys(self.total, self.size)

    @staticmethod
    def _keys(sums: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix(sums ^ mix(size.astype(np.uint64)))

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, key) of every string up to one edit away, each once."""
        size, total, here, power = self.size, self.total, self.word, self.power[self.at]
        yield np.arange(len(size)), self.own()
        after = total[here] - self.before
        # Of equal neighbouring symbols, the first stands for all when one goes or comes.
        new = self.is_first | (self.symbol != self.previous)
        gone = self.before + (after - _VALUE[self.symbol] * power) * _BACK
        yield here[new], self._keys(gone, size[here] - 1)[new]
        for symbol in range(SYMBOLS):
            other = self.symbol != symbol
            yield here[other], self._keys(total[here] + (_VALUE[symbol] - _VALUE[self.symbol]) * power, size[here])[other]
            new = self.is_first | (self.previous != symbol)
            yield here[new], self._keys(self.before + _VALUE[symbol] * power + after * U(_STEP), size[here] + 1)[new]
            last = np.cumsum(size) - 1
            new = self.symbol[last] != symbol
            yield np.flatnonzero(new), self._keys(total + _VALUE[symbol] * self.power[size], size + 1)[new]


def _reduced(words: DataFrame) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch.column(0), 1_000_000):
                yield pa.RecordBatch.from_arrays([part, pa.array(Reduced(part).own().view(np.int64))], ["word", "key"])

    return words.select("word").mapInArrow(make, "word string, key long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all distinct words that one inserted, deleted or replaced letter tells apart, from both sides."""
    spark = words.sparkSession
    checkpoint_dir(spark)
    keys = _reduced(words).checkpoint()
    shared = spark.sparkContext.broadcast(key_table(keys))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in by_size(batch.column(0), 200_000):
                for own, key in Reduced(part).neighbours():
                    known = may_have(table, key)
                    yield pa.RecordBatch.from_arrays([part.take(pa.array(own[known])), pa.array(key[known].view(np.int64))], ["word", "key"])

    asked = words.select("word").mapInArrow(make, "word string, key long")
    met = asked.join(keys.withColumnRenamed("word", "near"), "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that forms lead to. Each round doubles the steps taken, and each
    step at least doubles the count of the word, so there are no circles and few rounds."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = roots.checkpoint()
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts ``n``.

    A word's form is its most frequent near word, of equals the first in code-point
    order, if that is at least twice as frequent; its root is where forms end, the
    word itself if it has none. Words without near words have ``n_near`` 0. Other columns are left out.
    """
    checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").where(F.col("word").isNotNull()).checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    formed = F.when(-F.col("best.n") >= 2 * F.col("n"), F.col("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), formed["near"].alias("form"), (-formed["n"]).alias("form_n")
    ).checkpoint()
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, a share of whose occurrences lose a letter first."""
    return group_spellings(word_counts(spark.read.parquet(f"{folder}/documents.parquet"), thin_every=97))

"""Byte-level BPE as a reduction over a tree of text halves.

A string that is a token encodes to it; any other one is cut in two, and the ids
of its halves are joined. A join re-encodes a window around the border, which
grows until its outermost tokens hold against the tokens beside them. Two tokens
hold if their joint bytes encode to just these two, and a sequence in which all
neighbours hold is the encoding of its bytes, so nothing outside the window can
change. Decoding looks up runs of tokens and puts neighbours together.

The vocabulary is a rank file: a token's bytes in base64 and its rank on each line.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How a text is cut into the pieces that are encoded one by one.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No piece goes over such a space from the left.
CUT = re.compile(r" (?=\S)")
#: Chunks of text, short strings and pairs of tokens that a worker keeps, of each; all go when there are more.
KEPT = 600_000
#: Longest string, in bytes, whose ids are kept for other trees and windows.
SHORT = 16
#: Tokens that a leaf of the decoding tree looks up.
LEAF = 4096


class TreeBPE:
    """Encoder and decoder of a vocabulary, given as bytes and rank of each token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.short: dict[bytes, tuple[int, ...]] = {token: (rank,) for token, rank in ranks.items()}
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    @classmethod
    def from_text(cls, text: bytes) -> TreeBPE:
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines())})

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Ids of a window: of all neighbours that make a token, those of the lowest rank merge, from the left."""
        end, before = list(range(1, len(data) + 1)), list(range(-1, len(data)))
        rank_of = self.ranks.get
        waiting = [(rank, k, k + 2) for k in range(len(data) - 1) if (rank := rank_of(data[k : k + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            # An entry is stale once one of its two parts has merged.
            if not start < middle < stop or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, -1, start
            if stop < len(data) and (rank := rank_of(data[start : end[stop]])) is not None:
                heapq.heappush(waiting, (rank, start, end[stop]))
            if start and (rank := rank_of(data[before[start] : stop])) is not None:
                heapq.heappush(waiting, (rank, before[start], stop))
        ids, at = [], 0
        while at < len(data):
            ids.append(self.ranks[data[at : end[at]]])
            at = end[at]
        return tuple(ids)

    def holds(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        known = self.pairs.get((a, b))
        if known is None:
            known = self.pairs[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == (a, b)
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Ids of two strings put together, from the ids of each."""
        if self.holds(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            data = b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j]))
            window = self.short.get(data)
            if window is None:
                window = self.merge(data)
                if len(data) <= SHORT:
                    self.short[data] = window
            apart = i == len(left) or self.holds(left[-i - 1], window[0])
            if apart and (j == len(right) or self.holds(window[-1], right[j])):
                return left[:-i] + window + right[j:]
            i, j = (i, 2 * j) if apart else (2 * i, j)

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        known = self.short.get(data)
        if known is not None:
            return known
        # The left half's length is a power of two, so that halves of a run of equal letters are alike.
        half = 1 << (len(data) - 1).bit_length() - 1
        ids = self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))
        if len(data) <= SHORT:
            self.short[data] = ids
        return ids

    def _chunk(self, text: str) -> bytes:
        # Words of plain letters are one piece.
        pieces = [text] if text.isascii() and text.removeprefix(" ").isalpha() else self.pieces(text)
        return array("i", [i for piece in pieces for i in self.encode_piece(piece.encode())]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        if len(self.first) + len(self.later) > KEPT:
            self.first.clear()
            self.later.clear()
        if len(self.pairs) > KEPT:
            self.pairs.clear()
        if len(self.short) > len(self.ranks) + KEPT:
            self.short = {token: (rank,) for token, rank in self.ranks.items()}
        later = self.later
        first, *rest = text.split(" ")
        new = set(rest).difference(later)
        if any(not chunk or chunk[0].isspace() for chunk in new):
            # A space before white space is no place to cut.
            first, *rest = CUT.split(text)
            new = set(rest).difference(later)
        if first not in self.first:
            self.first[first] = self._chunk(first)
        for chunk in new:
            later[chunk] = self._chunk(" " + chunk)
        return self.first[first] + b"".join(map(later.__getitem__, rest))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens."""
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_loaded: dict[int, TreeBPE] = {}


def _vocabulary(shared) -> TreeBPE:
    """The worker's own vocabulary, built once for each broadcast file."""
    number, text = shared.value
    if number not in _loaded:
        _loaded.clear()
        _loaded[number] = TreeBPE.from_text(text)
    return _loaded[number]


def _parts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in texts)


def encode_and_decode(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with the columns ``token_ids`` (array of int) and ``decoded`` (the bytes that these stand for).

    Columns of these names are replaced. A null text counts as empty and has no
    ids. Special tokens have no meaning here. The rank file, whose size does not
    grow with the data, is read from ``path`` or from the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        text = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((hash(text), text))

    def both(texts: pa.Array) -> pa.Array:
        own = _vocabulary(shared)
        ids = [own.encode(t) for t in _parts(texts)]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        decoded = pa.array([own.decode(np.frombuffer(i, "<i4").tolist()) for i in ids], pa.binary())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), flat), decoded], ["token_ids", "decoded"])

    found = F.arrow_udf(both, "token_ids array<int>, decoded binary")(F.col(text_col))
    return docs.withColumns({"token_ids": found["token_ids"], "decoded": found["decoded"]})


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids as decimal numbers and of the bytes decoded from them."""
    docs = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

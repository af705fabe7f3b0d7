"""Byte-level BPE encoding and decoding of whole texts.

Encoding gives exactly the merges of the tokenizer file in linear time. An
Aho-Corasick automaton finds the longest token from every byte. The encoder
takes the longest one whose pair with the token before it is compatible, that
is, merging the two tokens' bytes would leave the two tokens; if none is, it
steps back. Decoding copies each token's bytes from one table by offset.

Token ids are stored as binary, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces of text whose ids a task keeps; all are dropped when there are more.
KEPT_PIECES = 1_000_000

#: How byte-level tokenizers cut a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A token never reaches over such a space from the left.
CUT = re.compile(r" (?=\S)")
BETWEEN = "Ā"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: printable Latin-1
    letters for themselves, and those from U+0100 on for the other bytes in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """The tables of a tokenizer file, given as its JSON text."""

    def __init__(self, text: str):
        spec, letters = json.loads(text), _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        token = [b""] * size
        for t, i in [*vocab.items(), *((t.encode(), i) for t, i in self.special.items())]:
            token[i] = t
        self.length = [len(t) for t in token]
        self.offsets = np.cumsum([0, *self.length])
        self.table = np.frombuffer(b"".join(token), np.uint8)
        # For each token: when its merge comes, and the two tokens merged.
        self.turn, self.left, self.right, self.merged = [-1] * size, [0] * size, [0] * size, {}
        for turn, merge in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            made = vocab[a + b]
            self.merged[vocab[a], vocab[b]] = turn
            if self.turn[made] < 0:
                self.turn[made], self.left[made], self.right[made] = turn, vocab[a], vocab[b]
        self.shorter = [-1] * size
        self.automaton = ahocorasick.Automaton()
        for t, i in vocab.items():
            self.automaton.add_word(t.decode("latin-1"), (len(t) - 1, i))
            self.shorter[i] = next((vocab[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in vocab), -1)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.after_space: dict[str, bytes] = {}
        self.at_start: dict[str, bytes] = {}

    def _pair(self, a: int, b: int) -> bool:
        """Whether tokens a and b stay apart: no merge over their border comes before those inside them."""
        pair, before = (a, b), len(self.merged)
        while True:
            if self.merged.get((a, b), before) < before:
                self.compatible[pair] = False
                return False
            if self.turn[a] > self.turn[b]:
                before, a = self.turn[a], self.right[a]
            elif self.turn[b] >= 0:
                # Of equal merges, the left one comes first.
                before, b = self.turn[b] + 1, self.left[b]
            else:
                self.compatible[pair] = True
                return True

    def _word(self, longest: list[int], start: int, end: int) -> list[int]:
        """Ids of the bytes from start to end of the text that ``longest`` belongs to."""
        token, length, compatible = longest[start], self.length, self.compatible
        ids: list[int] = []
        dead, at = set(), start
        while at < end:
            last = ids[-1] if ids else -1
            while token >= 0:
                if at + length[token] not in dead and (last < 0 or (known if (known := compatible.get((last, token))) is not None else self._pair(last, token))):
                    break
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += length[token]
                token = longest[at]
            else:
                dead.add(at)
                token = ids.pop()
                at -= length[token]
        return ids

    def _learn(self, pieces: list[str], kept: dict[str, bytes], before: str) -> None:
        """Keep the ids of each piece, read with ``before`` in front of it."""
        words = PATTERN.findall(before + before.join(pieces))
        text = BETWEEN.join(words) + BETWEEN
        if not text.isascii():
            text = BETWEEN.join([w if w.isascii() else w.encode().decode("latin-1") for w in words]) + BETWEEN
        longest = [-1] * len(text)
        for end, (more, token) in self.automaton.iter(text):
            longest[end - more] = token
        at, left, ids = 0, iter(pieces), array("I")
        piece = next(left)
        length, find, word = self.length, text.index, self._word
        for number, own in enumerate(words):
            # Each piece but the first starts at the space before it.
            if number and before and own[0] == " " and not own.isspace():
                kept[piece] = ids.tobytes()
                piece, ids = next(left), array("I")
            end = find(BETWEEN, at)
            if length[longest[at]] == end - at:
                ids.append(longest[at])
            else:
                ids.extend(word(longest, at, end))
            at = end + 1
        kept[piece] = ids.tobytes()

    def _ids(self, text: str) -> bytes:
        first, *rest = CUT.split(text)
        if first not in self.at_start:
            self._learn([first], self.at_start, "")
        out = self.at_start[first]
        if new := set(rest).difference(self.after_space):
            self._learn(list(new), self.after_space, " ")
        return out + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if len(self.after_space) + len(self.at_start) > KEPT_PIECES:
            self.after_space.clear()
            self.at_start.clear()
        if self.special_cut is None or not self.special_cut.search(text):
            return self._ids(text) if text else b""
        parts = self.special_cut.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if k % 2 else self._ids(p) if p else b"" for k, p in enumerate(parts))

    def forget(self) -> None:
        """Drop what was learned from texts; the tables of the file stay."""
        for learned in (self.after_space, self.at_start, self.compatible):
            learned.clear()

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        start, length = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return self.table[at].tobytes().decode("utf-8", "replace")


_loaded: dict[int, ByteBPE] = {}


def _tokenizer(shared) -> ByteBPE:
    """The worker's own tables, built once for each broadcast file."""
    if shared.value[0] not in _loaded:
        _loaded.clear()
        _loaded[shared.value[0]] = ByteBPE(shared.value[1])
    return _loaded[shared.value[0]]


class Tokenizer:
    """Column functions of a tokenizer file. The file is read by the driver and
    sent to the executors; its size does not grow with the data."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        with open(path, encoding="utf-8") as file:
            text = file.read()
        shared = spark.sparkContext.broadcast((hash(text), text))

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(shared)
            try:
                for texts in batches:
                    yield pa.array([tokenizer.encode(t.as_py() or "") for t in texts], pa.binary())
            finally:
                # The worker lives on, and later tasks of any kind need the memory.
                tokenizer.forget()

        def decode(ids: pa.Array) -> pa.Array:
            of = _tokenizer(shared).decode
            return pa.array([of(i.as_py() or b"") for i in ids], pa.string())

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encode(batches):
                yield pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "text"])

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")
        self._both = F.arrow_udf(both, "ids binary, text string")

    def encode(self, text: Column) -> Column:
        """Ids of the whole text; none for an empty or null one. A special token's string gives its id."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of the ids; empty for none or null. Bytes that are no UTF-8 become U+FFFD."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ids and of the text decoded from them, with each text encoded once."""
        return self._both(text)


def encode_documents(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with the column ``token_ids`` added, or replaced if there is one."""
    return docs.withColumn("token_ids", Tokenizer(docs.sparkSession, path).encode(F.col(text_col)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    tokenizer = Tokenizer(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", tokenizer.round_trip(F.col("text")).alias("found"))
    return docs.select(
        "doc_id",
        F.expr("octet_length(found.ids) div 4").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )

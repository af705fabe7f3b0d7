"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each
letter. Dynamic programming carries only the best score and its number of
pieces. Ties are broken as tokenizers do: of equal scores, the one with the
longest last piece stays. Letters without a piece are unknown, score 10 less
than the worst piece, and count as one token if they follow each other.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words whose counts a worker keeps; all are dropped when there are more.
KEPT_WORDS = 1_000_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a sentencepiece file, without its control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in own]


class Counter:
    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10
        self.kept: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Number of pieces of the best split; ``word`` has no space after its start."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, piece in self.automaton.iter(word):
            ending[last + 1].append(piece)
        best, count, open_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top, found, unknown = None, 0, False
            single = False
            for length, score in sorted(ending[end], reverse=True):
                single |= length == 1
                if top is None or best[end - length] + score > top:
                    top, found = best[end - length] + score, count[end - length] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, unknown = best[end - 1] + self.unknown, True
                found = count[end - 1] + (not open_unknown[end - 1])
            best[end], count[end], open_unknown[end] = top, found, unknown
        return count[size]

    def text(self, text: str) -> int:
        if not text:
            return 0
        words = text.removeprefix(" ").replace(SPACE, " ").split(" ")
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        for word in set(words).difference(self.kept):
            self.kept[word] = self.word(SPACE + word)
        return sum(map(self.kept.__getitem__, words))


_loaded: dict[int, Counter] = {}


def token_count(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Tokens of each whole text; 0 for an empty or null one. The vocabulary's size does not grow with the data."""
    pieces = read_pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    shared = spark.sparkContext.broadcast((hash(tuple(pieces)), pieces))

    def count(texts: pa.Array) -> pa.Array:
        key, own = shared.value
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Counter(own)
        return pa.array([_loaded[key].text(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_count(spark, F.col("text")).alias("n_tokens"))

"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target (someone addressed), negation
and reported speech. Each class has a small transducer that weighs insults and
threats by what came before them in the clause; the transducers are composed
into one, which is run over the clauses that hold an insult or threat. A
document's score is the logistic of what its clauses add up to.

Insults are not listed here: words and word stems that are significantly more
frequent in texts labelled toxic are learned from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.exchange import key_table, may_have
from viewlens.llm.folds import held_out, logistic, sample
from viewlens.llm.words import Words, by_size
from viewlens.session import checkpoint_dir

#: Labelled texts that the three weights are learned from.
SAMPLE = {1: 1000, 0: 3000}
#: Stem lengths in bytes; 0 is the whole word.
STEMS = (0, 4, 5, 6, 7, 8)
#: Keys over which stems with one number of texts are spread.
SALTS = 16

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Function words of English, German, French and Spanish.
LISTED = {
    THREAT: "kill hurt destroy punish töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says wrote writes claimed quoted sagte schrieb behauptete dit écrit affirme dijo escribió afirma",
}
THREAT_WEIGHT = 2.0
_MARKS = np.zeros(256, bool)
_MARKS[[*b".,;:!?()[]\"'|*%$#&"]] = True
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?|"]] = True


@dataclass(frozen=True)
class Transducer:
    """``step[state, class]`` is the next state, the factor on the word's weight and what is added to it."""

    states: int
    step: dict[tuple[int, int], tuple[int, float, float]]

    def compose(self, other: Transducer) -> Transducer:
        """Both read the same words; factors multiply and additions add up."""
        step = {}
        for (a, b), word in product(product(range(self.states), range(other.states)), range(6)):
            x, y = self.step.get((a, word), (a, 1.0, 0.0)), other.step.get((b, word), (b, 1.0, 0.0))
            step[a * other.states + b, word] = (x[0] * other.states + y[0], x[1] * y[1], x[2] + y[2])
        return Transducer(self.states * other.states, step)


def grammar() -> Transducer:
    insult = Transducer(1, {(0, INSULT): (0, 1.0, 0.0)})
    threat = Transducer(2, {(0, THREAT): (1, 1.0, 0.0), (1, INSULT): (1, 1.25, 0.0)})
    # Addressed before the insult: it counts more. Addressed after it: something is added.
    target = Transducer(3, {(0, TARGET): (1, 1.0, 0.0), (0, INSULT): (2, 1.0, 0.0), (0, THREAT): (2, 1.0, 0.0), (1, INSULT): (1, 1.5, 0.0), (1, THREAT): (1, 1.5, 0.0), (2, TARGET): (1, 1.0, 1.0)})
    # A negation reaches over the next two words.
    negation = {(s, w): (max(0, s - 1), 0.5 if s and w in (INSULT, THREAT) else 1.0, 0.0) for s in range(3) for w in range(6)}
    negation |= {(s, NEGATION): (2, 1.0, 0.0) for s in range(3)}
    report = Transducer(2, {(0, REPORT): (1, 1.0, 0.0), (1, INSULT): (1, 0.5, 0.0), (1, THREAT): (1, 0.5, 0.0)})
    return insult.compose(threat).compose(target).compose(Transducer(3, negation)).compose(report)


class Read:
    """Words of some texts without the marks around them, and the clauses they are in."""

    def __init__(self, texts):
        self.words = Words(texts, lower=True)
        data, start, end = self.words.data, self.words.start, self.words.end.copy()
        ends = _ENDS[data[end - 1]] if len(end) else np.zeros(0, bool)
        for _ in range(4):
            end -= (end > start + 1) & _MARKS[data[end - 1]]
        begin = start + ((end > start + 1) & _MARKS[data[start]]) if len(end) else start
        self.begin, self.end, self.ranges = begin, end, self.words.ranges()
        first = np.r_[True, ends[:-1]] if len(ends) else ends
        first[self.words.offsets[:-1][np.diff(self.words.offsets) > 0]] = True
        self.clause = np.cumsum(first) - 1

    def stems(self, length: int) -> np.ndarray:
        """Hash of each word or of its first bytes; 0 if it has no more than those."""
        if not length:
            return self.ranges.of(self.begin, self.end)
        long = self.end - self.begin > length
        stop = np.where(long, self.begin + length, self.begin)
        return np.where(long, self.ranges.of(self.begin, stop), np.uint64(0))


def _listed() -> list[tuple[int, np.ndarray]]:
    found = []
    for kind, listed in LISTED.items():
        read = Read(pa.array([listed]))
        found.append((kind, np.sort(read.stems(0))))
    return found


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a sorted table, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), int)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


@dataclass
class Model:
    lexicon: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    step: dict[tuple[int, int], tuple[int, float, float]]

    def features(self, texts) -> np.ndarray:
        """For each text: 1, log of 1 + the sum over clauses, and the highest clause."""
        read = Read(texts)
        weight = np.zeros(len(read.begin))
        kind = np.zeros(len(read.begin), np.int8)
        whole = read.stems(0)
        for which, table in _listed():
            kind[_find(whole, table)[0]] = which
        weight[kind == THREAT] = THREAT_WEIGHT
        for length, (keys, values) in self.lexicon.items():
            found, at = _find(whole if not length else read.stems(length), keys)
            weight[found] = np.maximum(weight[found], values[at[found]])
            kind[found] = INSULT
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        hit = np.unique(read.clause[(kind == INSULT) | (kind == THREAT)])
        start, end = np.searchsorted(read.clause, hit), np.searchsorted(read.clause, hit, "right")
        doc = np.searchsorted(read.words.offsets, start, "right") - 1
        for i, a, b in zip(doc, start, end, strict=True):
            state, total = 0, 0.0
            for word, own in zip(kind[a:b].tolist(), weight[a:b].tolist(), strict=True):
                state, factor, more = self.step[state, word]
                total += own * factor + more
            out[i, 1] += total
            out[i, 2] = max(out[i, 2], total)
        out[:, 1] = np.log1p(out[:, 1])
        return out

    def score(self, texts) -> np.ndarray:
        found = [self.features(part) for part in by_size(texts)]
        return 1 / (1 + np.exp(-np.clip(np.vstack([np.zeros((0, 3)), *found]) @ self.weights, -30, 30)))


_COUNTS = "length int, stem long, half_texts long, half_toxic long, all_texts long, all_toxic long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts that have each word or stem, in one half and in all; stem 0 stands for any text."""
    for batch in batches:
        done = 0
        for part in by_size(batch.column(0), 400_000):
            toxic, half = (batch.column(k)[done : done + len(part)].to_numpy(zero_copy_only=False).astype(bool) for k in (1, 2))
            done += len(part)
            read = Read(part)
            for length in STEMS:
                stems, offsets = read.stems(length), read.words.offsets
                own = [np.unique(np.r_[np.uint64(0), stems[a:b]]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                keys, at = np.unique(np.concatenate(own), return_inverse=True)
                text = np.repeat(np.arange(len(own)), [len(x) for x in own])
                counts = [np.bincount(at, w[text], len(keys)).astype(np.int64) for w in (half, half & toxic, np.ones(len(own)), toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)), *map(pa.array, counts)], names=[c.split()[0] for c in _COUNTS.split(", ")])


def _lexicon(counts: DataFrame, part: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Words and stems that toxic texts have significantly more often.

    Of the candidates in n texts, those stay of which chance alone would give less than 0.1.
    """
    counts = counts.select("length", "stem", F.col(f"{part}_texts").alias("n"), F.col(f"{part}_toxic").alias("bad")).where("n > 0")
    every = counts.where("length = 0 and stem = 0").first()
    if not every or every.bad in (0, every.n):
        return {}
    toxic, clean = every.bad, every.n - every.bad
    counts = counts.where("stem != 0")
    # Most stems are in few texts, so each number of texts is spread over several keys.
    alike = counts.groupBy("length", "n").agg(F.count("*").alias("alike")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rated = counts.where("bad > 0.8 * n").withColumn("rate", F.expr("least(bad / n, 1 - 1e-9)"))
    rated = rated.withColumn("surprise", F.expr(f"n * (rate * ln(rate / {toxic / every.n!r}D) + (1 - rate) * ln((1 - rate) / {clean / every.n!r}D))"))
    rated = rated.withColumn("weight", F.expr(f"ln((bad + 0.5D) / {toxic + 1}) - ln((n - bad + 0.5D) / {clean + 1})"))
    found = rated.where("weight > 2").withColumn("salt", F.pmod("stem", F.lit(SALTS)).cast("int")).join(alike, ["length", "n", "salt"]).where("ln(alike) - surprise < ln(0.1D)").select("length", "stem", "weight").toArrow()
    length, keys, weight = found["length"].to_numpy(), found["stem"].to_numpy().view(np.uint64), found["weight"].to_numpy()
    order = np.argsort(keys)
    return {k: (keys[order][length[order] == k], weight[order][length[order] == k]) for k in STEMS}


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_class: dict | None = None) -> Model:
    """A model from ``labels`` (id and toxic); held-out ids and rows without a label don't count.

    Without both classes the model knows no insults and scores everything near 0.
    """
    known = labels.where(~held_out(id_col) & F.col("toxic").isNotNull()).select(F.col(id_col).alias("_id"), (F.col("toxic") > 0).cast("int").alias("_toxic")).distinct()
    # One half has a lexicon of its own, which is weighed on texts of the other.
    known = known.withColumn("_half", F.xxhash64("_id", F.lit("half")) % 2 == 0)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    checkpoint_dir(docs.sparkSession)
    # Only texts with a label are sent to meet it, at any size of the tables.
    key = F.xxhash64(F.col("_id").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(key_table(known.select(key.alias("key"))))

    def labelled(keys: pa.Array) -> pa.Array:
        return pa.array(may_have(shared.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    texts = texts.where(F.arrow_udf(labelled, "boolean")(key))
    counts = texts.join(known.hint("merge"), "_id").select("_text", "_toxic", "_half").mapInArrow(_count, _COUNTS)
    counts = counts.groupBy("length", "stem").agg(*(F.sum(c).alias(c) for c in counts.columns[2:])).checkpoint()
    step, lexicon = grammar().step, _lexicon(counts, "all")
    # The sample is bounded, so it can be sent to every executor.
    drawn = F.broadcast(sample(known.where("not _half"), "_id", "_toxic", per_class or SAMPLE))
    table = texts.join(drawn, "_id").select("_text", "_toxic").toArrow().sort_by([("_toxic", "ascending"), ("_text", "ascending")])
    toxic = table["_toxic"].to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return Model(lexicon, np.array([-4.0, 2.0, 0.5]), step)
    learned = Model(_lexicon(counts, "half"), np.zeros(3), step)
    weights = logistic(np.vstack([learned.features(part) for part in by_size(table["_text"].combine_chunks(), 400_000)]), toxic)
    return Model(lexicon, weights, step)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) added, or replaced if there is one. Empty and null texts get the score of no match."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col(text_col)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; held-out documents were not learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Documents that hold benchmark items, also re-parameterised ones.

Texts are read as templates: numbers, names (capitalised words) and units after a
number become typed placeholders; their values are kept as slots. A name or number of
several words is one placeholder. Any word may open a sentence with a capital, so
that place has a type of its own, which still counts as a word of the text. Windows of
template words are joined with those of the benchmark by hash. Windows of one
document and item in the same position to each other, or in nearly the same where
words were added or left out, form a match; it counts if it covers enough of the
item and if each value of the item was replaced by the same value throughout.
Items too short for a window, or with too many placeholders, are looked for whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.words import RangeHash, U, Words, by_size, mix
from viewlens.session import checkpoint_dir

WINDOW = 8
#: Words of a window that must not be placeholders.
LITERAL = 4
#: Share of an item's windows that a match needs.
SHARE = 0.5
UNITS = "% mm cm m km g kg t ml l s sec seconds min minutes h hours day days week weeks month months year years mile miles feet inch inches pounds dollars euros cents degrees liters litres meters metres"

_MARKS = np.zeros(256, bool)
_MARKS[[*b".,;:!?()[]\"'"]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[*b".!?:\n"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGN = np.zeros(256, bool)
_SIGN[[*b"+-$#"]] = True
_NUMBER, _NAME, _UNIT, _OPENER = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3, 4))


class Template:
    """Template words of some texts and the values behind placeholders (0 for other words).

    A positive shape stands for so many template words, a negative one for so many words as they are.
    """

    def __init__(self, texts):
        plain, lower = Words(texts), Words(texts, lower=True)
        data, start, end = plain.data, plain.start, plain.end.copy()
        self.offsets, size = plain.offsets, len(start)
        if not size:
            self.words = self.values = self.own = np.zeros(0, np.uint64)
            self.literal = np.zeros(0, bool)
            self.own_offsets = self.offsets
            return
        after = data[np.minimum(end, len(data) - 1)]
        stop = _STOPS[data[end - 1]] | (after == 10)
        full = end.copy()
        for _ in range(3):
            end -= (end > start + 1) & _MARKS[data[end - 1]]
        start = start + ((end > start + 1) & _MARKS[data[start]])
        own = lower.ranges().of(start, end)
        first, second = data[start], data[np.minimum(start + 1, end - 1)]
        number = _DIGIT[first] | (_SIGN[first] & _DIGIT[second])
        opens = np.r_[True, stop[:-1]]
        opens[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        unit = np.r_[False, number[:-1]] & ~opens & np.isin(own, _units())
        name = capital & ~number & ~unit
        words = np.select([number, unit, name & opens, name], [_NUMBER, _UNIT, _OPENER, _NAME], own)
        # Names and numbers go on over several words, but not over a mark.
        more = np.r_[False, (number[1:] & number[:-1] | name[1:] & name[:-1]) & (end == full)[:-1]] & ~opens
        first = np.flatnonzero(~more)
        whole = RangeHash(own).of(first, np.r_[first[1:], size])
        self.own, self.own_offsets = own, self.offsets
        self.words, self.offsets = words[first], np.searchsorted(first, self.offsets)
        self.values = np.where((number | unit | name)[first], whole, U(0))
        # Words that say enough to tell texts apart.
        self.literal = (self.values == 0) | (name & opens)[first]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows with enough literal words."""
        if len(self.words) < WINDOW:
            return np.zeros(0, int), np.zeros(0, np.uint64)
        at = np.arange(len(self.words) - WINDOW + 1)
        inside = np.ones(len(self.words) + 1, bool)
        for edge in self.offsets[1:-1]:
            inside[max(0, edge - WINDOW + 1) : edge] = False
        literal = np.r_[0, np.cumsum(self.literal)]
        at = at[inside[at] & (literal[at + WINDOW] - literal[at] >= LITERAL)]
        return at, RangeHash(self.words).of(at, at + WINDOW)

    def _sequence(self, shape: int) -> tuple[np.ndarray, np.ndarray]:
        return (self.words, self.offsets) if shape > 0 else (self.own, self.own_offsets)

    def whole(self, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Shape, starts and hashes of the texts without a window among ``at``: as they are, and as templates if these have enough literal words."""
        literal = np.diff(np.r_[0, np.cumsum(self.literal)][self.offsets])
        without = (np.diff(np.searchsorted(at, self.offsets)) == 0) & (np.diff(self.offsets) > 0)
        for sign, texts in ((-1, np.flatnonzero(without)), (1, np.flatnonzero(without & (literal >= LITERAL)))):
            words, offsets = self._sequence(sign)
            size, hashes = np.diff(offsets)[texts], RangeHash(words)
            for n in np.unique(size).tolist():
                start = offsets[texts[size == n]]
                yield sign * n, start, hashes.of(start, start + n)

    def fitting(self, shape: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Shape, starts and hashes of all places where a shape fits into a text."""
        words, offsets = self._sequence(shape)
        at = np.arange(len(words))
        at = at[at + abs(shape) <= np.repeat(offsets[1:], np.diff(offsets))]
        return shape, at, RangeHash(words).of(at, at + abs(shape))


_known: list[np.ndarray] = []


def _units() -> np.ndarray:
    if not _known:
        _known.append(Words(pa.array([UNITS])).hashes())
    return _known[0]


_ROWS = "id long, text_key long, place long, hash long, shape long, slots array<long>"


def _rows(texts: pa.Array, ids: pa.Array, keys: pa.Array, among: np.ndarray | None, shapes: list[int]) -> Iterator[pa.RecordBatch]:
    """Windows of some texts, and whole texts that have none; with ``among``, windows and
    places of the given shapes whose hash may be in it."""
    template = Template(texts)
    at, hashes = template.windows()
    more = template.whole(at) if among is None else map(template.fitting, shapes)
    for shape, at, hashes in chain([(WINDOW, at, hashes)], more):
        if among is not None:
            keep = (among[(hashes >> U(46)).astype(np.int64)] >> ((hashes >> U(40)) & U(63))) & U(1) > 0
            at, hashes = at[keep], hashes[keep]
        offsets, width = template.offsets if shape > 0 else template.own_offsets, max(shape, 0)
        doc = np.searchsorted(offsets, at, "right") - 1
        slots = template.values[at[:, None] + np.arange(width)].view(np.int64).ravel() if len(at) and width else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(slots))
        columns = [ids.take(pa.array(doc)), keys.take(pa.array(doc)), pa.array(at - offsets[doc]), pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), shape)), lists]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "place", "hash", "shape", "slots"])


def template_windows(rows: DataFrame, id_col: str, text_col: str, among: np.ndarray | None = None, shapes: list[int] | None = None) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(among)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in by_size(batch.column(2)):
                yield from _rows(texts, *(batch.column(k)[done : done + len(texts)] for k in (0, 1)), shared.value, shapes or [])
                done += len(texts)

    return rows.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).mapInArrow(make, _ROWS)


def _marked(windows: DataFrame) -> np.ndarray:
    """2^24 bits (2 MB, whatever the size of the benchmark) with those of the windows' hashes set."""
    bits = windows.select(F.shiftrightunsigned("hash", 46).alias("word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 40) & 63 as int))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << 18, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


#: Each value of the item has one value in the document.
_CONSISTENT = "size({0}) = size(array_distinct(transform({0}, p -> p.item_slots)))"


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = SHARE) -> DataFrame:
    """(id, item_id, share, changed) for each document and benchmark item that it holds.

    ``share`` is the part of the item's windows found and ``changed`` says that numbers,
    names or units differ from the item's. Items of fewer than 8 words, or with hardly
    any but placeholders, have to be there whole; with fewer than 4 literal words, also
    with the same values. Null and empty texts match nothing.
    Each text is searched on its own; those without an id are reported with a null id.
    """
    checkpoint_dir(docs.sparkSession)
    items = template_windows(benchmark, "item_id", "text").where("id is not null").drop("text_key").distinct().checkpoint()
    whole = items.where(F.col("shape") != WINDOW).select("shape").distinct()
    size = items.groupBy("id").agg(F.countDistinct("place").alias("size"))
    items = items.join(size, "id").select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "hash", F.col("slots").alias("item_slots"), "size")
    # Lengths of the items that are looked for whole: no more than the longest has words.
    shapes = [r.shape for r in whole.collect()]
    found = template_windows(docs, id_col, text_col, _marked(items), shapes).drop("shape").join(items, "hash")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.expr("filter(arrays_zip(item_slots, slots), p -> p.item_slots != 0)"))))
    parts = found.groupBy("id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.first("size").alias("size"), F.collect_set("item_place").alias("places"), pairs.alias("pairs")
    )
    parts = parts.where(_CONSISTENT.format("pairs"))
    # Shifts that differ by up to half the item's windows have a stretch in common.
    stretch = F.expr("floor(shift / greatest(size div 2, 1))")
    near = parts.withColumn("stretch", F.explode(F.array(stretch, stretch - 1))).groupBy("id", "text_key", "item_id", "stretch")
    near = near.agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct(F.size("places").alias("n"), "places", "pairs")), asc=False).alias("parts"))
    # The largest part comes first; others join it if they add windows and agree on the values.
    joined = F.expr(f"""aggregate(slice(parts, 2, size(parts)), struct(parts[0].places as places, parts[0].pairs as pairs), (a, b) ->
        if(size(array_except(b.places, a.places)) > 0 and {_CONSISTENT.format("array_union(a.pairs, b.pairs)")},
           struct(array_union(a.places, b.places) as places, array_union(a.pairs, b.pairs) as pairs), a))""")
    matches = near.select("id", "item_id", "size", joined.alias("match")).select("id", "item_id", (F.size("match.places") / F.col("size")).alias("share"), F.expr("exists(match.pairs, p -> p.item_slots != p.slots)").alias("changed"))
    matches = matches.where(F.col("share") >= share)
    best = matches.groupBy("id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("changed"))
    return best.withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return contaminated(read("documents"), read("benchmark"))

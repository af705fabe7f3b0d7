"""Words of many texts at once, as numpy arrays over an Arrow text column.

A word is a longest run of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Hashes are 64-bit and depend on the word's bytes
alone, so every task of a job gives equal words equal hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = U(0x9E3779B97F4A7C15)
_INVERSE = U(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the step or of its inverse, kept between calls."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 16), _STEP if kind == "up" else _INVERSE)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:n]


class RangeHash:
    """Hash of any range of a sequence of 64-bit values in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power("down", len(self.sums))[start])


class Words:
    """The words of a text column.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i
    are ``offsets[i]:offsets[i + 1]``. A null text has no words.
    """

    def __init__(self, texts, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.data = _LOWER[data] if lower else data
        space = _SPACE[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(data))]
        before[edges], after[edges - 1] = True, True
        self.start = np.flatnonzero(~space & before)
        self.end = np.flatnonzero(~space & after) + 1
        self.offsets = np.searchsorted(self.start, self.bounds)

    def ranges(self) -> RangeHash:
        """Hashes of any byte range; equal bytes have equal hashes wherever they are."""
        return RangeHash(_BYTE[self.data])

    def hashes(self) -> np.ndarray:
        return self.ranges().of(self.start, self.end)


def pack(values: np.ndarray) -> bytes:
    """Bytes of 64-bit values, highest bytes first and together: sorted or small
    values then compress well in a shuffle."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def nullable(structs: pa.ChunkedArray) -> pa.StructArray:
    """The same structs with fields that may be null, as Spark expects them back."""
    structs = structs.combine_chunks()
    if isinstance(structs, pa.ChunkedArray):
        structs = pa.concat_arrays(structs.chunks) if structs.num_chunks else pa.array([], structs.type)
    return pa.StructArray.from_arrays(structs.flatten(), fields=[f.with_nullable(True) for f in structs.type])


def by_size(texts: pa.Array, most: int = 2_000_000):
    """Slices of a text column of about ``most`` bytes each; a longer text has its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + most, "right")))
        yield texts[start:end]
        start = end

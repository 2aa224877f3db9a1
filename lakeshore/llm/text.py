"""Words of Arrow string columns as numpy arrays: one pass over the UTF-8 bytes of a batch.

The language-model operators read whole texts inside Arrow functions. Python objects per
word would dominate their cost, so words are positions and 64-bit hashes over the column's
own byte buffer. A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# An odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text worked on at a time; a longer single text is one chunk of its own.
CHUNK_BYTES = 500_000

# Rows that Spark hands to an Arrow function at once. Its default of 10,000 suits narrow rows;
# as many texts would fill an executor's memory outside the heap.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``; kept per worker and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:count]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (an invertible finaliser), by seed."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to pass texts to Arrow functions in small batches."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return docs


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows (one more than rows).

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    rows = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return every[rows[0]:rows[-1]], rows - rows[0]


def chunks(texts: pa.Array | pa.ChunkedArray,
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``max_bytes``; texts stay whole."""
    data, offsets = utf8(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(offsets) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


@dataclass
class Words:
    """Words in text order: byte positions, the text each is in, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = len(self.data) + 1
        total = np.zeros(size, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size)[:-1],
                  out=total[1:])
        return mix((total[self.ends] - total[self.starts])
                   * powers(BASE_INVERSE, size)[self.starts])


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE,
          kind: np.ndarray | None = None) -> Words:
    """The words of concatenated texts; ``space`` marks the byte values between words.

    With a ``kind`` per byte value, words also end where the kind changes.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    if kind is not None:
        of = kind[data]
        edge[1:-1] = of[1:] != of[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, starts, ends, rows, first)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class HashArray:
    """A lookup table of 64-bit keys as one sorted array of hashes with a value each.

    Hashes are even over their range, so their upper bits tell where in the array to look.
    """

    hashed: np.ndarray
    values: np.ndarray
    begin: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashed = mix(keys)
        order = np.argsort(hashed)
        bits = max(1, len(keys).bit_length())
        begin = np.searchsorted(hashed[order] >> np.uint64(64 - bits),
                                np.arange(1 << bits, dtype=np.uint64))
        last = np.uint64((1 << 64) - 1)
        return cls(np.append(hashed[order], last), np.append(values[order], 0).astype(np.float32),
                   begin.astype(np.int32), 64 - bits)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for one that isn't there; and which are there."""
        hashed = mix(keys)
        at = self.begin[(hashed >> np.uint64(self.shift)).astype(np.int64)]
        late = np.flatnonzero(self.hashed[at] < hashed)
        while len(late):
            at[late] += 1
            late = late[self.hashed[at[late]] < hashed[late]]
        there = (self.hashed[at] == hashed) & (at < len(self.hashed) - 1)
        return np.where(there, self.values[at], np.float32(0)), there


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once; and which of them stand after an equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    more, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    more[order[1:][same]] = more[order[:-1][same]] = later[order[1:][same]] = True
    return more, later


def by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that differ between the rows of a batch, to compare within each row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the position of its first word."""
    count = max(0, len(hashes) - size + 1)
    joined = np.zeros(count, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(BASE) + hashes[i:i + count]
    whole = np.ones(count, bool)
    for i in range(1, size):
        at = first[1:-1] - i
        whole[at[(at >= 0) & (at < count)]] = False
    return mix(joined[whole]), np.flatnonzero(whole)

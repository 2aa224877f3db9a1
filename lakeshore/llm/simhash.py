"""Near duplicates by SimHash: fingerprints that differ in a few bits at most are linked.

The pairs come from a self-join of a binary trie of the fingerprints. Two nodes of equal depth
are followed down together with the number of bits in which they differ so far, and dropped
once that exceeds the allowance. Spark deals the fingerprints out by blocks of their bits: with
one block more than bits may differ, every linked pair agrees in some block and meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.text import LOWER, chunks, in_small_batches, words
from lakeshore.session import work_dir

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
# Node pairs that a join of tries follows at once.
OPEN_PAIRS = 50_000


def fingerprints(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of each text over its runs of ``size`` words.

    ASCII letters are lower-cased and words joined by single spaces. A text of fewer words is
    one run; without words the fingerprint is 0. A bit is set when over half of the runs' XXH64
    hashes have it.
    """
    found = words(LOWER[data], offsets)
    keep = np.zeros(len(data) + 1, np.int64)
    keep[found.starts] += 1
    np.subtract.at(keep, found.ends, 1)
    # Every word with one space after it.
    length = found.ends - found.starts
    starts = np.cumsum(length + 1) - (length + 1)
    packed = np.full(int((length + 1).sum()), 0x20, np.uint8)
    inside = np.cumsum(keep[:-1]) > 0
    spaces = np.zeros(len(packed), bool)
    spaces[starts + length] = True
    packed[~spaces] = found.data[inside]
    raw = packed.tobytes()
    count = np.diff(found.first)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    at = np.repeat(found.first[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = np.minimum(at + size, np.repeat(found.first[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[i:j], SEED) for i, j in zip(
        starts[at].tolist(), (starts + length)[last].tolist())), np.uint64, len(at))
    out = np.zeros(len(count), np.uint64)
    rows = np.flatnonzero(runs)
    if len(rows):
        begin = (np.cumsum(runs) - runs)[rows]
        for bit in range(64):
            share = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begin)
            out[rows] |= (2 * share > runs[rows].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(text: Column, size: int = SHINGLE) -> Column:
    """The SimHash of each whole text as a signed 64-bit number; a null text has no words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *(
            fingerprints(data, offsets, size)
            for _, data, offsets in chunks(texts))]).astype(np.int64))

    return hashed(text)


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels of ``size`` items after links a-b: the smallest label that each can reach."""
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def trie_join(keys: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """For sorted distinct ``keys`` within sorted groups, the first key each can reach.

    Reaching goes over pairs of a group that differ in ``most`` bits at most. The allowance
    grows bit by bit: parts of the trie that are joined already are not compared again, so a
    dense cluster costs no more than its trie.
    """
    n = len(keys)
    label = np.arange(n)
    if not n:
        return label
    roots = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.append(roots[1:], n)
    for budget in range(1, most + 1):
        change = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        stack = [(0, roots, ends, roots, ends, np.zeros(len(roots), np.int8))]
        left: list[np.ndarray] = []
        right: list[np.ndarray] = []
        while stack:
            depth, a, a_end, b, b_end, apart = stack.pop()
            # A pair of nodes whose fingerprints are all joined has nothing to add.
            done = ((change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1])
                    & (label[a] == label[b]))
            single = (a_end - a == 1) & (b_end - b == 1) & ~done
            if single.any():
                x, y = a[single], b[single]
                near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
                left.append(x[near])
                right.append(y[near])
            open_ = ~(done | single)
            a, a_end, b, b_end, apart = (v[open_] for v in (a, a_end, b, b_end, apart))
            if not len(a) or depth == 64:
                continue
            if len(a) > OPEN_PAIRS:
                # Depth first over slices keeps the open node pairs, and so the memory, few.
                half = len(a) // 2
                stack.append((depth, *(v[:half] for v in (a, a_end, b, b_end, apart))))
                stack.append((depth, *(v[half:] for v in (a, a_end, b, b_end, apart))))
                continue
            a_mid, b_mid = split(keys, a, a_end, depth), split(keys, b, b_end, depth)
            same = a == b
            parts = [(a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart),
                     (a, a_mid, b_mid, b_end, apart + 1)]
            other = (a_mid[~same], a_end[~same], b[~same], b_mid[~same], apart[~same] + 1)
            joined = [np.concatenate(v) for v in zip(*parts, other)]
            full = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= budget)
            stack.append((depth + 1, *(v[full] for v in joined)))
        if left:
            label = smallest_reachable(n, np.concatenate(left), np.concatenate(right), label)
    return label


def split(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Where in each range of sorted keys the bit at ``depth`` turns from 0 to 1."""
    low, high = begin.copy(), end.copy()
    bit = np.uint64(63 - depth)
    while True:
        going = np.flatnonzero(low < high)
        if not len(going):
            return low
        middle = (low[going] + high[going]) // 2
        one = (keys[middle] >> bit & np.uint64(1)).astype(bool)
        high[going[one]] = middle[one]
        low[going[~one]] = middle[~one] + 1


def _join_batches(most: int):
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the fingerprints of one task that share a block."""
        table = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not table:
            return
        block = np.concatenate([x for x, _ in table])
        keys = np.concatenate([x for _, x in table]).astype(np.uint64)
        order = np.lexsort((keys, block))
        block, keys = block[order], keys[order]
        label = trie_join(keys, block, most)
        linked = np.flatnonzero(label != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[linked].astype(np.int64)), pa.array(keys[label[linked]].astype(np.int64))],
            ["a", "b"])
    return joined


def linked_fingerprints(distinct: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """(node, component) of the fingerprints in column ``fingerprint`` that have a neighbour."""
    blocks = most + 1
    edge = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    parts = [F.lit(i).cast("long") * (1 << 40) + F.shiftrightunsigned(value, low).bitwiseAND(
        F.lit((1 << (high - low)) - 1)) for i, (low, high) in enumerate(zip(edge, edge[1:]))]
    links = (distinct.select(F.explode(F.array(*parts)).alias("block"), "fingerprint")
             .repartition("block").mapInArrow(_join_batches(most), "a long, b long"))
    return components(links)


def grouped(docs: DataFrame, columns: list[str], size: int, most: int) -> DataFrame:
    """``own``, a struct of ``columns``, with ``fingerprint``, ``component_id`` and ``first_row``."""
    # The caller's columns travel in a struct, where their names can't clash with any here.
    path = f"{work_dir(docs.sparkSession, 'simhash')}/fingerprints"
    (in_small_batches(docs)
     .select(F.struct(*columns).alias("own"), F.col("doc_id").alias("row_doc"),
             fingerprint(F.col("text").cast("string"), size).alias("fingerprint"),
             F.monotonically_increasing_id().alias("row_id"))
     .write.option("compression", "zstd").parquet(path))
    marked = docs.sparkSession.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("row_doc").isNull().alias("none"), "row_doc", "row_id")).alias("first"))
    linked = linked_fingerprints(first.select("fingerprint"), most)
    group = F.coalesce("component", "fingerprint")
    known = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", group.alias("group"), "first")
    least = known.groupBy("group").agg(F.min("first").alias("least"))
    of = known.join(least, "group").select("fingerprint", "least")
    return (marked.join(of, "fingerprint")
            .select("own", "fingerprint", F.col("least.row_doc").alias("component_id"),
                    (F.col("row_id") == F.col("least.row_id")).alias("first_row")))


def near_duplicates(docs: DataFrame, columns: list[str] | None = None, size: int = SHINGLE,
                    most: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``.

    The result carries ``columns`` of ``docs`` (all by default), with columns of the three new
    names replaced. ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, null where the reachable documents have none. ``first_row`` marks one document of each
    component: the one of smallest id, any one of equal rows. Texts without words share
    fingerprint 0 and are linked like others.
    """
    new = ("fingerprint", "component_id", "first_row")
    columns = [c for c in columns or docs.columns if c not in new]
    return grouped(docs, columns, size, most).select(*(F.col("own")[c].alias(c) for c in columns), *new)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``, whatever their
    names.

    It is the one of smallest ``doc_id``. Of equal rows one stays, and of all texts without words,
    null ones included.
    """
    return grouped(docs, docs.columns, SHINGLE, MAX_DISTANCE).where("first_row").select(
        *(F.col("own")[c].alias(c) for c in docs.columns))

"""Passages that documents share word for word or nearly so, found by compact windows.

A passage is at least 50 words of which at least 0.8, as a Jaccard similarity of five-word
shingles, is found in one other document. Each of several hash functions orders a text's
shingles in a Cartesian tree. A node that is smallest over a passage's length or more stands for
every subsequence between its wider neighbours: a compact window, whose subsequences all have
that min-hash. Windows of two functions are joined by interval within each text, and subsequences
of different texts meet where both min-hashes agree. The texts themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import LOWER, chunks, in_small_batches, mix, shingles, sums, words
from lakeshore.session import work_dir

WORDS, SHINGLE = 50, 5
SPAN = WORDS - SHINGLE + 1
SIMILARITY = 0.8
# Of two passages of equal length, this share of shingles in common makes that similarity.
SHARED = 2 * SIMILARITY / (1 + SIMILARITY)
# Pairs of hash functions; one pair in agreement makes a candidate. All of them miss a single
# subsequence of just the least similarity in 3 of 10,000 cases.
PAIRS = 8
FILTER_SIZE = 1 << 22


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts, lower-cased in ASCII, and where each text's begin."""
    found = words(LOWER[data], offsets)
    hashes, at = shingles(found.hashes(), found.first, SHINGLE)
    return hashes, np.searchsorted(at, found.first)


def window_minima(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbours, by doubling."""
    width, low = 1, values
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def cells(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, row, first and last position) of every run of subsequences with the same two min-hashes.

    A node of the Cartesian tree that spans a whole subsequence is the minimum of that
    subsequence, so the windows of the wide nodes tile the positions by their minima.
    """
    if len(hashes) < SPAN:
        return
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = rows[:len(rows) - SPAN + 1] == rows[SPAN - 1:]
    for pair in range(PAIRS):
        key = np.zeros(len(whole), np.uint64)
        for function in (2 * pair, 2 * pair + 1):
            ordered = (mix(hashes, function + 1) >> np.uint64(32)).astype(np.uint32)
            key = key << np.uint64(32) | window_minima(ordered, SPAN)
        key = mix(key, pair)
        new = whole.copy()
        new[1:] &= (key[1:] != key[:-1]) | ~whole[:-1] | (rows[1:len(whole)] != rows[:len(whole) - 1])
        at = np.flatnonzero(new)
        last = np.flatnonzero(whole & np.r_[new[1:] | ~whole[1:], True])
        yield key[at], rows[at], at - first[rows[at]], last - first[rows[at]]


# ``to`` is the cell that a cell is linked to, if any. In this order, what neighbouring cells of a
# document have in common stands in one piece, and compression leaves little of it.
CELLS = "doc long, place long, deal long, to struct<doc: long, place: long>"
LINKS = "doc long, at int, last int, to_doc long, to_at int, to_last int"


def places(at: np.ndarray, last: np.ndarray) -> np.ndarray:
    """First and last positions as one number each, of which all but the last few bytes are zero."""
    at, more = at.astype(np.int64), last.astype(np.int64) - at
    return (at & 0xFFFF | (more & 0xFFFF) << 16 | at >> 16 << 32 | more >> 16 << 48).byteswap()


def positions(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last positions that :func:`places` made numbers of."""
    place = place.byteswap()
    at = place & 0xFFFF | (place >> 32 & 0xFFFF) << 16
    return at, at + (place >> 16 & 0xFFFF | place >> 48 << 16)


def _holders(key: np.ndarray, doc: np.ndarray, at: np.ndarray,
             last: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """One (key, doc, at, last) for each key and document, from its first cell to its last, in
    order; and where the first document of each one's key stands."""
    order = np.lexsort((doc, key))
    key, doc, at, last = key[order], doc[order], at[order], last[order]
    begin = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])][:len(key)])
    if len(begin):
        at, last = np.minimum.reduceat(at, begin), np.maximum.reduceat(last, begin)
    key, doc = key[begin], doc[begin]
    lead = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    return [key, doc, at, last], np.repeat(lead, np.diff(np.r_[lead, len(key)]))


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of one task's texts. Only the first of each key goes on to meet other tasks' cells;
    the others are linked to it here, so a passage found everywhere sends a row per task."""
    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for start, data, offsets in chunks(batch.column(1)):
            for key, row, at, last in cells(*text_shingles(data, offsets)):
                parts.append((key.astype(np.int64), docs[start + row], at.astype(np.int32),
                              last.astype(np.int32)))
    if not parts:
        return
    (key, doc, at, last), lead = _holders(*(np.concatenate(x) for x in zip(*parts)))
    linked = lead != np.arange(len(key))
    place = places(at, last)
    spread = mix(doc.astype(np.uint64), 5).astype(np.int64)
    # Cells of one document next to each other take the least room on their way.
    order = np.argsort(doc, kind="stable")
    for i in range(0, len(key), 200_000):
        now = order[i:i + 200_000]
        to = pa.StructArray.from_arrays([pa.array(doc[lead[now]]), pa.array(place[lead[now]])],
                                        ["doc", "place"], mask=pa.array(~linked[now]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[now]), pa.array(place[now]),
             pa.array(np.where(linked[now], spread[now], key[now])), to], ["doc", "place", "deal", "to"])


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of documents that share a key to the first of them; links made before pass."""
    free, links = [], []
    for batch in batches:
        done = batch.column(3).is_valid()
        made, rest = batch.filter(done), batch.filter(pc.invert(done))
        to = made.column(3).flatten()
        links.append([x.to_numpy() for x in (made.column(0), made.column(1), *to)])
        free.append([rest.column(i).to_numpy() for i in range(3)])
    if not free:
        return
    doc, place, key = (np.concatenate(x) for x in zip(*free))
    (_, doc, at, last), lead = _holders(key, doc, *positions(place))
    other = lead != np.arange(len(lead))
    place = places(at, last)
    links.append([doc[other], place[other], doc[lead][other], place[lead][other]])
    doc, place, to_doc, to_place = (np.concatenate(x) for x in zip(*links))
    columns = [doc, *(x.astype(np.int32) for x in positions(place)),
               to_doc, *(x.astype(np.int32) for x in positions(to_place))]
    for i in range(0, len(doc), 200_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 200_000]) for c in columns],
                                         ["doc", "at", "last", "to_doc", "to_at", "to_last"])


def candidates(texts: DataFrame) -> DataFrame:
    """(doc, to_doc, low, high, to_low, to_high): pairs of documents and the shingles between
    which they may share passages. ``to_doc`` is always the smaller key."""
    # A cell's last subsequence reaches a span from its position; a near copy may go on for another.
    links = texts.mapInArrow(_cell_batches, CELLS).repartition("deal").mapInArrow(_link_batches, LINKS)
    return links.groupBy("doc", "to_doc").agg(
        F.min("at").alias("low"), (F.max("last") + 2 * SPAN).alias("high"),
        F.min("to_at").alias("to_low"), (F.max("to_last") + 2 * SPAN).alias("to_high"))


def shingle_codes(texts: pa.Array) -> pa.Array:
    """The shingles of each text as 32-bit codes."""
    codes, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, offsets in chunks(texts):
        hashes, first = text_shingles(data, offsets)
        codes.append((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
        ends.append(ends[-1][-1] + first[1:])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)),
                                    pa.array(np.concatenate(codes)))


def shared_runs(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of a text made of subsequences that share enough shingles with another."""
    common = np.isin(own, other)
    if len(own) < SPAN:
        return []
    enough = sums(common, np.array([0, len(own)]))[0] >= SHARED * SPAN
    if not enough:
        return []
    total = np.r_[0, np.cumsum(common)]
    good = total[SPAN:] - total[:-SPAN] >= SHARED * SPAN - 1e-9
    edge = np.diff(np.r_[0, good.astype(np.int8), 0])
    runs = []
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        inside = np.flatnonzero(common[a:b + SPAN - 1])
        runs.append((int(a + inside[0]), int(a + inside[-1] + SHINGLE)))
    return [r for r in runs if r[1] - r[0] >= SHARED * WORDS]


PASSAGES = "array<struct<first_word: int, end_word: int, other: long>>"


def verified(texts: pa.Array, partners: pa.Array) -> pa.Array:
    """The passages of each text that one of its partners' shingles bear out."""
    out: list[list[dict] | None] = []
    for start, data, offsets in chunks(texts):
        hashes, first = text_shingles(data, offsets)
        codes = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
        for i in range(len(offsets) - 1):
            found: list[dict] = []
            row = partners[start + i]
            for partner in (row.values if row.is_valid else ()):
                low = partner["low"].as_py()
                own = codes[first[i] + low:min(first[i] + partner["high"].as_py(), first[i + 1])]
                other = partner["codes"].values.to_numpy()
                found += [{"first_word": low + a, "end_word": low + b,
                           "other": partner["doc_id"].as_py()} for a, b in shared_runs(own, other)]
            out.append(sorted(found, key=lambda p: (p["first_word"], p["end_word"])))
    return pa.array(out, pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()),
                                             ("other", pa.int64())])))


def only_listed(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` less most rows whose ``doc`` isn't in ``keys``, by a bit table of fixed size."""
    slot = F.pmod(F.col("doc"), F.lit(FILTER_SIZE))
    found = keys.select(slot.alias("slot")).distinct().toArrow().column(0).to_numpy()
    table = np.zeros(FILTER_SIZE, bool)
    table[found] = True
    shared = SparkContext.getOrCreate().broadcast(np.packbits(table))

    @F.arrow_udf("boolean")
    def listed(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return texts.where(listed(slot))


def with_passages(docs: DataFrame) -> DataFrame:
    """``own``, a struct of all columns of ``docs``, and its ``passages``, NULL for none."""
    spark = in_small_batches(docs).sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.xxhash64("doc_id", text)
    texts = docs.select(key.alias("doc"), text.alias("text"), F.col("doc_id").alias("doc_id"))
    path = f"{work_dir(spark, 'passages')}/candidates"
    candidates(texts.select("doc", "text")).write.parquet(path)
    pairs = spark.read.parquet(path)
    holders = pairs.select(F.col("to_doc").alias("doc")).distinct()
    codes = (only_listed(texts, holders).dropDuplicates(["doc"]).join(holders, "doc")
             .select(F.col("doc").alias("to_doc"), "doc_id", F.arrow_udf(shingle_codes, "array<int>")("text").alias("codes")))
    partner = F.struct("doc_id", "low", "high", F.expr(
        "slice(codes, to_low + 1, to_high - to_low)").alias("codes"))
    partners = (pairs.join(codes, "to_doc").groupBy("doc")
                .agg(F.collect_list(partner).alias("partners")))
    # The caller's columns travel in a struct, where their names can't clash with any here.
    own_text = F.col("own")["text"].cast("string")
    return (docs.select(key.alias("doc"), F.struct(*docs.columns).alias("own"))
            .join(partners, "doc", "left")
            .select("own", F.when(F.col("partners").isNotNull(), F.arrow_udf(verified, PASSAGES)(own_text, "partners"))
                    .alias("passages")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``passages``: word ranges also found in another document.

    One holder of each passage is left without it, so that removing all ranges keeps a copy of
    every passage. ``other`` is the ``doc_id`` of a document that has the passage. Equal rows
    count as one document. Null, empty and short texts have no passages. A column named
    ``passages`` is replaced.
    """
    return with_passages(docs).select(
        *(F.col("own")[c].alias(c) for c in docs.columns if c != "passages"),
        F.coalesce("passages", F.array().cast(PASSAGES)).alias("passages"))


def without_ranges(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Texts less the words of their passages, white space after each word included."""
    out = []
    for text, ranges in zip(texts.to_pylist(), passages.to_pylist()):
        if ranges:
            data = np.frombuffer(text.encode(), np.uint8)
            found = words(data, np.array([0, len(data)]))
            keep = np.ones(len(data), bool)
            ends = np.append(found.starts, len(data))
            for r in ranges:
                keep[found.starts[r["first_word"]]:ends[min(r["end_word"], len(ends) - 1)]] = False
            text = data[keep].tobytes().decode()
        out.append(text)
    return pa.array(out, pa.string())


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left in one document only, and all columns as they were,
    whatever their names.

    Null, empty and short texts stay as they are. Of equal rows each keeps the same words.
    """
    cut = F.arrow_udf(without_ranges, "string")(F.col("own")["text"].cast("string"), F.col("passages"))
    shorter = F.when(F.size("passages") > 0, cut).otherwise(F.col("own")["text"])
    return with_passages(docs).select(
        *((shorter if c == "text" else F.col("own")[c]).alias(c) for c in docs.columns))

"""I-Match fingerprints: hashes of a document's telling terms under several random lexicons.

Terms found in too many or too few documents are left out: the former tell nothing, the latter
are often noise. The terms between form the lexicon. Each fingerprint part hashes the sorted
distinct terms of a text that belong to one random subset of the lexicon, so a part survives
every edit that leaves its few terms alone. Subsets come in sizes from the whole lexicon down,
to suit long and short texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import LOWER, chunks, in_small_batches, mix, words
from lakeshore.llm.toxicity import BREAK

# Shares of all documents that a term of the lexicon is found in. The lower one also bounds the
# lexicon: it has at most (distinct terms of an average document / LEAST_SHARE) terms.
LEAST_SHARE, MOST_SHARE = 0.0002, 0.1
# Subsets of each size, and how many sizes there are; each size has half the terms of the last.
SUBSETS, SIZES = 8, 9


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct terms of texts, sorted within each row."""
    found = words(LOWER[data], offsets, BREAK)
    hashes = found.hashes()
    order = np.lexsort((hashes, found.rows))
    rows, hashes = found.rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)]
    return rows[new], hashes[new]


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each term stands."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        terms = np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in waiting)])
        count = np.concatenate([np.zeros(0, np.int64), *(n for _, n in waiting)])
        order = np.argsort(terms)
        terms, count = terms[order], count[order]
        begin = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
        return terms[begin], np.add.reduceat(count, begin) if len(begin) else count

    def sent() -> Iterator[pa.RecordBatch]:
        terms, count = merged()
        waiting.clear()
        for i in range(0, len(terms), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms[i:i + 100_000].astype(np.int64)), pa.array(count[i:i + 100_000])],
                ["term", "n"])

    for batch in batches:
        for _, data, offsets in chunks(batch.column(0)):
            waiting.append(np.unique(document_terms(data, offsets)[1], return_counts=True))
            if sum(len(t) for t, _ in waiting) > 4_000_000:
                yield from sent()
    yield from sent()


def lexicon(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of the terms whose share of all documents lies in the band."""
    total = docs.count()
    counts = (docs.select(F.col("text").cast("string")).mapInArrow(_term_batches, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    low, high = max(2, LEAST_SHARE * total), max(2, MOST_SHARE * total)
    return np.sort(counts.where(F.col("n").between(low, high)).select("term").toArrow()
                   .column(0).to_numpy().astype(np.uint64))


def fingerprints(known: np.ndarray, texts: pa.Array) -> np.ndarray:
    """A row of subset hashes per text, 0 where a subset has none of its terms.

    A text without lexicon terms is judged by all its terms.
    """
    parts = [np.zeros((0, SUBSETS * SIZES), np.uint16)]
    for _, data, offsets in chunks(texts):
        rows, terms = document_terms(data, offsets)
        at = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
        listed = known[at] == terms if len(known) else np.zeros(len(terms), bool)
        some = np.bincount(rows[listed], minlength=len(offsets) - 1) > 0
        listed |= ~some[rows]
        rows, terms = rows[listed], terms[listed]
        out = np.zeros((len(offsets) - 1, SUBSETS * SIZES), np.uint16)
        for size in range(SIZES):
            for subset in range(SUBSETS):
                part = size * SUBSETS + subset
                drawn = mix(terms, part + 1)
                own = np.flatnonzero(drawn >> np.uint64(64 - size) == 0) if size else np.arange(
                    len(terms))
                if not len(own):
                    continue
                row = rows[own]
                begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                value = mix(np.add.reduceat(mix(drawn[own]), begin)) >> np.uint64(48)
                out[row[begin], part] = np.maximum(value, 1)
        parts.append(out)
    return np.concatenate(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike fingerprints are: the share of equal parts, at the subset size that shows most.

    Only parts that either fingerprint has count. Large subsets change with any edit and tiny
    ones miss most texts, so a size counts where at least half of its parts are there, and all
    sizes together otherwise. Two fingerprints without parts are alike.
    """
    either, equal = (a > 0) | (b > 0), (a == b) & (a > 0)
    by_size = [x.reshape(len(a), SIZES, SUBSETS).sum(2) for x in (either, equal)]
    share = np.where(by_size[0] >= SUBSETS // 2, by_size[1] / np.maximum(by_size[0], 1), 0).max(1)
    total = either.sum(1)
    return np.where(total > 0, np.maximum(share, equal.sum(1) / np.maximum(total, 1)), 1.0)


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as four hexadecimal digits per subset."""
    digits = prints.astype(">u2").tobytes().hex()
    width = 4 * prints.shape[1]
    return pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string())


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


COMPARED = ("struct<n_chars: long, edited_sha256: string, fingerprint: string, "
            "edited_fingerprint: string, near_edited: double, near_next: double>")


def compared(text: Column, other: Column, known: np.ndarray) -> Column:
    """The fingerprint of each text, of its edited form, and how like it those of the edited
    text and of the other text are."""
    shared = SparkContext.getOrCreate().broadcast(known)

    @F.arrow_udf(COMPARED)
    def prints(texts: pa.Array, others: pa.Array) -> pa.Array:
        columns: list[list[pa.Array]] = []
        for i in range(0, len(texts), 500):
            own = [t or "" for t in texts[i:i + 500].to_pylist()]
            following = [t or "" for t in others[i:i + 500].to_pylist()]
            changed = [edited(a, b) for a, b in zip(own, following)]
            a, b, c = (fingerprints(shared.value, pa.array(x, pa.large_string()))
                       for x in (own, changed, following))
            columns.append([
                pa.array(map(len, own), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                as_text(a), as_text(b), pa.array(likeness(a, b)), pa.array(likeness(a, c))])
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                 "near_next"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([pa.array([], t), *(c[k] for c in columns)])
             for k, t in enumerate(types)], names)

    return prints(text, other)


def with_next_text(docs: DataFrame, rows_in_run: int = 5_000) -> DataFrame:
    """(doc_id, text, next_text): each document with the text after it by ascending id.

    The last is followed by the first; equal ids follow each other by text; null ids come first.
    Ids are cut into runs of even size. Each run also gets the first document of the next run,
    so one shuffle by run serves every document.
    """
    own = in_small_batches(docs).select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    runs = max(1, -(-docs.count() // rows_in_run))
    steps = [i / runs for i in range(1, runs)]
    ends = own.agg(F.min(key).alias("least"), *(
        [F.percentile_approx(key, steps, 100 * runs).alias("cuts")] if steps else [])).first()
    cuts = np.unique(np.array(ends["cuts"] if steps else [], np.int64))
    cuts = cuts[cuts > (ends["least"] or -(1 << 63))] if ends["least"] is not None else cuts
    shared = SparkContext.getOrCreate().broadcast(cuts)

    @F.arrow_udf("long")
    def run_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.to_numpy(zero_copy_only=False), "right"))

    dealt = own.withColumns({"run": run_of(key), "extra": F.lit(False)})
    heads = (dealt.groupBy("run").agg(F.min(F.struct("doc_id", "text")).alias("head"))
             .select("head.*", F.pmod(F.col("run") - 1, F.lit(len(cuts) + 1)).alias("run"),
                     F.lit(True).alias("extra")))
    order = Window.partitionBy("run").orderBy("extra", "doc_id", "text")
    return (dealt.unionByName(heads).withColumn("next_text", F.lead("text").over(order))
            .where(~F.col("extra")).select("doc_id", "text", "next_text"))

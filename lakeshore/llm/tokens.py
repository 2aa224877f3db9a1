"""Token counts and ids of whole texts with vocabulary files of the ``tokenizers`` library.

Encoding is the cost here, and texts repeat their words. So each text is split at boundaries
that no token can cross, and a worker encodes each distinct unit once, in batches of even size.
Results are those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import LOWER, SPACE, Words, chunks, in_small_batches, sums

BATCH_BYTES = 200_000
# Distinct units remembered by a worker (about 40 bytes each); then it starts over.
MAX_UNITS = 3_000_000

ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# Punctuation that begins neither a contraction nor a written-out special token.
PLAIN = np.zeros(256, bool)
PLAIN[list(b'!"#$%&()*+,-./:;=?@[]^`{}~')] = True

_encoders: dict[tuple[int, bool], UnitEncoder] = {}


def units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts cut where no token of the supported vocabularies can reach across.

    That is in front of a single space or line break between other characters, and between an
    ASCII letter or digit and plain punctuation. Characters that may be wide white space count
    as such, so runs of white space stay in one unit with what stands next to them.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[np.minimum(at + 1, len(data) - 1)]
    second, third = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = (before >= 0x80) & ((second == 0xC2) | (second >= 0x80) & (third >= 0xE1) & (third <= 0xE3))
    odd = (before >= 0x1C) & (before <= 0x1F) | (after >= 0x1C) & (after <= 0x1F)
    clear = ~(SPACE[before] | SPACE[after] | wide | odd | np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3]))
    cut = np.zeros(len(data) + 1, bool)
    cut[at[clear]] = True
    cut[1:-1] |= ALNUM[data[:-1]] & PLAIN[data[1:]]
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, np.append(starts[1:], len(data)),
                 np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters, except where a combining mark may follow or a special token is
    written out; those are left to the vocabulary's own normalisation."""
    if b"<|" in data.tobytes():
        return data
    following = np.append(data[1:], 0)
    return np.where(following < 0xC6, LOWER[data], data)


def by_bytes(texts: Iterable[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Lists of texts of about ``size`` characters each."""
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text) + 8
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class UnitEncoder:
    """Encodes batches of texts and remembers the ids of the units it has seen.

    ``lower`` says that the vocabulary has lower-case text only.
    """

    def __init__(self, vocabulary: str, lower: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower = lower
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        lengths: list[int] = []
        begin = self.used
        for batch in by_bytes(texts):
            found = [x.ids for x in
                     self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            lengths += map(len, found)
            flat = np.fromiter((i for ids in found for i in ids), np.uint32)
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
        length = np.array(lengths, np.int32)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.length = np.insert(self.length, at, length)
        self.begin = np.insert(self.begin, at, begin + np.cumsum(length) - length)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
        """For each unit where its ids stand in ``ids`` and how many it has; and the units."""
        if len(self.hashes) > MAX_UNITS:
            self.forget()
        found = units(lower_case(data) if self.lower else data, offsets)
        distinct, first, which = np.unique(found.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != distinct[
            at < len(self.hashes)]
        if new.any():
            raw = found.data.tobytes()
            self.learn(distinct[new], [raw[a:b].decode("utf-8") for a, b in zip(
                found.starts[first[new]].tolist(), found.ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        return self.begin[at][which], self.length[at][which].astype(np.int64), found


def encoder(vocabulary: str, lower: bool) -> UnitEncoder:
    """This worker's encoder for a vocabulary, kept between tasks."""
    key = (hash(vocabulary), lower)
    if key not in _encoders:
        _encoders[key] = UnitEncoder(vocabulary, lower)
    return _encoders[key]


def token_lengths(texts: pa.Array, encode: UnitEncoder) -> np.ndarray:
    """How many tokens each text has."""
    counts = [np.zeros(0, np.int64)]
    for _, data, offsets in chunks(texts):
        _, length, found = encode.encode(data, offsets)
        counts.append(sums(length, found.first))
    return np.concatenate(counts)


def token_ids(texts: pa.Array, encode: UnitEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of runs of texts, one after another, with the offsets of each text's ids."""
    for _, data, offsets in chunks(texts):
        begin, length, found = encode.encode(data, offsets)
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(begin - (ends - length), length)
        yield encode.ids[at], np.r_[0, np.cumsum(sums(length, found.first))]


def share_vocabulary(vocabulary_file: str):
    """A vocabulary file (a few MB) as a broadcast value, read where the job starts."""
    return SparkContext.getOrCreate().broadcast(Path(vocabulary_file).read_text("utf-8"))


def count_tokens(text: Column, vocabulary_file: str) -> Column:
    """How many tokens each text has in a byte-level vocabulary, without added special tokens.

    Special tokens written out in a text count as the one token they name, as the library
    reads them. A null or empty text has none.
    """
    shared = share_vocabulary(vocabulary_file)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(token_lengths(texts, encoder(shared.value, False)))

    return counted(text)


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of those names are replaced. A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (in_small_batches(docs).withColumns({"n_bytes": F.octet_length(text).cast("long"),
                              "n_tokens": count_tokens(text, vocabulary_file)})
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Documents packed into as few token sequences of fixed length as can be.

Each partition packs its documents by best fit, longest first, and computes a lower bound on
its sequences from dual feasible functions. Where the bound certifies the count, the partition
is done. The emptiest sequences of the others are taken apart, their documents exchanged between
partitions and packed again, until nothing is left to gain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import in_small_batches

from lakeshore.llm.tokens import encoder, share_vocabulary, token_ids
from lakeshore.session import work_dir

LENGTH = 4096
END = 1
# Pieces packed in one task.
GROUP_PIECES = 50_000
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def token_pieces(text: Column, vocabulary_file: str, length: int = LENGTH) -> Column:
    """The pieces of each text's ids, end id included: whole, or cut at ``length`` if longer.

    Ids are those of a lower-case vocabulary without added special tokens. A null text is empty
    and has the end id alone.
    """
    shared = share_vocabulary(vocabulary_file)

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        rows, piece, start, size, crc = [0], [], [], [], []
        for ids, offsets in token_ids(texts, encoder(shared.value, True)):
            for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[i:j], END).astype("<u4")
                for k, at in enumerate(range(0, len(own), length)):
                    part = own[at:at + length]
                    piece.append(k)
                    start.append(at)
                    size.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                rows.append(len(piece))
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
             pa.array(crc, pa.int64())], ["piece", "start", "length", "ids_crc32"]))

    return cut(text)


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``sizes`` need.

    For each threshold k the dual feasible function counts items over capacity - k as whole
    bins, leaves out those under k, and takes the others by size.
    """
    if not len(sizes):
        return 0
    ordered = np.sort(sizes)
    total = np.r_[0, np.cumsum(ordered)]
    k = np.arange(0, capacity // 2 + 1)
    small = np.searchsorted(ordered, k, "left")
    whole = np.searchsorted(ordered, capacity - k, "right")
    middle = np.maximum(total[np.maximum(whole, small)] - total[small], 0)
    return int(np.max(len(ordered) - whole + -(-middle // capacity)))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item, and what each bin has left.

    The open bins stand in lists by free space; a number with a bit per non-empty list finds
    the tightest fit at once.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, own, count = capacity, count, count + 1
        bins[i], offsets[i] = own, capacity - space
        by_space[space - size].append(own)
        spaces |= 1 << (space - size)
    left = np.zeros(count, np.int64)
    for space, own in enumerate(by_space):
        left[own] = space
    return bins, offsets, left


def _packer(capacity: int, turn: int):
    def packed(table: pa.Table) -> pa.Table:
        """One group packed; ``open`` marks what is worth exchanging with other groups."""
        sizes = table["length"].to_numpy()
        bins, offsets, left = best_fit(sizes, capacity)
        gap = len(left) - least_bins(sizes, capacity)
        emptiest = np.argsort(-left, kind="stable")[:8 * (gap + 1)]
        loose = np.zeros(len(left), bool)
        loose[emptiest] = left[emptiest] > 0
        group = table["group"][0].as_py() if len(table) else 0
        number = (turn << 56) + (group << 24) + bins
        for name, values in (("sequence_id", number), ("offset", offsets), ("open", loose[bins])):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns("group")
    return packed


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0. Columns of those names, ``group`` and ``open`` are
    replaced. An exchange that saves no sequence is not taken.
    """
    spark, root = pieces.sparkSession, work_dir(pieces.sparkSession, "packing")
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "group", "open")]
    kept, pool, turn, before = [], pieces.select(*own), 0, None
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema
                          if f.name in own), "sequence_id long, offset long, open boolean"])
    pieces_left = pool.count()
    while True:
        groups = max(1, -(-pieces_left // GROUP_PIECES))
        number = F.pmod(F.xxhash64(*own, F.lit(turn)), F.lit(groups))
        if groups > 1:
            # Equal rows must not meet in one group.
            number = F.pmod(number + F.floor(F.rand(turn) * groups), F.lit(groups))
        path = f"{root}/{turn}"
        (pool.withColumn("group", number.cast("long")).groupBy("group")
         .applyInArrow(_packer(capacity, turn), schema).write.parquet(path))
        packed = spark.read.parquet(path)
        used = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if before is not None and used >= before[0]:
            kept.append(before[1])
            break
        loose = packed.where("open")
        state = loose.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if groups == 1 or not state[0]:
            kept.append(packed)
            break
        kept.append(packed.where("not open"))
        pool, pieces_left, before, turn = loose.select(*own), state[0], (state[1], loose), turn + 1
    result = kept[0]
    for part in kept[1:]:
        result = result.unionByName(part)
    return result.select(*own, "sequence_id", "offset")


def packed_documents(docs: DataFrame, vocabulary_file: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of text."""
    path = f"{work_dir(docs.sparkSession, 'token-pieces')}/pieces"
    (in_small_batches(docs).select("doc_id", F.explode(token_pieces(F.col("text").cast("string"), vocabulary_file,
                                                  length)).alias("p"))
     .select("doc_id", "p.*").write.parquet(path))
    return pack(docs.sparkSession.read.parquet(path), length)

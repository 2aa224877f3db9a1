"""Quality rules for documents: fixed text rules, then a perplexity band per language.

Perplexity comes from an interpolated modified Kneser-Ney model over character 5-grams.
The model is a Spark table of every 5-gram that occurs, however rare. Texts stay where they are:
each task counts the 5-grams of its own, and later scores its own texts with the whole model, a
sorted array of hashes that is looked up for whole batches at once. Distinct character 5-grams
grow far more slowly than the corpus. Should there be too many for one array, texts are dealt to
blocks of bounded size instead, and each block gets its own 5-grams' part. A document is rejected
when its perplexity lies outside the band of its language: text that the corpus makes
unusually hard to predict (mark-up debris, random symbols, shouting) or unusually easy
(boilerplate, one phrase over and over).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from lakeshore.llm.text import (
    SPACE, HashArray, by_row, chunks, in_small_batches, repeated, shingles, sums, words,
)
from lakeshore.session import work_dir

ORDER = 5
BITS = 12
# Characters from this code point on are written as two codes.
WIDE = 0x780
# The most 5-grams that all tasks hold at once, at 12 bytes each.
MAX_SHARED = 12_000_000
# Beyond that: bytes of text, about, that share one array of probabilities.
BLOCK_BYTES = 8_000_000
MIN_WORDS = 50
# A band reaches this many interquartile ranges of log-perplexity below the lower and above the
# upper quartile. Honest texts with much repetition are common, so the lower reach is wider.
REACH_BELOW, REACH_ABOVE = 4.5, 2.25
# Languages whose few texts are all alike still get a band of some width (in nats).
LEAST_SPREAD = 0.03

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
# Bytes that begin a code point outside white space.
CHARS = (~SPACE & ((np.arange(256) & 0xC0) != 0x80)).astype(np.int64)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit codes of the characters of UTF-8 text and the offsets of its rows in codes.

    Characters up to those of Arabic and Hebrew stand for themselves; each of the others has a pair
    of codes of its own.
    """
    point = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    wide = point >= WIDE
    if wide.any():
        at = np.zeros(len(point) + 1, np.int64)
        np.cumsum(1 + wide, out=at[1:])
        code = np.repeat(point, 1 + wide)
        code[at[:-1][wide]] = WIDE + (point[wide] >> 10)
        code[at[1:][wide] - 1] = WIDE + 0x440 + (point[wide] & 1023)
        return code.astype(np.uint64), at[begins[offsets]]
    return point.astype(np.uint64), begins[offsets]


def grams(code: np.ndarray) -> np.ndarray:
    """Every run of ``ORDER`` characters packed in one number, first character uppermost."""
    size = max(0, len(code) - ORDER + 1)
    packed = np.zeros(size, np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(BITS) | code[i:i + size]
    return packed


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which of the n-grams of concatenated texts lie in one text."""
    ok = np.ones(size, bool)
    for i in range(1, ORDER):
        at = bounds[1:-1] - i
        ok[at[(at >= 0) & (at < size)]] = False
    return ok


def count_texts(texts: Iterable[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 5-grams of texts, sorted, and how often each occurs."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([keys, *(k for k, _ in waiting)])
        number = np.concatenate([counts, *(n for _, n in waiting)])
        order = np.argsort(every, kind="stable")
        every, number = every[order], number[order]
        begin = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][:len(every)])
        return every[begin], np.add.reduceat(number, begin) if len(begin) else number

    for part in texts:
        for _, data, offsets in chunks(part):
            code, bounds = characters(data, offsets)
            found = grams(code)
            waiting.append(np.unique(found[inside(bounds, len(found))], return_counts=True))
            if sum(len(k) for k, _ in waiting) > max(1_000_000, len(keys)):
                keys, counts = merged()
                waiting = []
    return merged()


def block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each block, from batches sorted by their first column, ``block``."""
    for batch in batches:
        block = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True][:len(block) + 1])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield int(block[a]), batch.slice(a, b - a)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, runs in groupby(block_runs(batches), lambda run: run[0]):
        keys, counts = count_texts(part.column(1) for _, part in runs)
        for i in range(0, len(keys), 100_000):
            key = keys[i:i + 100_000].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(key), block)), pa.array(key),
                 pa.array(counts[i:i + 100_000])], ["block", "gram", "n"])


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = count_texts(batch.column(0) for batch in batches)
    for i in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[i:i + 100_000].astype(np.int64)), pa.array(counts[i:i + 100_000])], ["gram", "n"])


def count_grams(texts: DataFrame) -> DataFrame:
    """(block, gram, n): how often each character 5-gram occurs in the ``text`` of each block."""
    return (texts.select("block", "text").repartition("block").sortWithinPartitions("block")
            .mapInArrow(_count_batches, "block long, gram long, n long"))


@dataclass
class Level:
    """One order of the model: n-grams with log-probability, contexts with back-off weight."""

    grams: HashArray
    contexts: HashArray


@dataclass
class KneserNey:
    """Interpolated modified Kneser-Ney over packed character n-grams, longest order first."""

    levels: list[Level] = field(default_factory=list)
    floor: float = -float(np.log(1 << BITS))

    def score(self, packed: np.ndarray) -> np.ndarray:
        """The natural log-probability of each 5-gram's last character after its first four."""
        out = np.zeros(len(packed), np.float32)
        left = np.arange(len(packed))
        for depth, level in enumerate(self.levels):
            width = np.uint64((1 << BITS * (ORDER - depth)) - 1)
            now = packed[left] & width
            value, hit = level.grams.get(now)
            out[left] += value
            left, now = left[~hit], now[~hit]
            if not len(left):
                return out
            out[left] += level.contexts.get(now >> np.uint64(BITS))[0]
        out[left] += self.floor
        return out


def discounts(count_of: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(x), 1.0) for x in count_of)
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw))])


def build_model(keys: np.ndarray, counts: np.ndarray, contexts: np.ndarray, totals: np.ndarray,
                count_of: np.ndarray) -> KneserNey:
    """The model from sorted 5-grams, their counts, their contexts' totals and counts of counts.

    Lower orders count in how many different characters an n-gram continues to the left.
    """
    tables = [(keys, counts, contexts, totals, discounts(count_of))]
    for order in range(ORDER - 1, 0, -1):
        kept, n = np.unique(tables[-1][0] & np.uint64((1 << BITS * order) - 1), return_counts=True)
        above, at = np.unique(kept >> np.uint64(BITS), return_index=True)
        total = np.add.reduceat(n, at) if len(n) else n
        tables.append((kept, n, above, total, discounts([(n == i).sum() for i in (1, 2, 3, 4)])))
    model, lower, lower_keys = KneserNey(), None, None
    for depth in range(ORDER - 1, -1, -1):
        kept, n, above, total, cut = tables[depth]
        if not len(kept):
            return model
        context = np.searchsorted(above, kept >> np.uint64(BITS))
        share = (n - cut[np.minimum(n, 3)]) / total[context]
        left = np.maximum(1 - np.bincount(context, share, len(above)), 1e-9)
        if lower is None:
            below = np.full(len(kept), np.exp(model.floor))
        else:
            width = np.uint64((1 << BITS * (ORDER - depth - 1)) - 1)
            below = lower[np.searchsorted(lower_keys, kept & width)]
        lower, lower_keys = share + left[context] * below, kept
        model.levels.insert(0, Level(HashArray.of(kept, np.log(lower)),
                                     HashArray.of(above, np.log(left))))
    return model


def probabilities(counts: DataFrame) -> DataFrame:
    """(gram, logp): the log-probability of the last character of every counted 5-gram.

    ``counts`` has ``gram`` and ``n``, in any number of rows per 5-gram. The same model as
    ``build_model`` makes, for n-grams of any number.
    """
    spark = counts.sparkSession
    root = work_dir(spark, "char-grams")
    tables = {}
    for order in range(ORDER, 0, -1):
        if order == ORDER:
            table = counts.groupBy("gram").agg(F.sum("n").alias("n"))
        else:
            last = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
            table = tables[order + 1].groupBy(last.alias("gram")).agg(F.count("*").alias("n"))
        table.write.parquet(f"{root}/{order}")
        tables[order] = spark.read.parquet(f"{root}/{order}")
    lower = None
    for order in range(1, ORDER + 1):
        table = tables[order]
        row = table.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first()
        less = discounts(np.array(row)).tolist()
        table = table.select(
            "gram", "n", F.shiftrightunsigned("gram", BITS).alias("context"),
            F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1)).alias("last"),
            F.when(F.col("n") == 1, less[1]).when(F.col("n") == 2, less[2]).otherwise(less[3])
            .alias("cut"))
        above = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("mass"))
        table = table.join(above, "context")
        if lower is None:
            table = table.withColumn("below", F.lit(1 / (1 << BITS)))
        else:
            table = table.join(lower.toDF("last", "below"), "last")
        lower = table.select("gram", (
            (F.col("n") - F.col("cut") + F.col("mass") * F.col("below")) / F.col("total")).alias("p"))
    return lower.select("gram", F.log("p").cast("float").alias("logp"))


@dataclass
class BlockScores:
    """The log-probabilities of all 5-grams of a block of texts."""

    grams: HashArray

    def score(self, packed: np.ndarray) -> np.ndarray:
        """The natural log-probability of each 5-gram's last character after its first four."""
        return self.grams.get(packed)[0]


def log_perplexity(model: KneserNey | BlockScores, data: np.ndarray,
                   offsets: np.ndarray) -> np.ndarray:
    """Mean negative log-probability of a character, by text; NaN below five characters."""
    code, bounds = characters(data, offsets)
    packed = grams(code)
    logp = np.zeros(len(code))
    # An n-gram's score stands at its last character; those across two texts don't count.
    logp[ORDER - 1:] = np.where(inside(bounds, len(packed)), model.score(packed), 0)
    n = np.maximum(np.diff(bounds) - ORDER + 1, 0)
    return np.where(n > 0, -sums(logp, bounds) / np.maximum(n, 1), np.nan)


MEASURES = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
            "n_repeat_words: long, log_perplexity: double>")


def measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated windows."""
    found = words(data, offsets)
    lines = words(data, offsets, NEWLINE)
    with_word = np.searchsorted(found.starts, lines.ends) > np.searchsorted(
        found.starts, lines.starts)
    line_rows = lines.rows[with_word]
    _, again = repeated(by_row(lines.hashes()[with_word], line_rows))
    triples, at = shingles(found.hashes(), found.first, 3)
    at = at[repeated(by_row(triples, found.rows[at]))[0]]
    covered = np.zeros(len(found.starts), bool)
    for i in range(3):
        covered[at + i] = True
    return [np.diff(found.first), sums(CHARS[data], offsets), sums(SYMBOLS[data], offsets),
            np.bincount(line_rows[again], minlength=len(offsets) - 1), sums(covered, found.first)]


def measure(texts: pa.Array, model: BlockScores) -> pa.Array:
    """A struct of the measures of each text and its log-perplexity under ``model``."""
    parts = [[np.zeros(0)] * 6]
    for _, data, offsets in chunks(texts):
        parts.append([*measures(data, offsets), log_perplexity(model, data, offsets)])
    columns = [np.concatenate(column) for column in zip(*parts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    arrays = [pa.array(column.astype(np.int64)) for column in columns[:5]]
    return pa.StructArray.from_arrays(
        [*arrays, pa.array(columns[5], mask=np.isnan(columns[5]))], [*names, "log_perplexity"])


def measured_batch(part: pa.RecordBatch, model: BlockScores) -> pa.RecordBatch:
    """(text, others...) as (others..., rules)."""
    return pa.RecordBatch.from_arrays([*part.columns[1:], measure(part.column(0), model)],
                                      [*part.schema.names[1:], "rules"])


def _measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (block, scores, text, others...), a block's scores first, to (others..., rules)."""
    for _, runs in groupby(block_runs(batches), lambda run: run[0]):
        keys, values, model = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)], None
        for _, part in runs:
            scores = part.column(1)
            if scores.null_count < len(scores):
                found = scores.flatten()
                keys.append(found.field("gram").to_numpy())
                values.append(found.field("logp").to_numpy())
            part = part.filter(scores.is_null())
            if not part.num_rows:
                continue
            if model is None:
                model = BlockScores(HashArray.of(np.concatenate(keys).astype(np.uint64),
                                                 np.concatenate(values)))
            yield measured_batch(part.select(part.schema.names[2:]), model)


def dealt(texts: DataFrame) -> Column:
    """The block of each row, by a hash of its text and plain columns, so that copies part."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    plain = [F.col("own")[f.name] for f in texts.schema["own"].dataType if isinstance(f.dataType, AtomicType)]
    return F.pmod(F.xxhash64("text", *plain), F.lit(size // BLOCK_BYTES + 1))


def measured_in_blocks(texts: DataFrame, model: DataFrame, schema: StructType) -> DataFrame:
    """What :func:`measured` returns, for a ``model`` too large to share."""
    texts = texts.withColumn("block", dealt(texts))
    # Several lists for each block keep every list short.
    scores = (count_grams(texts).select("block", "gram").join(model, "gram")
              .groupBy("block", F.pmod(F.xxhash64("gram"), F.lit(16)).alias("part"))
              .agg(F.collect_list(F.struct("gram", "logp")).alias("scores"))).select("block", "scores")
    none = F.lit(None).cast(scores.schema["scores"].dataType).alias("scores")
    rows = texts.select("block", none, *(c for c in texts.columns if c != "block"))
    return (scores.unionByName(rows, allowMissingColumns=True).repartition("block")
            .sortWithinPartitions("block", F.col("scores").isNull()).mapInArrow(_measure_blocks, schema))


def measured(texts: DataFrame) -> DataFrame:
    """The columns of ``texts`` after its first, ``text``, and the measures of each text as
    ``rules``."""
    spark = texts.sparkSession
    root = work_dir(spark, "grams")
    texts.select("text").mapInArrow(_count_task, "gram long, n long").write.parquet(f"{root}/counts")
    probabilities(spark.read.parquet(f"{root}/counts")).write.parquet(f"{root}/model")
    model = spark.read.parquet(f"{root}/model")
    rules = StructType.fromDDL(f"rules {MEASURES}")["rules"].dataType
    schema = StructType(texts.schema.fields[1:]).add("rules", rules)
    if model.count() > MAX_SHARED:
        return measured_in_blocks(texts, model, schema)
    table = model.toArrow()
    shared = spark.sparkContext.broadcast(HashArray.of(
        table["gram"].to_numpy().astype(np.uint64), table["logp"].to_numpy()))

    def measure_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield measured_batch(part, BlockScores(shared.value))

    return texts.mapInArrow(measure_task, schema)


def judged(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``own``, a struct of ``columns`` of ``docs``, and the struct ``rules``, for every row."""
    docs = in_small_batches(docs)
    # The caller's columns travel in a struct, where their names can't clash with any here.
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").alias("lang"),
                        F.struct(*columns).alias("own"))
    path = f"{work_dir(docs.sparkSession, 'quality-rules')}/measured"
    measured(texts).write.option("compression", "zstd").parquet(path)
    found = docs.sparkSession.read.parquet(path)
    rules = F.col("rules")
    failed = (rules.n_words < MIN_WORDS) | (100 * rules.n_repeat_words > 50 * rules.n_words)
    ends = F.percentile_approx("rules.log_perplexity", [0.25, 0.75], 10_000)
    spread = F.greatest(F.col("ends")[1] - F.col("ends")[0], F.lit(LEAST_SPREAD))
    bands = (found.where(~failed).groupBy("lang").agg(ends.alias("ends"))
             .select(F.col("lang").alias("band_lang"),
                     (F.col("ends")[0] - REACH_BELOW * spread).alias("low"),
                     (F.col("ends")[1] + REACH_ABOVE * spread).alias("high")))
    kept = ~failed & F.coalesce(rules.log_perplexity.between(F.col("low"), F.col("high")), F.lit(False))
    return (found.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("own", rules.withField("base_failed", failed).withField("kept", kept).alias("rules")))


def quality_rules(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Measures and verdict for every document.

    ``docs`` has ``text`` and ``lang``; the result carries ``columns`` of it (all by default)
    and a struct column ``rules`` with the measures, ``base_failed`` and ``kept``; a column of
    that name is replaced. A null or empty text has no words and fails the base rules, as does
    every text under 50 words or with more than half of its words in repeated three-word
    windows. Documents without a language form a language of their own. Rows are judged one by
    one, so repeated rows get the same verdict.
    """
    columns = [c for c in columns or docs.columns if c != "rules"]
    return judged(docs, columns).select(*(F.col("own")[c].alias(c) for c in columns), "rules")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns, whatever their names.

    Null, empty and short texts don't pass; repeated rows pass or fail together.
    """
    return judged(docs, docs.columns).where("rules.kept").select(
        *(F.col("own")[c].alias(c) for c in docs.columns))

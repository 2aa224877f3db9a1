"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms, hashed to buckets. Besides a weight per term, the model
learns a short vector per term, whose products score pairs of terms. So it sees combinations,
such as an insult beside the name of a group, that single weights miss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import LOWER, chunks, words

BUCKETS = 1 << 18
FACTORS = 8
# Labelled documents to learn from at most.
MAX_TRAINING = 20_000
# Batches of documents to learn from; small samples are gone through more often.
STEPS, BATCH = 1200, 128
# The value of a term in pairs, at least: neutral terms can tell much beside another one.
LEAST_VALUE = 0.3
# Terms in fewer of the training documents than this share tell nothing yet.
LEAST_SHARE = 0.001

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BREAK = np.ones(256, bool)
BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def term_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of the terms of texts, lower-cased in ASCII; repeats included."""
    found = words(LOWER[data], offsets, BREAK)
    return found.rows, (found.hashes() % np.uint64(BUCKETS)).astype(np.int64)


def distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once per row, in row order."""
    pairs = np.unique(rows * BUCKETS + buckets)
    return pairs // BUCKETS, pairs % BUCKETS


def row_sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of a matrix by (sorted) row number."""
    out = np.zeros((size, values.shape[1]), np.float64)
    if len(rows):
        begin = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        out[rows[begin]] = np.add.reduceat(values, begin, axis=0)
    return out


@dataclass
class FactorizationMachine:
    """Bias, and for each bucket its weight and factors in one row."""

    bias: float
    table: np.ndarray
    active: np.ndarray

    def parts(self, rows: np.ndarray, buckets: np.ndarray, size: int,
              value: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds by row, and the sums of weights and factors behind them.

        ``value`` scales each term's row while training; a finished table includes it.
        """
        found = self.table[buckets]
        if value is not None:
            found = found * value[buckets]
        total = row_sums(rows, found, size)
        squares = row_sums(rows, (found[:, 1:] ** 2).sum(1, keepdims=True), size)[:, 0]
        return (self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)), total

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        rows, buckets = term_buckets(data, offsets)
        known = self.active[buckets]
        odds, _ = self.parts(*distinct(rows[known], buckets[known]), len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def evidence(row: np.ndarray, bucket: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How clearly each term's share differs between the classes; 0 where chance explains it.

    The values of single terms in the model: the log-ratio of the shares, less two standard errors.
    """
    in_class = [np.bincount(bucket[labels[row] == k], minlength=BUCKETS) for k in (0, 1)]
    size = [max(1, int((labels == k).sum())) for k in (0, 1)]
    share = [(n + 0.5) / (m + 1) for n, m in zip(in_class, size)]
    error = np.sqrt(sum((1 - p) / (p * m) for p, m in zip(share, size)))
    return np.maximum(np.abs(np.log(share[1] / share[0])) - 2 * error, 0).astype(np.float32)


def train(row: np.ndarray, bucket: np.ndarray, labels: np.ndarray, shift: float = 0.0, steps: int = STEPS,
          rate: float = 0.1, decay: float = 1e-4, seed: int = 1) -> FactorizationMachine:
    """Fit the machine by AdaGrad on small batches; ``shift`` corrects the final bias.

    ``row`` (ascending) and ``bucket`` list the distinct terms of each labelled document.
    """
    random = np.random.default_rng(seed)
    active = np.bincount(bucket, minlength=BUCKETS) >= max(3, LEAST_SHARE * len(labels))
    row, bucket = row[active[bucket]], bucket[active[bucket]]
    # Single weights need evidence of their own; factors are learned for every frequent term.
    value = np.repeat(evidence(row, bucket, labels)[:, None], 1 + FACTORS, axis=1)
    value[:, 1:] = np.maximum(value[:, 1:], LEAST_VALUE)
    value[~active] = 0
    table = np.zeros((BUCKETS, 1 + FACTORS), np.float32)
    table[:, 1:] = random.normal(0, 0.01, (BUCKETS, FACTORS))
    table[~active] = 0
    machine = FactorizationMachine(0.0, table, active)
    seen, seen_bias = np.full_like(table, 1e-2), 1e-2
    begin = np.searchsorted(row, np.arange(len(labels) + 1))
    for _ in range(-(-steps * BATCH // max(1, len(labels)))):
        order = random.permutation(len(labels))
        for i in range(0, len(order), BATCH):
            batch = order[i:i + BATCH]
            size = begin[batch + 1] - begin[batch]
            local = np.repeat(np.arange(len(batch)), size)
            terms = bucket[np.repeat(begin[batch] - (np.cumsum(size) - size), size)
                           + np.arange(size.sum())]
            odds, total = machine.parts(local, terms, len(batch), value)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]
            x = value[terms]
            slope = np.empty((len(terms), 1 + FACTORS), np.float32)
            slope[:] = error[local, None] * x
            slope[:, 1:] *= total[local, 1:] - table[terms, 1:] * x[:, 1:]
            every, which = np.unique(terms, return_inverse=True)
            grouped = row_sums(which[np.argsort(which, kind="stable")],
                               slope[np.argsort(which, kind="stable")], len(every))
            grouped = grouped / len(batch) + decay * table[every]
            seen[every] += grouped ** 2
            table[every] -= (rate * grouped / np.sqrt(seen[every])).astype(np.float32)
            seen_bias += error.mean() ** 2
            machine.bias -= rate * error.mean() / np.sqrt(seen_bias)
    return FactorizationMachine(machine.bias + shift, table * value, active)


def fit(sample: DataFrame, shift: float = 0.0) -> FactorizationMachine:
    """A machine from a bounded sample of ``text`` and ``label``."""

    def terms(texts: pa.Array) -> pa.Array:
        lists = [pa.array([], pa.list_(pa.int32()))]
        for _, data, offsets in chunks(texts):
            rows, buckets = distinct(*term_buckets(data, offsets))
            lists.append(pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)),
                pa.array(buckets.astype(np.int32))))
        return pa.concat_arrays(lists)

    found = sample.select(F.arrow_udf(terms, "array<int>")("text").alias("terms"), "label").toArrow()
    lists = found["terms"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return train(row, lists.flatten().to_numpy().astype(np.int64),
                 found["label"].to_numpy().astype(float), shift)


def toxicity(text: Column, machine: FactorizationMachine) -> Column:
    """The score of each whole text, 0 to 1; a null or empty text scores as one without terms."""
    shared = SparkContext.getOrCreate().broadcast(machine)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(
            shared.value.score(data, offsets) for _, data, offsets in chunks(texts))]))

    return scored(text)

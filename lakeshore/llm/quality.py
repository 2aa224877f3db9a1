"""Document quality from pooled random-indexing word vectors and a small neural network.

Every word has a sparse random index vector; a word's meaning vector is the sum of the index
vectors of the words around it, over all documents. Words are hashed to a fixed number of
buckets, so the vectors have one size whatever the corpus. A document is the average of its
words' vectors and of the products of neighbouring words' vectors, which tell monotonous text
from varied text. A two-layer network scores it, and a temperature fitted on documents set
aside makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import SPACE, Words, chunks, mix, words

BUCKETS = 1 << 14
WIDTH = 24
# Entries of +1 or -1 in a word's index vector, and how far its context reaches to each side.
NONZERO, REACH = 4, 2
HIDDEN = 32
# Labelled documents to learn from at most.
MAX_TRAINING = 20_000

# Letters (with all characters beyond ASCII), digits and other signs form words of their own.
KIND = np.full(256, 3, np.uint8)
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[[*range(48, 58)]] = 2


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of texts, cut where the kind of character changes, and their buckets."""
    found = words(data, offsets, SPACE, KIND)
    return found, (found.hashes() % np.uint64(BUCKETS)).astype(np.int64)


def index_vectors() -> np.ndarray:
    """The sparse random index vector of each bucket."""
    drawn = mix(np.arange(BUCKETS * NONZERO, dtype=np.uint64), 7)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    np.add.at(vectors, (np.arange(len(drawn)) // NONZERO, (drawn % np.uint64(WIDTH)).astype(int)),
              np.where(drawn >> np.uint64(63), 1, -1))
    return vectors


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of index vectors around the words of one task's texts, and how often each occurs."""
    index = index_vectors()
    total, count = np.zeros((BUCKETS, WIDTH)), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in chunks(batch.column(0), 500_000):
            found, bucket = tokens(data, offsets)
            if not len(bucket):
                continue
            own = index[bucket]
            around = np.zeros_like(own)
            for step in range(1, REACH + 1):
                around[step:] += own[:-step]
                around[:-step] += own[step:]
                apart = np.flatnonzero(found.rows[step:] != found.rows[:-step])
                around[apart + step] -= own[apart]
                around[apart] -= own[apart + step]
            order = np.argsort(bucket.astype(np.uint16), kind="stable")
            grouped = bucket[order]
            begin = np.flatnonzero(np.r_[True, grouped[1:] != grouped[:-1]])
            total[grouped[begin]] += np.add.reduceat(around[order], begin, axis=0)
            count += np.bincount(bucket, minlength=BUCKETS)
    seen = np.flatnonzero(count)
    vectors = total[seen].astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(count[seen]), *map(pa.array, vectors.T)],
        ["bucket", "n", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector per bucket from the contexts of all words of ``docs``, of length 1 at most.

    Frequent words weigh less, as they say least about a text.
    """
    names = ["n", *(f"v{i}" for i in range(WIDTH))]
    schema = ", ".join(f"{name} long" for name in ["bucket", *names])
    summed = (docs.select(F.col("text").cast("string")).mapInArrow(_context_batches, schema)
              .groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
    bucket = summed["bucket"].to_numpy()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    vectors[bucket] = np.stack([summed[name].to_numpy() for name in names[1:]], 1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    share = summed["n"].to_numpy() / max(1, summed["n"].to_numpy().sum())
    vectors[bucket] *= (1e-2 / (1e-2 + share))[:, None]
    return vectors


def pooled(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's average word vector and average product of neighbouring vectors."""
    found, bucket = tokens(data, offsets)
    out = np.zeros((len(offsets) - 1, 2 * WIDTH), np.float32)
    rows = np.flatnonzero(np.diff(found.first))
    if len(rows):
        size = np.diff(found.first)[rows][:, None]
        each = vectors[bucket]
        pairs = np.empty_like(each)
        np.multiply(each[1:], each[:-1], out=pairs[1:])
        pairs[found.first[rows]] = 0
        out[rows, :WIDTH] = np.add.reduceat(each, found.first[rows], axis=0) / size
        out[rows, WIDTH:] = np.add.reduceat(pairs, found.first[rows], axis=0) / size
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling, the network's layers and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    shift: float = 0.0
    temperature: float = 1.0

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        hidden = np.tanh((inputs - self.centre) / self.scale @ first + bias)
        return hidden @ second + last[0]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        odds = self.log_odds(pooled(self.vectors, data, offsets)) / self.temperature + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(vectors: np.ndarray, texts: pa.Array, labels: np.ndarray, shift: float = 0.0,
          steps: int = 3000, seed: int = 1) -> QualityModel:
    """Fit the network by Adam on four fifths of the texts and the temperature on the rest."""
    inputs = np.concatenate([np.zeros((0, 2 * WIDTH), np.float32), *(
        pooled(vectors, data, offsets) for _, data, offsets in chunks(texts))])
    random = np.random.default_rng(seed)
    aside = random.random(len(labels)) < 0.2
    scale = inputs.std(0) + 1e-6 if len(inputs) else np.ones(2 * WIDTH)
    centre = inputs.mean(0) if len(inputs) else np.zeros(2 * WIDTH)
    layers = [random.normal(0, 0.5 / np.sqrt(2 * WIDTH), (2 * WIDTH, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, 0.1, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, centre, scale, layers, shift)
    x, y = (inputs[~aside] - centre) / scale, labels[~aside]
    if not len(y):
        return model
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        batch = random.integers(0, len(y), 128)
        hidden = np.tanh(x[batch] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30)))
                 - y[batch]) / len(batch)
        back = error[:, None] * layers[2] * (1 - hidden ** 2)
        slopes = [x[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
        for p, slope, m, s in zip(layers, slopes, mean, square):
            slope = slope + 1e-4 * p
            m += 0.1 * (slope - m)
            s += 0.001 * (slope ** 2 - s)
            p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    if aside.any():
        odds, truth = model.log_odds(inputs[aside]), labels[aside]
        choices = np.geomspace(0.5, 10, 60)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(
            0, np.where(truth == 1, -odds, odds) / t).mean()))
    return model


def fit(docs: DataFrame, sample: DataFrame, shift: float = 0.0) -> QualityModel:
    """Word vectors from all ``docs`` and a network from a bounded sample of text and label."""
    vectors = word_vectors(docs)
    found = sample.select("text", "label").toArrow()
    return train(vectors, found["text"], found["label"].to_numpy().astype(float), shift)


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that each whole text is good; a null or empty text scores as one
    whose words say nothing."""
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(
            shared.value.score(data, offsets) for _, data, offsets in chunks(texts, 500_000))]))

    return scored(text)

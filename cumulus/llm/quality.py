"""A quality classifier on random-indexing word vectors.

Every word has a sparse random signature; a word's vector is the sum of the
signatures of its neighbours over the whole corpus, so words used alike get
like vectors.  A document is the mean of its words' vectors, and a small
two-layer network turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.words import WORDS_AND_MARKS, hashed_words, mix

#: Vocabulary buckets, and length of a word vector.
BUCKETS, DIMENSIONS = 1 << 15, 32
#: Numbers that describe a document.
FEATURES = DIMENSIONS + 1
#: Neighbours on each side that describe a word, and entries of a signature.
REACH, ENTRIES = 2, 2


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all vocabulary buckets, from every row of ``texts(text)``.

    Tasks add up whole-number counts, which Spark sums by bucket; the table
    that reaches the driver has a fixed size and doesn't depend on row order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in batches:
            for bounds, hashes in hashed_words(batch.column(0), WORDS_AND_MARKS):
                word, text = _buckets(hashes), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for entry in range(ENTRIES):
                    signature = mix(word.astype(np.uint64) + np.uint64(entry * BUCKETS + 1))
                    place = (signature % np.uint64(DIMENSIONS)).astype(np.int64)
                    sign = np.where(signature >> np.uint64(63), 1.0, -1.0)
                    for step in range(1, REACH + 1):
                        near = text[step:] == text[:-step]
                        for one, other in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                            at = word[one][near] * DIMENSIONS + place[other][near]
                            total += np.bincount(at, sign[other][near], minlength=len(total)).astype(np.int64)
        table = total.reshape(BUCKETS, DIMENSIONS)
        seen = np.flatnonzero(table.any(axis=1))
        values = pa.FixedSizeListArray.from_arrays(pa.array(table[seen].ravel()), DIMENSIONS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(seen), values], ["bucket", "counts"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, counts array<long>")
    sums = parts.groupBy("bucket").agg(*[F.sum(F.col("counts")[i]).alias(f"d{i}") for i in range(DIMENSIONS)]).toPandas()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    found = sums.drop(columns="bucket").to_numpy(np.float64)
    vectors[sums["bucket"].to_numpy(np.int64)] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
    return vectors


def pooled(text: Column, vectors: np.ndarray) -> Column:
    """The mean vector of a text's words, and how alike neighbouring words are
    on average, which tells repetition; zeros for an empty or null text."""

    @F.arrow_udf("array<float>")
    def of_batch(texts: pa.Array) -> pa.Array:
        means = []
        for bounds, hashes in hashed_words(texts, WORDS_AND_MARKS):
            words = vectors[_buckets(hashes)]
            sums = np.zeros((len(hashes) + 1, FEATURES))
            np.cumsum(words, axis=0, out=sums[1:, :DIMENSIONS])
            alike = np.einsum("ij,ij->i", words[1:], words[:-1])
            alike[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hashes))] - 1] = 0
            np.cumsum(alike, out=sums[2:, DIMENSIONS])
            means.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None])
        flat = np.concatenate(means).astype(np.float32).ravel() if means else np.empty(0, np.float32)
        return pa.FixedSizeListArray.from_arrays(pa.array(flat), FEATURES).cast(pa.list_(pa.float32()))

    return of_batch(text.cast("binary"))


class QualityModel:
    """A network with one hidden layer, fitted by gradient descent (Adam).

    A fifth of the examples is held back to choose the temperature by which
    the network's output is divided, so that scores can be read as
    probabilities.  Without examples of both labels every score is their share.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 16, rounds: int = 600, rate: float = 0.02, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.share = float(labels.mean()) if len(labels) else 0.5
        self.constant = len(labels) < 10 or self.share in (0.0, 1.0)
        if self.constant:
            return
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        held = rng.permutation(len(labels)) % 5 == 0
        x, y = self._standard(features[~held]), labels[~held]
        size = x.shape[1]
        self.weights = [rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        speed, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, rounds + 1):
            inner = np.tanh(x @ self.weights[0] + self.weights[1])
            error = (_sigmoid(inner @ self.weights[2] + self.weights[3]) - y) / len(y)
            back = np.outer(error, self.weights[2]) * (1 - inner**2)
            slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * self.weights[2], error.sum(keepdims=True)]
            for w, v, s, g in zip(self.weights, speed, square, slopes):
                v += 0.1 * (g - v)
                s += 0.01 * (g * g - s)
                w -= rate * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        self.temperature = 1.0
        raw, truth = self._raw(features[held]), labels[held]
        loss = lambda t: -np.mean(np.log(np.where(truth > 0, p := _sigmoid(raw / t), 1 - p) + 1e-12))
        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss) if len(truth) else 1.0

    def _standard(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def _raw(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(self._standard(features) @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probability(self, features: np.ndarray) -> np.ndarray:
        if self.constant:
            return np.full(len(features), self.share)
        return _sigmoid(self._raw(features) / self.temperature)

    def score(self, vector: Column) -> Column:
        """The probability of label 1 for a column of pooled vectors."""

        @F.arrow_udf("double")
        def of_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probability(vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)))

        return of_batch(vector)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_quality(examples: DataFrame, sample: int = 20_000) -> QualityModel:
    """Fit on ``examples(doc_id, vector, label)``: all of them, or the
    ``sample`` rows whose ids have the smallest hashes if there are more."""
    # Tasks send only rows that may be among the smallest, not a sample each.
    share = min(1.0, 1.2 * sample / max(examples.count(), 1))
    low = examples if share == 1 else examples.where(F.xxhash64("doc_id") < int(share * 2**64) - 2**63)
    chosen = low.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample).toPandas()
    features = np.stack(chosen["vector"]).astype(np.float64) if len(chosen) else np.empty((0, FEATURES))
    return QualityModel(features, chosen["label"].to_numpy(np.float64))

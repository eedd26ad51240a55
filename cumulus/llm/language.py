"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 15
#: Characters looked at together, to bound memory on long texts.
BLOCK = 1 << 18
#: The answer for texts without a letter.
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, bucket)`` for every n-gram, block by block.

    Every letter gives the pair it forms with the character before it and the
    triple with the one after; all that isn't a letter counts as a space.
    """
    at, held, size = 0, [], 0
    for i, value in enumerate(texts):
        held.append(value.as_py() or "")
        size += len(held[-1])
        if size >= BLOCK or i + 1 == len(texts):
            ends = np.cumsum([len(t) + 1 for t in held])
            codes = np.frombuffer((" ".join(held) + "  ").encode("utf-32-le", "replace"), np.uint32)
            for start in range(0, len(codes), BLOCK):
                part = _letters()[codes[max(0, start - 1) : start + BLOCK + 1]].astype(np.uint64)
                part = part if start else np.insert(part, 0, 0)
                middle = np.flatnonzero(part[1:-1]) + 1
                pair = part[middle - 1] * np.uint64(0x1F123BB5) + part[middle] * np.uint64(0x9E3779B97F4A7C15)
                triple = (pair ^ (pair >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (part[middle + 1] + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
                text = at + np.searchsorted(ends, start + middle - 1, "right")
                for gram in (pair, triple):
                    mixed = (gram ^ (gram >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                    yield text, (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
            at, held, size = i + 1, [], 0


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, bucket, n)`` over all rows of ``labelled(lang, text)``; bucket
    -1 counts the texts.  Tasks add up their rows before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, langs = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            found = np.zeros((len(names), BUCKETS + 1), np.int64)
            found[:, -1] = np.bincount(langs, minlength=len(names))
            for text, bucket in _grams(batch.column(1)):
                found += np.bincount(langs[text] * (BUCKETS + 1) + bucket, minlength=found.size).reshape(found.shape)
            for name, row in zip(names, found):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            bucket = np.flatnonzero(row)
            columns = [pa.array([name] * len(bucket)), pa.array(np.where(bucket == BUCKETS, -1, bucket)), pa.array(row[bucket])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counts = labelled.where("lang IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of every bucket under every language.

    The table has one row per bucket and one column per language, so what is
    sent to the tasks depends on the number of languages, not of documents.
    """

    def __init__(self, counts: DataFrame, smoothing: float = 0.1):
        rows = counts.toPandas()
        self.languages = sorted(rows["lang"].unique())
        column = rows["lang"].map({lang: i for i, lang in enumerate(self.languages)}).to_numpy(np.int64)
        table = np.zeros((BUCKETS + 1, len(self.languages)))
        table[rows["bucket"].to_numpy(np.int64), column] = rows["n"]
        grams, texts = table[:-1] + smoothing, table[-1]
        self.log_probability = np.log(grams / grams.sum(axis=0))
        self.log_prior = np.log(texts / texts.sum())

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability per language, and its number of n-grams."""
        total, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for text, bucket in _grams(texts):
            grams += np.bincount(text, minlength=len(texts))
            for i in range(len(self.languages)):
                total[:, i] += np.bincount(text, self.log_probability[bucket, i], minlength=len(texts))
        total += self.log_prior
        likely = np.exp(total - total.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True), grams

    def predict(self, text: Column) -> Column:
        """``struct(lang, score)``: the likeliest language and its probability,
        or :data:`UNKNOWN` and 0 for a null text, one without letters, or a
        model that has seen no language."""

        @F.arrow_udf("struct<lang:string,score:double>")
        def of_batch(texts: pa.Array) -> pa.Array:
            if not self.languages:
                return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
            likely, grams = self.scores(texts)
            lang = np.where(grams > 0, np.array(self.languages, object)[likely.argmax(axis=1)], UNKNOWN)
            score = np.where(grams > 0, likely.max(axis=1), 0.0)
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

        return of_batch(text)

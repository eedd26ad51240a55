"""Benchmark passages inside training documents, found by winnowing.

Of every ``w`` consecutive ``k``-word grams the one with the smallest hash is
kept as a fingerprint.  Any run of ``w + k - 1`` words then contributes a
fingerprint that depends on that run alone, so a passage of that length shared
by a document and a benchmark item shares a fingerprint as well.  Matching
fingerprints are extended to the whole passages around them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.filters import key_bits, may_hold
from cumulus.llm.words import grams, hashed_words
from cumulus.sources.storage import materialize

#: Words in a fingerprinted gram.
GRAM = 5

_HIT = "struct<n_words:long,passages:array<struct<span:int,print:long,start:int,passage:long>>>"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest in some window of ``width``; ties
    are all kept."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    lowest = _slide(hashes, width, np.minimum)
    padded = np.pad(lowest, width - 1)
    return np.flatnonzero(hashes == _slide(padded, width, np.maximum))


def passages(text: Column, spans: list[int], allowed: np.ndarray | None = None) -> Column:
    """A text's word count, and the passages around its fingerprints.

    For every length in ``spans``, each fingerprint comes with the hash and
    first word of every passage of that many words that holds it.
    ``allowed`` is a packed filter of fingerprints worth returning.
    """

    @F.arrow_udf(_HIT)
    def of_batch(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for bounds, hashes in hashed_words(texts):
            first = sum(map(len, counts))
            counts.append(np.diff(bounds))
            for span in spans:
                found.append(_passages(bounds, hashes, span, allowed, first))
        rows, *columns = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
        order = np.argsort(rows, kind="stable")
        fields = [pa.array(c[order].astype(t)) for c, t in zip(columns, (np.int32, np.int64, np.int32, np.int64))]
        structs = pa.StructArray.from_arrays(fields, ["span", "print", "start", "passage"])
        offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
        n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets), structs)], ["n_words", "passages"])

    return of_batch(text.cast("binary"))


def _passages(bounds: np.ndarray, hashes: np.ndarray, span: int, allowed: np.ndarray | None, first: int) -> np.ndarray:
    """Rows ``(text, span, print, start, passage)`` of a slice of texts."""
    size = min(GRAM, span)
    width = span - size + 1
    prints, whole = grams(hashes, size), grams(hashes, span)
    at = winnow(prints, width)
    if allowed is not None:
        at = at[may_hold(allowed, prints[at])]
    starts = (at[:, None] - np.arange(width)).ravel()
    at = np.repeat(at, width)
    text = np.searchsorted(bounds, at, "right") - 1
    inside = (starts >= bounds[text]) & (starts + span <= bounds[np.minimum(text + 1, len(bounds) - 1)])
    starts, at, text = starts[inside], at[inside], text[inside]
    return np.stack([text + first, np.full(len(at), span), prints[at].view(np.int64), starts - bounds[text], whole[starts].view(np.int64)])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 13,
    report: Mapping[str, Callable[[Column], Column]] = {"items": lambda items: items},
) -> DataFrame:
    """``(id_col, n_words, n_hit, items)`` for every document.

    ``n_hit`` counts the document's words inside any run of ``window`` words
    that a benchmark item has too; an item with fewer words is one such run as
    a whole.  ``items`` lists the items found, in text order of their ids;
    ``report`` names columns to return instead, each made from that list once for
    all documents that share it.
    Letter case, punctuation and spacing don't matter.  Null or empty texts
    have no words and no hits; an item without an id counts towards ``n_hit``
    only.  Repeated rows are judged one by one, and other columns are ignored.
    """
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), passages(benchmark["text"], list(range(1, window + 1))).alias("p"))
    tests = tests.select("item", "p.n_words", F.explode("p.passages").alias("p")).where(F.col("p.span") == F.least("n_words", F.lit(window)))
    # Every window once, with a number for the set of items that have it.
    tests = tests.groupBy("p.span", "p.print", "p.passage").agg(F.sort_array(F.collect_set("item")).alias("items"))
    tests = materialize(tests.withColumn("set", F.xxhash64("items")))
    spans = sorted(r.span for r in tests.select("span").distinct().collect())

    scanned = docs.select(id_col, passages(docs[text_col], spans, key_bits(tests, "print")).alias("p"))
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    near = scanned.select("row", F.explode("p.passages").alias("p")).select("row", "p.*")
    hits = near.join(tests.drop("items"), ["span", "print", "passage"])
    run = F.struct("start", (F.col("start") + F.col("span")).alias("end"))
    by_row = hits.groupBy("row").agg(F.sort_array(F.collect_set(run)).alias("runs"), F.sort_array(F.collect_set("set")).alias("sets"))
    by_row = materialize(by_row.select("row", _covered("runs").cast("long").alias("n_hit"), "sets"))
    # Documents that hit the same sets share one list of items.
    items = tests.select("set", "items").dropDuplicates(["set"])
    united = by_row.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(items, "set")
    united = united.groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    united = materialize(united.select("sets", *[make(F.col("items")).alias(name) for name, make in report.items()]))
    none = F.array().cast("array<string>")
    return scanned.join(by_row.join(united, "sets"), "row", "left").select(
        id_col, "p.n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), *[F.coalesce(name, make(none)).alias(name) for name, make in report.items()]
    )


def contaminated(times: int = 20) -> Column:
    """Whether one word in ``times`` or more stands in a benchmark."""
    return (F.col("n_hit") > 0) & (times * F.col("n_hit") >= F.col("n_words"))


def _covered(runs: str) -> Column:
    """Words covered by runs ``(start, end)`` sorted by start."""

    def add(done, run):
        end = F.greatest(done["end"], run["end"])
        return F.struct((done["words"] + end - F.greatest(done["end"], run["start"])).alias("words"), end.alias("end"))

    return F.aggregate(runs, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add, lambda done: done["words"])


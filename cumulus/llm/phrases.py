"""Phrases whose words keep company, counted exactly in quotient filters.

Words that occur often enough get numbers, and texts become sequences of them.
Every task counts the phrases in its sequences in a counting quotient filter:
the packed word numbers are permuted, which spreads them evenly and can be
undone, and split into a quotient and a remainder.  The remainders of one
quotient form a sorted run beside their counters, so the quotient is stored
once and nothing is lost.  Runs of the same quotient from all tasks are merged
into exact totals.  A phrase can only be frequent if the phrases inside it are,
so longer ones are counted only where those one word shorter may be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.filters import BITS, key_bits, may_hold
from cumulus.llm.words import byte_sums, grams, mix
from cumulus.sources.storage import materialize, new_run_dir, write_and_read

#: Bytes of text numbered together.
BLOCK = 1 << 16
#: Phrases in a task's filter before its runs are sent on.
FILTER = 1 << 20
#: Quotient bits: as many runs share out all phrases, and more in large corpora.
QUOTIENT = 12
#: Numbered words up to which every task gets the list; beyond it a word's hash
#: is its number.
LISTED = 1 << 23
#: Bits of a filter of frequent phrases, at most.
MOST_BITS = 1 << 29

_GAP, _WORD, _END = 0, 1, 2
_KIND, _FOLDED = np.full(256, _WORD, np.uint8), np.arange(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B]

_RUNS = "quotient long, remainders binary, counters binary"


class Words(NamedTuple):
    """The words of a block of text.  ``piece`` differs between words with the
    end of a piece or text between them; ``row`` is their text's place."""

    row: np.ndarray
    hash: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    continues: bool


def read_words(texts: pa.Array, seeds: np.ndarray) -> Iterator[Words]:
    """The words of whole texts in blocks; a long text takes several, of which
    the later ones say that they continue it.  Equal words have equal hashes if
    their texts have equal seeds."""
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = ended = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        at = offsets[row]
        while at < offsets[last]:
            stop = _block_end(every, at, offsets[last])
            data, kind = _FOLDED[every[at:stop]], _KIND[every[at:stop]]
            edges = np.zeros(len(data) + 1, bool)
            inner = offsets[row : last + 1] - at
            edges[inner[(inner >= 0) & (inner <= len(data))]] = True
            edges[0] = edges[-1] = True
            word = kind == _WORD
            before, after = np.append(False, word[:-1]), np.append(word[1:], False)
            start, end = np.flatnonzero(word & (~before | edges[:-1])), np.flatnonzero(word & (~after | edges[1:])) + 1
            text = row + np.searchsorted(inner, start, "right") - 1
            ends = np.cumsum(kind == _END)
            yield Words(text, mix(byte_sums(data)(start, end) ^ seeds[text]), ended + ends[start] + text, start, end, data, at > offsets[row])
            ended += int(ends[-1])
            at = stop
        row = last


def _block_end(data: np.ndarray, at: int, end: int) -> int:
    """The end of a block from ``at`` that cuts no word."""
    stop = at + BLOCK
    while stop < end:
        gaps = np.flatnonzero(_KIND[data[stop - BLOCK : stop]] != _WORD)
        if len(gaps):
            return stop - BLOCK + int(gaps[-1]) + 1
        stop += BLOCK
    return end


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, hash, word, n)`` for every word of ``texts(text, lang, seed)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1)
            held: dict[int, list] = {}
            for w in read_words(batch.column(0), _unsigned(batch.column(2))):
                hashes, first, counts = np.unique(w.hash, return_index=True, return_counts=True)
                data = w.data.tobytes()
                for h, i, n in zip(hashes.tolist(), first.tolist(), counts.tolist()):
                    if h in held:
                        held[h][2] += n
                    else:
                        held[h] = [int(w.row[i]), data[w.start[i] : w.end[i]].decode(), n]
            rows, words, counts = zip(*held.values()) if held else ((), (), ())
            hashes = np.array(list(held), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows, pa.int64())), pa.array(hashes), pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["lang", "hash", "word", "n"])

    found = texts.mapInArrow(count, "lang string, hash long, word string, n long")
    return found.groupBy("lang", "hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _numbers(hashes: np.ndarray, listed: np.ndarray | None) -> np.ndarray:
    """Each word's place in the sorted list, -1 without one; or 63 hash bits."""
    if listed is None:
        return (hashes >> np.uint64(1)).astype(np.int64)
    if not len(listed):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
    return np.where(listed[at] == hashes, at, -1)


def number_words(texts: DataFrame, listed: np.ndarray | None) -> DataFrame:
    """Sequences of word numbers, with -1 where a phrase can't go on."""
    kind = np.int64 if listed is None else np.int32

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], []
            for w in read_words(batch.column(0), _unsigned(batch.column(2))):
                if not w.continues and held:
                    rows.append(_sequence(held, listed))
                    held = []
                held.append((w.hash, w.piece))
            if held:
                rows.append(_sequence(held, listed))
            offsets = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.empty(0, kind)], dtype=kind)))], ["numbers"])

    return texts.mapInArrow(number, f"numbers array<{'long' if listed is None else 'int'}>")


def _sequence(parts: list[tuple[np.ndarray, np.ndarray]], listed: np.ndarray | None) -> np.ndarray:
    hashes, piece = (np.concatenate(p) for p in zip(*parts))
    if not len(hashes):
        return np.empty(0, np.int64)
    numbers = _numbers(hashes, listed)
    at = np.arange(len(numbers)) + np.append(0, np.cumsum(np.diff(piece) != 0))
    out = np.full(at[-1] + 1, -1)
    out[at] = numbers
    return out[(out >= 0) | (np.append(-1, out[:-1]) >= 0)]


class Layout(NamedTuple):
    """How phrases of ``size`` words with numbers of ``width`` bits are packed:
    as many words as fit into each 64-bit column, first word on top."""

    size: int
    width: int
    quotient: int

    @property
    def columns(self) -> list[int]:
        """Words in each column."""
        each = 64 // self.width
        return [min(each, self.size - i) for i in range(0, self.size, each)]

    @property
    def low_bits(self) -> int:
        """Bits of the first column below the quotient."""
        return self.columns[0] * self.width - self.quotient

    @property
    def lengths(self) -> list[int]:
        """Bytes that a remainder takes from each column."""
        return [-(-self.low_bits // 8), *(-(-n * self.width // 8) for n in self.columns[1:])]


def permute(words: np.ndarray, width: int, undo: bool = False) -> np.ndarray:
    """Change every word number by a hash of the others in its phrase, twice
    over, so that phrases spread over all values; ``undo`` restores them."""
    words, mask = words.astype(np.uint64), np.uint64((1 << width) - 1)
    steps = [(turn, i) for turn in range(2) for i in range(len(words))]
    for turn, i in reversed(steps) if undo else steps:
        others = sum((mix(words[j] + np.uint64(64 * turn + j + 1)) for j in range(len(words)) if j != i), np.uint64(turn + 1))
        change = mix(others)
        words[i] = (words[i] - change if undo else words[i] + change) & mask
    return words


def pack(words: np.ndarray, layout: Layout) -> np.ndarray:
    out, first = [], 0
    for n in layout.columns:
        out.append(reduce(lambda key, w: (key << np.uint64(layout.width)) | w, words[first : first + n]))
        first += n
    return np.array(out)


def unpack(keys: np.ndarray, layout: Layout) -> np.ndarray:
    mask = np.uint64((1 << layout.width) - 1)
    return np.array([(key >> np.uint64(layout.width * i)) & mask for key, n in zip(keys, layout.columns) for i in reversed(range(n))])


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: len(counts)])
    return keys[:, first], np.add.reduceat(counts, first) if len(first) else counts


def filter_runs(keys: np.ndarray, counts: np.ndarray, layout: Layout) -> pa.RecordBatch:
    """The runs of a filter that holds packed phrases."""
    keys, counts = total(pack(permute(unpack(keys, layout), layout.width), layout), counts)
    quotients = keys[0] >> np.uint64(layout.low_bits)
    first = np.append(np.flatnonzero(np.append(True, np.diff(quotients) != 0)[: len(counts)]), len(counts))
    # Low bytes of each column; those that hold quotient bits are cleared.
    low = [keys[0] & np.uint64((1 << layout.low_bits) - 1), *keys[1:]]
    data = np.concatenate([k.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n] for k, n in zip(low, layout.lengths)], axis=1)
    binary = lambda values, length: pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * length).astype(np.int32)), pa.py_buffer(values.tobytes())])
    columns = [pa.array(quotients[first[:-1]].astype(np.int64)), binary(data, sum(layout.lengths)), binary(counts.astype("<u4"), 4)]
    return pa.RecordBatch.from_arrays(columns, ["quotient", "remainders", "counters"])


def read_runs(batch: pa.RecordBatch, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and the counts in runs."""
    quotients, remainders, counters = batch.columns
    bytes_of = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    counts = bytes_of(counters).view("<u4").astype(np.int64)
    sizes = np.array([len(c) // 4 for c in counters.to_pylist()], np.int64)
    data = bytes_of(remainders).reshape(len(counts), sum(layout.lengths))
    keys, at = [], 0
    for n in layout.lengths:
        wide = np.zeros((len(counts), 8), np.uint8)
        wide[:, :n] = data[:, at : at + n]
        keys.append(wide.view("<u8").ravel().astype(np.uint64))
        at += n
    keys[0] |= np.repeat(quotients.to_numpy().astype(np.uint64), sizes) << np.uint64(layout.low_bits)
    return np.array(keys), counts


def count_phrases(sequences: DataFrame, layout: Layout, shorter: np.ndarray | None, least: int) -> DataFrame:
    """``(words, print, n)`` for the phrases that occur ``least`` times or more.

    ``shorter`` is a filter of the phrases one word shorter that do.  A task's
    filter is sent on whenever it is full, and merging keeps only one quotient's
    phrases open at a time.
    """
    size = layout.size

    def found(numbers: np.ndarray) -> np.ndarray:
        inside = numbers >= 0
        count = max(0, len(numbers) - size + 1)
        starts = np.all([inside[i : i + count] for i in range(size)], axis=0)
        if shorter is not None:
            frequent = may_hold(shorter, grams(numbers.astype(np.uint64), size - 1))
            starts &= frequent[:count] & frequent[1 : count + 1]
        starts = np.flatnonzero(starts)
        return pack(np.array([numbers[starts + i] for i in range(size)]).astype(np.uint64), layout)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            lists = batch.column(0)
            numbers, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for at in range(0, len(lists), 64):
                # Sequences are kept apart by a number that no phrase crosses.
                some = offsets[at : at + 65]
                keys = found(np.insert(numbers[some[0] : some[-1]], some[1:-1] - some[0], -1))
                if keys.shape[1]:
                    held.append(total(keys, np.ones(keys.shape[1], np.int64)))
                if sum(len(c) for _, c in held) > 2 * FILTER:
                    held = [_joined(held)]
                    if len(held[0][1]) > FILTER:
                        yield filter_runs(*held[0], layout)
                        held = []
        if held:
            yield filter_runs(*_joined(held), layout)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty((len(layout.columns), 0), np.uint64), np.empty(0, np.int64))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                keys, counts = _joined([held, read_runs(batch.slice(at, 1024), layout)])
                # The last quotient's phrases may go on in the next runs.
                done = np.searchsorted(keys[0] >> np.uint64(layout.low_bits), keys[0, -1] >> np.uint64(layout.low_bits))
                yield finished(keys[:, :done], counts[:done])
                held = (keys[:, done:], counts[done:])
        yield finished(*held)

    def finished(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        kept = counts >= least
        words = permute(unpack(keys[:, kept], layout), layout.width, undo=True)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, words.size + 1, size, dtype=np.int32)), pa.array(words.T.astype(np.int64).ravel()))
        prints = grams(words.T.ravel(), size)[::size].view(np.int64)
        return pa.RecordBatch.from_arrays([lists, pa.array(prints), pa.array(counts[kept])], ["words", "print", "n"])

    runs = sequences.mapInArrow(count, _RUNS).repartition("quotient").sortWithinPartitions("quotient")
    return runs.mapInArrow(merge, "words array<long>, print long, n long")


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return total(np.concatenate([k for k, _ in parts], axis=1), np.concatenate([c for _, c in parts]))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100, first: int = 2000
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: every language's leading
    phrases of 2 to ``longest`` words.

    Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line ends; no
    phrase crosses a split.  Of a phrase that occurs ``a`` times, ``least`` or
    more, cut in two after any word, the parts occur ``l`` and ``r`` times; with
    ``n`` words in the language, the score is the whole part of
    ``1000 * a * n / (l * r)`` at the cut where that is lowest, the first of
    several.  A phrase that occurs only inside one longer phrase is left out.
    Ranks follow score, then ``a``, then the phrase in byte order.

    A null language is ``und`` and a null text empty.  Repeated rows count as
    often as they are given, and other columns are ignored.
    """
    lang = F.coalesce(docs[lang_col], F.lit("und"))
    texts = docs.select(docs[text_col].cast("binary").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counted = materialize(count_words(texts))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("all"))
    every = totals.agg(F.sum("all")).first()[0] or 0
    frequent = materialize(counted.where(F.col("n") >= least))

    listed, width = None, 63
    if (words := frequent.count()) <= LISTED:
        listed = np.sort(_unsigned(frequent.select("hash").toArrow().column(0).combine_chunks()))
        width = max(1, (words - 1).bit_length())

    @F.arrow_udf("long")
    def number(hashes: pa.Array) -> pa.Array:
        return pa.array(_numbers(_unsigned(hashes), listed))

    vocabulary = materialize(frequent.select(number("hash").alias("id"), "lang", "word", "n"))
    sequences = write_and_read(number_words(texts, listed), new_run_dir(docs.sparkSession, "numbered_words"))

    quotient = max(QUOTIENT, every.bit_length() - 20)
    tables, shorter = [vocabulary.select(F.array("id").alias("words"), "n")], None
    for size in range(2, longest + 1):
        layout = Layout(size, width, 0)
        layout = layout._replace(quotient=min(quotient, layout.columns[0] * width))
        found = materialize(count_phrases(sequences, layout, shorter, least))
        tables.append(found.select("words", "n"))
        if not (count := found.count()):
            break
        shorter = key_bits(found, "print", min(MOST_BITS, max(BITS, 1 << (16 * count).bit_length())))
    return _ranked(materialize(reduce(DataFrame.union, tables)), vocabulary, totals, first)


def _ranked(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame, first: int) -> DataFrame:
    """Scores and ranks of ``phrases(words, n)``, single words among them."""
    candidates = phrases.where(F.size("words") > 1)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    covered = candidates.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "n").distinct()
    # A longer phrase can't occur more often, so one that takes all has equal n.
    kept = candidates.join(covered, ["words", "n"], "left_anti")

    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = cuts.withColumns({"l_words": F.expr("slice(words, 1, cut)"), "r_words": F.expr("slice(words, cut + 1, size(words))"), "id": F.get("words", F.lit(0))})
    cuts = cuts.join(part("l"), "l_words").join(part("r"), "r_words").join(vocabulary.select("id", "lang"), "id").join(totals, "lang")
    exact = "1000 * CAST(a AS DECIMAL(38, 0)) * CAST(all AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
    cuts = cuts.withColumn("score", F.expr(exact).cast("long"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("c")
    scored = cuts.groupBy("lang", "words", "a", F.col("all").alias("n")).agg(lowest).select("lang", "words", "a", "n", "c.score", "c.l", "c.r")

    spelled = scored.select("words", F.posexplode("words").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
    spelled = spelled.groupBy("words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    # Ranked in parts first, so that no task gets all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = scored.join(spelled, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang", parts).orderBy(*order)))
    leading = leading.where(F.col("rank") <= first).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return leading.where(F.col("rank") <= first).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

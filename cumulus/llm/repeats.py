"""Repeated passages by prefix-free parsing.

Texts are parsed at places that a rolling hash picks: each start of a
``span``-byte string belongs to the smallest hash in the window that follows
it, so equal strings are cut alike wherever they stand, and neighbouring
starts form a phrase.  Only the dictionary of distinct phrases is looked at
closely.  A phrase that occurs again repeats as a whole; phrases that merely
share the text after their trigger are compared start by start.  Only whether
strings are equal matters here, not their full order, so classes of equal
fingerprints stand in for the ranks of a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.filters import key_bits, split_rows
from cumulus.llm.words import byte_sums, mix
from cumulus.sources.storage import materialize, new_run_dir, write_and_read

#: Bytes that the rolling hash covers, and starts looked at together.
GRAM, BLOCK = 16, 1 << 18
#: Phrases compared at a time.
PART = 1 << 12

PHRASE_TEXT = ["tail", "text", "first", "n", "body", "parts"]
_PHRASES = "text long, first int, last int, tail long, phrase long"


def _window(span: int) -> int:
    """Width of the window whose smallest hash is the trigger."""
    return span * 16 // 25


def parse(data: np.ndarray, edges: np.ndarray, span: int) -> np.ndarray:
    """Phrases of texts that lie end to end in ``data``, split at ``edges``.

    Columns are the first and last start of a phrase, a fingerprint of the
    bytes after its trigger that all its strings share, and a fingerprint of
    everything its strings cover.
    """
    width, gram = _window(span), min(GRAM, span // 4)
    count = len(data) - span + 1
    if count < 1:
        return np.empty((4, 0), np.int64)
    prints = byte_sums(data)
    hashes = prints(np.arange(count + width - 1), np.arange(count + width - 1) + gram)
    lowest, done = hashes, 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        done += step
    whole = np.ones(count, bool)
    for edge in edges[(edges > 0) & (edges < len(data))]:
        whole[max(0, edge - span + 1) : edge] = False
    opens = np.ones(count, bool)
    opens[1:] = (lowest[1:] < lowest[:-1]) | (hashes[: count - 1] == lowest[:-1]) | ~whole[:-1]
    first = np.flatnonzero(opens & whole)
    ends = np.append(np.flatnonzero(opens | ~whole), count)
    last = ends[np.searchsorted(ends, first, "right")] - 1
    trigger = np.empty_like(first)
    for at in range(0, len(first), 4096):
        some = first[at : at + 4096]
        trigger[at : at + 4096] = some + hashes[some[:, None] + np.arange(width)].argmin(axis=1)
    tail = prints(trigger, trigger + span - width + 1)
    phrase = mix(prints(first, last + span) + (last - first).astype(np.uint64))
    return np.stack([first, last, tail.view(np.int64), phrase.view(np.int64)])


def _pieces(texts: pa.Array, span: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(data, edges, first text)``: whole texts together, or parts of one long
    text that overlap so that each start has its string.  ``edges`` are where
    the texts start and end, counted from the first byte of ``data``."""
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        for at in range(offsets[row], max(offsets[row] + 1, offsets[last]), BLOCK) if last == row + 1 else [offsets[row]]:
            end = min(offsets[last], at + BLOCK + span - 1)
            yield data[at:end], offsets[row : last + 1] - at, row
        row = last


def phrases(texts: DataFrame, span: int) -> DataFrame:
    """``(text, first, last, tail, phrase)`` for all phrases of ``texts(text,
    body)``, where ``text`` is a number and ``body`` binary."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, edges, row in _pieces(batch.column(1), span):
                first, last, tail, phrase = parse(data, edges, span)
                at = np.searchsorted(edges, first, "right") - 1
                columns = [ids[row + at], (first - edges[at]).astype(np.int32), (last - edges[at]).astype(np.int32), tail, phrase]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text", "first", "last", "tail", "phrase"])

    return texts.mapInArrow(read, _PHRASES)


def _phrase_texts(texts: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """``wanted(text, first, last, tail, n, parts)`` with the bytes each phrase covers."""
    lists = materialize(wanted.groupBy("text").agg(F.collect_list(F.struct("first", "last", "tail", "n", "parts")).alias("phrases")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, body, found in zip(*batch.columns):
                data = body.as_py()
                columns = [found.values.field(i) for i in range(5)]
                for at in range(0, len(found.values), 4096):
                    part = [c.slice(at, 4096) for c in columns]
                    covered = [data[i : j + span] for i, j in zip(part[0].to_pylist(), part[1].to_pylist())]
                    yield pa.RecordBatch.from_arrays([part[2], pa.array([text.as_py()] * len(covered)), part[0], part[3], pa.array(covered), part[4]], PHRASE_TEXT)

    held = split_rows(texts, key_bits(lists, "text"), present=True)
    return held.join(lists, "text").select("text", "body", "phrases").mapInArrow(cut, "tail long, text long, first int, n long, body binary, parts int")


def _compare_phrases(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts among phrases sorted by tail.

    Equal strings have equal tails, so groups of one tail are settled here,
    many at a time.  Of a group too large to be held at once, or dealt to
    several tasks, each part also gives every string it has, to be compared
    with the other parts: ``string`` is set, and ``text`` is null where nothing
    depends on the answer.
    """
    held: list[pa.RecordBatch] = []
    size, opened = 0, None
    for batch in batches:
        at = 0
        tails = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [*(np.flatnonzero(np.diff(tails)) + 1).tolist(), len(tails)]
        for cut in cuts:
            while at < cut:
                piece = batch.slice(at, min(cut - at, PART))
                if size + len(piece) > PART:
                    # A group that goes on is compared with its other parts.
                    goes_on = int(piece.column(0)[0].as_py()) if piece.column(0)[0].as_py() == held[-1].column(0)[-1].as_py() else None
                    yield _repeated_in(held, span, {opened, goes_on} - {None})
                    held, size, opened = [], 0, goes_on
                held.append(piece)
                size += len(piece)
                at += len(piece)
    if held:
        yield _repeated_in(held, span, {opened} - {None})


def _repeated_in(parts: list[pa.RecordBatch], span: int, open_tails: set[int]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    tail, text, first, n = (table.column(i).to_numpy() for i in range(4))
    bodies = table.column(4).chunk(0)
    divided = np.isin(tail, list(open_tails)) | (table.column(5).to_numpy() > 1)
    lengths = np.array([len(b) for b in bodies.to_pylist()])
    starts = lengths - span + 1
    phrase = np.repeat(np.arange(len(tail)), starts)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = within + np.repeat(np.cumsum(lengths) - lengths, starts)
    string = byte_sums(np.frombuffer(b"".join(bodies.to_pylist()), np.uint8))(at, at + span)
    _, chosen, group, counts = np.unique(string, return_index=True, return_inverse=True, return_counts=True)
    start, single = first[phrase] + within, n[phrase] == 1
    again = np.flatnonzero((counts[group] > 1) & single)
    # Neighbouring starts of a phrase make one range.
    breaks = np.ones(len(again) + 1, bool)
    breaks[1:-1] = np.diff(again) + np.diff(phrase[again]) != 1
    low, high = again[breaks[:-1]], again[breaks[1:]]
    other = chosen[divided[phrase[chosen]]]
    unsure = single[other] & (counts[group[other]] == 1)
    columns = [
        pa.array(np.concatenate([text[phrase[low]], text[phrase[other]]]), mask=np.append(np.zeros(len(low), bool), ~unsure)),
        pa.array(np.concatenate([start[low], start[other]]).astype(np.int32)),
        pa.array(np.concatenate([start[high], start[other]]).astype(np.int32)),
        pa.array(np.concatenate([np.zeros(len(low), np.int64), string[other].view(np.int64)]), mask=np.append(np.ones(len(low), bool), np.zeros(len(other), bool))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["text", "first", "last", "string"])


def repeated_starts(texts: DataFrame, span: int) -> DataFrame:
    """Ranges ``(text, first, last)`` of starts whose ``span``-byte string also
    starts somewhere else."""
    found = phrases(texts, span)
    # Stored first, so that the join can split a tail that very many phrases share.
    shared = materialize(found.groupBy("tail").count().where("count > 1").select("tail"))
    found = write_and_read(found.join(shared, "tail"), new_run_dir(texts.sparkSession, "shared_phrases"))
    place = F.struct("text", "first", "last")
    dictionary = materialize(found.groupBy("tail", "phrase").agg(F.count("*").alias("n"), F.min(place).alias("place")))
    again = found.join(dictionary.where("n > 1").select("tail", "phrase"), ["tail", "phrase"], "left_semi").select("text", "first", "last")

    several = materialize(dictionary.groupBy("tail").count().where("count > 1"))
    # Parts of a divided tail send on all their strings, so only those too large
    # for one task are divided.
    parts = F.ceil(F.col("count") / PART).cast("int").alias("parts")
    unsure = dictionary.join(several, "tail").select("place.*", "tail", "n", parts)
    part = F.pmod(F.xxhash64("text"), F.col("parts"))
    compared = _phrase_texts(texts, unsure, span).repartition("tail", part).sortWithinPartitions("tail")
    compared = materialize(compared.mapInArrow(lambda b: _compare_phrases(b, span), "text long, first int, last int, string long"))
    parts = compared.where("string IS NOT NULL")
    elsewhere = parts.groupBy("string").count().where("count > 1").select("string")
    late = parts.where("text IS NOT NULL").join(elsewhere, "string", "left_semi")
    settled = compared.where("string IS NULL")
    return again.union(settled.select("text", "first", "last")).union(late.select("text", "first", "last"))


def remove_repeats(docs: DataFrame, span: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)`` for every document.

    ``kept`` holds the bytes left after removing every byte inside a string of
    ``span`` bytes that also starts elsewhere, in the same document or another;
    ``n_spans`` counts the maximal runs removed.  Texts are judged as given:
    all copies of a passage go, the first one too.  A null text is empty, and
    repeated rows count as copies of each other.  Other columns are ignored.
    """
    body = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    rows = docs.select(id_col, F.xxhash64(id_col, text_col).alias("text"), body.alias("body"))
    texts = rows.select("text", "body")
    ranges = repeated_starts(texts, span).distinct()
    lists = materialize(ranges.groupBy("text").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    # Only texts that may have repeats are shuffled to meet their ranges.
    bits, rows = key_bits(lists, "text"), rows.select("text", id_col, "body")
    some = split_rows(rows, bits, present=True).join(lists, "text", "left")
    some = some.select(id_col, F.octet_length("body").alias("n_bytes"), _without(F.col("body"), F.col("ranges"), span).alias("r"))
    none = split_rows(rows, bits, present=False)
    return some.select(id_col, F.col("n_bytes").cast("long"), "r.n_removed", "r.n_spans", "r.kept").union(
        none.select(id_col, F.octet_length("body").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), "body")
    )


def _without(body: Column, ranges: Column, span: int) -> Column:
    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def of_batch(bodies: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(bodies, lists):
            data = np.frombuffer(value.as_buffer() or b"", np.uint8)
            if not found.is_valid:
                rows.append((0, 0, data.tobytes()))
                continue
            steps = np.zeros(len(data) + 1, np.int32)
            np.add.at(steps, found.values.field(0).to_numpy(), 1)
            np.add.at(steps, found.values.field(1).to_numpy() + span, -1)
            gone = np.cumsum(steps[:-1]) > 0
            rows.append((int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        removed, spans, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])

    return of_batch(body, ranges)


"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority of its shingles' hash bits,
so similar texts differ in few bits.  Fingerprints within ``radius`` bits are
found without comparing all pairs: every bit position gets a vector of
``radius + 1`` bits, and each non-zero vector ``v`` of that length is a table
whose mask keeps the positions whose vector has an odd product with ``v``.
``radius`` differing positions span at most ``radius`` dimensions, so some
``v`` is orthogonal to all of them: its mask hides every difference, and the
pair is certain to meet in that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.filters import key_bits, split_rows
from cumulus.sources.storage import materialize

HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at a time, to bound memory on long texts.
BLOCK = 1 << 16
#: Fingerprints in one table entry beyond which it is divided by further masks.
CROWDED = 4096


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text's ``shingle``-word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths) + np.arange(len(words))
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`text_fingerprint` of a string column, as a signed long."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of_batch(text.cast("binary"))


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks such that any two 64-bit values at most ``radius`` bits apart
    agree under one of them.  ``turn`` gives different families."""
    count = (1 << (radius + 1)) - 1
    vectors = [1 + (i * (2 * turn + 1) + turn * (i // count)) % count for i in range(BITS)]
    return [sum(((vec & v).bit_count() & 1) << i for i, vec in enumerate(vectors)) for v in range(1, count + 1)]


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over such links, the
    document's own included.  Documents with equal fingerprints are compared
    once, so thousands of copies cost as much as one.  Null and empty texts
    have fingerprint 0 and link like any other.  Repeated rows come back as
    often as they came in.  A row without an id gets the component of its
    text, null if no row of the component has an id.  Other columns are ignored.
    """
    prints = materialize(docs.select(id_col, fingerprint(docs[text_col], shingle).alias("fingerprint")))
    groups = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    components = connected_components(fingerprint_links(groups.select("fingerprint"), radius))
    group = F.coalesce("component", "fingerprint").alias("group")
    named = materialize(groups.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first_id", group))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def _tables(radius: int, turn: int) -> Column:
    """Number and mask of every hash table, to be exploded."""
    masks = enumerate(covering_masks(radius, turn))
    return F.array(*[F.struct(F.lit(t).alias("t"), F.lit(m - (1 << BITS) if m >> 63 else m).alias("m")) for t, m in masks])


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``prints(fingerprint)`` within
    ``radius`` bits of each other.

    They span each table entry's groups rather than listing their pairs, so
    their number grows with the fingerprints, not with the square of a group.
    Entries are counted first; a crowded one is divided by a second family of
    masks, under which again no pair within the radius escapes, before its
    fingerprints are gathered.
    """
    masked = F.col("fingerprint").bitwiseAND(F.col("table.m"))
    placed = prints.withColumn("table", F.explode(_tables(radius, 0))).select(F.xxhash64("table.t", masked).alias("entry"), "fingerprint")
    crowded = materialize(placed.groupBy("entry").count().where(F.col("count") > CROWDED).select("entry"))
    if not crowded.isEmpty():
        bits = key_bits(crowded, "entry")
        divided = split_rows(placed, bits, present=True).withColumn("table", F.explode(_tables(radius, 1)))
        divided = divided.select(F.xxhash64("entry", "table.t", masked).alias("entry"), "fingerprint")
        placed = split_rows(placed, bits, present=False).unionByName(divided)
    grouped = placed.repartition("entry").sortWithinPartitions("entry")
    return grouped.mapInArrow(lambda batches: _entry_links(batches, radius), "a long, b long").distinct()


def _entry_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``entry``; a run may span batches."""
    for entries, prints in _whole_runs(batches):
        starts = np.flatnonzero(np.diff(entries, prepend=entries[0] - 1))
        ends = np.append(starts[1:], len(entries))
        several = ends - starts > 1
        found = [
            link
            for i, j in zip(starts[several].tolist(), ends[several].tolist())
            for link in spanning_links(prints[i:j].view(np.uint64), prints[i:j], radius)
        ]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of batches sorted by their first column, regrouped so that no
    run of equal values is split."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        cut = int(np.searchsorted(rows[0], rows[0, -1]))
        if cut or (held and held[-1][0, -1] != rows[0, 0]):
            yield np.concatenate([*held, rows[:, :cut]], axis=1)
            held = []
        held.append(rows[:, cut:])
    if held:
        yield np.concatenate(held, axis=1)


def spanning_links(prints: np.ndarray, nodes: np.ndarray, radius: int, divided: bool = False) -> list[tuple[int, int]]:
    """Links that connect the fingerprints within ``radius`` bits of each other.

    Groups are grown from a seed: each member takes its neighbours out of the
    rows not yet reached, so a tight group costs about one pass.  A crowded
    entry is first divided by a second family of masks, which again lets no
    pair within the radius escape.
    """
    found = []
    if len(prints) > CROWDED and not divided:
        for mask in covering_masks(radius, turn=1):
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            bounds = np.flatnonzero(np.diff(keys[order])) + 1
            for part in np.split(order, bounds):
                if len(part) > 1:
                    found += spanning_links(prints[part], nodes[part], radius, divided=True)
        return found
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[member]) <= radius
            if near.any():
                found += [(int(nodes[x]), int(nodes[member])) for x in left[near]]
                reached += left[near].tolist()
                left = left[~near]
    return found

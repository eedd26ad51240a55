"""Hard negatives for contrastive training, searched in packed R-trees.

Rows are dealt to tiles by range over their coordinates, and every tile holds
an R-tree packed by sort-tile-recursion: leaves of neighbouring rows, each with
the smallest box around them.  A box bounds the inner product of any of its
rows with an anchor from both sides, coordinate by coordinate.  A search takes
boxes from a queue, those that promise the highest scores first, and leaves out
every box whose bounds miss the wanted scores or lie below the worst row kept.
Anchors go through a tile in blocks, so its boxes are bounded for many at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.facts import deduplicate
from cumulus.sources.storage import materialize

#: Each component is counted in steps of one part in this many.
SCALE = 256
#: Rows in a tile, rows in a leaf, boxes in a larger box, and anchors in a block.
TILE, LEAF, FAN, BLOCK = 1 << 15, 128, 16, 256
#: Coordinates by which rows are dealt to tiles and tiles are packed.
SPREAD = 4

_LEAVES = "tile int, number int, ids binary, labels binary, width int, vectors binary"
_FOUND = "anchor long, wish int, score long, id long"
_NO_LIMIT = (1 << 63) - 1


class Node(NamedTuple):
    """A box, and what lies in it: the nodes below, or the rows of a leaf."""

    low: np.ndarray
    high: np.ndarray
    below: list[Node] | None
    rows: tuple[np.ndarray, np.ndarray, np.ndarray] | None


def packed_order(points: np.ndarray, leaf: int, axes: list[int]) -> list[np.ndarray]:
    """Row numbers in groups of at most ``leaf`` neighbours: sorted by the first
    axis and cut into slabs, each of which is packed by the remaining axes."""

    def pack(rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        pages = -(-len(rows) // leaf)
        slabs = pages if len(axes) == 1 else int(np.ceil(pages ** (1 / len(axes))))
        size = -(-pages // slabs) * leaf
        slabs = [rows[i : i + size] for i in range(0, len(rows), size)]
        return slabs if len(axes) == 1 else [leaf for slab in slabs for leaf in pack(slab, axes[1:])]

    return pack(np.arange(len(points)), axes) if len(points) else []


def tree(leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Node:
    """The R-tree over leaves ``(ids, labels, vectors)`` in packed order."""
    nodes = [Node(v.min(axis=0), v.max(axis=0), None, (ids, labels, v)) for ids, labels, v in leaves]
    while len(nodes) > 1:
        groups = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = [Node(np.min([n.low for n in g], axis=0), np.max([n.high for n in g], axis=0), g, None) for g in groups]
    return nodes[0]


class Anchors(NamedTuple):
    """A block of anchors and what each looks for: ``wishes`` lie end to end,
    those of anchor ``i`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def search(root: Node, anchors: Anchors, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(wish, score, id)`` of the first ``k`` rows for every wish.

    Rows must score from ``lowest`` to ``highest`` and have the anchor's label,
    or another one.  Higher scores come first, ties by smaller id; rows with
    the anchor's own id don't count.
    """
    owner = np.repeat(np.arange(len(anchors.ids)), np.diff(anchors.bounds))
    scores, ids = np.zeros((len(owner), k), np.int64), np.full((len(owner), k), _NO_LIMIT)
    filled, floor = np.zeros(len(owner), np.int64), anchors.lowest.copy()
    up, down = (part.astype(np.float64) for part in (np.maximum(anchors.vectors, 0), np.minimum(anchors.vectors, 0)))

    def bounded(nodes: list[Node]) -> list[tuple]:
        low, high = (np.array([n[i] for n in nodes], np.float64) for i in (0, 1))
        rounding = 1e-12 * ((up - down) @ np.maximum(np.abs(low), np.abs(high)).T)
        least, most = up @ low.T + down @ high.T - rounding, up @ high.T + down @ low.T + rounding
        return [(-most[:, i].max(), next(order), n, least[:, i], most[:, i]) for i, n in enumerate(nodes)]

    order = iter(range(1 << 62))
    queue = bounded([root])
    while queue:
        _, _, node, least, most = heapq.heappop(queue)
        wanted = (most[owner] >= floor) & (least[owner] <= anchors.highest)
        if not wanted.any():
            continue
        if node.below:
            for item in bounded(node.below):
                heapq.heappush(queue, item)
            continue
        row_ids, labels, vectors = node.rows
        wishes = np.flatnonzero(wanted)
        some, place = np.unique(owner[wishes], return_inverse=True)
        found = _products(anchors.vectors[some], vectors)
        fits = (labels == anchors.labels[some, None]) == same_label
        fits &= row_ids != anchors.ids[some, None]
        hit = fits[place] & (found[place] >= floor[wishes, None]) & (found[place] <= anchors.highest[wishes, None])
        at, row = np.nonzero(hit)
        if not len(at):
            continue
        # Merge the hits with what the wishes hold, and keep the first k of each.
        touched = np.unique(wishes[at])
        held = np.arange(k) < filled[touched, None]
        wish = np.concatenate([wishes[at], np.repeat(touched, filled[touched])])
        score = np.concatenate([found[place[at], row], scores[touched][held]])
        who = np.concatenate([row_ids[row], ids[touched][held]])
        by = np.lexsort((who, -score, wish))
        wish, score, who = wish[by], score[by], who[by]
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish)
        kept = rank < k
        wish, score, who, rank = wish[kept], score[kept], who[kept], rank[kept]
        scores[wish, rank], ids[wish, rank] = score, who
        filled[touched] = np.bincount(wish, minlength=len(owner))[touched]
        full = touched[filled[touched] == k]
        floor[full] = scores[full, k - 1]
    held = np.arange(k) < filled[:, None]
    return np.nonzero(held)[0], scores[held], ids[held]


def _exact(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles, in which products are fast and here exact, or
    as 64-bit integers where sums may pass 2^53."""
    reach = float(np.abs(vectors.astype(np.float64)).max(initial=0))
    return vectors.astype(np.float64 if reach * reach * max(1, vectors.shape[1]) < 2**52 else np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.dtype != b.dtype:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _stacked(lists: pa.ListArray, size: int) -> np.ndarray:
    """The lists as rows of a matrix; short ones end in zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), size), np.float64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _leaves(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The leaves of a tile from its rows ``(tile, id, label, vector)``."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    number = held[0].column(0)[0].as_py()
    ids, labels = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in (1, 2))
    vectors = np.floor(SCALE * np.concatenate([_stacked(b.column(3), size) for b in held])).astype(np.int64)
    axes = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")[:SPREAD].tolist()
    for n, rows in enumerate(packed_order(vectors, LEAF, axes)):
        part = vectors[rows]
        width = next(w for w in (1, 2, 4, 8) if w == 8 or np.abs(part + 1).max(initial=0) < 1 << (8 * w - 1))
        values = [number, n, ids[rows].astype("<i8").tobytes(), labels[rows].astype("<i8").tobytes(), width, part.astype(f"<i{width}").tobytes()]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], _names(_LEAVES))


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def index(rows: DataFrame, tiles: int, size: int) -> DataFrame:
    """The leaves of ``tiles`` R-trees over ``rows(id, label, vector)``, which
    have ``size`` components at most; equal rows are spread by their id."""
    axes = [F.get("vector", i) for i in range(min(size, SPREAD))]
    dealt = rows.repartitionByRange(tiles, *axes, "id").select(F.spark_partition_id().alias("tile"), "id", "label", "vector")
    return materialize(dealt.mapInArrow(lambda b: _leaves(b, size), _LEAVES))


def nearest(leaves: DataFrame, anchors: DataFrame, tiles: int, size: int, k: int, same_label: bool) -> DataFrame:
    """``(anchor, wish, score, id, rank)``: the first ``k`` rows for every wish
    of ``anchors(id, label, vector, lowest, highest)``, where the last two list
    the bounds of the scores wished for.

    Every tile's leaves meet the anchors in one task, leaves first; of a tile
    only ``k`` rows for each wish are sent on.
    """
    asked = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    both = leaves.unionByName(asked, allowMissingColumns=True).repartition(tiles, "tile").sortWithinPartitions("tile", F.col("number").asc_nulls_last())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaves, root = None, [], None
        for batch in batches:
            numbers = batch.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if numbers[begin] != current:
                    current, leaves, root = numbers[begin], [], None
                split = len(part) - part.column("number").null_count
                leaves += [_leaf(row, size) for row in part.slice(0, split).select(_names(_LEAVES)).to_pylist()]
                if split == len(part) or not leaves:
                    continue
                root = root or tree(leaves)
                for at in range(split, len(part), BLOCK):
                    yield _answers(root, part.slice(at, BLOCK), size, k, same_label)

    first = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id")
    return both.mapInArrow(find, _FOUND).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def _leaf(row: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row["vectors"], f"<i{row['width']}").reshape(-1, size)
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8"), _exact(vectors)


def _answers(root: Node, asked: pa.RecordBatch, size: int, k: int, same_label: bool) -> pa.RecordBatch:
    lowest, highest = (asked.column(c) for c in ("lowest", "highest"))
    vectors = _exact(np.floor(SCALE * _stacked(asked.column("vector"), size)).astype(np.int64))
    bounds = np.append(0, np.cumsum(np.diff(lowest.offsets.to_numpy())))
    anchors = Anchors(asked.column("id").to_numpy(), asked.column("label").to_numpy(), vectors, bounds, lowest.flatten().to_numpy(), highest.flatten().to_numpy())
    wish, score, who = search(root, anchors, k, same_label)
    owner = np.searchsorted(bounds, wish, "right") - 1
    columns = [anchors.ids[owner], (wish - bounds[owner]).astype(np.int32), score, who]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _names(_FOUND))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` for the rows that satisfy the condition ``anchors``.

    Scores are inner products of the components in whole steps of 1/256.  An
    anchor's positives are the ``positives`` rows of its label that score
    highest; for each, ``negatives`` rows of other labels follow whose score is
    within ``window`` percent of the positive's.  Ties go to the smaller id.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite components, take no part.  Shorter vectors end in zeros.  A row
    given twice is found twice; an id given to different rows is searched for
    once, as the smallest of them.  Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    count, size = rows.agg(F.count("*"), F.max(F.size(vector_col))).first()
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    tiles = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-count // TILE))
    leaves = index(rows.select(*columns), tiles, size or 1)
    tiles = (leaves.agg(F.max("tile")).first()[0] or 0) + 1
    chosen = materialize(deduplicate(rows.where(anchors).select(*columns), ["id"], [F.col("label"), F.col("vector")]))

    everything = {"lowest": F.array(F.lit(-_NO_LIMIT)), "highest": F.array(F.lit(_NO_LIMIT))}
    best = materialize(nearest(leaves, chosen.withColumns(everything), tiles, size or 1, positives, same_label=True))
    # Of every anchor's positives, best first: the window of scores around each.
    found = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    share = lambda p, percent: p["score"].cast("decimal(20,0)") * percent / 100
    lowest = F.transform("p", lambda p: F.ceil(share(p, window[0])).cast("long"))
    highest = F.transform("p", lambda p: F.floor(share(p, window[1])).cast("long"))
    wishes = chosen.join(found, "id").select("id", "label", "vector", lowest.alias("lowest"), highest.alias("highest"))
    hard = nearest(leaves, wishes, tiles, size or 1, negatives, same_label=False)

    positive = best.select("anchor", (F.col("rank") - 1).alias("wish"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positive.join(hard, ["anchor", "wish"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

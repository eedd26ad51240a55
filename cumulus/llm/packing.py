"""Sharding as vector bin packing: bytes, words and rows balanced together.

Documents with equal texts form a group and go to one shard.  Groups are
placed largest first, each into the shard whose free room has the highest dot
product with the group's sizes, among those with about the most free bytes: a
group with many rows and few bytes must not cost its shard bytes.  Large groups are placed one by one; the many
small ones are first thrown together into a fixed number of bundles, so what
the placement looks at does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.rules import SPACE
from cumulus.sources.storage import materialize

#: Bundles and large groups per shard.
GRAIN = 256


def byte_size(text: Column) -> Column:
    """A text's UTF-8 bytes plus one for its separator."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (one column per measure).

    The first measure comes out near equal; the others as near as that allows.
    """
    shares = sizes * shards / np.maximum(sizes.sum(axis=0), 1)
    room = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        free = room[:, 0] >= room[:, 0].max() - 1 / GRAIN
        chosen[i] = np.argmax(np.where(free, room @ shares[i], -np.inf))
        room[chosen[i]] -= shares[i]
    return chosen


def pack_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard.

    Shards come out near equal in bytes, and as near as that allows in words
    and rows.  Equal texts share a shard unless they alone exceed a shard's
    part of the whole; such a group is divided by id.  Slots run from 0 without
    gaps.  Null texts count as empty; repeated rows each get a slot.  Columns
    named ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.drop("shard", "slot").withColumn("_group", F.xxhash64(text))
    measured = materialize(
        rows.select(id_col, "_group", byte_size(text).alias("bytes"), word_count(text).alias("words"), F.lit(1).cast("long").alias("rows"))
    )
    sizes = ("bytes", "words", "rows")
    sums = [F.sum(s).alias(s) for s in sizes]
    total = measured.agg(*sums).first()
    grains = shards * GRAIN
    share = F.greatest(*[F.col(s) / max(total[s] or 0, 1) for s in sizes])
    large = measured.groupBy("_group").agg(*sums).withColumn("share", share).where(F.col("share") * grains > 1)
    large = materialize(large.select(F.col("_group").alias("_large"), F.ceil(F.col("share") * grains).cast("int").alias("_pieces")))

    def in_pieces(frame: DataFrame) -> DataFrame:
        """Each row's unit of placement, in pieces small enough to number."""
        piece = F.pmod(F.xxhash64(id_col, F.lit("piece")), F.coalesce("_pieces", F.lit(1)))
        unit = F.coalesce("_large", F.pmod("_group", F.lit(grains)))
        joined = frame.join(large, frame["_group"] == large["_large"], "left")
        return joined.withColumns({"_unit": unit, "_bundle": F.col("_large").isNull(), "_piece": piece}).drop("_large", "_pieces")

    key = ["_unit", "_bundle", "_piece"]
    pieces = in_pieces(measured).groupBy(*key).agg(*sums).orderBy(*key).toPandas()
    found = pieces[key].assign(_shard=0, _first=0)
    if len(pieces):
        whole = pieces.groupby(key[:2])[list(sizes)].transform("sum")
        divided = (whole * shards > pieces[list(sizes)].sum()).any(axis=1)
        unit = pieces.groupby([*key[:2], pieces["_piece"].where(divided, -1)], sort=True).ngroup()
        by_unit = pieces[list(sizes)].groupby(unit).sum().to_numpy(np.float64)
        found["_shard"] = place(by_unit, shards)[unit.to_numpy()]
        found["_first"] = pieces["rows"].groupby(found["_shard"]).cumsum() - pieces["rows"]
    places = docs.sparkSession.createDataFrame(
        found.itertuples(index=False, name=None) if len(found) else [], "_unit long, _bundle boolean, _piece long, _shard int, _first long"
    )
    order = Window.partitionBy(*key).orderBy(id_col, "_group")
    placed = in_pieces(rows).join(places, key)
    return placed.withColumns({"shard": F.col("_shard"), "slot": F.col("_first") + F.row_number().over(order) - 1}).drop(*key, "_group", "_shard", "_first")

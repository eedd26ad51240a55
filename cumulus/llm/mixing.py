"""Mixing sources to target weights by weighted fair queueing.

Every document, in shuffled order, gets the virtual time at which its source
would finish sending it: the source's words so far divided by its weight.  The
mix is the beginning of the queue ordered by that time, cut where it holds the
wanted number of words.  A source that runs out starts again, up to a bound,
after which the others take its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize

#: Parts of a source whose running totals are computed side by side.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: list[float], repeats: int) -> DataFrame:
    """``(source, source_size, weight, target)`` from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn.  Targets
    add up to all sizes and stop at ``repeats`` times their source's size; what
    that leaves over is shared among the others by weight.  There is one row
    per source, so ordering them in one task is cheap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(turn, F.lit(len(weights)))]
    sources = sizes.withColumn("weight", weight).withColumn("full_at", repeats * F.col("source_size") / F.col("weight"))
    # Shares fill at the same pace until a source is full: find the pace at
    # which the sources that are not full use up what the full ones leave.
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    taken = F.coalesce(F.sum(repeats * F.col("source_size")).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - taken) / open_weight
    sources = sources.withColumn("level", level)
    not_full = F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))
    pace = F.coalesce(F.min_by("level", not_full).over(everything), F.max("full_at").over(everything))
    target = F.least(F.col("weight") * pace, (repeats * F.col("source_size")).cast("double"))
    return sources.select("source", "source_size", "weight", target.alias("target"))


def mix(docs: DataFrame, weights: list[float], repeats: int = 3, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, source, size, source_size, target, copies)`` for every row.

    ``docs`` has ``id_col``, ``source`` and ``size`` (a document's words);
    ``copies`` says how often the mix takes it, from 0 to ``repeats``.  The mix
    holds as many words as the input, whole documents only, so each source
    comes within about a document of its target.  The order depends on ids and
    ``seed`` alone, and reruns agree.  A null source is a source of its own, a
    null size counts as 0, and rows that share an id stand next to each other
    in the queue.
    """
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    rows = docs.select(id_col, "source", size.alias("size"), F.xxhash64(F.lit(seed), id_col).alias("place"))
    rows = materialize(rows.withColumn("part", F.shiftright("place", 64 - (PARTS.bit_length() - 1))))
    parts = materialize(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = materialize(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, repeats))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    before = before.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "part_size")
    before = before.withColumnsRenamed({"source": "of", "part": "of_part"})
    within = Window.partitionBy("source", "part").orderBy("place", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    queued = queued.withColumn("sent", F.col("before") + F.sum("size").over(within))
    queued = materialize(queued.select(id_col, "source", "size", "source_size", "target", "weight", "sent"))

    finish = [(F.col("sent") + turn * F.col("source_size")) / F.col("weight") for turn in range(repeats)]
    last = _last_finish(queued.select("size", F.explode(F.array(*finish)).alias("finish")), queued.agg(F.sum("size")).first()[0] or 0)
    copies = sum(((f <= last).cast("int") for f in finish), F.lit(0))
    return queued.select(id_col, "source", "size", "source_size", "target", copies.alias("copies"))


def _last_finish(queue: DataFrame, budget: int) -> float:
    """The virtual time at which the queue has sent ``budget`` words.

    The queue is sorted into ranges; their sums show in which one the budget
    ends, and only that range is added up row by row.
    """
    ranges = materialize(queue.repartitionByRange("finish").withColumn("range", F.spark_partition_id()))
    sums = ranges.groupBy("range").agg(F.sum("size").alias("size"), F.max("finish").alias("finish")).orderBy("range").collect()
    last = 0.0
    for part in sums:
        if part["size"] > budget:
            so_far = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
            inside = ranges.where(F.col("range") == part["range"]).groupBy("finish").agg(F.sum("size").alias("size"))
            found = inside.withColumn("so_far", so_far).where(F.col("so_far") <= budget).agg(F.max("finish")).first()[0]
            return last if found is None else found
        budget -= part["size"]
        last = part["finish"]
    return last

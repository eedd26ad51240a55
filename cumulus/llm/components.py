"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where the
    component is the smallest node that can be reached.

    Each round moves every node's larger neighbours, then its smaller ones,
    onto the smallest neighbour it knows, until all components are stars; that
    takes a number of rounds that grows with the logarithm of the longest
    chain.  Minima are combined before the shuffle and joined back, so a node
    with very many links never has them gathered in one place.  Null ends and
    links from a node to itself carry no information and are ignored; an
    empty input gives no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct())
    before = _fingerprint(edges)
    while before[0]:
        edges = materialize(_onto_smallest(_onto_smallest(edges, larger=True), larger=False))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _onto_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node
    among the node itself and all (or the smaller) neighbours."""
    ends = edges.select("a", "b")
    if larger:
        ends = ends.union(edges.select("b", "a"))
    smallest = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = ends.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))
    return moved.where("a != b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

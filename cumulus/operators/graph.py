"""Property graphs as two DataFrames: vertices and edges.

Vertices are keyed by (identifier, type) and edges by both ends and the edge
type; properties are JSON text (or a text map).  There is no traversal, so no
graph library is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_properties(*cols: Column) -> Column:
    """A JSON object of the given named columns; NULLs kept as JSON null."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def vertices(df: DataFrame, identifier: Column, vtype: str, properties: Column) -> DataFrame:
    return df.select(
        identifier.alias("identifier"), F.lit(vtype).alias("type"), properties.alias("properties")
    )


def edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: Column | str,
    *rest: Column,
) -> DataFrame:
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        et.alias("edge_type"),
        *rest,
    )


def cooccurrence_pairs(members: DataFrame, context: str, member: str, group: str, measure: str) -> DataFrame:
    """Every pair of distinct members sharing a context, aggregated over contexts.

    ``members`` has one row per (context, member) and is read twice, so store
    it first if it is costly or not repeatable.  The higher member id is the
    subject.  ``same_group`` says whether both sides have equal ``group``
    values (NULL is not equal).  The pairs are the result itself; the join is
    on the context alone, which adaptive execution splits when one is large.
    """
    side = lambda *names: members.select(*[F.col(c).alias(n) for c, n in zip((context, member, group, measure), names)])
    pairs = side("_ctx", "_s", "_sg", "_sm").join(side("_ctx", "_o", "_og", "_om"), "_ctx").where("_s > _o")
    same = F.coalesce(F.col("_sg") == F.col("_og"), F.lit(False))
    return pairs.groupBy("_s", "_o", same.alias("same_group")).agg(
        F.count(F.lit(1)).alias("num_contexts"),
        F.sum("_sm").alias("subject_measure"),
        F.sum("_om").alias("object_measure"),
    ).withColumnsRenamed({"_s": "subject", "_o": "object"})


def vertex_counts(vertex_sets: Sequence[DataFrame]) -> DataFrame:
    """Vertices per type across several vertex sets."""
    union = vertex_sets[0].select("type")
    for v in vertex_sets[1:]:
        union = union.unionByName(v.select("type"))
    return union.groupBy("type").agg(F.count(F.lit(1)).alias("number_of_vertices"))

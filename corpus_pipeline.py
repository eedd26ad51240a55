"""Prepare a training corpus: filter, deduplicate, decontaminate, mix, shard.

``STAGES`` names the steps in order.  Each takes the session, the documents its
predecessor kept and the folder of the input tables, and returns a DataFrame;
all but the last return the columns of ``documents``.  ``run`` stores every
step's result before the next one reads it, so a lost executor never sends the
work back to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import rules
from cumulus.llm.contamination import contaminated, contamination
from cumulus.llm.mixing import mix
from cumulus.llm.packing import pack_shards, word_count
from cumulus.llm.simhash import near_duplicates
from cumulus.sources.storage import materialize, new_run_dir, write_and_read
from cumulus.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    """Tells rows apart by all their columns, those with an id first; only rows
    equal in every column share a key."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("row"))


def _judged(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Join ``verdicts(_key, ...)`` back to the rows they were made for."""
    return docs.withColumn("_key", _key(docs)).join(verdicts, "_key", how).drop("_key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the base rules nor the learned ones reject.

    Only labelled documents are measured to learn the rules.
    """
    labels = read_table(spark, sf_dir, "labels").where("quality IS NOT NULL")
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    measured = materialize(labelled.select("doc_id", rules.measures(F.col("text")).alias("m")))
    learned = rules.learn_rules(rules.training_rows(measured, labels))
    return docs.where(rules.passes(learned, F.col("text")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id,
    or any one if none has an id.  Different texts under one id are told apart.
    """
    groups = near_duplicates(docs.select(_key(docs).alias("_key"), "text"), "_key", "text", shingle=4, radius=4)
    first = groups.groupBy("_key", "component_id").count().where("_key = component_id")
    kept = _judged(docs, first.select("_key", "count"), "inner")
    # Rows equal in every column are all first; only those are compared again.
    return kept.where("count = 1").unionByName(kept.where("count > 1").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination(docs.select(_key(docs).alias("_key"), "text"), read_table(spark, sf_dir, "benchmark"), id_col="_key")
    return _judged(docs, found.where(contaminated()).select("_key").distinct(), "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them, up to three times;
    rows equal in every column are all taken as often as the first of them."""
    sized = docs.select(_key(docs).alias("_key"), "source", word_count(F.col("text")).alias("size"))
    copies = mix(sized, weights=[1, 2, 3], repeats=3, id_col="_key").groupBy("_key").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return _judged(docs, copies, "inner").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard`` of 16 and ``slot`` in it."""
    return pack_shards(docs, shards=16)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), new_run_dir(spark, f"corpus_{stage.__name__}"))
    return docs

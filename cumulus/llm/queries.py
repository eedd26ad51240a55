"""Jobs over the stored corpus tables, one per operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import archives, quality, rules, simhash
from cumulus.llm.contamination import contaminated, contamination
from cumulus.llm.language import LanguageModel, gram_counts
from cumulus.llm.mixing import mix
from cumulus.llm.negatives import hard_negatives
from cumulus.llm.packing import byte_size, pack_shards, word_count
from cumulus.llm.phrases import collocations
from cumulus.llm.repeats import remove_repeats
from cumulus.llm.surrogates import replace_personal_data
from cumulus.llm.urls import judge_urls
from cumulus.sources.storage import materialize, new_run_dir
from cumulus.sources.tables import read_table


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), "doc_id", "text", shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many of each document's words also stand in benchmark passages of 13
    words; a document is contaminated when they are a twentieth or more."""
    report = {"n_items": lambda items: F.size(items).cast("long"), "items_sha256": lambda items: F.sha2(F.array_join(items, ","), 256)}
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), report=report)
    return found.select("doc_id", "n_words", "n_hit", *report, contaminated().alias("contaminated"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """What the quality rules count in every document, and whether it stays
    under the base rules and the decision list learned from labels."""
    measured = materialize(read_table(spark, base, "documents").select("doc_id", rules.measures(F.col("text")).alias("m")))
    learned = rules.learn_rules(rules.training_rows(measured, read_table(spark, base, "labels")))
    m = F.col("m")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "doc_id", *[m[c].alias(c) for c in counts], rules.base_failed(m).alias("base_failed"), rules.verdict(learned, m).alias("kept")
    )


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 16 with near equal bytes, and its place there.

    ``grown_shard`` is null: only shards chosen by key can grow by one without
    moving other documents.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    sized = docs.withColumns({"size": byte_size(F.col("text")), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
    return pack_shards(sized, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives, then list what they hold."""
    path = new_run_dir(spark, "archived_pages")
    archives.write_archives(read_table(spark, base, "pages"), path)
    page = lambda col: F.regexp_extract(col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return archives.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources takes when they
    weigh 1, 2, 3 in turn and none is used more than three times."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(docs, weights=[1, 2, 3], repeats=3)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


#: Stands in for the secret key of a production run.
EXAMPLE_KEY = "example key"


def surrogate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, base, "documents"), key=EXAMPLE_KEY)


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language as its text tells; a third of the documents
    is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", _fold(3, 1).alias("held_out"))
    model = LanguageModel(gram_counts(docs.where("NOT held_out")))
    found = docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability of being labelled as good; a fifth of the
    documents is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    vectors = quality.word_vectors(docs)
    pooled = materialize(docs.select("doc_id", _fold(5, 0).alias("held_out"), quality.pooled(F.col("text"), vectors).alias("vector")))
    labels = read_table(spark, base, "labels").where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(pooled.where("NOT held_out").join(labels, "doc_id"))
    scored = pooled.select("doc_id", "held_out", model.score(F.col("vector")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's ``text`` without its 400-byte strings that also stand
    elsewhere, and how much that leaves."""
    found = remove_repeats(read_table(spark, base, "documents"), span=400)
    # A cut may fall inside a character, of which the text shows a mark.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def leading_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Every language's 2000 leading phrases of two to five words, among those
    that occur 100 times or more."""
    return collocations(read_table(spark, base, "documents"), longest=5, least=100, first=2000)


#: Sites and sections whose pages are known to be wanted or not.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url may be crawled: by rule, or else by likeness to
    the urls that rules allow or block."""
    return judge_urls(read_table(spark, base, "pages"), URL_RULES)


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where a seventh of the labels
    is wrong, as in labels given by a weak classifier."""
    vectors = read_table(spark, base, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)

"""The corpus stages and jobs on stored tables and on odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cumulus.llm import queries

CLASHES = ["shard", "slot", "component_id", "m", "row", "text_crc32", "part", "copies", "n_hit", "weight"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and ids, and further
    columns named like the ones that stages use."""
    good = " ".join(f"word{i} and more{i * 7}" for i in range(40))
    rows = [
        (1, good, "en", "a", 5), (1, good, "en", "a", 5), (2, good, None, None, None), (3, good + " end", "de", "b", 1),
        (None, good, "en", "a", 5), (None, None, None, None, None), (4, "", "en", "a", 0), (5, None, "en", "b", 0),
        (6, "x " * 60_000, "en", "b", 120_000), (7, " ".join(f"other{i} text{i * 3}" for i in range(60)), "en", None, 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit("clash") for c in CLASHES})


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages_take_odd_rows_and_empty_tables(spark, tiny, odd_docs, stage):
    last = stage is corpus_pipeline.STAGES[-1][1]
    got = stage(spark, odd_docs, tiny)
    assert last or got.columns == odd_docs.columns
    assert {"doc_id", "text", "lang", "source", "n_chars"} <= set(got.columns)
    ids = Counter(r.doc_id for r in got.collect())
    want = {
        "quality_rules": {1: 2, 2: 1, 3: 1, None: 1, 7: 1},
        "near_dedup": {1: 1, 4: 1, 6: 1, 7: 1},
        "decontamination": {1: 2, 2: 1, 3: 1, None: 2, 4: 1, 5: 1, 6: 1, 7: 1},
        "sharding": {1: 2, 2: 1, 3: 1, None: 2, 4: 1, 5: 1, 6: 1, 7: 1},
    }
    assert ids == want.get(stage.__name__, ids)
    assert stage(spark, odd_docs.limit(0), tiny).count() == 0


def test_verdicts_reach_the_row_they_were_made_for(spark, tiny):
    passage = spark.read.parquet(f"{tiny}/benchmark.parquet").orderBy("item_id").first().text
    clean = [" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two", "three")]
    # Two rows have no id, and two different texts share one.
    rows = [(None, passage, "en", "a", 1), (None, clean[0], "en", "a", 1), (8, clean[1], "en", "a", 1), (8, clean[2], "en", "a", 1), (8, passage, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    texts = lambda df: sorted(r.text for r in df.collect())
    assert texts(corpus_pipeline.decontamination(spark, docs, tiny)) == sorted(clean)
    assert texts(corpus_pipeline.near_dedup(spark, docs, tiny)) == sorted([*clean, passage])
    assert set(texts(corpus_pipeline.source_mix(spark, docs, tiny))) == {*clean, passage}


def test_pipeline_keeps_what_its_stages_keep(spark, tiny):
    got = corpus_pipeline.run(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert set(docs.columns) < set(got.columns)
    rows = got.collect()
    source = {r.doc_id: r.text for r in docs.collect()}
    assert rows and all(source[r.doc_id] == r.text for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    texts = {r.doc_id: r.text for r in rows}
    assert len(set(texts.values())) == len(texts)


JOBS = {
    queries.quality_verdicts: "documents", queries.surrogate_texts: "documents", queries.shard_assignment: "documents",
    queries.archived_pages: "pages", queries.source_mix: "documents", queries.languages: "documents",
    queries.benchmark_contamination: "documents", queries.quality_scores: "documents",
    queries.repeated_passages: "documents", queries.simhash_components: "documents", queries.url_verdicts: "pages",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_return_every_row_of_odd_tables(spark, odd, job):
    got, table = job(spark, odd), spark.read.parquet(f"{odd}/{JOBS[job]}.parquet")
    key = table.columns[0]
    assert Counter(r[0] for r in got.select(key).collect()) == Counter(r[0] for r in table.select(key).collect())

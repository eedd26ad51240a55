import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cumulus.llm import language, quality
from cumulus.llm.words import WORDS, WORDS_AND_MARKS, hashed_words

WORD_LISTS = {
    "en": "the and that with have this from they which would there their what about".split(),
    "de": "der und nicht mit auch eine über können für sich werden dass größe schön".split(),
    "el": "και την του που είναι για από στο μας δεν αυτό όταν".split(),
}


def sentences(rng, n, lang):
    text = " ".join(rng.choice(WORD_LISTS[lang]) for _ in range(n))
    return text.upper() if rng.random() < 0.2 else text


def test_languages_of_unseen_texts(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(lang, sentences(rng, rng.randint(3, 60), lang)) for lang in WORD_LISTS for _ in range(60)]
    rows += [(None, "und die"), ("en", None), ("en", "")]
    counts = language.gram_counts(spark.createDataFrame(rows, "lang string, text string"))
    model = language.LanguageModel(counts)
    assert model.languages == ["de", "el", "en"]
    fresh = [(i, lang, sentences(rng, 8, lang)) for i, lang in enumerate(list(WORD_LISTS) * 20)]
    fresh += [(100, "und", None), (101, "und", ""), (102, "und", "12 !? ²"), (103, "de", "ü " * 400_000)]
    docs = spark.createDataFrame(fresh, "doc_id long, want string, text string")
    got = docs.select("want", model.predict(F.col("text")).alias("p")).select("want", "p.*").collect()
    assert all(r.want == r.lang and 0 <= r.score <= 1 for r in got)
    # The same text in small blocks counts the same n-grams.
    texts = pa.array([t for *_, t in fresh[:70]])
    whole = model.scores(texts)
    monkeypatch.setattr(language, "BLOCK", 17)
    parts = model.scores(texts)
    assert np.allclose(whole[0], parts[0]) and (whole[1] == parts[1]).all()


def test_a_model_without_examples_knows_no_language(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    model = language.LanguageModel(language.gram_counts(docs.limit(0)))
    assert docs.select(model.predict(F.col("text")).alias("p")).first().p == ("und", 0.0)


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    texts = ["The cat, the CAT!", None, "", "x" * 50 + " the", "été the!!", "!!"]
    rows = pa.array([t.encode() if t is not None else None for t in texts], pa.binary())

    def words(alphabet):
        found = []
        for bounds, hashes in hashed_words(rows, alphabet):
            found += [hashes[i:j].tolist() for i, j in zip(bounds, bounds[1:])]
        return found

    plain, marks = words(WORDS), words(WORDS_AND_MARKS)
    assert [len(w) for w in plain] == [4, 0, 0, 2, 2, 0] and [len(w) for w in marks] == [6, 0, 0, 2, 3, 1]
    assert plain[0][0] == plain[0][2] == plain[3][1] == plain[4][1] and plain[0][1] == plain[0][3]
    assert marks[0][0] != marks[0][3] and marks[4][2] == marks[5][0]
    monkeypatch.setattr("cumulus.llm.words.BLOCK", 7)
    assert (words(WORDS), words(WORDS_AND_MARKS)) == (plain, marks)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [rng.choice(WORD_LISTS["en"]) + rng.choice("abcdefgh") for _ in range(rng.randint(5, 60))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else " ".join(w + "##" for w in words), int(good)))
    docs = spark.createDataFrame([*rows, (1000, None, 1), (1001, "", 1)], "doc_id long, text string, label int")
    vectors = quality.word_vectors(docs)
    assert (vectors == quality.word_vectors(docs.repartition(5))).all()
    pooled = docs.select("doc_id", "label", quality.pooled(F.col("text"), vectors).alias("vector"))
    model = quality.fit_quality(pooled.where("doc_id % 3 != 0"))
    held = pooled.where("doc_id % 3 = 0 OR doc_id > 999").select("doc_id", "label", model.score(F.col("vector")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in held if r.doc_id < 1000]) > 0.95
    assert all(0 <= r.score <= 1 for r in held)


def test_without_both_labels_the_score_is_their_share(spark):
    none = spark.createDataFrame([], "doc_id long, vector array<float>, label int")
    assert quality.fit_quality(none).probability(np.zeros((2, quality.FEATURES))).tolist() == [0.5, 0.5]
    vectors = quality.word_vectors(spark.createDataFrame([], "text string"))
    assert not vectors.any()

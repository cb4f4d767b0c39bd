"""Held-out accuracy of the byte network on made-up good and bad texts, and odd rows."""

import random

import numpy as np
import pytest

from shelfspark.llm import quality

SYLLABLES = "an der lo ri ta men us é ver".split()


def good(rng):
    return ". ".join(" ".join("".join(rng.choices(SYLLABLES, k=2)) for _ in range(9)).capitalize() for _ in range(rng.randint(1, 30)))


def bad(rng):
    words = ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(30)]
    return rng.choice([" ".join(word + "$$%" for word in words), " ".join((word + " ") * 12 for word in words[:5]),
                       " | ".join(words)])


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    return [(i, good(rng) if i % 2 else bad(rng), i % 2) for i in range(240)]


def test_held_out_texts(spark, labelled):
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in labelled] + [(999, None, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, label) for i, _, label in labelled[:160]] + [(999, 1), (998, None), (None, 0)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels, per_class=60)
    scores = {row["doc_id"]: row["score"] for row in quality.score(docs, model).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.7) == bool(label) for i, _, label in labelled[160:]]) > 0.95
    assert quality.score(docs.limit(0), model).count() == 0


def test_labels_of_absent_documents_take_no_places(spark, labelled):
    docs = spark.createDataFrame([(i, text) for i, text, _ in labelled[:40]], "doc_id long, text string")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    model = quality.train(docs, labels, per_class=20)
    scores = {row["doc_id"]: row["score"] for row in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(label) for i, _, label in labelled[:40]]) > 0.9


def test_the_whole_of_a_long_text_counts(labelled):
    model = quality.fit([text for _, text, _ in labelled[:120]], np.array([bool(label) for *_, label in labelled[:120]]))
    long = " ".join(text for _, text, label in labelled * 8 if label)
    assert len(long) > quality.SLICE
    clean, spoiled = model.score(quality.Texts([long])), model.score(quality.Texts([long + " abc$$%" * 200]))
    assert clean[0] > 0.7 > spoiled[0]
    together = model.score(quality.Texts([long, "", None, "Short."]))
    assert np.allclose(together, [model.score(quality.Texts([text]))[0] for text in [long, "", None, "Short."]], atol=1e-4)


def test_without_both_classes_there_is_no_model(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert model is None
    assert quality.score(docs, model).first()["score"] == 0.5

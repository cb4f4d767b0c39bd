"""The pipeline's stages on a small corpus made for the test."""

import os
import random

import pytest

import corpus_pipeline
from shelfspark.llm import byte_pairs, jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    sentence = {"en": "the of and with from that".split(), "de": "der und nicht für auch ich".split()}
    texts = {i: " ".join(rng.choice(sentence["de" if i % 2 else "en"]) + rng.choice("abcdefgh") for _ in range(60)) for i in range(40)}
    phrase = "twelve words that a benchmark item holds and nobody else would write"
    texts |= {50: texts[3], 51: f"{texts[4]} more", 52: f"start {phrase.upper()} end", 53: None, 54: "123 456",
              55: texts[5] + "\nall rights reserved here", 56: texts[6][::-1] + "\nAll rights reserved here "}
    rows = [(i, text, "de" if i % 2 else "en", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row["doc_id"]: row["text"] for row in docs.collect()})
    language, lines, near, clean = kept
    assert set(texts) - set(language) == {53, 54}
    assert set(lines) == set(language)
    assert (lines[50], lines[55], lines[56]) == ("", "all rights reserved here", texts[6][::-1])
    assert set(lines) - set(near) == {51}
    assert set(near) - set(clean) == {52}

    result = corpus_pipeline.run(spark, str(tmp_path))
    decoded = byte_pairs.decode(result, jobs.vocabulary())
    assert {row["doc_id"]: row["decoded"] for row in decoded.collect()} == clean


def test_a_corpus_without_languages_keeps_its_texts(spark):
    rows = [(1, "some text", None, "s", 9), (2, "", None, "s", 0), (3, "12 ²½ !?", None, "s", 8), (4, None, "en", "s", 0),
            (5, "\n名", None, "s", 2)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[4]]


def test_copies_are_decided_row_by_row(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(50)) for _ in range(4))
    rows = [(7, a), (7, a), (2, b), (9, b), (9, c), (None, d), (None, d), (None, c), (3, a)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(row["doc_id"], row["text"]) for row in kept.collect()} == {(3, a), (2, b), (9, c), (None, d)}
    assert kept.count() == 4


@pytest.mark.parametrize("name", ["sf0.001"])
def test_on_the_shared_tables(spark, data_dir, name):
    assert 0 < corpus_pipeline.run(spark, os.path.join(data_dir, name)).count() <= 200

"""Held-out accuracy of language identification on made-up languages, and odd texts."""

import random

import numpy as np

from shelfspark.llm import languages

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schü ver ung lich ein", "cc": "ção nho est par dem", "dd": "the ing ment ous wh"}


def text(language, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(words))


def test_codewords_differ_in_many_bits():
    for count in range(2, 40):
        code = languages.codewords(count)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) * 3 >= code.shape[1]
        assert (np.abs(code.sum(axis=0)) < count).all()
    code = languages.codewords(3000).astype(np.float32)
    same = code @ code.T - 2 * code.shape[1] * np.eye(3000)
    assert code.shape[1] <= 512 and (code.shape[1] - same.max()) / 2 * 3 >= code.shape[1]


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(name, rng), name, "x") for i, name in enumerate(list(SYLLABLES) * 40)]
    learned = spark.createDataFrame([*rows, (900, None, "aa", "x"), (901, "kalo", None, "x")],
                                    "doc_id long, text string, lang string, score string")
    model = languages.train(learned, per_language=30)
    unseen = spark.createDataFrame([(i, text(name, rng, 10), name, "x") for i, name in enumerate(list(SYLLABLES) * 25)],
                                   learned.schema)
    found = languages.identify(unseen, model).collect()
    assert np.mean([row["lang_pred"] == row["lang"] for row in found]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in found)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ²½ !?\n"), (4, "ka" * 300_000), (4, "ka" * 300_000)],
                                "doc_id long, text string")
    assert [row["lang_pred"] for row in languages.identify(odd, model).orderBy("doc_id").collect()] == [
        "und", "und", "und", "aa", "aa"]
    assert languages.identify(odd.limit(0), model).count() == 0


def test_every_labelled_language_is_learned(spark):
    rng = random.Random(4)
    syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(5 * 90)]
    made_up = {f"l{i:02}": syllables[5 * i:5 * i + 5] for i in range(90)}

    def rows(times, first):
        names = [name for i, name in enumerate(made_up) for _ in range(times if i < 70 else 3)]
        return [(None if i % 9 == 0 else first + i // 2, " ".join(rng.choices(made_up[name], k=40)), name) for i, name in enumerate(names)]

    schema = "doc_id long, text string, lang string"
    model = languages.train(spark.createDataFrame(rows(12, 0), schema), most_texts=600)
    assert model.languages == sorted(made_up)
    found = languages.identify(spark.createDataFrame(rows(3, 5000), schema), model).collect()
    assert np.mean([row["lang_pred"] == row["lang"] for row in found]) > 0.98
    assert np.mean([row["ambiguous"] for row in found]) < 0.02


def test_languages_share_the_texts_to_learn_from():
    assert languages.fair_share([1000] * 4, 250, 15_000) == 250
    assert languages.fair_share([1000] * 50 + [10] * 100, 250, 11_000) == 200
    assert languages.fair_share([5] * 30, 250, 20) == 1


def test_many_rows_are_fitted_like_few(monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(languages, "FEATURES", 64)
    x = rng.random((60, 64), np.float32)
    rows = [(np.arange(64, dtype=np.int16).tobytes(), row.tobytes()) for row in x]
    target = np.sign(rng.random((60, 3), np.float32) - 0.5)
    few, _ = languages.fit(rows, target)
    many, _ = languages.fit(rows * 2, np.tile(target, (2, 1)))
    doubled = np.linalg.solve(2 * x.T @ x + 0.02 * np.eye(64), 2 * x.T @ target)
    assert np.allclose(few, np.linalg.solve(x.T @ x + 0.02 * np.eye(64), x.T @ target), atol=0.02)
    assert np.allclose(many, doubled, atol=0.02)


def test_a_text_between_two_languages_is_ambiguous():
    model = languages.LanguageModel(["aa", "bb"], languages.codewords(2), np.zeros((languages.FEATURES, 4), np.float32),
                                    np.full(4, 0.25))
    _, belief, close = model.decode(languages.features("abc")[None])
    assert close.all() and abs(belief[0] - 0.5) < 1e-6


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    assert model is None
    assert languages.identify(docs, model).first()["lang_pred"] == "und"

"""Phrases against counts over all words, made by a plain loop."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import phrases
from shelfspark.llm.phrases import collocations


def plain(rows, longest, least, covered=50, best=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(longest, len(words) - i) + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {}
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, words), a in candidates.items():
        longer = [b for (other, more), b in candidates.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if any(100 * b >= covered * a for b in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (left * right), k, left, right) for left, right, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1))


WORDS = ["the", "The", "New", "york", "Ünder", "ünder", "a\xa0b", "x" * 300, "city", "of", "-", "\x00", "ﬁ"]


@pytest.mark.parametrize(("seed", "longest", "sketch"), [(1, 3, 1 << 26), (2, 4, 1 << 10), (3, 2, 1 << 12)])
def test_against_plain_counts(spark, seed, longest, sketch):
    rng = random.Random(seed)
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]),
             rng.choice([None, "", " ", "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"]) for w in
                                                rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(1, 60)))]))
            for _ in range(150)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, times int, w1 string").repartition(5)
    found = collocations(docs, longest, least=6, best=40, largest_sketch=sketch).collect()
    assert sorted(map(tuple, found)) == plain(rows, longest, 6, best=40)
    assert found


def test_no_words(spark):
    for rows in [], [("en", None), (None, " ,")]:
        assert collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_many_rare_phrases_do_not_pass_for_frequent_ones(spark):
    rows = [("en", " ".join(f"w{i}" for i in range(start, start + 1000))) for start in range(0, 20_000, 1000)] + [("en", "often. " * 10)]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert np.unpackbits(phrases._reachable(texts, 3, 10, 1 << 10, 60_000)).sum() == 1

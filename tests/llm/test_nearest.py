"""Nearest vectors against a comparison with every vector."""

import math
import random

import pytest

from shelfspark.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(vectors, queries, k):
    def ok(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    rows = []
    for query, a in {(i, tuple(v)) for i, v in queries if ok(v)}:
        near = {(-sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b), i)
                for i, b in vectors if ok(b) and i != query and len(a) == len(b)}
        rows += [(query, rank, i, pytest.approx(-score)) for rank, (score, i) in enumerate(
            sorted((round(s, 12), i) for s, i in near)[:k], 1)]
    return sorted(rows, key=lambda row: row[:2])


def test_against_all_pairs(spark):
    rng = random.Random(6)
    vectors = [(i, [float(rng.randint(-9, 9)) for _ in range(8)]) for i in range(150)]
    vectors += [(200 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0]) for i in range(60)]  # many copies of one vector
    vectors += [(300, None), (301, []), (302, [0.0] * 8), (303, [math.nan] * 8), (304, [math.inf] + [1.0] * 7),
                (305, [None] + [1.0] * 7), (306, [1.0, 2.0]), (307, [2.0, 1.0]), (0, vectors[0][1])]
    frame = spark.createDataFrame([(*row, "x") for row in vectors], SCHEMA)
    wanted = plain(vectors, [row for row in vectors if row[0] % 3 == 0], 5)
    for block in (4096, 32):
        found = nearest(frame, frame.where("vec_id % 3 = 0"), block=block)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, found.collect())) == wanted


def test_few_or_no_candidates(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 1.0], "x")], SCHEMA)
    assert [row["vec_id"] for row in nearest(frame, frame.where("vec_id = 1")).collect()] == [2]
    assert nearest(frame.where("vec_id = 1"), frame.where("vec_id = 1")).count() == 0
    assert nearest(frame.limit(0), frame).count() == 0

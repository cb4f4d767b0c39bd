"""Repeated lines against a count over all lines."""

import random

import pytest

from shelfspark.llm.line_dedup import drop_repeated_lines

BLANK = " \t\n\x0b\x0c\r"


def kept(docs):
    """The same rule, stated over all lines at once."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))

    holders = {}
    for doc, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, set()).add(doc)
    return {doc: None if text is None else "\n".join(
        line for line in text.split("\n")
        if len(key(line)) < 10 or len(holders[key(line)]) < 2 or min(holders[key(line)]) == doc) for doc, text in docs}


@pytest.mark.parametrize("seed", range(2))
def test_against_a_plain_count(spark, seed):
    rng = random.Random(seed)
    lines = ["", "short", "A line that many hold", "  a LINE that many hold\t", "Ünique Zeile Ä", "ünique zeile ä",
             "one two three", "x" * 3000, "\x0bten chars!"]
    docs = [(i, rng.choice([None, "", "\n".join(rng.choices(lines, k=rng.randint(1, 12)))])) for i in range(60)]
    result = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    wanted = kept(docs)
    given = dict(docs)
    for row in result.collect():
        assert row["text"] == wanted[row["doc_id"]]
        assert row["n_lines"] == 1 + (given[row["doc_id"]] or "").count("\n")
    assert result.count() == len(docs)


def test_odd_rows(spark):
    line = "the very same line"
    docs = spark.createDataFrame([(1, line, 7, 0), (1, line, 7, 0), (2, line, 8, 0), (None, line, 9, 0)],
                                 "doc_id long, text string, n_lines long, _owner long")
    rows = sorted((row["doc_id"] or 0, row["text"], row["n_lines"], row["n_dropped"]) for row in
                  drop_repeated_lines(docs).collect())
    # Copies of document 1 are one holder; the row without an id keeps its text.
    assert rows == [(0, line, 1, 0), (1, line, 1, 0), (1, line, 1, 0), (2, "", 1, 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_full_filter_changes_nothing(spark):
    docs = spark.createDataFrame([(i, f"line number {i // 2} of many\nown line {i} here") for i in range(400)],
                                 "doc_id long, text string")
    rows = drop_repeated_lines(docs, largest_filter=256).collect()
    assert {row["doc_id"]: row["n_dropped"] for row in rows} == {i: i % 2 for i in range(400)}

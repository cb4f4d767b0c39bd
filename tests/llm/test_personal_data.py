"""Personal data against the plain patterns. All addresses and numbers here are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import personal_data as pd

PIECES = ["1", "25", "255", "0", ".", " ", "-", "+", "(", ")", "a", "@", "b.c", "_", "4111111111111111", "é", "\n", "ssn "]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_base_spans(text):
    assert [(s.start, s.order, s.end) for s in pd.find(text) if s.base] == plain(text)


def found(text):
    return [(pd.KINDS[s.order], text[s.start:s.end]) for s in pd.find(text)]


def test_checksums_and_context_confirm_further_spans():
    assert found("pay to GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("pay to GB83 WEST 1234 5698 7654 32.") == []
    assert found("ssn 123-45-6789") == [("national_id", "123-45-6789")]
    assert found("part 123-45-6789") == []
    assert found("call (269) 555-3296 now") == [("phone", "(269) 555-3296")]
    assert found("+1 (269) 555-3296 4111111111111111") == [("card", "4111111111111111")]


def test_long_runs_are_quick():
    for text in ["1" * 300_000, "a" * 300_000 + "@", "1 " * 100_000, "+" * 100_000, "a@" * 100_000, "1-" * 100_000]:
        assert all(s.end <= len(text) for s in pd.find(text))


def test_in_spark(spark):
    docs = spark.createDataFrame([(1, "é a.b@example.com 10.0.0.1", "x"), (2, None, "x"), (2, None, "x"), (3, "", "x")],
                                 "doc_id long, text string, spans string")
    rows = sorted(pd.count_personal_data(docs).collect())
    assert [(r["doc_id"], r["n_email"], r["n_ip"], r["spans"]) for r in rows] == [
        (1, 1, 1, "email:2:17,ip:18:26"), (2, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, "")]
    assert pd.find_personal_data(docs).where("doc_id = 1").first()["personal_data"][0]["kind"] == "email"
    masked = pd.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {1: "é [email] [ip]", 2: None, 3: ""}
    assert pd.count_personal_data(docs.limit(0)).count() == 0

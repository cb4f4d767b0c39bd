"""Repeated passages against a dictionary of all strings, and sorted runs against sorted()."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.repeats import OWNER, SPAN, _block, drop_repeated_passages, from_blocks
from shelfspark.llm.sorted_runs import merge_runs, read_run, sort_strings
from shelfspark.llm.twice_seen import HASHES, TwiceSeen, by_segment


def plain(docs, least):
    first = {}
    data = [(key, (text or "").encode()) for key, text in docs]
    for key, value in data:
        for i in range(len(value) - least + 1) if key is not None else ():
            string = value[i:i + least]
            first[string] = min(first.get(string, key), key)
    found = []
    for key, value in data:
        gone = np.zeros(len(value) + 1, bool)
        for i in range(len(value) - least + 1) if key is not None else ():
            if first[value[i:i + least]] < key:
                gone[i:i + least] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int)) == -1))
        found.append((repr(key), bytes(b for b, g in zip(value, gone, strict=False) if not g), len(value), int(gone.sum()), runs))
    return sorted(found)


def check(spark, docs, least, **options):
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_bytes int, doc string").repartition(5)
    found = drop_repeated_passages(rows, least=least, **options).collect()
    assert sorted((repr(r["doc_id"]), bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == plain(docs, least)
    assert {r["doc"] for r in found} <= {"x"}


@pytest.mark.parametrize(("seed", "least", "largest"), [(1, 50, 64 << 20), (2, 12, 1 << 10), (3, 25, 64 << 20)])
def test_against_all_strings(spark, seed, least, largest):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abc deé€\0", k=rng.randint(5, 150))) for _ in range(12)] + ["a" * 400, "ab" * 90, "\0" * 70]
    docs = [(None, passages[0] * 2), (7, passages[1] * 3), (7, passages[1] * 2), (8, None), (9, ""), (10, "short")]
    for key in range(20, 90):
        parts = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage))
            parts += [passage[at // 3:], "".join(rng.choices("xyz \n", k=rng.choice([0, 1, 2, 30])))]
        docs.append((key, "".join(parts)))
    docs += [(key + 100, text) for key, text in docs[10:20]] + docs[30:33]
    check(spark, docs, least, largest_filter=largest)


def test_no_documents(spark):
    check(spark, [], 50)
    check(spark, [(1, None), (2, "brief")], 50)


def test_merged_runs_are_in_order():
    rng = random.Random(4)
    strings = [bytes(rng.choices(b"\0ab", k=rng.randint(1, 9))) for _ in range(300)]
    runs = [read_run(b"", b"", b"")]
    for some in (strings[:150], strings[150:151], strings[151:]):
        rows = np.zeros((len(some), 10), np.uint8)
        for row, string in zip(rows, some, strict=True):
            row[:len(string)], row[9] = list(string), len(string)
        order, shared = sort_strings(rows, np.zeros(len(some)))
        ordered = [some[i] for i in order]
        assert ordered == sorted(some)
        shared = [min(s, len(a), len(b)) for s, a, b in zip(shared, [b"", *ordered], ordered, strict=False)]
        tails = b"".join(string[s:] for s, string in zip(shared, ordered, strict=True))
        runs.append(read_run(bytes(shared), bytes(map(len, ordered)), tails))
    merged = list(merge_runs(runs))
    assert [string for _, _, string in merged] == sorted(strings)
    for (_, _, before), (shared, _, string) in zip(merged, merged[1:], strict=False):
        assert before[:shared] == string[:shared] and before[shared:shared + 1] != string[shared:shared + 1] or before == string


def test_hashes_seen_once_do_not_fill_the_filter(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 200_000, np.uint64)
    batches = [by_segment(np.sort(some), some[:0]) for some in (hashes[:100_000], hashes[99_000:])]
    rows = spark.createDataFrame(pa.Table.from_batches(batches), HASHES)
    found = TwiceSeen(rows, len(hashes), largest=1 << 14).holds(hashes)
    assert found[99_000:100_000].all() and found.sum() < 2000


def test_hashes_are_sent_in_few_bytes():
    hashes = np.sort(np.random.default_rng(6).integers(0, 1 << 64, 300_000, np.uint64))
    sent = by_segment(hashes, hashes[:1000])
    assert sum(sent["n"].to_pylist()) == len(hashes)
    assert sum(map(len, sent["seen"].to_pylist())) < 3.5 * len(hashes)


def test_blocks_are_cut_a_few_strings_at_a_time():
    sizes, owners = np.full(10_000, 60), np.zeros(10_000, OWNER)
    owners["doc"] = np.arange(10_000)
    block = _block(0, np.zeros(10_000), sizes, bytes(range(60)) * 10_000, owners, np.zeros(0, SPAN))
    found = list(from_blocks(iter([block])))
    assert max(len(data) for data, _, _ in found) < 300_000 and sum(len(data) for data, _, _ in found) == 600_000
    assert np.concatenate([owners["doc"] for _, _, owners in found]).tolist() == list(range(10_000))
